"""Global positions and running totals without a single-partition window.

``Window.orderBy`` with no partition key moves every row to one task.  These
helpers instead range-partition rows by the sort keys, number and total rows
inside each range, and add the counts and totals of all earlier ranges from a
table with one row per range, which is small by construction (its size is the
partition count) and is broadcast.

The rows are written once to the shared work folder after range partitioning
and sorting, together with their range and their place in it.  The counts of
the ranges and the positions both come from that copy, so they agree even if
Spark would sample other range bounds in a second pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import pin, shuffle_partitions

_ROW_ID = "__row_id"
_RANGE = "__range"
_LOCAL_MASK = (1 << 33) - 1


def _ranged(df: DataFrame, order: Sequence[Column], cut: Sequence[Column] | None = None, unused: Sequence[str] = ()) -> DataFrame:
    """``df`` in ``order``, stored without the ``unused`` columns; ``cut`` are coarser keys to cut the ranges by."""
    spark = df.sparkSession
    parts = shuffle_partitions(spark)
    ranged = df.repartitionByRange(parts, *(cut or order)).sortWithinPartitions(*order).drop(*unused)
    row_id = F.monotonically_increasing_id()
    return pin(ranged.withColumn(_ROW_ID, row_id).withColumn(_RANGE, F.shiftright(F.col(_ROW_ID), 33)))


def with_position(df: DataFrame, order: Sequence[Column], name: str, kind: str = "int") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``, as an ``int`` or a ``long``.

    ``order`` must be a total order (unique keys), so positions are stable.
    """
    ranged = _ranged(df, order)
    counts = ranged.groupBy(_RANGE).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_RANGE, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    local = F.col(_ROW_ID).bitwiseAND(F.lit(_LOCAL_MASK))
    return (
        ranged.join(F.broadcast(offsets), _RANGE)
        .withColumn(name, (F.col("__offset") + local + 1).cast(kind))
        .drop(_ROW_ID, _RANGE, "__offset")
    )


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the ``value`` of the row just before in ``order`` among those with the same ``keys``, null for the first.

    Ranges are cut by keys and order together, so the rows of a single key may
    span many tasks.  ``keys`` and ``order`` together must be unique.
    """
    ranged = _ranged(df, [F.col(c).asc() for c in (*keys, *order)])
    row = F.struct(*keys, F.col(value).alias("__value"))
    last = ranged.groupBy(_RANGE).agg(F.max_by(row, _ROW_ID).alias("__last"))
    carried = last.select(_RANGE, F.lag("__last").over(Window.orderBy(_RANGE)).alias("__carried"))
    inside = F.lag(row).over(Window.partitionBy(_RANGE).orderBy(_ROW_ID))
    out = ranged.join(F.broadcast(carried), _RANGE).withColumn("__before", F.coalesce(inside, F.col("__carried")))
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"__before.{key}"))
    return out.withColumn(name, F.when(same, F.col("__before.__value"))).drop(_ROW_ID, _RANGE, "__carried", "__before")


def with_running_totals(
    df: DataFrame, order: Sequence[Column], totals: dict[str, str], position_name: str | None = None
) -> DataFrame:
    """Add running totals: for each ``value -> name`` in ``totals``, the sum of
    ``value`` over this row and every row before it in ``order``.

    Optionally also adds the 1-based position as ``position_name``.
    """
    ranged = _ranged(df, order)
    per_range = ranged.groupBy(_RANGE).agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(v).alias(f"__sum_{i}") for i, v in enumerate(totals)]
    )
    earlier = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        _RANGE,
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"),
        *[F.sum(f"__sum_{i}").over(earlier).alias(f"__before_{i}") for i in range(len(totals))],
    )
    inside = Window.partitionBy(_RANGE).orderBy(_ROW_ID).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(offsets), _RANGE)
    for i, (value, name) in enumerate(totals.items()):
        before = F.coalesce(F.col(f"__before_{i}"), F.lit(0))
        out = out.withColumn(name, before + F.sum(value).over(inside))
    if position_name:
        local = F.col(_ROW_ID).bitwiseAND(F.lit(_LOCAL_MASK))
        out = out.withColumn(position_name, (F.col("__offset") + local + 1).cast("int"))
    drops = [_ROW_ID, _RANGE, "__offset"] + [f"__before_{i}" for i in range(len(totals))]
    return out.drop(*drops)


def with_totals_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    totals: dict[str, str],
    position_name: str | None = None,
    cut: Sequence[Column] | None = None,
    unused: Sequence[str] = (),
) -> DataFrame:
    """Add running totals that start afresh for each group of rows with the same ``keys``.

    For each ``value -> name`` in ``totals`` (whole numbers or decimals, no nulls), ``name`` is the sum of ``value`` over
    this row and every row of its group before it in ``order``; ``position_name`` adds the row's 1-based place in the group.
    Ranges are cut by keys and order together, so the largest group may span many tasks.  Only the last group of
    a range can go on in the next one, so what is carried over is one row per range, which is broadcast.

    ``cut`` replaces the order as range bounds by something shorter that never decreases along it, such as the first
    characters of a long text; columns named in ``unused`` only serve the order and are not stored.
    """
    by_key = [F.col(c).asc() for c in keys]
    ranged = _ranged(df.withColumn("__one", F.lit(1).cast("long")), [*by_key, *order], [*by_key, *cut] if cut else None, unused)
    sums = {"__one": "__place", **totals}
    key = F.struct(*keys)
    edges = ranged.groupBy(_RANGE).agg(F.min_by(key, _ROW_ID).alias("__first"), F.max_by(key, _ROW_ID).alias("__last"))
    tails = (
        ranged.join(F.broadcast(edges), _RANGE)
        .where(key.eqNullSafe(F.col("__last")))
        .groupBy(_RANGE, "__first", "__last")
        .agg(*[F.sum(value).alias(f"__tail_{i}") for i, value in enumerate(sums)])
    )
    in_order, same_last = Window.orderBy(_RANGE), Window.partitionBy("__last").orderBy(_RANGE)
    summed = tails.select(_RANGE, "__first", "__last", F.struct(*[F.sum(f"__tail_{i}").over(same_last).alias(f"__tail_{i}") for i in range(len(sums))]).alias("__tails"))
    before = F.lag(F.struct("__last", "__tails")).over(in_order)
    carried = summed.select(_RANGE, "__first", before.alias("__before")).where(F.col("__before.__last").eqNullSafe(F.col("__first")))
    inside = Window.partitionBy(_RANGE, *keys).orderBy(_ROW_ID).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(carried), _RANGE, "left")
    goes_on = key.eqNullSafe(F.col("__first")) & F.col("__before").isNotNull()
    for i, (value, name) in enumerate(sums.items()):
        earlier = F.when(goes_on, F.col(f"__before.__tails.__tail_{i}")).otherwise(F.lit(0))
        out = out.withColumn(name, F.sum(value).over(inside) + earlier)
    out = out.drop(_ROW_ID, _RANGE, "__one", "__first", "__before")
    return out.withColumnRenamed("__place", position_name) if position_name else out.drop("__place")
