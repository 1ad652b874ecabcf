"""Set-based loading of many order extracts at once.

Loading pending extracts one after another, each a full rewrite of the fact
table, costs one pass over the table per file.  The outcome of a whole
sequence of keyed upserts is simpler than that: every order id ends with the
accepted row of the *last* load that carried it, or keeps its stored row when
no load did.  So the functions here treat the stored table as version 0 and
each accepted row as version ``load_seq`` of its order, and derive

* the final tables with one anti join and one union,
* the state after any prefix of loads with the same join on a filtered set,
* per-load deltas (revenue, margin, inserts, changes) from each version and
  the version just before it, with one window per order id.

An order id has at most one accepted row per extract, so the per-order
windows are as small as the number of loads that touched it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.measures import line_margin, line_revenue, mean_of, order_count, two_place_mean
from shelfwise.functions.text import cell_text
from shelfwise.operators import quality
from shelfwise.operators.manifest import load_plan
from shelfwise.operators.marts import reorder_candidates
from shelfwise.operators.ordering import with_running_totals
from shelfwise.schema import FACT_COLUMNS, FACT_VALUE_COLUMNS, MONEY_SUM_TYPE
from shelfwise.session import pin

ACCEPTED_COLUMNS = ["extract_id", "row_no", "batch_id"] + [c for c in FACT_COLUMNS if c != "batch_id"]


def classified_rows(rows: DataFrame, plan: DataFrame, few: bool = False) -> DataFrame:
    """Rows of header-accepted pending extracts with all rules applied and their load position.

    ``plan`` is a load plan (see :func:`shelfwise.operators.manifest.load_plan`).
    Its size is the number of pending extracts, so the join to it is left to
    adaptive execution, which broadcasts it when its measured size allows.
    ``few`` says that there are at most :data:`FEW_ORDERS` rows, so that they need not be counted.
    """
    loadable = plan.where("accepted").select("extract_id", "load_seq", "batch_id")
    scoped = rows.join(loadable.select("extract_id"), "extract_id", "left_semi")
    repeated = quality.duplicate_order_ids(scoped)
    # An id that repeats has two rows at least.
    few = few or rows.count() <= 2 * FEW_ORDERS or (repeated := pin(repeated)).count() <= FEW_ORDERS
    judged = quality.with_duplicate_rule(quality.parse_rows(scoped), F.broadcast(repeated)) if few else _judged_in_place(scoped, repeated)
    return judged.join(loadable, "extract_id")


def _judged_in_place(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Rows with all rules applied, of which only those are shuffled whose order id may be among the ``repeated`` ones."""
    marked = _marked(rows, repeated, cell_text("order_id"))
    unsure = quality.with_duplicate_rule(quality.parse_rows(marked.where("__marked")), repeated)
    return quality.parse_rows(marked.where("NOT __marked")).unionByName(unsure)


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Typed, trimmed rows that pass every rule, with lineage batch id and load position."""
    return classified.where(F.size("reasons") == 0).select(*ACCEPTED_COLUMNS, "load_seq")


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Reject evidence: id ('' when blank) and comma-joined reasons, with load position."""
    return classified.where(F.size("reasons") > 0).select(
        "extract_id",
        "row_no",
        "batch_id",
        "order_id",
        F.array_join("reasons", ",").alias("reasons"),
        "load_seq",
    )


def upsert(facts: DataFrame, accepted: DataFrame) -> DataFrame:
    """Apply every accepted row as a keyed upsert, later loads winning.

    Stored rows whose id no load carried are kept as they are; every other id
    takes its accepted row with the greatest ``load_seq``.
    """
    return replace_orders(facts.select(*FACT_COLUMNS), accepted, "load_seq")


def newest_rows(versions: DataFrame, number: str, columns: Sequence[str] = FACT_COLUMNS, few: bool | None = None) -> DataFrame:
    """Of each order's rows the one with the greatest ``number``; of many rows, those of orders with one row stay in place.

    ``few`` says whether there are few rows; they are counted if it is left out.
    """

    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("order_id").agg(F.max_by(F.struct(*columns), number).alias("row")).select("row.*")

    if _are_few(versions, few):
        return newest(versions)
    repeated = versions.groupBy("order_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    marked = _marked(versions, pin(repeated.select("order_id")))
    return marked.where("NOT __marked").select(*columns).unionByName(newest(marked.where("__marked")))


def replace_orders(facts: DataFrame, versions: DataFrame, number: str, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """``facts`` with the newest row of each order in ``versions`` in place of its rows so far."""
    few = _are_few(versions)
    return without_orders(facts, versions, few).unionByName(newest_rows(versions, number, columns, few))


# Up to so many orders, Spark sends their ids to every machine and leaves the fact table where it is.
FEW_ORDERS = 250_000


def _are_few(orders: DataFrame, known: bool | None = None) -> bool:
    """Whether ``orders`` has at most :data:`FEW_ORDERS` rows; they are only counted if that is not ``known``."""
    return orders.count() <= FEW_ORDERS if known is None else known


# Places in the table of marks: 16 MB at most.
_MARKS = 1 << 27


def _marked(facts: DataFrame, orders: DataFrame, order_id: Column | str = "order_id") -> DataFrame:
    """``facts`` with ``__marked``: false only for rows whose ``order_id`` is not among ``orders``.

    Every order id sets one bit of a table that is small enough for every machine.  Ids that share a bit are told apart
    later, when the few marked rows meet ``orders`` themselves.
    """

    def place(key: Column | str) -> tuple[Column, Column]:
        number = F.pmod(F.xxhash64(key), F.lit(_MARKS))
        return F.bitmap_bucket_number(number).alias("__part"), F.bitmap_bit_position(number).cast("int").alias("__bit")

    marks = orders.select(*place("order_id")).repartition("__part").groupBy("__part").agg(F.bitmap_construct_agg("__bit").alias("__bits"))
    placed = facts.select("*", *place(order_id)).join(F.broadcast(marks), "__part", "left")
    byte = F.conv(F.hex(F.substring("__bits", F.shiftright("__bit", 3) + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << k) for k in range(8)]), F.col("__bit") % 8 + 1)) > 0
    return placed.withColumn("__marked", F.coalesce(is_set, F.lit(False))).drop("__part", "__bit", "__bits")


def _maybe_touched(facts: DataFrame, orders: DataFrame, few: bool | None = None) -> DataFrame:
    """Rows of ``facts`` whose order is among ``orders``, and perhaps a few others; none is shuffled."""
    if _are_few(orders, few):
        return facts.join(F.broadcast(orders.select("order_id")), "order_id", "left_semi")
    return _marked(facts, orders).where("__marked").drop("__marked")


def only_orders(facts: DataFrame, orders: DataFrame, few: bool | None = None) -> DataFrame:
    """Rows of ``facts`` whose order is among ``orders``; the others are not shuffled."""
    few = _are_few(orders, few)
    found = _maybe_touched(facts, orders, few)
    return found if few else found.join(orders.select("order_id"), "order_id", "left_semi")


def without_orders(facts: DataFrame, orders: DataFrame, few: bool | None = None) -> DataFrame:
    """Rows of ``facts`` whose order is not among ``orders``; most of them are not shuffled."""
    if _are_few(orders, few):
        return facts.join(F.broadcast(orders.select("order_id")), "order_id", "left_anti")
    marked = _marked(facts, orders)
    unsure = marked.where("__marked").drop("__marked").join(orders.select("order_id"), "order_id", "left_anti")
    return marked.where("NOT __marked").drop("__marked").unionByName(unsure)


def replace_rejects(log: DataFrame, rejected: DataFrame, plan: DataFrame) -> DataFrame:
    """Reject log after the loads: each loaded batch's rows replaced by its last load's rejects.

    Every load deletes all log rows of its batch id, whoever wrote them, then
    adds its own rejects, so a batch ends with the rejects of the last
    loaded extract that carries it.  Other batches keep their rows, repeats
    included.
    """
    kept = log.join(plan.where("accepted").select("batch_id"), "batch_id", "left_anti")
    return kept.unionByName(last_rejects(rejected, plan))


def last_rejects(rejected: DataFrame, plan: DataFrame) -> DataFrame:
    """Reject log rows of each loaded batch, from the last load that carries it."""
    last_of_batch = plan.where("accepted").groupBy("batch_id").agg(F.max_by("extract_id", "load_seq").alias("extract_id"))
    added = rejected.join(last_of_batch.select("extract_id"), "extract_id", "left_semi")
    return added.select("batch_id", "order_id", "reasons")


def version_chain(facts: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every version of every order an accepted row touches, with the version before it.

    Version 0 is the stored row (only for touched ids); version ``load_seq``
    is that load's accepted row.  ``prev`` is the struct of the previous
    version's columns, null for a first insert.

    Rows are shuffled once, and without a copy of themselves: ``prev`` is put together afterwards.
    """
    before = (
        _maybe_touched(facts.select(*FACT_COLUMNS), accepted)
        .withColumn("load_seq", F.lit(0))
        .withColumn("extract_id", F.lit(None).cast("long"))
    )
    versions = before.unionByName(accepted.select(*FACT_COLUMNS, "load_seq", "extract_id"))
    order = Window.partitionBy("order_id")
    lags = [F.lag(c).over(order.orderBy("load_seq")).alias(f"__prev_{c}") for c in ["load_seq", *FACT_COLUMNS]]
    chain = versions.select("*", *lags, F.max("load_seq").over(order).alias("__last")).where("__last > 0")
    prev = F.when(F.col("__prev_load_seq").isNotNull(), F.struct(*[F.col(f"__prev_{c}").alias(c) for c in FACT_COLUMNS]))
    return chain.select(*versions.columns, prev.alias("prev"))


def _differs(name: str) -> F.Column:
    return ~F.col(name).eqNullSafe(F.col(f"prev.{name}"))


def load_deltas(chain: DataFrame) -> DataFrame:
    """Per load: inserts, changed and unchanged rows, and the change of every additive KPI."""
    written = chain.where(F.col("load_seq") > 0)
    inserted = F.col("prev").isNull()
    changed = ~inserted & F.greatest(*[_differs(c) for c in FACT_VALUE_COLUMNS])
    prev_revenue = (F.col("prev.quantity") * F.col("prev.unit_price")).cast(MONEY_SUM_TYPE)
    prev_margin = (F.col("prev.quantity") * (F.col("prev.unit_price") - F.col("prev.unit_cost"))).cast(MONEY_SUM_TYPE)
    prev_low = F.when(inserted, 0).otherwise(
        (F.col("prev.inventory_on_hand") <= F.col("prev.reorder_level")).cast("long")
    )
    low = (F.col("inventory_on_hand") <= F.col("reorder_level")).cast("long")
    prev_days = F.coalesce(F.col("prev.fulfillment_days").cast("long"), F.lit(0))
    return written.groupBy("load_seq").agg(
        F.count_if(inserted).cast("long").alias("inserted"),
        F.count_if(changed).cast("long").alias("changed"),
        F.count_if(~inserted & ~changed).cast("long").alias("unchanged"),
        F.sum(line_revenue() - F.coalesce(prev_revenue, F.lit(0))).cast(MONEY_SUM_TYPE).alias("d_revenue"),
        F.sum(line_margin() - F.coalesce(prev_margin, F.lit(0))).cast(MONEY_SUM_TYPE).alias("d_margin"),
        F.sum(low - prev_low).alias("d_low"),
        F.sum(F.col("fulfillment_days").cast("long") - prev_days).alias("d_days"),
    )


# Additive totals of a fact table, as :func:`base_totals` returns them.
TOTALS_SCHEMA = T.StructType(
    [T.StructField(name, MONEY_SUM_TYPE if name in ("revenue", "margin") else T.LongType()) for name in ("lines", "orders", "revenue", "margin", "low", "days")]
)


def base_totals(facts: DataFrame) -> DataFrame:
    """One row of additive totals of a fact table."""
    return facts.agg(
        F.count(F.lit(1)).alias("lines"),
        order_count().alias("orders"),
        F.coalesce(F.sum(line_revenue()), F.lit(0)).cast(MONEY_SUM_TYPE).alias("revenue"),
        F.coalesce(F.sum(line_margin()), F.lit(0)).cast(MONEY_SUM_TYPE).alias("margin"),
        F.count_if(F.col("inventory_on_hand") <= F.col("reorder_level")).cast("long").alias("low"),
        F.coalesce(F.sum(F.col("fulfillment_days").cast("long")), F.lit(0)).alias("days"),
    )


def totals_after_each_load(base: DataFrame, plan: DataFrame, chain: DataFrame) -> DataFrame:
    """Per pending load (refused ones too), the fact table's totals right after it; ``base`` has those before.

    Columns: load_seq plus lines, orders, revenue, margin, low and days.
    """
    deltas = load_deltas(chain)
    per_load = plan.select("load_seq").join(deltas, "load_seq", "left").select(
        "load_seq",
        *[
            F.coalesce(F.col(c), F.lit(0)).alias(c)
            for c in ["inserted", "d_revenue", "d_margin", "d_low", "d_days"]
        ],
    )
    running = with_running_totals(
        per_load,
        [F.col("load_seq").asc()],
        {"inserted": "c_inserted", "d_revenue": "c_revenue", "d_margin": "c_margin", "d_low": "c_low", "d_days": "c_days"},
    )
    start = base.select(F.struct(*base.columns)).scalar()
    return running.select(
        "load_seq",
        (start["lines"] + F.col("c_inserted")).alias("lines"),
        (start["orders"] + F.col("c_inserted")).alias("orders"),
        (start["revenue"] + F.col("c_revenue")).cast(MONEY_SUM_TYPE).alias("revenue"),
        (start["margin"] + F.col("c_margin")).cast(MONEY_SUM_TYPE).alias("margin"),
        (start["low"] + F.col("c_low")).alias("low"),
        (start["days"] + F.col("c_days")).alias("days"),
    )


def kpis_from_totals(totals: DataFrame) -> DataFrame:
    """Headline KPIs from additive totals, with the usual two-place mean."""
    mean = F.coalesce(two_place_mean(mean_of(F.col("days"), F.col("lines"))), F.lit(0.0))
    return totals.select(
        F.col("load_seq").cast("int").alias("load_seq"),
        F.col("orders").cast("long").alias("order_count"),
        F.col("revenue").alias("gross_revenue"),
        F.col("margin").alias("gross_margin"),
        F.col("low").cast("long").alias("low_stock_lines"),
        mean.alias("average_fulfillment_days"),
    )


def kpis_after_each_load(facts: DataFrame, plan: DataFrame, accepted: DataFrame) -> DataFrame:
    """Operations KPIs before any load (load_seq 0) and after each pending load."""
    base = pin(base_totals(facts))
    after = totals_after_each_load(base, plan, version_chain(facts, accepted))
    start = base.select(F.lit(0).alias("load_seq"), "*")
    return kpis_from_totals(start.unionByName(after))


def fact_change_counts(plan: DataFrame, chain: DataFrame) -> DataFrame:
    """Per loaded extract: accepted rows that inserted, changed or left an order unchanged."""
    deltas = load_deltas(chain)
    loaded = plan.where("accepted").select("extract_id", "load_seq")
    return loaded.join(deltas, "load_seq", "left").select(
        "extract_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["inserted", "changed", "unchanged"]],
    )


def correction_audit(chain: DataFrame) -> DataFrame:
    """Every accepted row that replaced a differing stored row, with what changed."""
    changed_columns = F.array_compact(F.array(*[F.when(_differs(c), F.lit(c)) for c in FACT_VALUE_COLUMNS]))
    return (
        chain.where((F.col("load_seq") > 0) & F.col("prev").isNotNull())
        .withColumn("changed_columns", changed_columns)
        .where(F.size("changed_columns") > 0)
        .select(
            "extract_id",
            "order_id",
            "changed_columns",
            F.col("prev.batch_id").alias("old_batch_id"),
            F.col("batch_id").alias("new_batch_id"),
            F.col("prev.quantity").alias("old_quantity"),
            F.col("quantity").alias("new_quantity"),
        )
    )


def order_version_history(facts: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per order written by the loads: write count, first and last extract, and prior existence."""
    writes = accepted.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("writes"),
        F.min_by("extract_id", "load_seq").alias("first_extract_id"),
        F.max_by("extract_id", "load_seq").alias("last_extract_id"),
    )
    stored = facts.select("order_id", F.lit(True).alias("__stored")).join(
        writes.select("order_id"), "order_id", "left_semi"
    )
    return writes.join(stored, "order_id", "left").select(
        "order_id",
        "writes",
        "first_extract_id",
        "last_extract_id",
        F.coalesce(F.col("__stored"), F.lit(False)).alias("existed_before"),
    )


def facts_as_of_load(facts: DataFrame, accepted: DataFrame, n: int) -> DataFrame:
    """The fact table after the first ``n`` pending loads (0 gives the stored table)."""
    return upsert(facts, accepted.where(F.col("load_seq") <= n))


def _line_state() -> F.Column:
    """Sort key and stock of a line: the greatest struct is the latest line."""
    return F.struct("order_date", "order_id", "inventory_on_hand", "reorder_level")


def queue_states(facts: DataFrame, accepted: DataFrame, loads_count: int, few: bool | None = None) -> DataFrame:
    """Per store and product that the loads touch, its latest line and whether it is queued, before the loads and at each change.

    Columns: the pair, load_seq (0 before any load), latest (null without a line) and queued.  Loads are numbered
    1 to ``loads_count``.  ``few`` says whether few rows were accepted; they are counted if it is left out.

    A pair's queue state changes only when one of its orders gets a new
    version.  Every version of a touched order is valid over a range of
    loads [start, end), and the latest line of a pair after load n is the best
    of the versions valid then and of the pair's untouched lines.  Versions that
    stay to the end count from their start on, and stored ones up to their end, so
    a running maximum from either side finds them.  Only the few versions that
    one load brings and a later one replaces need :func:`_best_between`.
    """
    pair = ["store_id", "product_id"]
    beyond = loads_count + 1
    few = _are_few(accepted, few)
    line_cols = [*pair, "order_id", "order_date", "inventory_on_hand", "reorder_level"]
    original = only_orders(facts.select(*line_cols), accepted, few).withColumn("load_seq", F.lit(0))
    by_order = Window.partitionBy("order_id").orderBy("load_seq")
    versions = (
        original.unionByName(accepted.select(*line_cols, "load_seq"))
        .select(
            *pair,
            _line_state().alias("line"),
            F.col("load_seq").alias("start"),
            F.coalesce(F.lead("load_seq").over(by_order), F.lit(beyond)).alias("end"),
        )
        .where("store_id IS NOT NULL AND product_id IS NOT NULL AND start < end")
    )

    # Loads at which a touched pair's state can change, plus load 0.
    stays, stored, no_line = F.col("end") == beyond, F.col("start") == 0, F.when(F.lit(False), F.col("line"))
    edges = [
        (F.lit(0), no_line, no_line),
        (F.col("start"), F.when(stays, F.col("line")), no_line),
        (F.col("end"), no_line, F.when(stored, F.col("line"))),
    ]
    edge = F.array(*[F.struct(at.alias("load_seq"), since.alias("since"), until.alias("until")) for at, since, until in edges])
    events = (
        versions.select(*pair, F.explode(edge).alias("edge"))
        .select(*pair, "edge.*")
        .where(F.col("load_seq") <= loads_count)
        .groupBy(*pair, "load_seq")
        .agg(F.max("since").alias("since"), F.max("until").alias("until"))
    )
    by_pair = Window.partitionBy(*pair).orderBy("load_seq")
    lasting = F.max("since").over(by_pair.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    not_yet_replaced = F.max("until").over(by_pair.rowsBetween(1, Window.unboundedFollowing))
    states = events.select(*pair, "load_seq", F.greatest(lasting, not_yet_replaced).alias("best"))
    between = _best_between(versions.where(~stays & ~stored), events.select(*pair, "load_seq"), beyond.bit_length())

    untouched = without_orders(facts.select(*line_cols), accepted, few)
    if few:
        untouched = untouched.join(F.broadcast(versions.select(*pair).distinct()), pair, "left_semi")
    base = untouched.groupBy(*pair).agg(F.max(_line_state()).alias("base"))
    latest = F.greatest("best", "between", "base")
    queued = F.coalesce(latest.getField("inventory_on_hand") <= latest.getField("reorder_level"), F.lit(False))
    return states.join(between, [*pair, "load_seq"], "left").join(base, pair, "left").select(
        *pair, "load_seq", latest.alias("latest"), queued.alias("queued")
    )


def _best_between(versions: DataFrame, events: DataFrame, top: int) -> DataFrame:
    """Per pair and load of ``events``, the latest line of the ``versions`` valid then, where there is one.

    Ranges are cut into dyadic blocks (at most two per level, up to level ``top``), and the latest line per pair and block
    is kept.  A load lies in one block per level, so every lookup is an equi-join and no pair of versions is ever enumerated.
    """
    pair = ["store_id", "product_id"]
    # Dyadic blocks [k * 2^l, (k + 1) * 2^l) covering each validity range exactly once.
    size = F.expr("shiftleft(1L, level)")
    first = F.floor((F.col("start") + size - 1) / size).cast("long")
    last = (F.floor(F.col("end") / size) - 1).cast("long")
    blocks = (
        versions.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(top))))
        .withColumn("block", F.explode(F.array_distinct(F.array(first, last))))
        .where((F.col("block") >= first) & (F.col("block") <= last))
    )
    parent_start = F.shiftright(F.col("block"), 1) * size * 2
    parent_inside = (parent_start >= F.col("start")) & (parent_start + size * 2 <= F.col("end"))
    best_per_block = (
        blocks.where(~parent_inside | (F.col("level") == top))
        .groupBy(*pair, "level", "block")
        .agg(F.max("line").alias("between"))
    )
    lookups = (
        events.join(versions.select(*pair).distinct(), pair, "left_semi")
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(top))))
        .withColumn("block", F.expr("shiftright(cast(load_seq as bigint), level)"))
    )
    return lookups.join(best_per_block, [*pair, "level", "block"]).groupBy(*pair, "load_seq").agg(F.max("between").alias("between"))


def reorder_alerts(facts: DataFrame, plan: DataFrame, accepted: DataFrame, loads_count: int, few: bool | None = None) -> DataFrame:
    """Every store and product that a load brings into the reorder queue ('entered') or takes out of it ('left').

    Stock and reorder level are those right after the load, null when its corrections left the pair without a line.
    ``few`` is that of :func:`queue_states`.
    """
    by_pair = Window.partitionBy("store_id", "product_id").orderBy("load_seq")
    states = queue_states(facts, accepted, loads_count, few).withColumn("before", F.lag("queued").over(by_pair))
    return states.where(F.col("queued") != F.col("before")).join(plan.select("load_seq", "extract_id"), "load_seq").select(
        "extract_id",
        "store_id",
        "product_id",
        F.when(F.col("queued"), "entered").otherwise("left").alias("event"),
        "latest.inventory_on_hand",
        "latest.reorder_level",
    )


def queue_after_each_load(facts: DataFrame, plan: DataFrame, accepted: DataFrame, loads_count: int) -> DataFrame:
    """Length and total gap of the reorder queue before (load_seq 0) and after each pending load.

    State changes of the pairs that the loads touch are summed per load and accumulated over loads.
    """
    pair = ["store_id", "product_id"]
    gap = F.when(F.col("queued"), F.col("latest.reorder_level") - F.col("latest.inventory_on_hand")).otherwise(0)
    states = queue_states(facts, accepted, loads_count).select(
        *pair, "load_seq", F.col("queued").cast("long").alias("queued"), gap.cast("long").alias("gap")
    )
    by_pair = Window.partitionBy(*pair).orderBy("load_seq")
    changes = (
        states.withColumn("d_queued", F.col("queued") - F.lag("queued").over(by_pair))
        .withColumn("d_gap", F.col("gap") - F.lag("gap").over(by_pair))
        .where(F.col("load_seq") > 0)
        .groupBy("load_seq")
        .agg(F.sum("d_queued").alias("d_queued"), F.sum("d_gap").alias("d_gap"))
    )
    per_load = plan.select("load_seq").join(changes, "load_seq", "left").select(
        "load_seq", F.coalesce("d_queued", F.lit(0)).alias("d_queued"), F.coalesce("d_gap", F.lit(0)).alias("d_gap")
    )
    running = with_running_totals(per_load, [F.col("load_seq").asc()], {"d_queued": "c_queued", "d_gap": "c_gap"})
    base = reorder_candidates(facts).agg(
        F.count(F.lit(1)).alias("queue_length"), F.coalesce(F.sum("stock_gap"), F.lit(0)).cast("long").alias("total_gap")
    )
    start = base.select(F.struct(*base.columns)).scalar()
    after = running.select(
        F.col("load_seq").cast("int").alias("load_seq"),
        (start["queue_length"] + F.col("c_queued")).cast("long").alias("queue_length"),
        (start["total_gap"] + F.col("c_gap")).cast("long").alias("total_gap"),
    )
    start_row = base.select(F.lit(0).alias("load_seq"), "queue_length", "total_gap")
    return start_row.unionByName(after)


def run_summary(facts: DataFrame, plan: DataFrame, classified: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Per pending extract: refusal, accepted and rejected counts, and totals after its load.

    ``facts`` are the rows before the loads; with ``base``, their totals, those of the orders loaded are enough.
    """
    accepted = accepted_rows(classified)
    counts = classified.groupBy("extract_id").agg(
        F.count_if(F.size("reasons") == 0).cast("long").alias("accepted_rows"),
        F.count_if(F.size("reasons") > 0).cast("long").alias("rejected_rows"),
    )
    after = totals_after_each_load(base or base_totals(facts), plan, version_chain(facts, accepted))
    return (
        plan.join(counts, "extract_id", "left")
        .join(after, "load_seq")
        .select(
            "extract_id",
            F.col("load_seq").cast("int").alias("load_seq"),
            "batch_id",
            (~F.col("accepted")).alias("refused"),
            F.array_join("missing_columns", ", ").alias("missing_columns"),
            F.coalesce(F.col("accepted_rows"), F.lit(0)).alias("accepted"),
            F.coalesce(F.col("rejected_rows"), F.lit(0)).alias("rejected"),
            F.col("revenue").alias("gross_revenue"),
            F.col("margin").alias("gross_margin"),
        )
    )


__all__ = [
    "accepted_rows",
    "classified_rows",
    "correction_audit",
    "fact_change_counts",
    "facts_as_of_load",
    "kpis_after_each_load",
    "load_plan",
    "order_version_history",
    "rejected_rows",
    "replace_rejects",
    "run_summary",
    "upsert",
    "version_chain",
]


# DuckDB statements of the load outcomes, over tables registered under their names.
_FACT_LIST = ", ".join(FACT_COLUMNS)

LOADS_CTE = f"""WITH {quality.validated_rows_cte()}, {quality.LOADABLE_ROWS_CTE},
ordered AS (
    SELECT extract_id, row_number() OVER (ORDER BY received_at, extract_id) AS load_seq FROM pending
), accepted AS (
    SELECT j.order_id, j.batch_id, j.order_date_value AS order_date, j.store_id, j.product_id, j.category,
           j.quantity_value AS quantity, j.unit_price_value AS unit_price, j.unit_cost_value AS unit_cost,
           j.inventory_on_hand_value AS inventory_on_hand, j.reorder_level_value AS reorder_level,
           j.fulfillment_days_value AS fulfillment_days, j.extract_id, o.load_seq
    FROM judged j JOIN ordered o USING (extract_id)
    WHERE len(j.all_reasons) = 0
)"""


def facts_after_cte(limit: str) -> str:
    return f"""{LOADS_CTE},
newest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_seq DESC) AS rn FROM accepted
        WHERE load_seq <= {limit})
    WHERE rn = 1
), final AS (
    SELECT {_FACT_LIST} FROM order_facts WHERE order_id NOT IN (SELECT order_id FROM newest)
    UNION ALL
    SELECT {_FACT_LIST} FROM newest
)"""


ORDER_EXTRACT_INGEST_SQL = facts_after_cte("1e18") + "\nSELECT * FROM final"

FACTS_AS_OF_LOAD_SQL = facts_after_cte("3") + "\nSELECT * FROM final"

LAST_OF_BATCH_CTE = """last_of_batch AS (
    SELECT batch_id, arg_max(l.extract_id, o.load_seq) AS extract_id
    FROM loadable l JOIN ordered o USING (extract_id) GROUP BY batch_id
)"""

LOG_AFTER_LOADS = """SELECT batch_id, order_id, reasons FROM quality_rejects WHERE batch_id NOT IN (SELECT batch_id FROM last_of_batch)
UNION ALL
SELECT batch_id, order_id, array_to_string(all_reasons, ',')
FROM judged WHERE len(all_reasons) > 0 AND extract_id IN (SELECT extract_id FROM last_of_batch)"""

REJECT_LOG_AFTER_INGEST_SQL = f"{LOADS_CTE},\n{LAST_OF_BATCH_CTE}\n{LOG_AFTER_LOADS}\n"

ORDER_VERSION_HISTORY_SQL = f"""{LOADS_CTE}
SELECT order_id, count(*)::BIGINT AS writes, arg_min(extract_id, load_seq) AS first_extract_id,
       arg_max(extract_id, load_seq) AS last_extract_id,
       order_id IN (SELECT order_id FROM order_facts) AS existed_before
FROM accepted GROUP BY order_id
"""

REFRESHED_SCORECARD_SQL = f"""{facts_after_cte("1e18")},
{LAST_OF_BATCH_CTE},
log AS ({LOG_AFTER_LOADS})
SELECT count(DISTINCT order_id)::BIGINT AS orders,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(38,2) AS gross_revenue,
       coalesce(sum(quantity * (unit_price - unit_cost)), 0)::DECIMAL(38,2) AS gross_margin,
       count(*) FILTER (WHERE inventory_on_hand <= reorder_level)::BIGINT AS low_stock_lines,
       coalesce(round(avg(fulfillment_days::DOUBLE) * 100) / 100, 0)::DOUBLE AS average_fulfillment_days,
       (SELECT count(*) FROM log)::BIGINT AS rejected_records
FROM final
"""
