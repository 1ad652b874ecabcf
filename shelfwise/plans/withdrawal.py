"""Take a faulty batch out of an order store although later loads were committed since.

Snapshots stay readable, so the state before the batch is still there.  Only the orders that the batch wrote can change:
each gets back the row of the last other load that wrote it since that state, else its row in that state, else it
disappears.  The raw rows of the other loads are validated again for those orders alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import cell_text
from shelfwise.operators.manifest import batch_id_of, load_plan
from shelfwise.operators.ordering import with_position
from shelfwise.plans import loads
from shelfwise.plans.ingest import touched_buckets
from shelfwise.plans.store import OrderStore, Snapshot
from shelfwise.schema import COMMITTED, WITHDRAWN
from shelfwise.session import pin


def _extracts_with(runs: DataFrame, status: str) -> DataFrame:
    return runs.where(F.col("status") == status).select("extract_id").distinct()


def state_before(store: OrderStore, extracts: DataFrame) -> Snapshot:
    """The last snapshot in which none of ``extracts`` was committed; the first one must be such a state.

    The run log only grows, so the snapshot is found by halving.
    """
    low, high = 1, store.current().number
    while low < high:
        middle = (low + high + 1) // 2
        if _extracts_with(store.snapshot(middle).runs(store.spark), COMMITTED).join(extracts, "extract_id", "left_semi").isEmpty():
            low = middle
        else:
            high = middle - 1
    return store.snapshot(low)


def withdraw_batch(
    store: OrderStore, extracts: DataFrame, rows: DataFrame, batch_id: str, before_publish: Callable[[], None] | None = None
) -> Snapshot:
    """Commit facts and rejects as if no extract of ``batch_id`` had been loaded since the store's first snapshot.

    ``extracts`` and ``rows`` are the manifest and the raw rows of everything loaded since then.  Rows of the first
    snapshot stay, whatever their batch.  The extracts keep their committed runs and get a run marked as withdrawn, so no later
    ingest loads them again.  Without such extracts, or once they are withdrawn, nothing changes.
    """
    spark, current = store.spark, store.current()
    runs = current.runs(spark)
    first = _extracts_with(store.snapshot(1).runs(spark), COMMITTED)
    gone = _extracts_with(runs, WITHDRAWN)
    of_batch = extracts.where(batch_id_of() == batch_id).select("extract_id").join(_extracts_with(runs, COMMITTED), "extract_id", "left_semi")
    faulty = pin(of_batch.join(first, "extract_id", "left_anti").join(gone, "extract_id", "left_anti"))
    if faulty.isEmpty():
        return current
    # Batches withdrawn earlier must not come back with the state that orders return to.
    left_out = pin(faulty.unionByName(gone))
    base = state_before(store, left_out)

    # Loads since that state, in the order in which they were committed.
    order = runs.where(F.col("status") == COMMITTED).groupBy("extract_id").agg(F.min("run_id").alias("load_seq"))
    plan = pin(load_plan(extracts.join(order, "extract_id", "left_semi"), base.runs(spark)).drop("load_seq").join(order, "extract_id"))
    written = loads.accepted_rows(loads.classified_rows(rows, plan.join(faulty, "extract_id", "left_semi")))
    touched = pin(written.select("order_id").distinct())
    # All copies of an order id within a file are kept, as the rule against duplicates needs them.
    others = rows.withColumn("__id", cell_text("order_id")).join(touched.withColumnRenamed("order_id", "__id"), "__id", "left_semi").drop("__id")
    accepted = loads.accepted_rows(loads.classified_rows(others, plan.join(left_out, "extract_id", "left_anti")))

    bucketed = store.buckets and current.fact_parts is not None
    orders = touched_buckets(store, touched, "order_id") if bucketed else None
    batch = spark.createDataFrame([(batch_id,)], "batch_id string")
    batches = touched_buckets(store, batch, "batch_id") if store.buckets and current.reject_parts is not None else None
    restored = loads.upsert(base.facts(spark).join(touched, "order_id", "left_semi"), accepted)
    facts = current.facts(spark, orders).join(touched, "order_id", "left_anti").unionByName(restored)
    of_others, of_base = F.col("batch_id") != batch_id, F.col("batch_id") == batch_id
    rejects = current.rejects(spark, batches).where(of_others).unionByName(base.rejects(spark).where(of_base))

    now, last_id = F.current_timestamp(), runs.agg(F.max("run_id").alias("last")).scalar()
    marks = with_position(faulty, [F.col("extract_id").asc()], "number", "long").select((last_id + F.col("number")).alias("run_id"), "extract_id", now.alias("started_at"), now.alias("finished_at"), F.lit(WITHDRAWN).alias("status"))
    return store.commit(facts, rejects, marks, None, before_publish, touched_buckets=orders, touched_batches=batches, add_runs=True)


# DuckDB statement of the facts after all pending loads without the batch of the last one, over tables registered under their names.
WITHDRAWN_LAST_BATCH_SQL = loads.facts_after_cte(
    "1e18 AND batch_id <> (SELECT arg_max(batch_id, load_seq) FROM loadable JOIN ordered USING (extract_id))"
) + "\nSELECT * FROM final"
