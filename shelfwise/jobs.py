"""Named jobs over a folder of order-store tables.

Every job takes a session and the folder holding ``order_facts``,
``quality_rejects``, ``order_extracts``, ``order_extract_rows`` and
``load_runs`` as Parquet, and returns a DataFrame.  Jobs that load extracts
write into a fresh order store under the session's shared work folder (see
:func:`shelfwise.session.work_dir`), seeded with the folder's tables as its
first snapshot, and return what they read back from the committed state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import analytics, audit, demand, inventory, manifest, marts, quality, segments, stock_control, supply
from shelfwise.plans import dimensions, history, loads, reconcile, reports, restatement, withdrawal
from shelfwise.plans.ingest import commit_loads, ingest_pending
from shelfwise.plans.ingest import seed_if_absent as seed_store
from shelfwise.plans.store import OrderStore
from shelfwise.session import pin, work_dir
from shelfwise.sources import tables

def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return tables.order_facts(spark, folder)


def _plan(spark: SparkSession, folder: str) -> DataFrame:
    return manifest.load_plan(tables.order_extracts(spark, folder), tables.load_runs(spark, folder))


def _classified(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The load plan and the validated rows, both pinned once by a checkpoint.

    Validated rows feed several consumers (accepted rows, rejects, version
    chains); pinning them keeps the parse and the duplicate join to one pass.
    """
    plan = pin(_plan(spark, folder))
    classified = pin(loads.classified_rows(tables.order_extract_rows(spark, folder), plan))
    return plan, classified


def new_store(spark: SparkSession, name: str) -> OrderStore:
    """A fresh, empty store folder under the shared work folder, to which loads add their changes."""
    return OrderStore(spark, f"{work_dir(spark)}/stores/{name}-{uuid.uuid4().hex}", keep_changes=True)


def attached_store(spark: SparkSession, folder: str, name: str) -> OrderStore:
    """A fresh store whose first snapshot is the folder's fact, reject and run tables."""
    store = new_store(spark, name)
    base = folder.rstrip("/")
    store.attach(f"{base}/order_facts.parquet", f"{base}/quality_rejects.parquet", f"{base}/load_runs.parquet")
    return store


# ---- marts over the fact table ----------------------------------------------------------


def operations_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs over the whole fact table."""
    return marts.operations_kpis(_facts(spark, folder))


def store_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Stores ranked by revenue with orders, units, margin and mean fulfillment days."""
    return marts.store_performance(_facts(spark, folder))


def store_revenue_margin_series(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and margin per store as a chart series."""
    return marts.store_revenue_margin_series(_facts(spark, folder))


def latest_stock_position(spark: SparkSession, folder: str) -> DataFrame:
    """Current stock position per store and product."""
    return marts.latest_stock_position(_facts(spark, folder))


def units_by_store_product(spark: SparkSession, folder: str) -> DataFrame:
    """Total units per store and product."""
    return marts.units_by_store_product(_facts(spark, folder))


def reorder_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Prioritised reorder queue."""
    return marts.reorder_queue(_facts(spark, folder))


def line_revenue_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and margin of every order line."""
    return marts.line_revenue_margin(_facts(spark, folder))


def queue_by_category(spark: SparkSession, folder: str, categories: list[str] | None = None) -> DataFrame:
    """Reorder queue restricted to the planner's category choice; all of it without a choice."""
    return marts.queue_by_category(_facts(spark, folder), categories)


def queue_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted categories present in the reorder queue."""
    return marts.queue_categories(_facts(spark, folder))


def queue_gap_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Largest stock gap of the queue, at least 1."""
    return marts.queue_gap_scale(_facts(spark, folder))


def queue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Reorder workload per store."""
    return marts.queue_by_store(_facts(spark, folder))


def result_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Store count, queue length and empty-queue flag."""
    return marts.result_sizes(_facts(spark, folder))


def rejected_record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the reject log."""
    return marts.rejected_record_count(tables.quality_rejects(spark, folder))


def scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Six-metric operations scorecard."""
    return marts.scorecard(_facts(spark, folder), tables.quality_rejects(spark, folder))


# ---- sales analytics --------------------------------------------------------------------


def daily_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales per store."""
    return analytics.daily_store_revenue(_facts(spark, folder))


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per category text."""
    return analytics.category_performance(_facts(spark, folder))


def top_products_per_store(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top products by revenue per store."""
    return analytics.top_products_per_store(_facts(spark, folder), k)


def monthly_store_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly store revenue league table."""
    return analytics.monthly_store_rank(_facts(spark, folder))


def month_over_month_store_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month revenue growth per store."""
    return analytics.month_over_month_store_growth(_facts(spark, folder))


def store_category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Store and category revenue with subtotals and a total."""
    return analytics.store_category_rollup(_facts(spark, folder))


def abc_product_classes(spark: SparkSession, folder: str) -> DataFrame:
    """ABC classes of products by cumulative revenue share."""
    return analytics.abc_product_classes(_facts(spark, folder))


def product_sales_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Units per active day per store and product."""
    return analytics.product_sales_velocity(_facts(spark, folder))


def negative_margin_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines sold below cost."""
    return analytics.negative_margin_lines(_facts(spark, folder))


def category_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Category share of monthly units."""
    return analytics.category_share_by_month(_facts(spark, folder))


def fulfillment_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate fulfillment-day quantiles per store."""
    return analytics.fulfillment_quantiles_approx(_facts(spark, folder))


def distinct_products_per_store_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate assortment size per store."""
    return analytics.distinct_products_per_store_approx(_facts(spark, folder))


def heavy_hitter_products_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Products with at least one percent of all units."""
    return analytics.heavy_hitter_products_approx(_facts(spark, folder))


# ---- stock and fulfillment ---------------------------------------------------------------


def stock_position_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stock snapshot history with changes."""
    return inventory.stock_position_changes(_facts(spark, folder))


def restock_events(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose stock rose."""
    return inventory.restock_events(_facts(spark, folder))


def rolling_7day_units(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and trailing seven-day units per store and product."""
    return inventory.rolling_7day_units(_facts(spark, folder))


def low_stock_lines_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Low-stock line counts per store."""
    return inventory.low_stock_lines_by_store(_facts(spark, folder))


def fulfillment_days_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fulfillment-days distribution per store."""
    return inventory.fulfillment_days_histogram(_facts(spark, folder))


def fulfillment_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact fulfillment-day percentiles per store."""
    return inventory.fulfillment_percentiles(_facts(spark, folder))


def revenue_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    """Store days with unusual revenue."""
    return inventory.revenue_anomaly_days(_facts(spark, folder))


def category_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Products with more than one category text."""
    return inventory.category_conflicts(_facts(spark, folder))


def batch_lineage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per lineage batch."""
    return inventory.batch_lineage_counts(_facts(spark, folder), tables.order_extracts(spark, folder))


def fact_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Contract checks over the stored fact table."""
    return quality.fact_integrity_check(_facts(spark, folder))


# ---- manifest and quality ----------------------------------------------------------------


def header_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Header check of every extract."""
    return manifest.header_contract_check(tables.order_extracts(spark, folder))


def batch_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Batch id and re-send flag of every extract."""
    return manifest.batch_identity(tables.order_extracts(spark, folder))


def pending_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Extracts still to load, in load order."""
    return manifest.pending_extracts(tables.order_extracts(spark, folder), tables.load_runs(spark, folder))


def load_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load attempts per extract."""
    return manifest.load_run_history(tables.order_extracts(spark, folder), tables.load_runs(spark, folder))


def row_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Failed rule codes of every raw extract row."""
    return quality.row_validation(tables.order_extract_rows(spark, folder))


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids repeated within one extract."""
    return quality.duplicate_order_ids(tables.order_extract_rows(spark, folder))


def duplicate_row_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Identical copies versus conflicting versions among repeated ids."""
    return quality.duplicate_row_classification(tables.order_extract_rows(spark, folder))


def accepted_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of loadable pending extracts that pass every rule."""
    _, classified = _classified(spark, folder)
    return loads.accepted_rows(classified).drop("load_seq")


def rejected_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Reject evidence of loadable pending extracts."""
    _, classified = _classified(spark, folder)
    return loads.rejected_rows(classified).drop("load_seq")


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reject log rows per batch and reason code."""
    return audit.reject_reason_counts(tables.quality_rejects(spark, folder))


def reject_examples_per_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three example rejects per reason code."""
    return audit.reject_examples_per_reason(tables.quality_rejects(spark, folder))


def reject_reason_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected pending rows per arrival day and reason code."""
    _, classified = _classified(spark, folder)
    return audit.reject_reason_trend(loads.rejected_rows(classified), tables.order_extracts(spark, folder))


def reject_rate_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Reject rate per sending system."""
    plan, classified = _classified(spark, folder)
    rows = tables.order_extract_rows(spark, folder)
    return audit.reject_rate_by_source(rows, loads.rejected_rows(classified), plan)


def extract_arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Order-date lag behind arrival per pending extract."""
    extracts = tables.order_extracts(spark, folder)
    pending = manifest.pending_extracts(extracts, tables.load_runs(spark, folder))
    return audit.extract_arrival_lateness(tables.order_extract_rows(spark, folder), pending, extracts)


def late_order_lines(spark: SparkSession, folder: str, max_lag_days: int = 14) -> DataFrame:
    """Accepted lines that arrived long after their order date."""
    _, classified = _classified(spark, folder)
    return audit.late_order_lines(loads.accepted_rows(classified), tables.order_extracts(spark, folder), max_lag_days)


# ---- loads -------------------------------------------------------------------------------


def order_extract_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load every pending extract and return the committed fact table."""
    store = attached_store(spark, folder, "ingest")
    result = ingest_pending(spark, store, tables.order_extracts(spark, folder), tables.order_extract_rows(spark, folder))
    return result.snapshot.facts(spark)


def reject_log_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load every pending extract and return the committed reject log."""
    store = attached_store(spark, folder, "ingest")
    result = ingest_pending(spark, store, tables.order_extracts(spark, folder), tables.order_extract_rows(spark, folder))
    return result.snapshot.rejects(spark)


def ingest_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load every pending extract and report each load."""
    store = attached_store(spark, folder, "ingest")
    result = ingest_pending(spark, store, tables.order_extracts(spark, folder), tables.order_extract_rows(spark, folder))
    return result.summary


def refreshed_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Load every pending extract, then compute the scorecard from the committed state."""
    store = attached_store(spark, folder, "ingest")
    snapshot = ingest_pending(
        spark, store, tables.order_extracts(spark, folder), tables.order_extract_rows(spark, folder)
    ).snapshot
    return marts.scorecard(snapshot.facts(spark), snapshot.rejects(spark))


def seed_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a new store from the first pending extract; a second call writes nothing."""
    store = new_store(spark, "seed")
    extracts, rows = tables.order_extracts(spark, folder), tables.order_extract_rows(spark, folder)
    runs = tables.load_runs(spark, folder)
    seed_store(spark, store, extracts, rows, runs)
    return seed_store(spark, store, extracts, rows, runs).facts(spark)


def fact_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted, changed and unchanged orders per loaded extract."""
    plan, classified = _classified(spark, folder)
    chain = loads.version_chain(_facts(spark, folder), loads.accepted_rows(classified))
    return loads.fact_change_counts(plan, chain)


def correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders that a later extract changed."""
    _, classified = _classified(spark, folder)
    return loads.correction_audit(loads.version_chain(_facts(spark, folder), loads.accepted_rows(classified)))


def order_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write history of every order the pending loads write."""
    _, classified = _classified(spark, folder)
    return loads.order_version_history(_facts(spark, folder), loads.accepted_rows(classified))


def facts_as_of_load(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The fact table after the first ``n`` pending loads."""
    _, classified = _classified(spark, folder)
    return loads.facts_as_of_load(_facts(spark, folder), loads.accepted_rows(classified), n)


def kpis_after_each_load(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs before and after each pending load."""
    plan, classified = _classified(spark, folder)
    return loads.kpis_after_each_load(_facts(spark, folder), plan, loads.accepted_rows(classified))


def month_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Closed months whose revenue the pending loads change, per store."""
    _, classified = _classified(spark, folder)
    return restatement.month_restatement(_facts(spark, folder), loads.accepted_rows(classified))


def reorder_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stores and products that each pending load brings into the reorder queue or takes out of it."""
    plan, classified = _classified(spark, folder)
    return loads.reorder_alerts(_facts(spark, folder), plan, loads.accepted_rows(classified), plan.count())


def withdraw_batch(spark: SparkSession, folder: str, batch_id: str | None = None) -> DataFrame:
    """Load every pending extract, then withdraw a batch, that of the last load by default; returns the facts left."""
    store = attached_store(spark, folder, "withdrawal")
    extracts, rows = tables.order_extracts(spark, folder), tables.order_extract_rows(spark, folder)
    plan, _ = ingest_pending(spark, store, extracts, rows).groups[-1]
    batch_id = batch_id or plan.where("accepted").agg(F.max_by("batch_id", "load_seq")).first()[0]
    return withdrawal.withdraw_batch(store, extracts, rows, batch_id).facts(spark)


# ---- exports -----------------------------------------------------------------------------


def dashboard_json_export(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Export metrics, stores and queue as JSON Lines datasets and return the documents."""
    documents = pin(reports.dashboard_documents(_facts(spark, folder), tables.quality_rejects(spark, folder)))
    target = output_dir or f"{work_dir(spark)}/exports/dashboard-{uuid.uuid4().hex}"
    reports.export_dashboard(documents, target)
    return documents


def report_html_rows(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Render and write the HTML rows of the store ranking and reorder queue."""
    rows = pin(reports.report_rows(_facts(spark, folder)))
    target = output_dir or f"{work_dir(spark)}/exports/report-{uuid.uuid4().hex}"
    reports.write_report_rows(rows, target)
    return rows


# ---- guarantees --------------------------------------------------------------------------


class InjectedFailure(RuntimeError):
    """Raised on purpose between a load's data writes and its commit."""


def all_or_nothing_load(spark: SparkSession, folder: str) -> DataFrame:
    """Fail a load after its data is written and show that the committed state did not change.

    The pending extracts are loaded with a failure injected after the new
    fact, reject and run tables are written but before the commit record.
    One row per table compares the committed state before and after:
    row counts and the rows present on one side only (as bags).
    """
    store = attached_store(spark, folder, "atomic")
    before = store.current()

    def fail() -> None:
        raise InjectedFailure("load stopped before its commit")

    failed = False
    try:
        ingest_pending(
            spark, store, tables.order_extracts(spark, folder), tables.order_extract_rows(spark, folder), before_publish=fail
        )
    except InjectedFailure:
        failed = True
    after = store.current()
    checks = []
    for name, read in (("order_facts", lambda s: s.facts(spark)), ("quality_rejects", lambda s: s.rejects(spark))):
        found = bag_difference(read(before), read(after)).first()
        checks.append(
            spark.range(1).select(
                F.lit(name).alias("table"),
                *[F.lit(found[count]).alias(count) for count in ("rows_before", "rows_after", "differing_rows")],
                F.lit(failed).alias("load_failed"),
                F.lit(before.number == after.number).alias("same_snapshot"),
            )
        )
    return checks[0].unionByName(checks[1]).withColumn(
        "unchanged", (F.col("differing_rows") == 0) & (F.col("rows_before") == F.col("rows_after"))
    )


def bag_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of both tables and how many stand in one of them only, repeats counted: every row is shuffled once."""
    both = old.withColumn("__new", F.lit(0)).unionByName(new.withColumn("__new", F.lit(1)))
    counts = both.groupBy(*old.columns).agg(F.count_if(F.col("__new") == 0).alias("b"), F.count_if(F.col("__new") == 1).alias("a"))
    sums = {"rows_before": F.col("b"), "rows_after": F.col("a"), "differing_rows": F.abs(F.col("a") - F.col("b"))}
    return counts.agg(*[F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in sums.items()])


def queue_length_after_each_load(spark: SparkSession, folder: str) -> DataFrame:
    """Reorder queue length and total gap before and after each pending load."""
    plan, classified = _classified(spark, folder)
    loads_count = plan.count()
    return loads.queue_after_each_load(_facts(spark, folder), plan, loads.accepted_rows(classified), loads_count)


# ---- planning ----------------------------------------------------------------------------


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next week's units per store and product, with a suggested order quantity."""
    return demand.demand_forecast(_facts(spark, folder))


def store_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Stores grouped into segments by revenue, margin rate, fulfillment speed and low-stock share."""
    return segments.store_segmentation(_facts(spark, folder))


def days_of_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Days of stock left per store and product at the last four weeks' sales rate."""
    return demand.days_of_cover(_facts(spark, folder))


def supplier_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Days from purchase order to first goods received, per product and supplier."""
    return supply.supplier_lead_time(tables.purchase_orders(spark, folder), tables.deliveries(spark, folder))


def replenishment_plan(spark: SparkSession, folder: str) -> DataFrame:
    """What to buy now, with goods on order and demand until delivery taken into account."""
    return supply.replenishment_plan(_facts(spark, folder), tables.purchase_orders(spark, folder), tables.deliveries(spark, folder))


def stock_transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Units that stores can send each other to close reorder gaps."""
    return supply.stock_transfer_plan(_facts(spark, folder))


def month_end_stock_value(spark: SparkSession, folder: str) -> DataFrame:
    """Stock of every store at each month end, and the cost of the goods sold that month."""
    return stock_control.month_end_stock_value(_facts(spark, folder))


def stock_shrinkage(spark: SparkSession, folder: str) -> DataFrame:
    """Units that vanished between stock counts, per store and product."""
    return stock_control.stock_shrinkage(_facts(spark, folder), tables.purchase_orders(spark, folder), tables.deliveries(spark, folder))


def reorder_level_review(spark: SparkSession, folder: str, service_level: float = 0.95) -> DataFrame:
    """Reorder levels in use next to those that past demand during a delivery suggests."""
    return stock_control.reorder_level_review(
        _facts(spark, folder), tables.purchase_orders(spark, folder), tables.deliveries(spark, folder), service_level
    )


# ---- models and upkeep of the fact table ---------------------------------------------------


def dimensional_model(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Write products with their category history and orders keyed to them; returns every order with its product version."""
    target = output_dir or f"{work_dir(spark)}/models/orders-{uuid.uuid4().hex}"
    products, orders = dimensions.write_dimensional_model(_facts(spark, folder), target)
    return orders.select("order_id", "product_id", "product_version").join(products, ["product_id", "product_version"]).select(
        "order_id", "product_id", "product_version", "product_category", "valid_from", "valid_to"
    )


def fact_table_compaction(spark: SparkSession, folder: str, max_file_rows: int = 1_000_000) -> DataFrame:
    """Rewrite the fact table clustered by store and product; returns every row with the file that holds it."""
    return attached_store(spark, folder, "compaction").compact(max_file_rows).facts_with_files(spark)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Load every pending extract, and account for the rows and revenue of each in the committed fact table."""
    store = attached_store(spark, folder, "reconciliation")
    before = store.current().facts(spark)
    result = ingest_pending(spark, store, tables.order_extracts(spark, folder), tables.order_extract_rows(spark, folder))
    return reconcile.reconcile(before, result.snapshot.facts(spark), result)


def unresolved_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load every pending extract, and list the rejected orders that are still missing."""
    store = attached_store(spark, folder, "ingest")
    done = ingest_pending(spark, store, tables.order_extracts(spark, folder), tables.order_extract_rows(spark, folder)).snapshot
    return reconcile.unresolved_rejects(done.facts(spark), done.rejects(spark))


def load_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending extracts one by one, every other one after a first attempt that breaks off before its commit.

    One row per attempt describes what a reader of the store sees right after it.  Each attempt starts from the committed
    state alone; what broken attempts have written stays behind unread.  Snapshots stay readable, so one pass over the
    last one and the changes that led to it tells what each of them holds.
    """
    store = attached_store(spark, folder, "recovery")
    plan = pin(_plan(spark, folder))
    # Validated rows lie in one folder per load, so that an attempt reads those of its own file only.
    validated = f"{work_dir(spark)}/validated/{uuid.uuid4().hex}"
    classified = loads.classified_rows(tables.order_extract_rows(spark, folder), plan)
    classified.hint("rebalance", F.col("load_seq")).write.partitionBy("load_seq").parquet(validated)
    rows = spark.read.schema(classified.schema).parquet(validated)

    def stop() -> None:
        raise InjectedFailure("load stopped before its commit")

    attempts, seen = [], store.current()
    for number, load in enumerate(plan.where("accepted").orderBy("load_seq").toLocalIterator(), start=1):
        one, its_rows = spark.createDataFrame([load], plan.schema), rows.where(F.col("load_seq") == load.load_seq)
        for breaks_off in [True, False] if number % 2 else [False]:
            try:
                commit_loads(store, seen, one, its_rows, before_publish=stop if breaks_off else None)
            except InjectedFailure:
                pass
            seen = store.current()
            attempts.append((len(attempts) + 1, load.extract_id, not breaks_off, seen.number))
    held = history.totals_by_snapshot(spark, seen)
    return spark.createDataFrame(
        [(*attempt, *held[snapshot]) for *attempt, snapshot in attempts],
        "attempt_seq int, extract_id long, committed boolean, fact_rows long, reject_rows long, gross_revenue decimal(38,2)",
    )
