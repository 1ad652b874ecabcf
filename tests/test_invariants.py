"""Laws that tie the views together, and plan checks."""

import contextlib
import io

from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.operators import marts
from shelfwise.plans.ingest import ingest_pending
from shelfwise.sources import tables


def total(df, column):
    return df.agg(F.coalesce(F.sum(column), F.lit(0))).collect()[0][0]


def test_marts_add_up_to_the_headline_kpis(spark, sf001):
    kpis = jobs.operations_kpis(spark, sf001).collect()[0]
    stores = jobs.store_performance(spark, sf001)
    assert total(stores, "revenue") == kpis.gross_revenue
    assert total(stores, "orders") == kpis.order_count
    assert total(jobs.daily_store_revenue(spark, sf001), "revenue") == kpis.gross_revenue
    assert total(jobs.low_stock_lines_by_store(spark, sf001), "low_stock_lines") == kpis.low_stock_lines
    rollup = jobs.store_category_rollup(spark, sf001)
    assert total(rollup.where("level = 'total'"), "revenue") == kpis.gross_revenue
    assert total(rollup.where("level = 'store'"), "revenue") == kpis.gross_revenue


def test_results_do_not_depend_on_partitioning(spark, sf001):
    facts = tables.order_facts(spark, sf001)
    first = sorted(map(tuple, marts.reorder_queue(facts).collect()))
    again = sorted(map(tuple, marts.reorder_queue(facts.repartition(3, "order_id")).collect()))
    assert first == again


def test_every_pending_row_is_accepted_or_rejected_once(spark, sf001):
    plan, classified = jobs._classified(spark, sf001)
    loadable = plan.where("accepted").select("extract_id")
    rows = tables.order_extract_rows(spark, sf001).join(loadable, "extract_id", "left_semi").count()
    accepted = jobs.accepted_order_rows(spark, sf001).count()
    rejected = jobs.rejected_order_rows(spark, sf001).count()
    assert accepted + rejected == rows


def test_ingest_keeps_ids_unique_and_a_reload_changes_nothing(spark, sf001):
    store = jobs.attached_store(spark, sf001, "reload")
    extracts, rows = tables.order_extracts(spark, sf001), tables.order_extract_rows(spark, sf001)
    first = ingest_pending(spark, store, extracts, rows).snapshot
    facts = first.facts(spark)
    assert facts.count() == facts.select("order_id").distinct().count()
    second = ingest_pending(spark, store, extracts, rows).snapshot
    assert second.number == first.number + 1
    assert second.facts(spark).exceptAll(facts).count() == 0 and facts.exceptAll(second.facts(spark)).count() == 0
    assert total(marts.operations_kpis(second.facts(spark)), "gross_revenue") == total(
        marts.operations_kpis(facts), "gross_revenue"
    )


def test_no_python_runs_in_the_plans(spark, sf001):
    for name in ["reorder_queue", "row_validation", "rejected_order_rows", "stock_position_changes", "demand_forecast"]:
        printed = io.StringIO()
        with contextlib.redirect_stdout(printed):
            getattr(jobs, name)(spark, sf001).explain(mode="formatted")
        plan = printed.getvalue()
        assert "Scan" in plan, name
        assert "Python" not in plan and "ArrowEval" not in plan, name
