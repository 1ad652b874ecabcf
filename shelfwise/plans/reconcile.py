"""Control totals of loads against the committed fact table, and rejected orders that are still missing from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.measures import line_revenue, money_sum
from shelfwise.functions.text import reason_codes
from shelfwise.plans.ingest import IngestResult
from shelfwise.plans.loads import LAST_OF_BATCH_CTE, LOADS_CTE, LOG_AFTER_LOADS, accepted_rows, facts_after_cte, without_orders


class ReconciliationError(RuntimeError):
    """The committed fact table does not hold what the loads should have left in it."""


def load_control_totals(plan: DataFrame, classified: DataFrame) -> DataFrame:
    """Per loaded extract: rows and revenue accepted, rejected, still current and superseded by later loads."""
    accepted = accepted_rows(classified).select("extract_id", "load_seq", "order_id", line_revenue().alias("revenue"))
    last = accepted.groupBy("order_id").agg(F.max("load_seq").alias("last"))
    current = F.col("load_seq") == F.col("last")
    kept = accepted.join(last, "order_id").groupBy("extract_id").agg(
        F.count("*").alias("accepted"),
        F.count_if(current).alias("current_rows"),
        money_sum(F.col("revenue")).alias("accepted_revenue"),
        money_sum(F.when(current, F.col("revenue"))).alias("current_revenue"),
    )
    sent = classified.groupBy("extract_id").agg(F.count("*").alias("rows"))
    totals = plan.where("accepted").select("extract_id").join(sent, "extract_id", "left").join(kept, "extract_id", "left")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    money = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("decimal(38,2)").alias(name)
    return totals.select(
        "extract_id", count("rows").alias("rows"), count("accepted").alias("accepted"), (count("rows") - count("accepted")).alias("rejected"),
        count("current_rows").alias("current_rows"), (count("accepted") - count("current_rows")).alias("superseded_rows"),
        money("accepted_revenue"), money("current_revenue"),
    )


def reconcile(before: DataFrame, after: DataFrame, result: IngestResult) -> DataFrame:
    """Control totals of the loads of ``result``, once they agree with the committed facts ``after``.

    The rows still current, and the rows of ``before`` whose order no load wrote, must make up the committed table, in
    number and in revenue; a :class:`ReconciliationError` names the difference otherwise.
    """
    plan = reduce(DataFrame.unionByName, [plan for plan, _ in result.groups])
    classified = reduce(DataFrame.unionByName, [rows for _, rows in result.groups])
    totals = load_control_totals(plan, classified)
    size = lambda facts: facts.agg(F.count("*"), money_sum(line_revenue())).first()
    untouched = size(without_orders(before, accepted_rows(classified)))
    current = totals.agg(F.coalesce(F.sum("current_rows"), F.lit(0)), money_sum(F.col("current_revenue"))).first()
    expected, found = tuple(a + b for a, b in zip(untouched, current, strict=True)), tuple(size(after))
    if expected != found:
        raise ReconciliationError(f"the fact table holds {found[0]} rows worth {found[1]}, but the loads account for {expected[0]} worth {expected[1]}")
    return totals


def unresolved_rejects(facts: DataFrame, log: DataFrame) -> DataFrame:
    """Rejected orders that the fact table does not hold, with all the reasons ever logged for them."""
    codes = F.array_sort(F.array_distinct(F.flatten(F.collect_set(reason_codes("reasons")))))
    orders = log.where("order_id != ''").groupBy("order_id").agg(
        F.count("*").alias("rejects"), F.size(F.collect_set("batch_id")).cast("long").alias("batches"), F.filter(codes, lambda code: code != "").alias("reasons")
    )
    return orders.join(facts.select("order_id"), "order_id", "left_anti")


# DuckDB statements of the same results, over tables registered under their names.
LOAD_RECONCILIATION_SQL = f"""{LOADS_CTE}, kept AS (
    SELECT *, quantity * unit_price AS revenue, load_seq = max(load_seq) OVER (PARTITION BY order_id) AS current FROM accepted
), by_load AS (
    SELECT extract_id, count(*) AS accepted, count(*) FILTER (WHERE current) AS current_rows, sum(revenue) AS accepted_revenue,
           sum(revenue) FILTER (WHERE current) AS current_revenue
    FROM kept GROUP BY extract_id
), sent AS (SELECT extract_id, count(*) AS rows FROM judged GROUP BY extract_id)
SELECT extract_id, coalesce(rows, 0) AS rows, coalesce(accepted, 0) AS accepted, coalesce(rows, 0) - coalesce(accepted, 0) AS rejected,
       coalesce(current_rows, 0) AS current_rows, coalesce(accepted, 0) - coalesce(current_rows, 0) AS superseded_rows,
       coalesce(accepted_revenue, 0)::DECIMAL(38,2) AS accepted_revenue, coalesce(current_revenue, 0)::DECIMAL(38,2) AS current_revenue
FROM loadable LEFT JOIN sent USING (extract_id) LEFT JOIN by_load USING (extract_id)
"""

UNRESOLVED_REJECTS_SQL = f"""{facts_after_cte("1e18")}, {LAST_OF_BATCH_CTE}, log AS ({LOG_AFTER_LOADS})
SELECT order_id, count(DISTINCT (batch_id, order_id, reasons, n)) AS rejects, count(DISTINCT batch_id) AS batches,
       list_sort(list_distinct(list(code))) AS reasons
FROM (SELECT *, unnest(string_split(reasons, ',')) AS code FROM (SELECT *, row_number() OVER () AS n FROM log))
WHERE order_id <> '' AND order_id NOT IN (SELECT order_id FROM final) GROUP BY order_id
"""
