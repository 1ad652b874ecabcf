"""Quality evidence views: reject breakdowns, feed reject rates and extract lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_iso_date, utc_date
from shelfwise.functions.text import cell_text, reason_codes
from shelfwise.operators import quality


def _with_reason(df: DataFrame) -> DataFrame:
    """One row per (row, distinct reason code) of a comma-joined reason list."""
    return df.withColumn("reason", F.explode(F.array_distinct(reason_codes("reasons"))))


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    """Per batch and reason code: reject log rows carrying the code, repeats included."""
    return _with_reason(rejects).groupBy("batch_id", "reason").agg(F.count(F.lit(1)).alias("rejects"))


def reject_examples_per_reason(rejects: DataFrame, per_reason: int = 3) -> DataFrame:
    """The first ``per_reason`` distinct reject rows per reason code, by batch, order id and reasons.

    The rank filter lets Spark keep only ``per_reason`` rows per code inside
    every partition before the shuffle, so a very common code is no hot spot.
    """
    distinct_rows = rejects.select("batch_id", "order_id", "reasons").distinct()
    order = Window.partitionBy("reason").orderBy("batch_id", "order_id", "reasons")
    return (
        _with_reason(distinct_rows)
        .withColumn("example_rank", F.row_number().over(order))
        .where(F.col("example_rank") <= per_reason)
        .select("reason", "example_rank", "batch_id", "order_id", "reasons")
    )


def reject_reason_trend(rejected: DataFrame, extracts: DataFrame) -> DataFrame:
    """Per arrival day (UTC) of the files and reason code: rejected rows carrying the code."""
    arrivals = extracts.select("extract_id", utc_date("received_at").alias("received_date"))
    return (
        _with_reason(rejected.select("extract_id", "reasons"))
        .join(arrivals, "extract_id")
        .groupBy("received_date", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def reject_rate_by_source(rows: DataFrame, rejected: DataFrame, plan: DataFrame) -> DataFrame:
    """Per sending system of loadable pending files: rows, rejected rows and the reject rate."""
    loadable = plan.where("accepted").select("extract_id", "source_system")
    totals = rows.groupBy("extract_id").agg(F.count(F.lit(1)).alias("__rows"))
    bad = rejected.groupBy("extract_id").agg(F.count(F.lit(1)).alias("__rejected"))
    per_source = (
        loadable.join(totals, "extract_id", "left")
        .join(bad, "extract_id", "left")
        .groupBy("source_system")
        .agg(
            F.coalesce(F.sum("__rows"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum("__rejected"), F.lit(0)).alias("rejected"),
        )
    )
    rate = F.when(F.col("rows") > 0, F.col("rejected") / F.col("rows"))
    return per_source.withColumn("reject_rate", rate)


def extract_arrival_lateness(rows: DataFrame, pending: DataFrame, extracts: DataFrame) -> DataFrame:
    """Per pending extract with rows: how far its valid order dates lie before its arrival."""
    dates = rows.select("extract_id", parse_iso_date(cell_text("order_date")).alias("__date"))
    per_extract = dates.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("__date").alias("dated_rows"),
        F.min("__date").alias("min_order_date"),
        F.max("__date").alias("max_order_date"),
    )
    arrivals = extracts.join(pending.select("extract_id"), "extract_id", "left_semi").select(
        "extract_id", utc_date("received_at").alias("received_date")
    )
    return per_extract.join(arrivals, "extract_id").select(
        "extract_id",
        "received_date",
        "rows",
        "dated_rows",
        "min_order_date",
        "max_order_date",
        F.datediff("received_date", "min_order_date").alias("max_lag_days"),
    )


def late_order_lines(accepted: DataFrame, extracts: DataFrame, max_lag_days: int = 14) -> DataFrame:
    """Accepted lines dated more than ``max_lag_days`` before their file's arrival day (UTC)."""
    arrivals = extracts.select("extract_id", utc_date("received_at").alias("__received"))
    lag = F.datediff("__received", "order_date")
    return (
        accepted.join(arrivals, "extract_id")
        .withColumn("lag_days", lag)
        .where(F.col("lag_days") > max_lag_days)
        .select("extract_id", "row_no", "order_id", "store_id", "order_date", "lag_days")
    )


# DuckDB statements of the same views, over tables registered under their names.
REJECT_REASON_COUNTS_SQL = """
SELECT batch_id, reason, count(*)::BIGINT AS rejects
FROM (SELECT batch_id, unnest(list_distinct(string_split(reasons, ','))) AS reason FROM quality_rejects)
GROUP BY batch_id, reason
"""

REJECT_EXAMPLES_PER_REASON_SQL = """
SELECT reason, example_rank, batch_id, order_id, reasons FROM (
    SELECT reason, batch_id, order_id, reasons,
           row_number() OVER (PARTITION BY reason ORDER BY batch_id, order_id, reasons)::INTEGER AS example_rank
    FROM (SELECT DISTINCT batch_id, order_id, reasons, unnest(list_distinct(string_split(reasons, ','))) AS reason
          FROM (SELECT DISTINCT batch_id, order_id, reasons FROM quality_rejects)))
WHERE example_rank <= 3
"""

_JUDGED = f"WITH {quality.validated_rows_cte()}, {quality.LOADABLE_ROWS_CTE}"

REJECT_REASON_TREND_SQL = f"""{_JUDGED}
SELECT (e.received_at AT TIME ZONE 'UTC')::DATE AS received_date, x.reason, count(*)::BIGINT AS rows
FROM (SELECT extract_id, unnest(list_distinct(all_reasons)) AS reason FROM judged WHERE len(all_reasons) > 0) x
JOIN order_extracts e USING (extract_id)
GROUP BY ALL
"""

REJECT_RATE_BY_SOURCE_SQL = f"""{_JUDGED}
SELECT e.source_system, count(j.row_no)::BIGINT AS rows,
       count(j.row_no) FILTER (WHERE len(j.all_reasons) > 0)::BIGINT AS rejected,
       CASE WHEN count(j.row_no) > 0
            THEN (count(j.row_no) FILTER (WHERE len(j.all_reasons) > 0))::DOUBLE / count(j.row_no)::DOUBLE END AS reject_rate
FROM loadable l JOIN order_extracts e USING (extract_id) LEFT JOIN judged j USING (extract_id)
GROUP BY e.source_system
"""

LATE_ORDER_LINES_SQL = f"""{_JUDGED}
SELECT j.extract_id, j.row_no, j.order_id, j.store_id, j.order_date_value AS order_date,
       ((e.received_at AT TIME ZONE 'UTC')::DATE - j.order_date_value)::INTEGER AS lag_days
FROM judged j JOIN order_extracts e USING (extract_id)
WHERE len(j.all_reasons) = 0 AND (e.received_at AT TIME ZONE 'UTC')::DATE - j.order_date_value > 14
"""

EXTRACT_ARRIVAL_LATENESS_SQL = f"""{_JUDGED}
SELECT v.extract_id, (p.received_at AT TIME ZONE 'UTC')::DATE AS received_date, count(*)::BIGINT AS rows,
       count(v.order_date_value)::BIGINT AS dated_rows, min(v.order_date_value) AS min_order_date,
       max(v.order_date_value) AS max_order_date,
       ((p.received_at AT TIME ZONE 'UTC')::DATE - min(v.order_date_value))::INTEGER AS max_lag_days
FROM validated v JOIN pending p USING (extract_id)
GROUP BY v.extract_id, p.received_at
"""
