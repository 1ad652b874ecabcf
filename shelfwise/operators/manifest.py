"""Extract manifest views: header contract, batch identity, load order and run history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ordering import with_position
from shelfwise.schema import COMMITTED, REQUIRED_COLUMNS


def _required() -> F.Column:
    return F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])


def missing_columns() -> F.Column:
    """Required names that a header lacks, sorted."""
    return F.array_sort(F.filter(_required(), lambda name: ~F.array_contains(F.col("header"), name)))


def header_contract_check(extracts: DataFrame) -> DataFrame:
    """Per extract: required names missing from its header (sorted), extra names, and acceptance."""
    required, missing = _required(), missing_columns()
    extra = F.filter(F.col("header"), lambda name: ~F.array_contains(required, name))
    return extracts.select(
        "extract_id",
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        (F.size(missing) == 0).alias("accepted"),
    )


def batch_id_of(checksum: F.Column | str = "checksum") -> F.Column:
    """Lineage batch id: the first 16 characters of the content checksum."""
    col = F.col(checksum) if isinstance(checksum, str) else checksum
    return F.substring(col, 1, 16)


def load_order_key() -> F.Column:
    """Load order: received time, then extract id."""
    return F.struct("received_at", "extract_id")


def batch_identity(extracts: DataFrame) -> DataFrame:
    """Per extract: batch id, the first extract in load order with the same bytes, and a re-send flag.

    Copies are found with one aggregation per checksum (partially aggregated,
    so a checksum sent many times is no hot spot), then joined back.
    """
    firsts = extracts.groupBy("checksum").agg(F.min_by("extract_id", load_order_key()).alias("first_extract_id"))
    return extracts.join(firsts, "checksum").select(
        "extract_id",
        batch_id_of().alias("batch_id"),
        "first_extract_id",
        (F.col("first_extract_id") != F.col("extract_id")).alias("is_resend"),
    )


def committed_extract_ids(runs: DataFrame) -> DataFrame:
    """Extracts with at least one committed run."""
    return runs.where(F.col("status") == COMMITTED).select("extract_id").distinct()


def run_statistics(runs: DataFrame) -> DataFrame:
    """Per extract with runs: attempts, failures, stops, last status, commit and start times."""
    return runs.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "failed").cast("long").alias("failed_runs"),
        F.count_if(F.col("finished_at").isNull()).cast("long").alias("stopped_runs"),
        F.max_by("status", F.struct("started_at", "run_id")).alias("last_status"),
        F.min(F.when(F.col("status") == COMMITTED, F.col("finished_at"))).alias("committed_at"),
        F.max("started_at").alias("last_started_at"),
    )


def pending_extracts(extracts: DataFrame, runs: DataFrame) -> DataFrame:
    """Extracts with no committed run, numbered in load order, with their attempt history."""
    pending = extracts.join(committed_extract_ids(runs), "extract_id", "left_anti")
    stats = run_statistics(runs)
    numbered = with_position(
        pending.select("extract_id", "received_at"),
        [F.col("received_at").asc(), F.col("extract_id").asc()],
        "load_seq",
    )
    return numbered.join(stats, "extract_id", "left").select(
        "extract_id",
        "load_seq",
        "received_at",
        F.coalesce(F.col("runs"), F.lit(0)).alias("attempts"),
        "last_status",
        F.coalesce(F.col("stopped_runs") > 0, F.lit(False)).alias("stopped"),
    )


def load_run_history(extracts: DataFrame, runs: DataFrame) -> DataFrame:
    """Per extract, attempted or not: runs, failures, stops, first commit and last start."""
    stats = run_statistics(runs)
    return extracts.select("extract_id").join(stats, "extract_id", "left").select(
        "extract_id",
        F.coalesce(F.col("runs"), F.lit(0)).alias("runs"),
        F.coalesce(F.col("failed_runs"), F.lit(0)).alias("failed_runs"),
        F.coalesce(F.col("stopped_runs"), F.lit(0)).alias("stopped_runs"),
        "committed_at",
        "last_started_at",
    )


def load_plan(extracts: DataFrame, runs: DataFrame) -> DataFrame:
    """Pending extracts in load order with everything a load needs.

    Columns: extract_id, load_seq, received_at, source_system, batch_id,
    accepted (header contract) and missing_columns.
    """
    pending = pending_extracts(extracts, runs).select("extract_id", "load_seq")
    contract = header_contract_check(extracts)
    return (
        extracts.join(pending, "extract_id")
        .join(contract, "extract_id")
        .select(
            "extract_id",
            "load_seq",
            "received_at",
            "source_system",
            batch_id_of().alias("batch_id"),
            "accepted",
            "missing_columns",
        )
    )


# DuckDB statements of the same views, over tables registered under their names.
_REQUIRED_LIST = "[" + ", ".join(f"'{c}'" for c in REQUIRED_COLUMNS) + "]"

HEADER_CONTRACT_CHECK_SQL = f"""
SELECT extract_id,
       list_sort(list_filter({_REQUIRED_LIST}, lambda x: NOT list_contains(header, x))) AS missing_columns,
       list_filter(header, lambda x: NOT list_contains({_REQUIRED_LIST}, x)) AS extra_columns,
       len(list_filter({_REQUIRED_LIST}, lambda x: NOT list_contains(header, x))) = 0 AS accepted
FROM order_extracts
"""

BATCH_IDENTITY_SQL = """
SELECT extract_id, substr(checksum, 1, 16) AS batch_id,
       first_value(extract_id) OVER (PARTITION BY checksum ORDER BY received_at, extract_id) AS first_extract_id,
       first_value(extract_id) OVER (PARTITION BY checksum ORDER BY received_at, extract_id) <> extract_id AS is_resend
FROM order_extracts
"""

PENDING_EXTRACTS_SQL = """
WITH p AS (
    SELECT * FROM order_extracts e
    WHERE NOT EXISTS (SELECT 1 FROM load_runs r WHERE r.extract_id = e.extract_id AND r.status = 'committed')
)
SELECT p.extract_id, row_number() OVER (ORDER BY p.received_at, p.extract_id)::INTEGER AS load_seq, p.received_at,
       (SELECT count(*) FROM load_runs r WHERE r.extract_id = p.extract_id)::BIGINT AS attempts,
       (SELECT arg_max(status, (started_at, run_id)) FROM load_runs r WHERE r.extract_id = p.extract_id) AS last_status,
       coalesce((SELECT bool_or(finished_at IS NULL) FROM load_runs r WHERE r.extract_id = p.extract_id), false) AS stopped
FROM p
"""

LOAD_RUN_HISTORY_SQL = """
SELECT e.extract_id, count(r.run_id)::BIGINT AS runs,
       count(r.run_id) FILTER (WHERE r.status = 'failed')::BIGINT AS failed_runs,
       count(r.run_id) FILTER (WHERE r.run_id IS NOT NULL AND r.finished_at IS NULL)::BIGINT AS stopped_runs,
       min(r.finished_at) FILTER (WHERE r.status = 'committed') AS committed_at,
       max(r.started_at) AS last_started_at
FROM order_extracts e LEFT JOIN load_runs r ON r.extract_id = e.extract_id
GROUP BY e.extract_id
"""
