"""Load pending order extracts into an order store, all or nothing.

``ingest_pending`` is the batch entry point.  It finds the extracts with no
committed run in the store's run log, validates their rows, refuses files
whose header lacks required columns, and commits the new fact table, reject
log and run log as one snapshot.  With ``files_per_commit`` the pending files
are committed in groups, in load order; each group is a snapshot of its own,
so a failure loses at most the group in flight, and a restart skips every
committed file and redoes the rest from scratch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.manifest import header_contract_check, load_plan
from shelfwise.operators.ordering import with_position
from shelfwise.plans import loads
from shelfwise.plans.store import OrderStore, Snapshot, bucket_of
from shelfwise.session import pin
from shelfwise.sources.csv_extracts import MissingColumnsError, fingerprint_files, name_batch, scan_order_csv
from shelfwise.schema import COMMITTED, REQUIRED_COLUMNS


@dataclass
class IngestResult:
    """What an ingest did: the final snapshot and, on demand, one summary row per pending extract.

    The summary is built only when asked for, from the immutable snapshots
    each group of loads started from.  ``groups`` holds the load plan and the
    validated rows of each group.
    """

    snapshot: Snapshot
    summary_parts: list[Callable[[], DataFrame]]
    groups: list[tuple[DataFrame, DataFrame]]

    @property
    def summary(self) -> DataFrame:
        frames = [build() for build in self.summary_parts]
        out = frames[0]
        for more in frames[1:]:
            out = out.unionByName(more)
        return out


def new_runs(plan: DataFrame, runs: DataFrame) -> DataFrame:
    """Run-log rows for a group of loads: committed for loaded files, failed for refused ones."""
    last_id = runs.agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("__base")).scalar()
    now = F.current_timestamp()
    return plan.select(
        (last_id + F.col("load_seq")).cast("long").alias("run_id"),
        F.col("extract_id").cast("long"),
        now.alias("started_at"),
        now.alias("finished_at"),
        F.when(F.col("accepted"), F.lit(COMMITTED)).otherwise(F.lit("failed")).alias("status"),
    )


def touched_buckets(store: OrderStore, rows: DataFrame, key: str) -> list[int]:
    """Buckets that hold a key of ``rows``: at most the store's number of buckets."""
    return [r[0] for r in rows.select(bucket_of(key, store.buckets).alias("b")).distinct().collect()]


def facts_before(store: OrderStore, snapshot: Snapshot, accepted: DataFrame) -> DataFrame:
    """Facts of the snapshot that hold every order of ``accepted``: in a bucketed store only the buckets they touch."""
    bucketed = store.buckets and snapshot.fact_parts is not None
    return snapshot.facts(store.spark, touched_buckets(store, accepted, "order_id") if bucketed else None)


def commit_loads(
    store: OrderStore,
    snapshot: Snapshot,
    plan: DataFrame,
    classified: DataFrame,
    epoch: int | None = None,
    before_publish: Callable[[], None] | None = None,
    counts: dict[str, DataFrame] | None = None,
    few: bool | None = None,
) -> Snapshot:
    """Upsert the accepted rows of the loads in ``plan`` onto ``snapshot`` and commit them with their rejects and runs.

    In a bucketed store whose snapshot is already bucketed, only the buckets
    holding an accepted order id, or a batch that is loaded, are read, merged and
    rewritten; a store that keeps changes writes the loaded rows alone; otherwise the
    whole tables are written.  The run log only grows.  ``counts`` are further tables to commit with them, by folder.
    ``few`` says whether few rows were accepted; they are counted if it is left out.
    """
    spark, accepted, rejected = store.spark, loads.accepted_rows(classified), loads.rejected_rows(classified)
    if store.keep_changes and snapshot.number > 0:
        newest, log = loads.newest_rows(accepted, "load_seq", few=few), loads.last_rejects(rejected, plan)
        return store.commit_changes(snapshot, newest, log, plan.where("accepted"), new_runs(plan, snapshot.runs(spark)), epoch, before_publish, counts)
    orders = batches = None
    if store.buckets and snapshot.fact_parts is not None:
        orders = touched_buckets(store, accepted, "order_id")
    if store.buckets and snapshot.reject_parts is not None:
        batches = touched_buckets(store, plan.where("accepted"), "batch_id")
    merged = loads.upsert(snapshot.facts(spark, orders), accepted)
    log = loads.replace_rejects(snapshot.rejects(spark, batches), rejected, plan)
    runs, grows = new_runs(plan, snapshot.runs(spark)), snapshot.number > 0
    if not grows:
        runs = snapshot.runs(spark).unionByName(runs)
    return store.commit(merged, log, runs, epoch, before_publish, touched_buckets=orders, touched_batches=batches, add_runs=grows, counts=counts)


def ingest_pending(
    spark: SparkSession,
    store: OrderStore,
    extracts: DataFrame,
    rows: DataFrame,
    files_per_commit: int | None = None,
    before_publish: Callable[[], None] | None = None,
    base: Snapshot | None = None,
) -> IngestResult:
    """Load every pending extract of ``extracts`` (rows in ``rows``) into ``store``.

    The store is created with empty tables when absent, unless ``base`` gives the
    snapshot to start from.  Returns the final snapshot and the per-extract run summary.
    """
    snapshot = base or store.ensure()
    # The plan is one row per pending extract; pinning it keeps load numbers fixed for every group.
    plan = pin(load_plan(extracts, snapshot.runs(spark)))
    bounds = plan.agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
    group = files_per_commit or max(bounds, 1)
    summaries, groups = [], []

    def summary(before: Snapshot, loaded: DataFrame, classified: DataFrame) -> DataFrame:
        return loads.run_summary(facts_before(store, before, loads.accepted_rows(classified)), loaded, classified, before.fact_totals(spark))

    for low in range(1, bounds + 1, group):
        part = plan.where(F.col("load_seq").between(low, low + group - 1))
        # Validated rows feed the fact, reject and summary outputs; pin them once.
        classified = pin(loads.classified_rows(rows, part))
        summaries.append(lambda s=snapshot, p=part, c=classified: summary(s, p, c))
        groups.append((part, classified))
        snapshot = commit_loads(store, snapshot, part, classified, before_publish=before_publish)
    if not summaries:
        groups.append((plan, loads.classified_rows(rows, plan)))
        summaries.append(lambda s=snapshot: summary(s, *groups[0]))
    return IngestResult(snapshot, summaries, groups)


def seed_if_absent(
    spark: SparkSession,
    store: OrderStore,
    extracts: DataFrame,
    rows: DataFrame,
    prior_runs: DataFrame | None = None,
) -> Snapshot:
    """Create the store and load its first pending extract, only when no store exists yet.

    When a snapshot exists nothing is written and it is returned as it is.
    Otherwise the first pending extract in load order is loaded onto empty
    tables (with ``prior_runs`` as the run log, when given), and the store comes
    into being with that one commit; if it fails, the next call starts afresh.
    Without any pending extract the store is created empty.
    """
    current = store.current()
    if current is not None:
        return current
    base = store.unpublished(prior_runs)
    first = load_plan(extracts, base.runs(spark)).where(F.col("load_seq") == 1).select("extract_id")
    loaded = ingest_pending(spark, store, extracts.join(first, "extract_id", "left_semi"), rows, base=base).snapshot
    return loaded if loaded.number else store.create_empty(prior_runs)


def manifest_from_files(scanned: DataFrame, fingerprints: DataFrame, first_id: int = 1) -> DataFrame:
    """An extract manifest for scanned CSV files: one extract per file, in file-path order.

    Columns as in a stored manifest: extract_id, file_name, source_system,
    received_at, header and checksum.  ``first_id`` numbers the files.
    """
    headers = scanned.select("file_path", "header").distinct()
    files = fingerprints.join(headers, "file_path", "left").select(
        "file_path",
        F.coalesce(F.col("header"), F.array().cast("array<string>")).alias("header"),
        "checksum",
    )
    numbered = with_position(files, [F.col("file_path").asc()], "__n")
    return numbered.select(
        (F.col("__n") + F.lit(first_id - 1)).cast("long").alias("extract_id"),
        F.col("file_path").alias("file_name"),
        F.lit("files").alias("source_system"),
        F.current_timestamp().alias("received_at"),
        "header",
        "checksum",
    )


def ingest_files(
    spark: SparkSession,
    store: OrderStore,
    location: str | list[str],
    strict: bool = True,
    batch_id: str | None = None,
    multi_line: bool = True,
) -> IngestResult:
    """Load order CSV files end to end: fingerprint, header check, validation, upsert and commit.

    Every file is one extract; its batch id is the first 16 characters of the
    SHA-256 of its bytes.  With ``strict`` a file whose header lacks required
    columns stops the whole load before anything is written, with an error
    naming the sorted missing columns; otherwise such files are refused and
    recorded as failed runs while the others load.  Loading the same file
    again changes nothing unless a later file changed its orders.

    A single file too large for one machine loads with a ``batch_id`` from the caller, which
    saves the checksum, and without ``multi_line``, when none of its cells spans lines.
    """
    fingerprints = pin(name_batch(spark, location, batch_id) if batch_id else fingerprint_files(spark, location))
    scanned = scan_order_csv(spark, location, fingerprints, multi_line=multi_line)
    current = store.current()
    last_id = current.runs(spark).agg(F.max("extract_id")).collect()[0][0] if current else None
    first_id = (last_id or 0) + 1
    extracts = pin(manifest_from_files(scanned, fingerprints, first_id))
    if strict:
        checked = header_contract_check(extracts).where(~F.col("accepted")).join(extracts.select("extract_id", "file_name"), "extract_id")
        refused = checked.orderBy("extract_id").select("missing_columns", "file_name").limit(1).collect()
        if refused:
            raise MissingColumnsError(f"Missing columns: {', '.join(refused[0].missing_columns)} (in {refused[0].file_name})")
    rows = scanned.join(extracts.select("extract_id", F.col("file_name").alias("file_path")), "file_path").select(
        "extract_id", "row_no", *REQUIRED_COLUMNS, "extra_cells"
    )
    return ingest_pending(spark, store, extracts, rows)
