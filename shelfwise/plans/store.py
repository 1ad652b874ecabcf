"""All-or-nothing snapshots of the fact table, reject log and run log on plain Parquet.

A store is a folder.  Each load writes its three tables into a fresh data
folder and then publishes one commit record, ``commits/<number>-<unique id>``,
naming those folders.  Readers take the highest committed number, so a load that
fails at any point before its commit record is written leaves the previous
snapshot current, and facts and rejects always change together.  Data folders
are never reused or overwritten, so a snapshot stays readable while later
loads run.  What a publish that broke off has left behind is never read and never
in the way of the next one.  One writer per store is assumed.

With ``buckets`` set, facts are stored in order-id hash buckets and rejects in
batch-id hash buckets, one folder per bucket, and a commit may rewrite only the
buckets its new rows touch: the commit record lists every bucket's folder,
carrying untouched ones over from the previous snapshot.  The run log grows by
one folder per load.  Small, frequent loads then rewrite a small part of a large
table.  The record also holds the totals of the fact table, so that a load can
report them without reading the rows it left alone.

With ``keep_changes``, a load writes only its own rows: the record lists the
folders of changes since the tables were last written whole, and readers put
the newest row of each changed order, and the newest rejects of each loaded
batch, in place of the older ones.  A load then costs as much as its files hold,
however large the tables are; :meth:`OrderStore.compact` writes the facts whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.ordering import with_position
from shelfwise.plans.loads import TOTALS_SCHEMA, base_totals, replace_orders, without_orders
from shelfwise.schema import FACT_COLUMNS, FACT_SCHEMA, REJECT_SCHEMA, RUN_SCHEMA
from shelfwise.session import small_table, write_together

# Folders of the run log that a commit lists at most before it writes them as one.
MOST_RUN_PARTS = 100

# Changes carry the number of the snapshot that they came with.
_NUMBER = T.StructField("snapshot", T.LongType())
_FACT_CHANGES = T.StructType([*FACT_SCHEMA.fields, _NUMBER])
_REJECT_CHANGES = T.StructType([*REJECT_SCHEMA.fields, _NUMBER])

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("number", T.LongType()),
        T.StructField("facts", T.StringType()),
        T.StructField("rejects", T.StringType()),
        T.StructField("runs", T.StringType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("fact_parts", T.MapType(T.StringType(), T.StringType())),
        T.StructField("reject_parts", T.MapType(T.StringType(), T.StringType())),
        T.StructField("run_parts", T.ArrayType(T.StringType())),
        T.StructField("totals", TOTALS_SCHEMA),
        T.StructField("changes", T.ArrayType(T.StringType())),
    ]
)


def _has_files(spark: SparkSession, folder: str) -> bool:
    """Whether a written folder holds any Parquet file (an empty write leaves only its marker)."""
    try:
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option(
            "recursiveFileLookup", "true"
        ).load(folder)
    except AnalysisException:
        return False
    return not files.select("path").isEmpty()


def bucket_of(order_id: F.Column | str, buckets: int) -> F.Column:
    """Hash bucket of an order id, in [0, buckets)."""
    col = F.col(order_id) if isinstance(order_id, str) else order_id
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def place_in_table(path: F.Column) -> F.Column:
    """The name of a data file, with its ``column=value`` folder if it lies in one.

    The path is only cut, as a search by pattern would start anew at each character of every row's path.
    """
    with_folder = F.substring_index(path, "/", -2)
    return F.when(F.substring_index(with_folder, "/", 1).contains("="), with_folder).otherwise(F.substring_index(path, "/", -1))


@dataclass(frozen=True)
class Snapshot:
    """One committed state of the store."""

    number: int
    facts_path: str
    rejects_path: str
    runs_path: str
    epoch: int | None
    fact_parts: dict[int, str] | None = None
    reject_parts: dict[int, str] | None = None
    run_parts: tuple[str, ...] | None = None
    totals: tuple | None = None
    changes: tuple[str, ...] | None = None

    def facts(self, spark: SparkSession, buckets: list[int] | None = None) -> DataFrame:
        """The fact table, or with a bucketed layout only the rows of ``buckets``."""
        stored = self._read(spark, FACT_SCHEMA, self.facts_path, self.fact_parts, buckets)
        if not self.changes:
            return stored
        return self._with_changes(stored, self.fact_changes(spark), FACT_COLUMNS)

    def _with_changes(self, stored: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
        if len(self.changes) > 1:
            return replace_orders(stored, changes, "snapshot", columns)
        # One folder holds an order once.
        return without_orders(stored, changes).unionByName(changes.select(*columns))

    def whole(self) -> Snapshot:
        """The tables as they were last written whole, without the changes since."""
        return replace(self, changes=None)

    def fact_changes(self, spark: SparkSession) -> DataFrame:
        """Rows that loads wrote since the fact table was last written whole, each with its ``snapshot`` number."""
        return spark.read.schema(_FACT_CHANGES).parquet(*[f"{folder}/facts" for folder in self.changes or ()])

    def reject_changes(self, spark: SparkSession) -> DataFrame:
        """Rejects of the loads since the reject log was last written whole, and a row without reasons for each loaded batch."""
        return spark.read.schema(_REJECT_CHANGES).parquet(*[f"{folder}/rejects" for folder in self.changes])

    @staticmethod
    def _read(spark: SparkSession, schema: T.StructType, path: str, parts: dict[int, str] | None, buckets: list[int] | None) -> DataFrame:
        if parts is None:
            return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
        wanted = sorted(parts) if buckets is None else [b for b in sorted(buckets) if b in parts]
        if not wanted:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*[parts[b] for b in wanted]).select(*schema.fieldNames())

    def fact_totals(self, spark: SparkSession) -> DataFrame:
        """One row of additive totals of the fact table, from the commit record where it has them."""
        return spark.createDataFrame([self.totals], TOTALS_SCHEMA) if self.totals else base_totals(self.facts(spark))

    def facts_with_files(self, spark: SparkSession) -> DataFrame:
        """The fact table with ``data_file``, the place of each row's file in the snapshot."""
        paths = [self.facts_path] if self.fact_parts is None else list(self.fact_parts.values())
        data_file = place_in_table(F.col("_metadata.file_path")).alias("data_file")
        stored = spark.read.schema(FACT_SCHEMA).parquet(*paths).select(*FACT_COLUMNS, data_file)
        if not self.changes:
            return stored
        return self._with_changes(stored, self.fact_changes(spark).select("*", data_file), [*FACT_COLUMNS, "data_file"])

    def rejects(self, spark: SparkSession, buckets: list[int] | None = None) -> DataFrame:
        """The reject log, or with a bucketed layout only the rows of ``buckets``."""
        stored = self._read(spark, REJECT_SCHEMA, self.rejects_path, self.reject_parts, buckets)
        if not self.changes:
            return stored
        changes = self.reject_changes(spark)
        last = changes.groupBy("batch_id").agg(F.max("snapshot").alias("snapshot"))
        kept = stored.join(last, "batch_id", "left_anti")
        return kept.unionByName(changes.where(F.col("reasons").isNotNull()).join(last, ["batch_id", "snapshot"], "left_semi").drop("snapshot"))

    def runs(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(RUN_SCHEMA).parquet(*(self.run_parts or [self.runs_path]))


class OrderStore:
    """Versioned order store rooted at a folder (local, HDFS or object storage)."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None, keep_changes: bool = False):
        if buckets and keep_changes:
            raise ValueError("a store keeps either buckets or changes")
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.keep_changes = keep_changes

    def current(self) -> Snapshot | None:
        """The committed snapshot with the highest number, or None when the store is absent."""
        return self._read_commit(F.lit(True))

    def snapshot(self, number: int) -> Snapshot:
        """An earlier committed snapshot by its number; numbers start at 1 and leave no gaps."""
        found = self._read_commit(F.col("number") == number)
        if found is None:
            raise ValueError(f"store {self.root} has no snapshot {number}")
        return found

    def _read_commit(self, wanted: F.Column) -> Snapshot | None:
        try:
            records = (
                self.spark.read.schema(_COMMIT_SCHEMA)
                .option("recursiveFileLookup", "true")
                .json(f"{self.root}/commits")
            )
            latest = records.where(wanted).orderBy(F.col("number").desc()).limit(1).collect()
        except AnalysisException:
            return None
        if not latest:
            return None
        row = latest[0]
        facts, rejects = ({int(b): path for b, path in row[name].items()} if row[name] is not None else None for name in ("fact_parts", "reject_parts"))
        runs, totals, changes = (tuple(row[name]) if row[name] is not None else None for name in ("run_parts", "totals", "changes"))
        return Snapshot(row["number"], row["facts"], row["rejects"], row["runs"], row["epoch"], facts, rejects, runs, totals, changes)

    def exists(self) -> bool:
        return self.current() is not None

    def _publish(self, snapshot: Snapshot) -> Snapshot:
        facts, rejects = ({str(b): path for b, path in parts.items()} if parts is not None else None for parts in (snapshot.fact_parts, snapshot.reject_parts))
        paths = (snapshot.facts_path, snapshot.rejects_path, snapshot.runs_path)
        totals = dict(zip(TOTALS_SCHEMA.fieldNames(), snapshot.totals, strict=True)) if snapshot.totals else None
        values = (snapshot.number, *paths, snapshot.epoch, facts, rejects, snapshot.run_parts, totals, snapshot.changes)
        record = small_table(self.spark, [dict(zip(_COMMIT_SCHEMA.fieldNames(), values, strict=True))], _COMMIT_SCHEMA)
        record.write.mode("errorifexists").json(f"{self.root}/commits/{snapshot.number:012d}-{uuid.uuid4().hex}")
        return snapshot

    def attach(self, facts_path: str, rejects_path: str, runs_path: str) -> Snapshot:
        """Publish existing Parquet tables as the first snapshot, without copying them."""
        if self.current() is not None:
            raise ValueError(f"store {self.root} already has a committed snapshot")
        return self._publish(Snapshot(1, facts_path, rejects_path, runs_path, None))

    def commit(
        self,
        facts: DataFrame,
        rejects: DataFrame,
        runs: DataFrame,
        epoch: int | None = None,
        before_publish: Callable[[], None] | None = None,
        touched_buckets: list[int] | None = None,
        touched_batches: list[int] | None = None,
        add_runs: bool = False,
        counts: dict[str, DataFrame] | None = None,
    ) -> Snapshot:
        """Write the three tables into a fresh folder, then publish them as the next snapshot.

        ``before_publish`` runs after the data is written and before the
        commit record; an exception there (or anywhere earlier) leaves the
        current snapshot unchanged.  In a bucketed store, ``touched_buckets``
        says that ``facts`` holds exactly the rows of those buckets, and ``touched_batches``
        the same of ``rejects``; every other bucket keeps its folder from the current
        snapshot.  With ``add_runs``, ``runs`` are rows to add to the run log.
        ``counts`` are further tables to write before the commit record, by folder; they replace what a broken load left there.
        """
        current = self.current()
        number = 1 if current is None else current.number + 1
        folder = f"{self.root}/data/{number:012d}-{uuid.uuid4().hex}"
        fact_parts = reject_parts = None
        if self.buckets:
            before = current or Snapshot(0, "", "", "", None)
            fact_parts = self._write_buckets(facts.select(*FACT_COLUMNS), "order_id", f"{folder}/facts", before.fact_parts, touched_buckets)
            reject_parts = self._write_buckets(rejects.select(*REJECT_SCHEMA.fieldNames()), "batch_id", f"{folder}/rejects", before.reject_parts, touched_batches)
        else:
            facts.select(*FACT_COLUMNS).write.mode("errorifexists").parquet(f"{folder}/facts")
            rejects.select(*REJECT_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(f"{folder}/rejects")
        earlier = (current.run_parts or (current.runs_path,)) if add_runs and current else ()
        if len(earlier) >= MOST_RUN_PARTS:
            runs, earlier = current.runs(self.spark).unionByName(runs), ()
        runs.select(*RUN_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(f"{folder}/runs")
        written = Snapshot(number, f"{folder}/facts", f"{folder}/rejects", f"{folder}/runs", epoch, fact_parts, reject_parts, (*earlier, f"{folder}/runs"))
        written = replace(written, totals=self._totals(written, current, touched_buckets))
        if counts:
            write_together(counts, "overwrite")
        if before_publish is not None:
            before_publish()
        return self._publish(written)

    def commit_changes(
        self,
        current: Snapshot,
        orders: DataFrame,
        rejects: DataFrame,
        batches: DataFrame,
        runs: DataFrame,
        epoch: int | None = None,
        before_publish: Callable[[], None] | None = None,
        counts: dict[str, DataFrame] | None = None,
    ) -> Snapshot:
        """Write what a load changes in ``current`` into a fresh folder, then publish it as the next snapshot.

        ``orders`` has one row per order to add or replace.  ``rejects`` take the place of all earlier rejects of ``batches``,
        and ``runs`` are rows to add to the run log.  ``counts`` are written along with them.  A failure leaves the current
        snapshot unchanged, as in :meth:`commit`.
        """
        number = current.number + 1
        folder = f"{self.root}/data/{number:012d}-{uuid.uuid4().hex}"
        loaded = batches.select("batch_id", *[F.lit(None).cast("string").alias(c) for c in ("order_id", "reasons")]).distinct()
        orders, rejects = orders.select(*FACT_COLUMNS), rejects.select(*REJECT_SCHEMA.fieldNames()).unionByName(loaded)
        orders, rejects = (rows.withColumn("snapshot", F.lit(number).cast("long")) for rows in (orders, rejects))
        earlier, run_parts = current.changes or (), current.run_parts or (current.runs_path,)
        if len(run_parts) >= MOST_RUN_PARTS:
            runs, run_parts = current.runs(self.spark).unionByName(runs), ()
        tables = {f"{folder}/facts": orders, f"{folder}/rejects": rejects, f"{folder}/runs": runs.select(*RUN_SCHEMA.fieldNames())}
        write_together(tables | (counts or {}), "overwrite")
        if before_publish is not None:
            before_publish()
        return self._publish(
            replace(current, number=number, epoch=epoch, totals=None, changes=(*earlier, folder), run_parts=(*run_parts, f"{folder}/runs"))
        )

    def _write_buckets(self, rows: DataFrame, key: str, folder: str, before: dict[int, str] | None, touched: list[int] | None) -> dict[int, str]:
        """Write rows into one folder per bucket of ``key``; returns all folders, with those carried over from ``before``."""
        # Rows of a bucket come together first: few files per bucket, and large buckets are still split.
        gathered = rows.withColumn("bucket", bucket_of(key, self.buckets)).hint("rebalance", F.col("bucket"))
        gathered.write.mode("errorifexists").partitionBy("bucket").parquet(folder)
        carried = {b: path for b, path in before.items() if b not in set(touched)} if touched is not None and before is not None else {}
        # Bucket numbers come back from the written folder names, not by recomputing ``rows``.
        listed = self.spark.read.parquet(folder) if _has_files(self.spark, folder) else None
        fresh = [] if listed is None else [r["bucket"] for r in listed.select("bucket").distinct().collect()]
        return {**carried, **{b: f"{folder}/bucket={b}" for b in fresh}}

    def _totals(self, written: Snapshot, current: Snapshot | None, touched: list[int] | None) -> tuple:
        """Totals of the fact table just written; of a bucketed one, only the buckets that changed are read."""
        if touched is None or current is None or current.fact_parts is None or current.totals is None:
            return tuple(base_totals(written.facts(self.spark)).first())
        new, old = (base_totals(snapshot.facts(self.spark, touched)).first() for snapshot in (written, current))
        return tuple(total - b + a for total, b, a in zip(current.totals, old, new, strict=True))

    def compact(self, max_file_rows: int = 1_000_000) -> Snapshot:
        """Publish the facts anew, clustered by store and product in files of at most ``max_file_rows`` rows.

        Rows are numbered by store, product and order id, and every ``max_file_rows`` of them form a file, so the rows of a
        store and product lie in one file or two, unless there are more of them than fit a file.  The reject log and the run log
        stay as they are.  In a bucketed store the next load goes back to buckets.
        """
        current = self.current()
        if current is None:
            raise ValueError(f"store {self.root} has no committed snapshot")
        order = [F.col(c).asc() for c in ("store_id", "product_id", "order_id")]
        placed = with_position(current.facts(self.spark), order, "place", "long")
        files = placed.withColumn("file_no", F.floor((F.col("place") - 1) / max_file_rows)).drop("place")
        count = (files.agg(F.max("file_no")).first()[0] or 0) + 1
        folder = f"{self.root}/data/{current.number + 1:012d}-{uuid.uuid4().hex}"
        # A file's rows meet in one task, which writes them as one file.
        by_file = files.repartition(count, "file_no").sortWithinPartitions("file_no", *order)
        by_file.write.mode("errorifexists").option("maxRecordsPerFile", 0).partitionBy("file_no").parquet(f"{folder}/facts")
        written = replace(current, number=current.number + 1, facts_path=f"{folder}/facts", fact_parts=None)
        if current.changes:
            current.rejects(self.spark).write.mode("errorifexists").parquet(f"{folder}/rejects")
            written = replace(written, rejects_path=f"{folder}/rejects", reject_parts=None, changes=None)
        return self._publish(written)

    def unpublished(self, runs: DataFrame | None = None) -> Snapshot:
        """Write empty tables, with ``runs`` as the run log if given, for a first load to start from.

        Nothing is committed: until that load commits, the store stays absent.
        """
        folder = f"{self.root}/data/{0:012d}-{uuid.uuid4().hex}"
        empty = self.spark.createDataFrame
        empty([], FACT_SCHEMA).write.parquet(f"{folder}/facts")
        empty([], REJECT_SCHEMA).write.parquet(f"{folder}/rejects")
        (empty([], RUN_SCHEMA) if runs is None else runs.select(*RUN_SCHEMA.fieldNames())).write.parquet(f"{folder}/runs")
        return Snapshot(0, f"{folder}/facts", f"{folder}/rejects", f"{folder}/runs", None)

    def create_empty(self, runs: DataFrame | None = None) -> Snapshot:
        """Commit empty fact and reject tables, and an empty run log or the given one."""
        empty = self.spark.createDataFrame
        return self.commit(empty([], FACT_SCHEMA), empty([], REJECT_SCHEMA), empty([], RUN_SCHEMA) if runs is None else runs)

    def ensure(self) -> Snapshot:
        """The current snapshot, creating empty tables first when the store is absent."""
        return self.current() or self.create_empty()
