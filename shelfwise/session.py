"""Session settings and the shared work folder."""

from __future__ import annotations

import json
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Settings the jobs rely on: UTC calendar dates, adaptive execution with
# skew-join splitting, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName("shelfwise")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Private work folders made for sessions that name none, by Spark context.
_LOCAL_WORK: dict[int, str] = {}


def _checkpoint_root(path: str | None) -> str | None:
    """The folder a context's checkpoint directory was created in (Spark adds a unique child)."""
    return path.rstrip("/").rsplit("/", 1)[0] if path else None


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stores, checkpoints and exports.

    The cluster names it in ``spark.checkpoint.dir`` (read from the session,
    then the static configuration, then the context's checkpoint directory).
    When none is set, a local run gets a private folder, created once per Spark
    context and reused by every later call; on a cluster that is an error.
    """
    context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or context.getConf().get("spark.checkpoint.dir", None)
        or _LOCAL_WORK.get(id(context))
        or _checkpoint_root(context.getCheckpointDir())
    )
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        folder = tempfile.mkdtemp(prefix="shelfwise-")
        _LOCAL_WORK[id(context)] = folder
    folder = folder.rstrip("/")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder + "/checkpoints")
    return folder


def pin(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from a Parquet table in the shared work folder.

    This cuts the lineage like ``checkpoint()`` but stores columns compressed
    and reads them back with the vectorized reader.  The files are listed in
    a fixed order, so the partitions of the result never change, and they
    survive the loss of any executor.
    """
    spark = df.sparkSession
    folder = f"{work_dir(spark)}/pinned/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def small_table(spark: SparkSession, rows: list[dict], schema: T.StructType) -> DataFrame:
    """A few rows as a table whose small size Spark knows; unlike ``createDataFrame``, it starts no Python process."""
    text = F.lit(json.dumps(rows, default=str))
    return spark.range(0, 1, 1, 1).select(F.inline(F.from_json(text, T.ArrayType(schema))))


def write_together(tables: dict[str, DataFrame], mode: str = "errorifexists") -> None:
    """Write a few small tables to their folders at the same time, so that they do not wait for each other."""

    def write(folder: str, table: DataFrame) -> None:
        table.write.mode(mode).parquet(folder)

    with ThreadPoolExecutor(len(tables)) as pool:
        writes = [pool.submit(inheritable_thread_target(table.sparkSession)(write), folder, table) for folder, table in tables.items()]
    for done in writes:
        done.result()


# Rows that a task can sort and sum up several times over in about half a GB.
ROWS_PER_TASK = 250_000


def tasks_for(rows: DataFrame) -> int:
    """Into how many partitions to deal as many rows as ``rows`` has, so that a task's share does not grow with the table."""
    return max(shuffle_partitions(rows.sparkSession), -(-rows.count() // ROWS_PER_TASK))


def shuffle_partitions(spark: SparkSession) -> int:
    """Configured shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
