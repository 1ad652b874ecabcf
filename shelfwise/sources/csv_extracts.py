"""Order extracts delivered as CSV files with a header line.

Every file may order its columns differently, add columns, lack some, or
carry rows that are shorter or longer than its header.  The scan therefore
reads every cell as text by position with Spark's CSV reader, takes each
file's first record as its header, and binds the required columns by exact
header name.  Over-long rows are flagged rather than dropped.

Two details need more than the CSV reader:

* A line's cell count.  Spark reports absent trailing cells and empty cells
  both as null, and keeps at most the schema width.  For every line whose
  width differs from the schema, Spark keeps the raw record; its cells are
  counted there, outside quoted text.
* A UTF-8 byte-order mark.  Spark removes it, but it belongs to the first
  header name (a file whose first name is U+FEFF + ``order_id`` has no
  ``order_id`` column).  The file fingerprint pass, which reads the bytes
  anyway for the content checksum, also reports the mark.

Quoted cells may span lines, so a file is read by one task; different files are
read in parallel.  For files without such cells, ``multi_line=False`` lets Spark
split a large file over many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.manifest import batch_id_of
from shelfwise.schema import REQUIRED_COLUMNS
from shelfwise.session import pin

BYTE_ORDER_MARK = "\ufeff"
WHOLE_FILE_BYTES = 64 << 20
_CHECKSUMS = pa.schema([("file_path", pa.string()), ("checksum", pa.string()), ("has_bom", pa.bool_())])
_CORRUPT = "__raw"
# A quoted cell, from the start of the cell; a quote further inside a cell is ordinary text.
_QUOTED = r'(^|,)"(?:[^"]++|"")*+"'
# One cell of a line that has been given a leading comma.
_CELL = r',(?:"(?:[^"]++|"")*+"[^,]*+|[^,]*+)'


class MissingColumnsError(ValueError):
    """A file header lacks required columns."""


def check_header(header: list[str]) -> None:
    """Raise ``MissingColumnsError`` naming the sorted required columns a header lacks."""
    missing = sorted(set(REQUIRED_COLUMNS) - set(header))
    if missing:
        raise MissingColumnsError(f"Missing columns: {', '.join(missing)}")


def _checksum_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of whole files whose lines arrive in order: rows (file_path, checksum, has_bom).

    The reader drops a leading byte-order mark and does not tell whether the last line ends with a line feed; the
    file's size tells both at the end, so the checksum is kept with and without the mark.
    """
    path, size, seen, hashes, done = None, 0, 0, [], []

    def finish() -> None:
        missing = size - seen
        if missing in (1, 4):
            for each in hashes:
                each.update(b"\n")
        done.append((path, hashes[missing >= 3].hexdigest(), missing >= 3))

    for batch in batches:
        for file_path, file_size, line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if file_path != path:
                if path is not None:
                    finish()
                path, size, seen, hashes = file_path, file_size, len(line), [hashlib.sha256(), hashlib.sha256(b"\xef\xbb\xbf")]
            else:
                seen += len(line) + 1
                line = b"\n" + line
            for each in hashes:
                each.update(line)
    if path is not None:
        finish()
    yield pa.RecordBatch.from_pylist([dict(zip(("file_path", "checksum", "has_bom"), row, strict=True)) for row in done], _CHECKSUMS)


def fingerprint_files(spark: SparkSession, location: str | list[str], whole_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """Per file: SHA-256 checksum of its bytes, lineage batch id and byte-order-mark flag.

    Columns: file_path, checksum, batch_id, has_bom.  Files of up to ``whole_bytes`` are hashed as one value each; larger
    ones pass through a task line by line.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location)
    small = files.where(F.col("length") <= whole_bytes).select(
        F.col("path").alias("file_path"), F.sha2("content", 256).alias("checksum"), (F.substring("content", 1, 3) == F.unhex(F.lit("EFBBBF"))).alias("has_bom")
    )
    large = [row.path for row in files.where(F.col("length") > whole_bytes).select("path").collect()]
    if large:
        place = [F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("size"), F.col("_metadata.file_block_start").alias("block")]
        lines = spark.read.option("lineSep", "\n").text(large).select("value", *place).withColumn("id", F.monotonically_increasing_id())
        in_order = lines.repartition("file_path").sortWithinPartitions("file_path", "block", "id")
        streamed = in_order.select("file_path", "size", F.col("value").cast("binary")).mapInArrow(_checksum_lines, "file_path string, checksum string, has_bom boolean")
        small = small.unionByName(streamed)
    return small.select("file_path", "checksum", batch_id_of("checksum").alias("batch_id"), "has_bom")


def name_batch(spark: SparkSession, location: str | list[str], batch_id: str) -> DataFrame:
    """What :func:`fingerprint_files` returns, for a single file of any size whose batch id is given.

    Only the first three bytes of the file are read; the batch id stands for the checksum as well.
    """
    if not re.fullmatch("[0-9a-f]{16}", batch_id):
        raise ValueError("a batch id has 16 lowercase hex characters")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location).select("path").limit(2).collect()
    if len(files) != 1:
        raise ValueError("a batch id names exactly one file")
    path = spark._jvm.org.apache.hadoop.fs.Path(files[0].path)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    try:
        has_bom = [stream.read() for _ in range(3)] == [0xEF, 0xBB, 0xBF]
    finally:
        stream.close()
    return spark.createDataFrame([(files[0].path, batch_id, batch_id, has_bom)], "file_path string, checksum string, batch_id string, has_bom boolean")


def _read_positional(spark: SparkSession, location: str | list[str], width: int, multi_line: bool) -> DataFrame:
    schema = T.StructType(
        [T.StructField(f"_c{i}", T.StringType()) for i in range(width)] + [T.StructField(_CORRUPT, T.StringType())]
    )
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("multiLine", str(multi_line).lower())
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .option("recursiveFileLookup", "true")
        .csv(location)
        .select("*", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("__block"))
    )


def _cell_count(width: int) -> F.Column:
    outside_quotes = F.regexp_replace(F.col(_CORRUPT), _QUOTED, "$1")
    return F.when(F.col(_CORRUPT).isNull(), F.lit(width)).otherwise(F.size(F.split(outside_quotes, ",", -1)))


def _cells_of_line(line: F.Column) -> F.Column:
    """All cells of a raw line, however many, without the quotes around them."""

    def unquoted(cell: F.Column) -> F.Column:
        inner = F.regexp_replace(cell, r'(?s)^"((?:[^"]++|"")*+)"(.*)$', "$1$2")
        return F.when(cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)

    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), F.lit(0))
    return F.transform(found, lambda cell: unquoted(F.substring(cell, 2, 2**31 - 1)))


def _records(spark: SparkSession, location: str | list[str], width: int, multi_line: bool) -> DataFrame:
    """Every record with its file and block, a scan id, its present cells and its cell count.

    The records are stored (see :func:`shelfwise.session.pin`), because Spark cuts files by the number of cores at hand: a
    second reading, after machines joined or left, may number them differently.
    """
    raw = _read_positional(spark, location, width, multi_line)
    return pin(raw.select(
        "file_path",
        "__block",
        F.monotonically_increasing_id().alias("__id"),
        F.when(_cell_count(width) > width, _cells_of_line(F.col(_CORRUPT)))
        .otherwise(F.array(*[F.col(f"_c{i}") for i in range(width)]))
        .alias("cells"),
        _cell_count(width).alias("cell_count"),
    ))


def _present(cells: F.Column) -> F.Column:
    """Cells known to be present: a null from the reader is an empty cell."""
    return F.transform(cells, lambda x: F.coalesce(x, F.lit("")))


def _headers(records: DataFrame) -> DataFrame:
    """One row per block of a file: the scan id that its file's header would have in this block, and the header.

    A block is read by one task, so its records hold consecutive scan ids; those of
    different blocks may be in any order.  The header is the first record of the
    first block.
    """
    first = F.min_by(F.struct("cells", "cell_count"), "__id")
    blocks = records.groupBy("file_path", "__block").agg(F.min("__id").alias("__least"), F.count("*").alias("__n"), first.alias("__first"))
    ordered = Window.partitionBy("file_path").orderBy("__block")
    before = F.coalesce(F.sum("__n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return pin(
        blocks.select("file_path", "__block", (F.col("__least") - before).alias("__start"), F.first("__first").over(ordered).alias("__first")).select(
            "file_path",
            "__block",
            "__start",
            _present(F.slice("__first.cells", 1, F.col("__first.cell_count"))).alias("header"),
            F.col("__first.cell_count").alias("__hw"),
        )
    )


def scan_order_csv(
    spark: SparkSession,
    location: str | list[str],
    fingerprints: DataFrame | None = None,
    width: int = 16,
    multi_line: bool = True,
) -> DataFrame:
    """Read order CSV files into raw rows bound by header name.

    Returns one row per data line: file_path, row_no (1-based after the
    header), the eleven required cells as untrimmed text (null when the line
    ended before the column or the header lacks it), extra_cells (cells past
    the header, all of them, null when none), over_long, and the file's header.
    ``fingerprints`` (from :func:`fingerprint_files`) restores byte-order
    marks; without it a leading mark is lost as Spark drops it.  ``width`` is
    the first guess at the widest header; wider headers are re-read wider.
    Without ``multi_line`` every line is a record, and large files are split over many tasks.
    """
    records = _records(spark, location, width, multi_line)
    headers = _headers(records)
    widest = headers.agg(F.max("__hw").alias("w")).collect()[0]["w"] or 0
    if widest >= width:
        return scan_order_csv(spark, location, fingerprints, width=max(2 * width, widest + 1), multi_line=multi_line)
    if fingerprints is not None:
        marks = fingerprints.select("file_path", "has_bom")
        first = F.concat(F.lit(BYTE_ORDER_MARK), F.element_at("header", 1))
        rest = F.slice("header", 2, F.greatest(F.col("__hw") - 1, F.lit(0)))
        restored = F.when(F.col("has_bom"), F.concat(F.array(first), rest)).otherwise(F.col("header"))
        headers = headers.join(marks, "file_path", "left").select("file_path", "__block", "__start", restored.alias("header"))

    size = F.size("header")
    bound = []
    for name in REQUIRED_COLUMNS:
        from_end = F.array_position(F.reverse(F.col("header")), F.lit(name))
        index = (size - from_end + 1).cast("int")
        present = (from_end > 0) & (index <= F.col("cell_count"))
        cell = F.when(present, F.coalesce(F.element_at("cells", index), F.lit("")))
        bound.append(cell.alias(name))
    over_long = F.col("cell_count") > size
    extra = F.when(over_long, _present(F.slice("cells", size + 1, F.col("cell_count") - size)))
    return (
        records.join(headers.select("file_path", "__block", "__start", "header"), ["file_path", "__block"])
        .withColumn("row_no", F.col("__id") - F.col("__start"))
        .where(F.col("row_no") > 0)
        .select("file_path", "row_no", *bound, extra.alias("extra_cells"), over_long.alias("over_long"), "header")
    )
