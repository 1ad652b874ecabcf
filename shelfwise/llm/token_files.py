"""Compressed files of token ids in document order, and their reader.

The files are Parquet tables of segments, so that any storage Spark knows can hold them
and a failed task leaves no half-written part.  A segment has the ids of successive
whole documents, coded as described in ``range_coder``, with its own frequency table.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.range_coder import BLOCK_TOKENS, Block, Decoder, encode_block, scaled_frequencies
from shelfwise.llm.tokens import encoded_texts, read_vocabulary
from shelfwise.session import work_dir

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
# A segment is closed once it has this many tokens.
SEGMENT_TOKENS = 1 << 21

_CHECKPOINT = pa.struct([("step", pa.int32()), ("word", pa.int64()), ("states", pa.binary())])
_BLOCK = pa.struct([("n_tokens", pa.int32()), ("checkpoints", pa.list_(_CHECKPOINT)), ("words", pa.binary()), ("crc32", pa.int64())])
_SEGMENT = pa.schema(
    [("part", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
     ("lengths", pa.list_(pa.int64())), ("frequencies", pa.binary()), ("blocks", pa.list_(_BLOCK))]
)
SEGMENTS = (
    "part int, segment int, n_tokens long, doc_ids array<long>, lengths array<long>, frequencies binary, "
    "blocks array<struct<n_tokens:int,checkpoints:array<struct<step:int,word:long,states:binary>>,words:binary,crc32:long>>"
)
DOCUMENTS = "part int, segment int, doc_id long, before long, n_tokens long, ids_crc32 long"


def _segment(part: int, number: int, doc_ids: list[int], ids: list[np.ndarray]) -> pa.RecordBatch:
    tokens = np.concatenate(ids)
    frequencies = scaled_frequencies(np.bincount(tokens))
    blocks = [encode_block(tokens[k : k + BLOCK_TOKENS], frequencies) for k in range(0, len(tokens), BLOCK_TOKENS)]
    row = {
        "part": part, "segment": number, "n_tokens": len(tokens), "doc_ids": doc_ids, "lengths": [len(i) for i in ids],
        "frequencies": zlib.compress(frequencies.astype("<u4").tobytes()),
        "blocks": [
            {"n_tokens": b.n_tokens, "words": b.words, "crc32": b.crc32, "checkpoints": [{"step": s, "word": w, "states": x} for s, w, x in b.checkpoints]}
            for b in blocks
        ],
    }
    return pa.RecordBatch.from_pylist([row], _SEGMENT)


def encode_segments(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Segments of the documents of one task, in their order."""
    part, number, doc_ids, waiting, size = TaskContext.get().partitionId(), 0, [], [], 0
    for batch in batches:
        names = batch.column(0).to_pylist()
        for row, ids in encoded_texts(vocabulary, batch.column(1), end_id):
            doc_ids.append(names[row])
            waiting.append(ids)
            size += len(ids)
            if size >= SEGMENT_TOKENS:
                yield _segment(part, number, doc_ids, waiting)
                number, doc_ids, waiting, size = number + 1, [], [], 0
    if waiting:
        yield _segment(part, number, doc_ids, waiting)


def decode_segments(segments: pa.RecordBatch) -> Iterator[tuple[dict, np.ndarray]]:
    """Each segment's row and its ids."""
    for k in range(segments.num_rows):
        row = {name: segments.column(name)[k].as_py() for name in segments.schema.names}
        decoder = Decoder(np.frombuffer(zlib.decompress(row["frequencies"]), "<u4"))
        blocks = [Block(b["n_tokens"], [(c["step"], c["word"], c["states"]) for c in b["checkpoints"]], b["words"], b["crc32"]) for b in row["blocks"]]
        yield row, np.concatenate([decoder.decode(block) for block in blocks])


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in DOCUMENTS.split(", ")]
    for batch in batches:
        for row, ids in decode_segments(batch):
            ends = np.cumsum(row["lengths"])
            data = ids.astype("<u4")
            checks = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(ends - row["lengths"], ends, strict=True)]
            n = len(ends)
            columns = [pa.array([row["part"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                       pa.array(ends - row["lengths"]), pa.array(row["lengths"], pa.int64()), pa.array(checks, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names)


def write_token_files(documents: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Encode all texts and write their ids to ``folder`` in ascending order of doc_id.

    Every document ends with ``end_id``; a null or empty text is that id alone.  Documents without an id come first.
    ``vocabulary`` is the content of a tokenizer file.
    """
    vocabulary = vocabulary or read_vocabulary(VOCABULARY)
    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda batches: encode_segments(batches, vocabulary, end_id), SEGMENTS).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the files: per document its id, the number of ids before it, its number of ids and their crc32."""
    stored = spark.read.schema(SEGMENTS).parquet(folder)
    sizes = stored.select("part", "segment", "n_tokens")
    # One row per written part: their number is that of the shuffle partitions, whatever the size of the collection.
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    so_far = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(so_far(Window.orderBy("part"))), F.lit(0)).alias("part_start"))
    within = F.coalesce(F.sum("n_tokens").over(so_far(Window.partitionBy("part").orderBy("segment"))), F.lit(0))
    starts = sizes.withColumn("within", within).join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("within")).alias("first"))
    return stored.mapInArrow(_summaries, DOCUMENTS).join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_files_of_documents(documents: DataFrame) -> DataFrame:
    """Write the collection's token files to the shared work folder and return what a reader finds in them."""
    spark = documents.sparkSession
    folder = f"{work_dir(spark)}/token-files/{uuid.uuid4().hex}"
    write_token_files(documents, folder)
    return read_token_files(spark, folder)
