"""Remove passages of a given number of bytes that stand in more than one place.

Sorting every suffix of a collection needs many times its size.  A difference cover avoids
that: positions whose remainder by ``period`` is in the cover are samples, and for any two
positions some offset below ``period`` leads from both to a sample.  Equal passages therefore
hold equal samples at equal distances.

Samples are sorted one bucket at a time.  Their ranks, two bits each, settle all long ties: a
passage none of whose samples has an equal stands alone, and a sample whose whole surroundings
stand elsewhere as well proves all passages through it repeated.  Only the passages left open
at the edges of repeated stretches, and one example of each surrounding they may meet, are
sorted themselves.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import TextSlice, mix, rolling_sums, slices, span_hashes
from shelfwise.session import pin, shuffle_partitions, work_dir

PASSAGE_BYTES = 400
BLOCK_BYTES = 2 << 20
# Text whose samples are sorted together in one task.
BUCKET_BYTES = 16 << 20
# The most parts that Spark lets a bucketed table have.
MOST_PARTS = 100_000

# Perfect difference sets by period: every remainder but 0 is the difference of exactly one pair.
COVERS = {
    7: (0, 1, 3),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

# Ranks of keys: found once; found again with all that surrounds it; the same, and the example of its kind for others
# that differ around it; found again, but in other surroundings.
ALONE, SAME, EXAMPLE, OPEN = range(4)

_NAME_BYTES, _DETAIL_BYTES = 4, 7
_LEFT, _RIGHT = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)
_OTHER_BYTES = np.random.default_rng(11).permutation(256).astype(np.uint8)

BLOCKS = "block long, doc_ids array<long>, offsets array<long>, data binary"
KEYS = "bucket long, block long, keys binary"
RANKS = "bucket long, block long, ranks binary"
KEPT = "doc_id long, n_bytes long, spans array<struct<start:long,length:long>>, kept binary"


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True at the first row and wherever a column differs from the row before."""
    changed = np.ones(len(columns[0]), bool)
    if len(changed):
        changed[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return changed


class BlockKeys:
    """The distinct keys of a block in sorted order; a key is a name and details, 64 bits each."""

    def __init__(self, names: np.ndarray, details: np.ndarray, buckets: int):
        details = (details >> np.uint64(9)) << np.uint64(1)
        self.order = np.lexsort((details, names))
        names, details = names[self.order], details[self.order]
        self.first = _changes(names, details)
        starts = np.flatnonzero(self.first)
        self.counts = np.diff(np.append(starts, len(names)))
        self.names = names[starts]
        # The lowest bit tells that the block has the key more than once.
        self.details = details[starts] | (self.counts > 1).astype(np.uint64)
        bucket = ((self.names >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        self.edges = np.append(np.flatnonzero(_changes(bucket)), len(bucket))
        self.buckets = bucket[self.edges[:-1]].astype(np.int64)

    def batch(self, block: int) -> pa.RecordBatch:
        """One row per bucket with the keys that belong there."""
        names = self.names.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_NAME_BYTES]
        details = self.details.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_DETAIL_BYTES]
        keys = [names[a:b].tobytes() + details[a:b].tobytes() for a, b in zip(self.edges[:-1], self.edges[1:], strict=True)]
        columns = [pa.array(self.buckets), pa.array(np.full(len(keys), block, np.int64)), pa.array(keys, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["bucket", "block", "keys"])

    def ranks(self, found: list[dict] | None) -> np.ndarray:
        """The rank of every key as it was given, from the rows that :func:`rank_bucket` returned for the block."""
        by_bucket = {row["bucket"]: row["ranks"] for row in found or []}
        sizes = np.diff(self.edges)
        parts = [_unpack(by_bucket[bucket], n) for bucket, n in zip(self.buckets.tolist(), sizes, strict=True)]
        in_order = np.repeat(np.concatenate([np.zeros(0, np.uint8), *parts]), self.counts)
        in_order[(in_order == EXAMPLE) & ~self.first] = SAME
        ranks = np.zeros(len(self.order), np.uint8)
        ranks[self.order] = in_order
        return ranks


def _pack(ranks: np.ndarray) -> bytes:
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[: len(ranks)] = ranks
    return (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8).tobytes()


def _unpack(packed: bytes, n: int) -> np.ndarray:
    return ((np.frombuffer(packed, np.uint8)[:, None] >> np.array([0, 2, 4, 6], np.uint8)) & 3).ravel()[:n]


def _widen(data: np.ndarray, width: int) -> np.ndarray:
    wide = np.zeros((len(data) // width, 8), np.uint8)
    wide[:, :width] = data.reshape(-1, width)
    return wide.view("<u8").ravel()


def rank_bucket(group: pa.Table) -> pa.Table:
    """Sort the keys that all blocks have in one bucket and rank them; blocks hold a key once, however often it occurs."""
    group = group.sort_by("block")
    held = [np.frombuffer(keys, np.uint8) for keys in group["keys"].to_pylist()]
    sizes = np.array([len(keys) // (_NAME_BYTES + _DETAIL_BYTES) for keys in held])
    names = np.concatenate([_widen(keys[: n * _NAME_BYTES], _NAME_BYTES) for keys, n in zip(held, sizes, strict=True)])
    details = np.concatenate([_widen(keys[n * _NAME_BYTES :], _DETAIL_BYTES) for keys, n in zip(held, sizes, strict=True)])
    several, details = (details & np.uint64(1)).astype(np.int64), details >> np.uint64(1)
    order = np.lexsort((details, names))
    names, details = names[order], details[order]

    first = _changes(names, details)
    kind, name = np.cumsum(first) - 1, np.cumsum(_changes(names)) - 1
    again = np.bincount(kind, 1 + several[order])[kind] > 1
    differs = np.bincount(name, first)[name] > 1
    ranks = np.zeros(len(order), np.uint8)
    ranks[order] = np.where(again, np.where(differs & first, EXAMPLE, SAME), np.where(differs, OPEN, ALONE))
    packed = [_pack(part) for part in np.split(ranks, np.cumsum(sizes)[:-1])]
    return pa.table({"bucket": group["bucket"], "block": group["block"], "ranks": pa.array(packed, pa.binary())})


class Passages:
    """The samples of a block of texts, and which of its passages they leave open."""

    def __init__(self, part: TextSlice, width: int, buckets: int):
        self.part, self.width, self.buckets = part, width, buckets
        self.period = max(period for period in COVERS if 2 * period <= width)
        self.core = width - self.period + 1
        self.sums = rolling_sums(part.data)
        at = (np.arange(0, len(part.data), self.period)[:, None] + np.array(COVERS[self.period])).ravel()
        at = at[at < len(part.data)]
        row = part.row_of(at)
        start, end = part.offsets[row], part.offsets[row + 1]
        fits = (end - start >= width) & (at + self.core <= end)
        self.at, self.start, self.end = at[fits], start[fits], end[fits]

    def sample_keys(self) -> BlockKeys:
        """Name: the bytes that every passage through the sample holds; details: all bytes that any of them holds."""
        left, right = np.maximum(self.start, self.at - self.period + 1), np.minimum(self.end, self.at + self.width)
        around = span_hashes(self.sums, left, right)
        around = mix(around + (self.at - left).astype(np.uint64) * _LEFT + (right - self.at).astype(np.uint64) * _RIGHT)
        return BlockKeys(span_hashes(self.sums, self.at, self.at + self.core), around, self.buckets)

    def _through(self, samples: np.ndarray) -> np.ndarray:
        """For every position, whether the passage that starts there runs through one of the chosen samples."""
        n = len(self.part.data)
        marks = np.zeros(n + self.period + 1, np.int32)
        marks[self.at[samples] + 1] = 1
        before = np.cumsum(marks, dtype=np.int32)
        return before[self.period : self.period + n] > before[:n]

    def settle(self, found: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the passages proved repeated, as a mask, and of those to sort, as positions."""
        ranks = self.sample_keys().ranks(found)
        lengths = np.diff(self.part.offsets)
        ends = np.zeros(len(self.part.data) + 1, np.int64)
        np.add.at(ends, self.part.offsets[:-1], 1)
        np.add.at(ends, self.part.offsets[:-1] + np.maximum(lengths - self.width + 1, 0), -1)
        whole = np.cumsum(ends[:-1]) > 0
        repeated = whole & self._through((ranks == SAME) | (ranks == EXAMPLE))
        unclear = whole & self._through((ranks == EXAMPLE) | (ranks == OPEN))
        return repeated, np.flatnonzero(unclear)

    def passage_keys(self, starts: np.ndarray) -> BlockKeys:
        """Keys of whole passages, from two independent hashes."""
        names = span_hashes(self.sums, starts, starts + self.width)
        return BlockKeys(names, span_hashes(rolling_sums(_OTHER_BYTES[self.part.data]), starts, starts + self.width), self.buckets)

    def removed(self, samples: list[dict] | None, passages: list[dict] | None) -> np.ndarray:
        """Mask of the bytes that a repeated passage covers."""
        repeated, starts = self.settle(samples)
        ranks = self.passage_keys(starts).ranks(passages)
        repeated[starts[(ranks == SAME) | (ranks == EXAMPLE)]] = True
        edges = np.zeros(len(repeated) + self.width + 1, np.int32)
        edges[: len(repeated)] = repeated
        edges[self.width : self.width + len(repeated)] -= repeated
        return np.cumsum(edges, dtype=np.int32)[: len(repeated)] > 0


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch.column(1), BLOCK_BYTES, batch.num_rows):
            row = [number, batch.column(0)[part.first : part.last].to_pylist(), part.offsets, part.data.tobytes()]
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], ["block", "doc_ids", "offsets", "data"])
            number += 1


def _stored_blocks(documents: DataFrame, parts: int) -> DataFrame:
    """Blocks of whole texts, stored in buckets by number: joins on it never move the texts again."""
    spark, name = documents.sparkSession, f"text_blocks_{uuid.uuid4().hex}"
    blocks = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_blocks, BLOCKS)
    writer = blocks.write.bucketBy(parts, "block").option("path", f"{work_dir(spark)}/{name}").option("compression", "zstd")
    writer.saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # its files stay, and the frame knows them
    return stored


def _read_blocks(batches: Iterator[pa.RecordBatch], width: int, buckets: int) -> Iterator[tuple[pa.RecordBatch, int, Passages]]:
    for batch in batches:
        for k in range(batch.num_rows):
            offsets = batch["offsets"][k].values.to_numpy()
            data = np.frombuffer(batch["data"][k].as_buffer() or b"", np.uint8)
            yield batch, k, Passages(TextSlice(0, len(offsets) - 1, data, offsets), width, buckets)


def _kept_texts(doc_ids: pa.Array, part: TextSlice, removed: np.ndarray) -> pa.RecordBatch:
    """The removed stretches of every text, in bytes from its start, and the bytes that stay."""
    kept_before = np.concatenate([[0], np.cumsum(~removed)])
    kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), part.rows, [None, pa.py_buffer(kept_before[part.offsets].astype(np.int64)), pa.py_buffer(part.data[~removed])])
    starts, ends = TextSlice(0, part.rows, (~removed).astype(np.uint8), part.offsets).segments(np.arange(256) == 1)
    rows = part.row_of(starts)
    spans = pa.StructArray.from_arrays([pa.array(starts - part.offsets[rows]), pa.array(ends - starts)], ["start", "length"])
    owned = pa.array(np.searchsorted(rows, np.arange(part.rows + 1)).astype(np.int32))
    columns = [doc_ids, pa.array(np.diff(part.offsets)), pa.ListArray.from_arrays(owned, spans), kept.cast(pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "spans", "kept"])


def without_repeated_passages(documents: DataFrame, width: int = PASSAGE_BYTES) -> DataFrame:
    """Rows (doc_id, n_bytes, spans, kept): each text's UTF-8 size, the stretches removed and the bytes that stay.

    A byte goes when a string of ``width`` bytes (14 at least) that covers it also starts anywhere else, in the same
    text or another; all copies go, the first as well.  Strings never run from one text into the next.  Null texts
    count as empty, and every row is a text of its own, even where ids repeat or are null.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(total / BUCKET_BYTES))
    blocks = _stored_blocks(documents, min(MOST_PARTS, max(buckets, shuffle_partitions(documents.sparkSession))))

    def sample_keys(batches):
        for batch, k, passages in _read_blocks(batches, width, buckets):
            yield passages.sample_keys().batch(batch["block"][k].as_py())

    def open_keys(batches):
        for batch, k, passages in _read_blocks(batches, width, buckets):
            yield passages.passage_keys(passages.settle(batch["samples"][k].as_py())[1]).batch(batch["block"][k].as_py())

    def kept_texts(batches):
        for batch, k, passages in _read_blocks(batches, width, buckets):
            removed = passages.removed(batch["samples"][k].as_py(), batch["passages"][k].as_py())
            yield _kept_texts(batch["doc_ids"][k].values, passages.part, removed)

    def ranked(keys: DataFrame, name: str) -> DataFrame:
        ranks = keys.groupBy("bucket").applyInArrow(rank_bucket, RANKS)
        return pin(ranks.groupBy("block").agg(F.collect_list(F.struct("bucket", "ranks")).alias(name)))

    texts = blocks.select("block", "offsets", "data")
    samples = ranked(texts.mapInArrow(sample_keys, KEYS), "samples")
    passages = ranked(texts.join(samples, "block").mapInArrow(open_keys, KEYS), "passages")
    return blocks.join(samples, "block", "left").join(passages, "block", "left").mapInArrow(kept_texts, KEPT)


def repeated_passages_of_documents(documents: DataFrame) -> DataFrame:
    """Per document: its bytes, how many were removed in how many stretches, and the SHA-256 of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return without_repeated_passages(documents).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
