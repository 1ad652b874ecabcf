"""Packing of documents into training sequences of a fixed number of tokens.

Best-two-fit: a sequence is filled greedily with the longest pieces that fit; then its
shortest piece gives way to two others if these fill the larger gap better.  Which
pieces fit together depends on their lengths only, so the plan is made from the number
of pieces of every length, a table no longer than a sequence.  Every piece then finds
its place by its rank among the pieces of its length, without any gathering.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tokens import encoded_texts, read_vocabulary
from shelfwise.session import pin

SEQUENCE_TOKENS = 2048
VOCABULARY = "word_bpe_49k.json"
END_ID = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


def _longest(sizes: int, room: int) -> int:
    """The largest size up to ``room`` in a set of sizes kept as bits; 0 if there is none."""
    return max((sizes & ((1 << room + 1) - 1)).bit_length() - 1, 0) if room > 0 else 0


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Plan of (lengths in one sequence, number of such sequences) that uses every piece once.

    The same choice repeats until a length runs out, so it is made once and applied many times.
    """
    left = {size: n for size, n in counts.items() if n > 0}
    sizes = sum(1 << size for size in left)
    plan = []
    while sizes:
        used: Counter[int] = Counter()
        free = sizes

        def take(size: int) -> None:
            nonlocal free
            used[size] += 1
            if used[size] == left[size]:
                free &= ~(1 << size)

        gap = capacity
        while size := _longest(free, gap):
            take(size)
            gap -= size
        shortest = min(used)
        if gap and used.total() > 1:
            room, best = gap + shortest, (shortest, 0)
            large = _longest(free, room - 1)
            while large * 2 >= room - gap and sum(best) < room and large:
                others = free if left[large] - used[large] > 1 else free & ~(1 << large)
                small = _longest(others, min(room - large, large))
                if small and large + small > sum(best):
                    best = (large, small)
                large = _longest(free, large - 1)
            if best[1]:
                used[shortest] -= 1
                used.update(best)
                used = +used
        times = min(left[size] // n for size, n in used.items())
        plan.append((sorted(used.elements(), reverse=True), times))
        for size, n in used.items():
            left[size] -= n * times
            if not left[size]:
                sizes &= ~(1 << size)
    return plan


def places(plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, np.ndarray]:
    """The plan by rank: sorted keys (length, first rank) and for each (first rank, first sequence, offset)."""
    runs, taken, sequence = [], Counter(), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            runs.append((length << 48 | taken[length], taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    return table[:, 0], table[:, 1:]


def cut_documents(batches: Iterator[pa.RecordBatch], vocabulary: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Pieces of every document, numbered within this task among the pieces of the same length."""
    task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
    for batch in batches:
        doc_ids, rows = batch.column(0).to_pylist(), []
        for row, ids in encoded_texts(vocabulary, batch.column(1), end_id):
            for piece, start in enumerate(range(0, len(ids), capacity)):
                part = ids[start : start + capacity]
                rows.append((doc_ids[row], piece, start, len(part), zlib.crc32(part.astype("<u4").tobytes()), task, seen[len(part)]))
                seen[len(part)] += 1
        columns = list(zip(*rows, strict=True)) or [[]] * 7
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        names = [field.split()[0] for field in PIECES.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def pack_documents(documents: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``; a null or empty text is that id alone.  Only documents longer than a
    sequence are cut.  One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    ``vocabulary`` is the content of a tokenizer file.
    """
    vocabulary = vocabulary or read_vocabulary(VOCABULARY)
    pieces = pin(
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: cut_documents(batches, vocabulary, capacity, end_id), PIECES)
    )
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = {row.length: row.n for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    keys, runs = places(best_two_fit(counts, capacity))

    def placed(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        first, sequence, offset = runs[np.searchsorted(keys, length << 48 | rank, "right") - 1].T
        return pa.StructArray.from_arrays([pa.array(sequence + rank - first), pa.array(offset)], ["sequence_id", "offset"])

    placed.__annotations__ = {"length": pa.Array, "rank": pa.Array, "return": pa.Array}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    place = F.arrow_udf(placed, "sequence_id long, offset long")("length", F.col("earlier") + F.col("place"))
    return pieces.join(earlier, ["task", "length"]).select("doc_id", "piece", "start", "length", "ids_crc32", place.alias("p")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "p.sequence_id", "p.offset"
    )
