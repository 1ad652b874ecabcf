"""Hard negatives: vectors of another label that score almost as high as an anchor's best partners of its own.

The search for large inner products prunes by coordinates.  Rows lie in buckets of similar length; a bucket keeps
its directions sorted along every coordinate.  A score needs a certain cosine with the anchor, so a partner's value on
the anchor's largest coordinates must lie in a known range.  The rows within the range of one of them are looked up, those
outside the others' ranges are dropped, and only the rest is scored, exactly.  The score that is needed
rises while better partners are found, and buckets too short to reach it are never opened.

Blocks of anchors meet blocks of rows in separate tasks, so memory stays the same however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.ordering import with_totals_within
from shelfwise.session import pin

BLOCK_ROWS = 8192
BLOCK_ANCHORS = 16_384
BUCKET_ROWS = 1024
FOCUS = 4
_SLACK = 1e-9
_EXACT = 2.0**53


def _matrix(table: pa.Table, name: str = "vector") -> np.ndarray:
    column = table[name].combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Bucket:
    """Rows of similar length: whole-number vectors, and their directions sorted along every coordinate."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray):
        self.vectors, self.lengths, self.longest = vectors, lengths, float(lengths.max())
        self.directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.values = np.take_along_axis(self.directions, self.order, axis=0)

    def candidates(self, direction: np.ndarray, length: float, least: float) -> np.ndarray:
        """Rows that may score ``least`` or more with an anchor, by the ranges of its largest coordinates."""
        everyone = np.arange(len(self.vectors))
        if least <= 0:
            return everyone
        cosine = least / max(length * self.longest, 1e-300) - _SLACK
        if cosine > 1:
            return everyone[:0]
        wide, focus = np.arccos(max(cosine, -1.0)), np.argsort(-np.abs(direction), kind="stable")[:FOCUS]
        angles = np.arccos(np.clip(direction[focus], -1, 1))
        low, high = np.cos(np.minimum(angles + wide, np.pi)) - _SLACK, np.cos(np.maximum(angles - wide, 0)) + _SLACK
        spans = [(np.searchsorted(self.values[:, f], a, "left"), np.searchsorted(self.values[:, f], b, "right")) for f, a, b in zip(focus, low, high, strict=True)]
        shortest = min(range(len(focus)), key=lambda k: spans[k][1] - spans[k][0])
        found = self.order[slice(*spans[shortest]), focus[shortest]]
        for k, f in enumerate(focus):
            if k != shortest and spans[k][1] - spans[k][0] < len(everyone):
                at = self.directions[found, f]
                found = found[(at >= low[k]) & (at <= high[k])]
        return found

    def scores(self, rows: np.ndarray, anchor: np.ndarray, length: float) -> np.ndarray:
        """Inner products as whole numbers; beyond the exact range of doubles they are summed as integers."""
        if self.longest * length < _EXACT:
            return np.rint(self.vectors @ anchor if 2 * len(rows) > len(self.vectors) else self.vectors[rows] @ anchor).astype(np.int64)[
                rows if 2 * len(rows) > len(self.vectors) else slice(None)
            ]
        whole = [int(x) for x in anchor]
        return np.array([sum(int(x) * y for x, y in zip(row, whole, strict=True)) for row in self.vectors[rows]], np.int64)


class Ranking:
    """The best rows seen so far: higher scores first, then smaller ids; the same row is listed once."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort([ids, -scores])
        scores, ids = scores[order], ids[order]
        new = np.append(True, (scores[1:] != scores[:-1]) | (ids[1:] != ids[:-1]))[: len(ids)]
        self.scores, self.ids = scores[new][: self.size], ids[new][: self.size]

    @property
    def least(self) -> float:
        """The score a further row needs to get in."""
        return float(self.scores[-1]) if len(self.scores) == self.size else -np.inf


def _buckets(rows: pa.Table) -> Iterator[tuple[Bucket, np.ndarray, np.ndarray]]:
    """Buckets of a block, longest first, with ids and labels."""
    vectors, lengths, ids, labels = _matrix(rows), rows["length"].to_numpy(), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    order = np.argsort(-lengths, kind="stable")
    for begin in range(0, len(order), BUCKET_ROWS):
        part = order[begin : begin + BUCKET_ROWS]
        yield Bucket(vectors[part], lengths[part]), ids[part], labels[part]


def best_of_own_label(anchors: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """For every anchor, the best rows of its label in a block: (anchor_id, positive_id, positive_score)."""
    buckets, vectors, lengths, labels = list(_buckets(rows)), _matrix(anchors), anchors["length"].to_numpy(), anchors["label"].to_numpy()
    found = []
    for k, anchor in enumerate(anchors["vec_id"].to_pylist()):
        best, direction = Ranking(count), vectors[k] / max(lengths[k], 1e-300)
        for bucket, ids, owners in buckets:
            near = bucket.candidates(direction, lengths[k], best.least)
            near = near[(owners[near] == labels[k]) & (ids[near] != anchor)]
            if len(near):
                best.add(bucket.scores(near, vectors[k], lengths[k]), ids[near])
        found.append((np.full(len(best.ids), anchor), best.ids, best.scores))
    return pa.table(dict(zip(["anchor_id", "positive_id", "positive_score"], map(np.concatenate, zip(*found, strict=True)), strict=True)))


def best_of_other_labels(anchors: pa.Table, rows: pa.Table, count: int, percent: int) -> pa.Table:
    """For every anchor and positive, the best rows of other labels in a block that score within the band below the positive."""
    buckets, vectors, lengths, labels = list(_buckets(rows)), _matrix(anchors), anchors["length"].to_numpy(), anchors["label"].to_numpy()
    found = []
    for k, (anchor, positives) in enumerate(zip(anchors["vec_id"].to_pylist(), anchors["positives"].to_pylist(), strict=True)):
        best, direction = [Ranking(count) for _ in positives], vectors[k] / max(lengths[k], 1e-300)
        lows = [-(-percent * p["positive_score"] // 100) for p in positives]
        for bucket, ids, owners in buckets:
            least = min((max(low, b.least) for low, b in zip(lows, best, strict=True)), default=np.inf)
            near = bucket.candidates(direction, lengths[k], least)
            near = near[owners[near] != labels[k]]
            scores = bucket.scores(near, vectors[k], lengths[k]) if len(near) else np.zeros(0, np.int64)
            for low, positive, ranking in zip(lows, positives, best, strict=True):
                inside = (scores >= low) & (scores <= positive["positive_score"])
                if inside.any():
                    ranking.add(scores[inside], ids[near[inside]])
        for positive, ranking in zip(positives, best, strict=True):
            n = len(ranking.ids)
            found.append((np.full(n, anchor), np.full(n, positive["positive_id"]), np.full(n, positive["positive_score"]), ranking.ids, ranking.scores))
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    return pa.table(dict(zip(names, map(np.concatenate, zip(*found, strict=True)), strict=True))) if found else pa.table({n: np.zeros(0, np.int64) for n in names})


def _whole_vectors(scale: float):
    """Components times ``scale``, rounded down, with the length of the result."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            flat, sizes = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale), np.diff(column.offsets.to_numpy())
            squares = np.append(0.0, flat * flat)
            ends = np.cumsum(sizes)
            lengths = np.sqrt([squares[a + 1 : b + 1].sum() for a, b in zip(ends - sizes, ends, strict=True)])
            vectors = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(flat))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("chosen"), vectors, pa.array(lengths, pa.float64()), pa.array(sizes.astype(np.int32))],
                ["vec_id", "label", "chosen", "vector", "length", "size"],
            )

    return convert


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: float = 256, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of a table (vec_id, embedding, label).

    Scores are inner products of the vectors times ``scale``, rounded down to whole numbers; ties go to the smaller id.
    An anchor's positives are its best ``positives`` other rows of the same label.  For each of them come the best
    ``negatives`` rows of other labels that score from ``percent`` percent of the positive up to the positive itself;
    there are none where the positive's score is below zero.

    Rows without a label or vector, and those with a component that is null or not finite or with a score with
    itself beyond 64 bits, take no part.  Vectors of different sizes are never compared.  Repeated rows count once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("chosen"), F.col("embedding").cast("array<double>").alias("embedding")).filter(
        finite & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    )
    whole = usable.mapInArrow(_whole_vectors(scale), "vec_id long, label long, chosen boolean, vector array<double>, length double, size int").filter(F.col("length") < 2.0**31)
    placed = with_totals_within(whole, ["size"], [F.col("length").desc(), F.col("vec_id")], {}, "place")
    rows = pin(placed.withColumn("block", F.floor((F.col("place") - 1) / BLOCK_ROWS)).drop("place"))
    # Aliases tell the anchors' columns from those of the rows that they meet.
    anchors = rows.filter("chosen").select(*[F.col(c).alias(c) for c in ("vec_id", "label", "vector", "length", "size")])
    groups = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("group")
    blocks = rows.groupBy("size").agg(F.max("block").alias("last"))
    meeting = ["size", "block", "group"]
    sides = rows.drop("chosen").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))

    def meet(of: DataFrame, compare, schema: str) -> DataFrame:
        spread = of.join(F.broadcast(blocks), "size").withColumn("group", group).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), "last"))).drop("last")
        return spread.groupBy(*meeting).cogroup(sides.groupBy(*meeting)).applyInArrow(compare, schema)

    def first(found: DataFrame, keys: list[str], score: str, number: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(number))
        return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    def own(left: pa.Table, right: pa.Table) -> pa.Table:
        return best_of_own_label(left, right, positives) if left.num_rows and right.num_rows else empty(3)

    def others(left: pa.Table, right: pa.Table) -> pa.Table:
        return best_of_other_labels(left, right, negatives, percent) if left.num_rows and right.num_rows else empty(5)

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    empty = lambda n: pa.table({name: np.zeros(0, np.int64) for name in names[:n]})
    schema = lambda n: ", ".join(f"{name} long" for name in names[:n])
    partners = pin(first(meet(anchors, own, schema(3)), ["anchor_id"], "positive_score", "positive_id", positives))
    lists = partners.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = meet(anchors.dropDuplicates(["vec_id"]).join(lists, "vec_id"), others, schema(5))
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
