"""Near-duplicate embeddings: all pairs of a given cosine, found with a product-quantised index.

Unit vectors lie in inverted lists around coarse centres; what remains of a vector after
its centre is coded part by part.  A query visits the lists that may hold a vector close
enough, judges the codes there by table look-ups, and compares the vectors that may pass
exactly, in double precision.  The codes' bound holds for certain; the choice of lists
misses a pair only if the two vectors differ in a direction that is one in ten thousand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.texts import unit_hash
from shelfwise.session import pin

SIMILAR = 0.95
# Vectors that the centres and codes are learnt from, and the most lists they may form.
TRAINING_ROWS = 16_384
MOST_LISTS = 1024
PARTS = 8
CODES = 64
# Members, and visitors, of one list compared in one task; longer lists are split into blocks that all meet.
BLOCK = 4096
# How far a list's border may lie from a query to be visited, in standard deviations of what a vector at the largest
# distance moves along one random direction.
BORDER_DEVIATIONS = 4.0
_SLACK = 1e-4


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The closest centre of every point."""
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)


def k_means(points: np.ndarray, k: int, random: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = points[random.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        owner = nearest(points, centres)
        order, counts = np.argsort(owner, kind="stable"), np.bincount(owner, minlength=len(centres))
        used = np.flatnonzero(counts)
        sums = np.add.reduceat(points[order], (np.cumsum(counts) - counts)[used], axis=0)
        centres[used] = sums / counts[used, None]
    return centres


@dataclass(frozen=True)
class VectorIndex:
    """Coarse centres, and for each part of the residuals its codebook."""

    centres: np.ndarray
    books: list[np.ndarray]
    radius: float

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, similar: float, seed: int = 1) -> VectorIndex:
        random = np.random.default_rng(seed)
        centres = k_means(sample, lists, random)
        rest = sample - centres[nearest(sample, centres)]
        books = [k_means(part, CODES, random) for part in np.array_split(rest, min(PARTS, sample.shape[1]), axis=1)]
        return cls(centres, books, float(np.sqrt(2 - 2 * similar)) + _SLACK)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The list and the codes of unit vectors."""
        home = nearest(vectors, self.centres)
        parts = np.array_split(vectors - self.centres[home], len(self.books), axis=1)
        return home, np.stack([nearest(part, book) for part, book in zip(parts, self.books, strict=True)], 1).astype(np.uint8)

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (vector, list) of the lists that may hold a vector within the radius.

        A vector in another list lies beyond the plane halfway between the two centres.  In many dimensions a close
        vector hardly ever differs mostly along the line to that plane, so the border may be nearer than the radius.
        """
        squares = (self.centres**2).sum(1) - 2 * vectors @ self.centres.T
        home = squares.argmin(1)
        apart = np.sqrt(np.maximum(((self.centres[:, None] - self.centres[None]) ** 2).sum(2), 1e-12))
        beyond = (squares - squares.min(1, keepdims=True)) / (2 * apart[home])
        near = beyond <= self.radius * min(1.0, BORDER_DEVIATIONS / np.sqrt(vectors.shape[1]))
        near[np.arange(len(vectors)), home] = True
        return np.nonzero(near)

    def candidates(self, number: int, visitors: np.ndarray, members: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Which members of a list may be within the radius of which visitors, by their codes and coding errors."""
        decoded = np.concatenate([book[codes[:, k]] for k, book in enumerate(self.books)], 1)
        error = np.linalg.norm(members - self.centres[number] - decoded, axis=1)
        rest = np.array_split(visitors - self.centres[number], len(self.books), axis=1)
        distances = np.zeros((len(visitors), len(members)), np.float32)
        for k, (part, book) in enumerate(zip(rest, self.books, strict=True)):
            table = ((part[:, None, :] - book[None]) ** 2).sum(2)
            distances += table[:, codes[:, k]]
        return np.sqrt(distances) <= self.radius + error + _SLACK


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)).astype(np.float32)


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def compare_list(group: pa.Table, index: VectorIndex, similar: float) -> pa.Table:
    """Exact links between the members and the visitors of a list: link counts, and links enough to connect them."""
    group = group.combine_chunks()
    number, ids, copies = group["list"][0].as_py(), group["vec_id"].to_numpy(), group["copies"].to_numpy()
    vectors, member = _vectors(group["embedding"].combine_chunks()).astype(np.float64), group["member"].to_numpy(zero_copy_only=False)
    inside, outside = np.flatnonzero(member), np.flatnonzero(~member)
    exact = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    unit, codes = exact.astype(np.float32), np.frombuffer(b"".join(group["codes"].take(pa.array(inside)).to_pylist()), np.uint8).reshape(len(inside), -1)
    nodes, parents, counts = [], [], []
    for begin in range(0, len(outside), 1024):
        rows = outside[begin : begin + 1024]
        left, right = np.nonzero(index.candidates(number, unit[rows], unit[inside], codes))
        close = np.concatenate([
            np.einsum("ij,ij->i", exact[rows[left[k : k + 65536]]], exact[inside[right[k : k + 65536]]]) >= similar for k in range(0, len(left), 65536)
        ] or [np.zeros(0, bool)])
        left, right = rows[left[close]], inside[right[close]]
        other = ids[left] != ids[right]
        counts.append(np.bincount(left[other], weights=copies[right[other]], minlength=len(ids))[rows].astype(np.int64))
        # The smallest id that links lead to, among these rows; it stands for all the links between them.
        label, changed = ids.copy(), True
        while changed:
            before = label.copy()
            np.minimum.at(label, left, before[right])
            np.minimum.at(label, right, label[left])
            changed = bool((label != before).any())
        nodes.append(ids[rows])
        parents.append(label[rows])
        linked = np.unique(right[other])
        nodes.append(ids[linked])
        parents.append(label[linked])
        counts.append(np.zeros(len(linked), np.int64))
    join = lambda arrays: np.concatenate(arrays) if arrays else np.zeros(0, np.int64)
    return pa.table({"vec_id": join(nodes), "parent": join(parents), "links": join(counts)})


def _linked(usable: DataFrame, length: int, count: int, similar: float) -> DataFrame:
    """Links and groups of ``count`` usable vectors of one length."""
    distinct = usable.groupBy("embedding").agg(F.min("vec_id").alias("leader"), F.count("*").alias("copies"))
    drawn = distinct.filter(unit_hash("embedding") < min(1.0, TRAINING_ROWS / count)).select("embedding").toArrow()
    sample = _unit(_vectors(drawn["embedding"].combine_chunks())) if drawn.num_rows else np.eye(1, length, dtype=np.float32)
    index = VectorIndex.fit(sample, int(np.clip(np.sqrt(count) / 2, 1, MOST_LISTS)), similar)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            homes, codes = index.encode(_unit(_vectors(batch.column(0))))
            extra = [pa.array(homes.astype(np.int32)), pa.array([c.tobytes() for c in codes], pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], ["embedding", "vec_id", "copies", "list", "codes"])

    stored = pin(distinct.mapInArrow(indexed, "embedding array<float>, vec_id long, copies long, list int, codes binary"))
    blocks = {row.list: -(-row["count"] // BLOCK) for row in stored.groupBy("list").count().collect()}

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1024):
                part = batch.slice(begin, 1024)
                own, ids = part.column("list").to_numpy(), part.column("vec_id").to_numpy()
                visitor, visited = index.visits(_unit(_vectors(part.column("embedding"))))
                rows, lists = np.concatenate([np.arange(len(own)), visitor]), np.concatenate([own, visited])
                member = np.arange(len(rows)) < len(own)
                split = np.array([blocks.get(int(k), 0) for k in lists])
                times = np.repeat(np.arange(len(rows)), split)
                other = np.arange(len(times)) - np.repeat(np.cumsum(split) - split, split)
                mine = ids[rows[times]] % split[times]
                task = lists[times].astype(np.int64) << 40 | np.where(member[times], mine, other) << 20 | np.where(member[times], other, mine)
                taken = part.take(pa.array(rows[times]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(task), pa.array(lists[times].astype(np.int32)), pa.array(member[times]), *(taken.column(n) for n in ("vec_id", "copies", "embedding", "codes"))],
                    ["task", "list", "member", "vec_id", "copies", "embedding", "codes"],
                )

    meetings = stored.mapInArrow(met, "task long, list int, member boolean, vec_id long, copies long, embedding array<float>, codes binary")
    found = pin(meetings.groupBy("task").applyInArrow(lambda group: compare_list(group, index, similar), "vec_id long, parent long, links long"))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "leader")
    groups = connected_components(found.filter("vec_id != parent").select("vec_id", "parent")).withColumnRenamed("node", "leader")
    leaders = distinct.join(counts, "leader", "left").join(groups, "leader", "left")
    return usable.join(leaders, "embedding").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "leader").alias("component_id")
    )


def similar_vector_groups(embeddings: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Rows (vec_id, n_links, component_id) for every row of (vec_id, embedding).

    Vectors that are null or zero, or hold a null or a value that is not finite, are linked with nothing, and others only
    with vectors of their own length.  Exact copies are compared once and count as links of each other.  Every row is a vector
    of its own, even where ids repeat; if such rows hold different vectors, each has the links of all of them.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    comparable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    usable = rows.filter(comparable)
    lengths = usable.groupBy(F.size("embedding").alias("length")).count().filter("count > 1").orderBy("length").collect()
    alone = rows.filter(~(comparable & F.coalesce(F.size("embedding").isin([row.length for row in lengths]), F.lit(False))))
    results = [alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))]
    results += [_linked(usable.filter(F.size("embedding") == row.length), row.length, row["count"], similar) for row in lengths]
    return reduce(DataFrame.unionByName, results)


def near_duplicates_of_embeddings(embeddings: DataFrame) -> DataFrame:
    """Every vector with its links and group; ``kept`` marks the one vector of each group that stays."""
    return similar_vector_groups(embeddings).withColumn("kept", F.col("vec_id") == F.col("component_id"))
