"""Language-model scores: every token of a text predicted from both of its sides.

A small network reads the two tokens before and the two after a position and gives the
probability of the token between them, as three choices down a tree over all ids.  It
learns from every window of the collection, in a fixed number of rounds: in each, every task
takes training steps through its part of the round's texts, and the changes to the weights are
averaged.  A text's score is the sum of the log-probabilities of its tokens, each given its
neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import slices
from shelfwise.llm.tokens import encoder, read_vocabulary, release_encoders
from shelfwise.session import pin

VOCABULARY = "byte_bpe_50k.json"
# Stands on both sides of every text.
FRAME_ID = 50256
SIDE = 2
# Every inner node of the tree has so many branches; three choices tell 50,653 ids apart.
BRANCHES = 37
LEVELS = 3
HIDDEN = 23
# Successive tokens learnt from in one step: few at first, then twice as many each time up to the most.
FIRST_BATCH = 64
BATCH = 1 << 14
RATE = 0.1
# Weights stay within this bound, so that no exponential of their sums overflows.
MOST_WEIGHT = 3.0
# Every text belongs to one round.
ROUNDS = 4
# Tokens learnt from or scored at once, and the last text's.
LINE_TOKENS = 1 << 19
# Weights summed by one task after a round, and how many tasks sum parts of a block first.
BLOCK = 1 << 18
LANES = 64
CHANGES = "lane int, block int, n long, changes binary"
SCORES = "doc_id long, n_symbols long, log_likelihood double"


def framed(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' ids in one line with frame ids around each text, and the places of the texts' own ids."""
    places = np.arange(len(ids)) + SIDE * (1 + np.repeat(np.arange(len(lengths)), lengths))
    line = np.full(len(ids) + SIDE * (len(lengths) + 1), FRAME_ID, np.int32)
    line[places] = ids
    return line, places


class TokenNetwork:
    """One hidden layer over the embedded neighbours, and a softmax at every node of the tree."""

    SHAPES = {
        "embedding": (BRANCHES**LEVELS, HIDDEN), "sides": (2 * SIDE + 1, HIDDEN), **{f"level{k}": (BRANCHES**k, BRANCHES, HIDDEN + 1) for k in range(LEVELS)},
        # Sums of squared slopes, one for each row of weights, which set its step length.
        "embedding_squares": (BRANCHES**LEVELS,), "sides_squares": (2 * SIDE + 1,), **{f"level{k}_squares": (BRANCHES**k, BRANCHES) for k in range(LEVELS)},
    }
    SIZE = sum(int(np.prod(shape)) for shape in SHAPES.values())

    def __init__(self, weights: np.ndarray):
        self.weights, begin = weights, 0
        for name, shape in self.SHAPES.items():
            end = begin + int(np.prod(shape))
            setattr(self, name, weights[begin:end].reshape(shape))
            begin = end

    @classmethod
    def new(cls, seed: int = 1) -> TokenNetwork:
        network, random = cls(np.zeros(cls.SIZE, np.float32)), np.random.default_rng(seed)
        network.embedding[:] = random.normal(0, 0.3, network.embedding.shape)
        network.sides[:] = random.normal(1, 0.5, network.sides.shape)
        network.sides[SIDE] = 0
        return network

    def hidden(self, line: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values at the given places of a line, with a one for the bias; and the line's embedded tokens."""
        embedded, n = self.embedding[line], len(line) - 2 * SIDE
        inner = sum(embedded[k : k + n] * self.sides[k] for k in range(2 * SIDE + 1) if k != SIDE)
        values = np.ones((len(places), HIDDEN + 1), np.float32)
        values[:, :-1] = np.tanh(inner[places - SIDE])
        return values, embedded

    def choices(self, hidden: np.ndarray, tokens: np.ndarray):
        """Per level, for rows sorted by token: the nodes met, their rows' edges, unscaled chances of all branches, and the branch taken."""
        for level in range(LEVELS):
            path = tokens // BRANCHES ** (LEVELS - 1 - level)
            nodes, starts = np.unique(path // BRANCHES, return_index=True)
            edges, weights = [*starts.tolist(), len(tokens)], getattr(self, f"level{level}")
            chances = np.empty((len(tokens), BRANCHES), np.float32)
            for node, a, b in zip(nodes.tolist(), edges[:-1], edges[1:], strict=True):
                np.matmul(hidden[a:b], weights[node].T, out=chances[a:b])
            yield level, nodes, edges, np.exp(chances, out=chances), path % BRANCHES

    def log_probability(self, line: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Log-probability of the token at each of the sorted places of a line between its neighbours."""
        result = np.zeros(len(places))
        for begin in range(0, len(places), BATCH):
            part = places[begin : begin + BATCH]
            first, tokens = part[0] - SIDE, line[part]
            order, rows = np.argsort(tokens, kind="stable"), np.arange(len(part))
            hidden = self.hidden(line[first : part[-1] + SIDE + 1], part - first)[0][order]
            for *_, chances, taken in self.choices(hidden, tokens[order]):
                result[begin + order] += np.log(chances[rows, taken] / chances.sum(1))
        return result

    @staticmethod
    def _step(weights: np.ndarray, squares: np.ndarray, slopes: np.ndarray, rows=slice(None)) -> None:
        squares[rows] += np.einsum("...j,...j->...", slopes, slopes) / slopes.shape[-1]
        slopes *= (RATE / (np.sqrt(squares[rows]) + 1e-6))[..., None]
        weights[rows] = np.clip(weights[rows] - slopes, -MOST_WEIGHT, MOST_WEIGHT)

    def learn(self, line: np.ndarray, places: np.ndarray) -> None:
        """One step down the slope of the mean loss at the places of a line."""
        tokens = line[places]
        order, rows = np.argsort(tokens, kind="stable"), np.arange(len(places))
        values, embedded = self.hidden(line, places)
        hidden, back = values[order], np.zeros_like(values)
        for level, nodes, edges, chances, taken in self.choices(hidden, tokens[order]):
            # Slopes of the loss, but for each row's scale.
            scale = chances.sum(1)
            chances[rows, taken] -= scale
            scale = 1 / (scale[:, None] * len(places))
            scaled, inner, weights = hidden * scale, np.empty_like(hidden), getattr(self, f"level{level}")
            slopes = np.empty((len(nodes), BRANCHES, HIDDEN + 1), np.float32)
            for k, (node, a, b) in enumerate(zip(nodes.tolist(), edges[:-1], edges[1:], strict=True)):
                np.matmul(chances[a:b], weights[node], out=inner[a:b])
                np.matmul(chances[a:b].T, scaled[a:b], out=slopes[k])
            back += inner * scale
            self._step(weights, getattr(self, f"level{level}_squares"), slopes, nodes)
        n = len(line) - 2 * SIDE
        spread, outer = np.zeros((n, HIDDEN), np.float32), np.zeros_like(embedded)
        spread[places[order] - SIDE] = back[:, :-1] * (1 - hidden[:, :-1] ** 2)
        sides = np.zeros_like(self.sides)
        for k in range(2 * SIDE + 1):
            if k != SIDE:
                outer[k : k + n] += spread * self.sides[k]
                sides[k] = np.einsum("ij,ij->j", spread, embedded[k : k + n])
        order = np.argsort(line, kind="stable")
        touched, starts = np.unique(line[order], return_index=True)
        self._step(self.embedding, self.embedding_squares, np.add.reduceat(outer[order], starts), touched)
        self._step(self.sides, self.sides_squares, sides)


def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """A few texts at a time, so that memory does not depend on the batch size: their rows, line, places and lengths.

    The last column of the batches holds the ids.
    """
    for whole in batches:
        sizes = np.diff(whole.column(whole.num_columns - 1).offsets.to_numpy())
        cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // LINE_TOKENS)) + 1
        for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), whole.num_rows], strict=True):
            rows = whole.slice(first, last - first)
            line, places = framed(rows.column(rows.num_columns - 1).flatten().to_numpy(), sizes[first:last])
            yield rows, line, places, sizes[first:last].astype(np.int64)


def encoded(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every text, stored once: (doc_id, place, ids), with a hash that deals texts out to rounds."""

    def encode(texts: pa.Array) -> pa.Array:
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for part in slices(texts):
            found, offsets = encoder(vocabulary).encode(part)
            ids.append(found)
            lengths.append(np.diff(offsets))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))

    return pin(documents.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("place"), F.arrow_udf(encode, "array<int>")("text").alias("ids")))


def _trainer(weights: np.ndarray):
    """Function that learns from a task's texts, starting from the given weights, and returns the changes times their tokens."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        own, step, learnt = TokenNetwork(weights.copy()), FIRST_BATCH, 0
        for _, line, places, _ in lines(batches):
            begin = 0
            while begin < len(places):
                part = places[begin : begin + step]
                first = part[0] - SIDE
                own.learn(line[first : part[-1] + SIDE + 1], part - first)
                begin, step = begin + step, min(2 * step, BATCH)
            learnt += len(places)
        if learnt:
            changes, lane = (own.weights - weights) * np.float32(learnt), TaskContext.get().partitionId() % LANES
            for block, begin in enumerate(range(0, len(changes), BLOCK)):
                yield _change(lane, block, learnt, changes[begin : begin + BLOCK])

    return train


def _change(lane: int, block: int, n: int, changes: np.ndarray) -> pa.RecordBatch:
    values = [pa.array([lane], pa.int32()), pa.array([block], pa.int32()), pa.array([n], pa.int64()), pa.array([changes.astype(np.float32).tobytes()], pa.binary())]
    return pa.RecordBatch.from_arrays(values, ["lane", "block", "n", "changes"])


def _sum_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over successive rows of the same lane and block; they all go to lane 0.  Holds one sum at a time."""
    key, n, total = None, 0, np.zeros(0)
    for batch in batches:
        for lane, block, tokens, changes in zip(*batch.columns, strict=True):
            if (lane, block) != key:
                if key:
                    yield _change(0, key[1].as_py(), n, total)
                key, n, total = (lane, block), 0, np.zeros(len(changes.as_buffer()) // 4)
            n, total = n + tokens.as_py(), total + np.frombuffer(changes.as_buffer(), np.float32)
    if key:
        yield _change(0, key[1].as_py(), n, total)


def fit(texts: DataFrame) -> TokenNetwork:
    """Train the network on every window of the texts of :func:`encoded`; the schedule is the same for every collection.

    With no token at all, the untrained network is returned.
    """
    network, by_block = TokenNetwork.new(), ["lane", "block"]
    for turn in range(ROUNDS):
        changed = texts.filter(F.pmod("place", F.lit(ROUNDS)) == turn).select("ids").mapInArrow(_trainer(network.weights), CHANGES)
        for _ in range(2):  # within the lanes, then over them
            changed = changed.repartition(*by_block).sortWithinPartitions(*by_block).mapInArrow(_sum_changes, CHANGES)
        found = changed.toArrow().sort_by("block")
        if found.num_rows:
            total = np.frombuffer(b"".join(found["changes"].to_pylist()), np.float32)
            network = TokenNetwork(network.weights + total / np.float32(found["n"][0].as_py()))
    return network


def score(texts: DataFrame, network: TokenNetwork) -> DataFrame:
    """Rows ``SCORES`` of the texts of :func:`encoded`; a null or empty text has no tokens and a sum of 0."""
    weights = network.weights

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        own = TokenNetwork(weights)
        for rows, line, places, lengths in lines(batches):
            running, ends = np.concatenate([[0.0], np.cumsum(own.log_probability(line, places))]), np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(lengths), pa.array(running[ends] - running[ends - lengths])], ["doc_id", "n_symbols", "log_likelihood"])

    return texts.select("doc_id", "ids").mapInArrow(scores, SCORES)


def score_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pseudo-log-likelihood of every document, in total and per token (null for a text without tokens).

    ``n_symbols`` is the text's number of tokens.  ``vocabulary`` is the content of a tokenizer file
    with ids below ``BRANCHES ** LEVELS``.
    """
    texts = encoded(documents, vocabulary or read_vocabulary(VOCABULARY))
    found = score(texts, fit(texts))
    return found.withColumn("mean_log_likelihood", F.when(F.col("n_symbols") > 0, F.col("log_likelihood") / F.col("n_symbols")))
