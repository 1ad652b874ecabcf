"""Mixing documents of several domains so that each domain gets its share of the tokens.

A document can belong to more than one domain: a classifier learnt from labelled rows
gives it a probability for each.  Projected gradient steps then find how often every
document should be used so that the expected tokens of all domains meet their targets.
A step needs a few totals per domain from the whole collection, which also scale it so that a
handful of steps are enough; the rates themselves are worked out again from the steps wherever
they are needed and never leave their rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.language_id import logistic_bits
from shelfwise.llm.texts import TextSlice, rolling_sums, row_sums, slices, span_hashes, unit_hash
from shelfwise.session import pin

# Labelled documents to learn from, over all domains; their word hashes are what reaches Spark's driver.
TRAINING_ROWS = 4000
# Words whose presence tells most about the domain.
WORDS = 1500
LEAST_DOCUMENTS = 5
# The largest gap left between reached and wanted tokens, as a share of a domain's tokens.
CLOSE_ENOUGH = 0.02
# Steps without progress after which the targets count as out of reach.
PATIENCE = 5
# Share of a domain's tokens added to its own total when steps are scaled; keeps them short where few documents can still move.
CAUTION = 0.01
# With a limit on rates, steps after which the mix is made small enough for all domains to reach their shares.
STEPS_PER_SIZE = 3

_BREAKS = np.ones(256, bool)
_BREAKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_MARKS = _BREAKS & (np.arange(256) > 32)
_MARKS[list(b".,;:!?'\"()-")] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def distinct_words(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct lower-case words of each text, their rows, and all texts' numbers of words."""
    starts, ends = part.segments(_BREAKS)
    rows = part.row_of(starts)
    hashes = span_hashes(rolling_sums(_LOWER[part.data]), starts, ends) >> np.uint64(12)
    keys = np.unique(hashes | (rows.astype(np.uint64) << np.uint64(52)))
    return keys & np.uint64(2**52 - 1), (keys >> np.uint64(52)).astype(np.int64), np.bincount(rows, minlength=part.rows)


def shape(part: TextSlice, distinct: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Four measures from 0 to about 2 per text: share of repeated words, unusual marks per word, shortness, and 1."""
    marks = row_sums(_MARKS[part.data], part.offsets)
    many = np.maximum(words, 1)
    return np.column_stack([2 * (1 - distinct / many), np.minimum(marks / many, 2), 2 * np.exp(-words / 30), np.ones(len(words))])


@dataclass(frozen=True)
class DomainModel:
    """Domains, the hashes of telling words in order, and one linear classifier per domain."""

    domains: tuple[str, ...]
    words: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def features(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Which telling words each text has, with its shape; and its number of words."""
        hashes, rows, words = distinct_words(part)
        held = np.zeros((part.rows, len(self.words) + 4), np.float32)
        held[:, len(self.words) :] = shape(part, np.bincount(rows, minlength=part.rows), words)
        if len(self.words):
            place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = self.words[place] == hashes
            held[rows[known], place[known]] = 1
        return held, words

    def memberships(self, text: str | Column) -> Column:
        """Struct of a text's number of words and its probability for every domain, in order."""

        def predicted(texts: pa.Array) -> pa.Array:
            sizes, shares = [np.zeros(0, int)], [np.zeros((0, len(self.domains)))]
            for part in slices(texts, rows=1024):
                held, words = self.features(part)
                margins = (held @ self.weights + self.bias).astype(np.float64)
                chance = np.exp(margins - margins.max(1, keepdims=True))
                shares.append(chance / chance.sum(1, keepdims=True))
                sizes.append(words)
            flat = np.concatenate(shares)
            offsets = np.arange(len(flat) + 1, dtype=np.int32) * len(self.domains)
            return pa.StructArray.from_arrays(
                [pa.array(np.concatenate(sizes)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.ravel()))], ["tokens", "domains"]
            )

        return F.arrow_udf(predicted, "tokens long, domains array<double>")(text)


def _packed_words(texts: pa.Array) -> pa.Array:
    rows = []
    for part in slices(texts):
        hashes, owners, words = distinct_words(part)
        measures = shape(part, np.bincount(owners, minlength=part.rows), words).astype("<f8")
        for row, own in enumerate(np.split(hashes, np.searchsorted(owners, np.arange(1, part.rows)))):
            rows.append(measures[row].tobytes() + own.astype("<u8").tobytes())
    return pa.array(rows, pa.binary())


def fit_domains(documents: DataFrame, labelled: DataFrame) -> DomainModel:
    """Learn domains from texts (doc_id, text) and their labels (doc_id, domain); rows with a null teach nothing.

    About ``TRAINING_ROWS`` labels are drawn by a hash of the id, evenly over the domains, and only their texts are
    looked up.  An id counts once, with its first domain by name.  Without any labelled text there is a single domain ``all``.
    """
    present = documents.select("doc_id").distinct()
    known = labelled.groupBy("doc_id").agg(F.min("domain").alias("domain")).filter("domain is not null").join(present, "doc_id", "left_semi")
    counts = {row.domain: row["count"] for row in known.groupBy("domain").count().collect()}
    drawn = []
    if counts:
        share = F.create_map(*[F.lit(x) for d, n in counts.items() for x in (d, TRAINING_ROWS / len(counts) / n)])
        # About TRAINING_ROWS ids, whatever the number of labels.
        teachers = F.broadcast(known.filter(unit_hash("doc_id") < share[F.col("domain")]))
        taught = documents.select("doc_id", "text").join(teachers, "doc_id").groupBy("doc_id", "domain").agg(F.min("text").alias("text"))
        drawn = taught.filter("text is not null").select("domain", F.arrow_udf(_packed_words, "binary")("text").alias("x")).collect()
    if not drawn:
        return DomainModel(("all",), np.zeros(0, np.uint64), np.zeros((4, 1), np.float32), np.zeros(1, np.float32))
    drawn.sort(key=lambda row: (row.domain, bytes(row.x)))
    domains = tuple(sorted({row.domain for row in drawn}))
    measures = np.stack([np.frombuffer(row.x, "<f8", 4) for row in drawn])
    words = [np.frombuffer(row.x, "<u8", offset=32) for row in drawn]
    label = np.array([domains.index(row.domain) for row in drawn])
    vocabulary, place = np.unique(np.concatenate(words), return_inverse=True)
    owner = label[np.repeat(np.arange(len(words)), [len(w) for w in words])]
    seen = np.stack([np.bincount(place[owner == k], minlength=len(vocabulary)) for k in range(len(domains))])
    expected = seen.sum(0) * np.bincount(label)[:, None] / len(label)
    telling = np.where(seen.sum(0) >= LEAST_DOCUMENTS, ((seen - expected) ** 2 / np.maximum(expected, 1e-9)).sum(0), 0)
    chosen = np.sort(np.argsort(-telling, kind="stable")[: min(WORDS, int((telling > 0).sum()))])
    column = np.full(len(vocabulary), -1)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((len(drawn), len(chosen) + 4), np.float32)
    x[:, len(chosen) :] = measures
    rows, columns = np.repeat(np.arange(len(words)), [len(w) for w in words]), column[place]
    x[rows[columns >= 0], columns[columns >= 0]] = 1
    weights, bias = logistic_bits(x, np.where(label[:, None] == np.arange(len(domains)), 1, -1), steps=1000, rate=1.0, decay=1e-4)
    # The drawn rows are spread evenly over the domains; the collection is not.
    usual = np.log([counts[domain] / sum(counts.values()) for domain in domains]) - np.log(np.bincount(label) / len(label))
    return DomainModel(domains, vocabulary[chosen], weights, bias + usual)


def rates_after(steps: list[np.ndarray], domains: np.ndarray, most: float = np.inf) -> np.ndarray:
    """Each document's rate after the given steps, from one copy each; never below 0 or above ``most``."""
    rates = np.ones(len(domains))
    for step in steps:
        rates = np.clip(rates - domains @ step, 0, most)
    return rates


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_rates(members: DataFrame, targets: np.ndarray, available: np.ndarray, most: float = np.inf) -> tuple[list[np.ndarray], float]:
    """Steps of projected gradient descent on the squared gaps between expected and wanted domain tokens, and the gap left.

    ``members`` has (tokens, domains).  The gradient is scaled by how much the domains' tokens would change together, so a
    step closes all gaps at once unless rates hit their limits.  Ends when every gap is within ``CLOSE_ENOUGH`` of the
    domain's available tokens, or when steps no longer make the largest one smaller.  Where no rate up to ``most`` meets the
    targets, all of them are lowered in proportion, so that the shares of the mix stay as wanted.
    """
    steps: list[np.ndarray] = []
    size, least, stalled = np.maximum(available, 1), np.inf, 0
    while True:

        def totals(batches: Iterator[pa.RecordBatch], taken=tuple(steps)) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(targets) + 1, len(targets)))
            for batch in batches:
                domains, tokens = _matrix(batch.column(1), len(targets)), batch.column(0).to_numpy()
                rates = rates_after(taken, domains, most)
                sums[0] += (rates * tokens) @ domains
                sums[1:] += (domains * (tokens * (rates > 0))[:, None]).T @ domains
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "tokens"])

        found = members.select("tokens", "domains").mapInArrow(totals, "place long, tokens double").groupBy("place").agg(F.sum("tokens").alias("n")).collect()
        sums = np.zeros((len(targets) + 1, len(targets)))
        for row in found:
            sums.flat[row.place] = row.n
        reached, together = sums[0], sums[1:]
        gap = float(np.abs((reached - targets) / size).max())
        stalled = 0 if gap < 0.999 * least else stalled + 1
        least = min(gap, least)
        if gap < CLOSE_ENOUGH or stalled == PATIENCE:
            return steps, gap
        if most < np.inf and (len(steps) + 1) % STEPS_PER_SIZE == 0 and targets.any():
            targets = targets * min(1.0, (reached[targets > 0] / targets[targets > 0]).min())
        steps.append(np.linalg.solve(together + CAUTION * np.diag(size), reached - targets))


def mix_documents(documents: DataFrame, labelled: DataFrame, weights: dict[str, float], anchor: str | None) -> DataFrame:
    """Rate and number of copies of every document for a mix with the given domain weights.

    ``labelled`` has (doc_id, domain).  The size of the mix is such that the domain ``anchor`` is used once as a whole;
    domains without a weight are left out.  Without an anchor no document is used more than once, and the mix is as large as
    the scarcest domain allows.  Returns doc_id, tokens (words of the text), domains (probabilities by name),
    rate, and copies: the rate rounded up or down at random by the text's hash, but to the nearest whole number when it is
    within a tenth of one and there is an anchor.  ``largest_gap`` says how far the mix as a whole stays from its targets, as a
    share of a domain's tokens; above ``CLOSE_ENOUGH``, no rates meet them.  A null or empty text has no tokens and its rate follows from its shape alone.
    """
    model = fit_domains(documents, labelled)
    members = pin(
        documents.select("doc_id", model.memberships("text").alias("m"), (F.pmod(F.xxhash64("text", "doc_id"), F.lit(1000)) / 1000).alias("draw"))
        .select("doc_id", "draw", "m.*")
    )
    sums = members.agg(*[F.coalesce(F.sum(F.col("tokens") * F.col("domains")[k]), F.lit(0.0)).alias(f"d{k}") for k in range(len(model.domains))]).first()
    available = np.array(sums, float)
    wanted = np.array([weights.get(domain, 0.0) for domain in model.domains])
    most = np.inf if anchor else 1.0
    if anchor in model.domains:
        whole = model.domains.index(anchor)
        targets = wanted * available[whole] / wanted[whole]
    elif anchor is None and wanted.any():
        targets = wanted * (available[wanted > 0] / wanted[wanted > 0]).min()
    else:
        targets = available
    steps, gap = fit_rates(members, targets, available, most)

    def rated(domains: pa.Array) -> pa.Array:
        return pa.array(rates_after(steps, _matrix(domains, len(targets)), most))

    rate = F.arrow_udf(rated, "double")("domains")
    copies = F.floor(F.col("rate") + (0.1 + 0.8 * F.col("draw") if anchor else F.col("draw")))
    names = F.array(*[F.lit(domain) for domain in model.domains])
    return members.withColumn("rate", rate).select(
        "doc_id", "tokens", F.map_from_arrays(names, "domains").alias("domains"), "rate", copies.alias("copies"), F.lit(gap).alias("largest_gap")
    )


# Shares of the mix by domain; toxic documents have none.
TARGET_WEIGHTS = {"good": 0.9, "poor": 0.1}


def labelled_domains(labels: DataFrame) -> DataFrame:
    """The domain (doc_id, domain) that each label says: toxic, or else good or poor by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))
