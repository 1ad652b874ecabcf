"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  One binary classifier per bit reads the
text's byte trigrams; the language whose codeword costs the least logistic loss
wins, so a few wrong bits are corrected by the others.  Texts whose two best
codewords cost nearly the same are flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import TextSlice, row_sums, slices, unit_hash

FEATURES = 4096
# Labelled texts to learn from, over all languages; their trigram counts are what reaches Spark's driver.
TRAINING_ROWS = 2000
# Below this share of the two best codewords' weight, the best one is called ambiguous.
CLEAR_SHARE = 0.6
UNDETERMINED = "und"
PREDICTION = "lang string, score double, ambiguous boolean"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True


def trigram_features(part: TextSlice) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams: one unit row per text."""
    low = np.concatenate([_LOWER[part.data], np.full(2, 32, np.uint32)])
    codes = low[:-2] * np.uint32(0x9E3779B1) + low[1:-1] * np.uint32(0x85EBCA77) + low[2:] * np.uint32(0xC2B2AE3D)
    codes = (codes ^ (codes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    keys = np.repeat(np.arange(part.rows) * FEATURES, np.diff(part.offsets)) + (codes >> np.uint32(20))
    counts = np.bincount(keys, minlength=part.rows * FEATURES).reshape(part.rows, FEATURES)
    return np.sqrt(counts / np.maximum(np.diff(part.offsets), 1)[:, None]).astype(np.float32)


def codewords(n_languages: int, seed: int = 1) -> np.ndarray:
    """A row of +1 and -1 per language, as far apart as possible.

    Up to five languages every distinct split of the languages is a bit; beyond that, the best of many random codes.
    """
    if n_languages <= 5:
        splits = np.arange(1, max(2, 2 ** (n_languages - 1)))
        return np.where((splits[None, :] >> np.arange(n_languages)[:, None]) & 1, -1, 1)
    bits = 12 * int(np.ceil(np.log2(n_languages)))
    draws = np.random.default_rng(seed).choice([-1, 1], (200, n_languages, bits))
    nearest = [bits - (code @ code.T - 2 * bits * np.eye(n_languages)).max() for code in draws]
    return draws[int(np.argmax(nearest))]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, and one linear classifier per bit."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Language, score and ambiguity of every whole text."""
        best, score, clear = [], [], []
        for part in slices(texts, rows=256):
            margins = trigram_features(part) @ self.weights + self.bias
            loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None, :, :]).sum(2)
            share = np.exp(loss.min(1, keepdims=True) - loss)
            top = np.sort(share, 1)[:, -2:]
            best.append(loss.argmin(1))
            score.append(1 / share.sum(1))
            clear.append(top[:, -1] >= CLEAR_SHARE * top.sum(1) if len(self.languages) > 1 else np.ones(part.rows, bool))
        lettered = has_letter(texts)
        languages = np.array([*self.languages, UNDETERMINED], object)
        picked = np.where(lettered, np.concatenate(best or [np.zeros(0, int)]), len(self.languages))
        return pa.StructArray.from_arrays(
            [
                pa.array(languages[picked], pa.string()),
                pa.array(np.where(lettered, np.concatenate(score or [np.zeros(0)]), 0.0), pa.float64()),
                pa.array(lettered & ~np.concatenate(clear or [np.zeros(0, bool)])),
            ],
            ["lang", "score", "ambiguous"],
        )


def has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    found = np.zeros(len(texts), bool)
    for part in slices(texts):
        found[part.first : part.last] = row_sums(_LETTERS[part.data], part.offsets) > 0
    for row in np.flatnonzero(~found):
        found[row] = any(c.isalpha() for c in texts[int(row)].as_py() or "")
    return found


def fit(examples: DataFrame, seed: int = 1) -> LanguageModel:
    """Learn from rows (text, lang); rows without text or language teach nothing.

    About ``TRAINING_ROWS`` rows are drawn, evenly over the languages and by a hash of the text, so that the same
    rows always give the same model.  With no labelled row, every text is undetermined.
    """
    known = examples.filter("text is not null and lang is not null").select("text", "lang")
    sizes = {r.lang: r["count"] for r in examples.filter("lang is not null").groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, TRAINING_ROWS / len(languages) / sizes[k])]) if languages else None
    drawn = []
    if languages:
        features = F.arrow_udf(_packed_features, "binary")
        drawn = known.filter(unit_hash("text") < share[F.col("lang")]).distinct().select("lang", features("text").alias("x")).collect()
    drawn.sort(key=lambda r: (r.lang, bytes(r.x)))
    languages = tuple(sorted({r.lang for r in drawn}))
    if not drawn:
        return LanguageModel((UNDETERMINED,), np.ones((1, 1)), np.zeros((FEATURES, 1), np.float32), np.ones(1))
    x = np.stack([np.frombuffer(r.x, np.float16) for r in drawn]).astype(np.float32)
    codes = codewords(len(languages), seed)
    targets = codes[[languages.index(r.lang) for r in drawn]]
    return LanguageModel(languages, codes, *logistic_bits(x, targets))


def _packed_features(texts: pa.Array) -> pa.Array:
    rows = [row.tobytes() for part in slices(texts, rows=256) for row in trigram_features(part).astype(np.float16)]
    return pa.array(rows, pa.binary())


def logistic_bits(x: np.ndarray, targets: np.ndarray, steps: int = 300, rate: float = 20.0, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """One logistic classifier per column of +1/-1 targets, by accelerated gradient descent."""
    weights = np.zeros((x.shape[1], targets.shape[1]), np.float32)
    bias = np.zeros(targets.shape[1], np.float32)
    speed, bias_speed = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):
        margins = (x @ weights + bias) * targets
        pull = (-targets / (1 + np.exp(np.clip(margins, -30, 30))) / len(x)).astype(np.float32)
        speed = 0.9 * speed - 0.1 * rate * (x.T @ pull + decay * weights)
        bias_speed = 0.9 * bias_speed - 0.1 * pull.sum(0)
        weights, bias = weights + speed, bias + bias_speed
    return weights, bias


def identify(model: LanguageModel) -> Callable[[str], Column]:
    """Column function: ``identify(model)("text")`` gives struct(lang, score, ambiguous).

    Spark would run a deterministic function once for each use of its column, in a Python process each.
    """
    return F.arrow_udf(model.predict, PREDICTION).asNondeterministic()


def documents_by_language(documents: DataFrame) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones.

    Documents whose crc32 of the id leaves 2 modulo 4 are held out of training.  A null text, an empty one or one
    without any letter is ``und`` with score 0.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(F.lit(2))
    model = fit(documents.filter(~held_out))
    found = identify(model)("text")
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"
    )
