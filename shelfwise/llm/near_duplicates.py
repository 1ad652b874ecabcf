"""Near-duplicate documents by the overlap of their five-word shingles.

One hash function sorts a document's shingles into bins and keeps the smallest of
each; empty bins borrow from a full one chosen at random.  Documents that agree in a
band of bins fall into one bucket, and every bucket links its members to its smallest
one only, so that candidates grow with the number of documents, not of pairs.  The
groups that these stars form are then compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.texts import TextSlice, mix, rolling_sums, slices, span_hashes
from shelfwise.session import pin

SHINGLE = 5
SIMILAR_PERCENT = 85
BINS = 256
BANDS = 32
# Documents compared in one task; larger groups are split into blocks, and every two blocks meet in a task.
BLOCK = 1024

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTORS = np.random.default_rng(5).integers(1, 2**63, BINS, np.uint64) | np.uint64(1)
_ROW_SHIFT = np.uint64(52)
_BIN_SHIFT = np.uint64(44)
# For every bin, the order in which it looks for a full one to borrow from.
_LENDERS = np.argsort(np.random.default_rng(6).random((BINS, BINS)), axis=1)
SKETCH = "n_shingles long, print_a long, print_b long, buckets array<long>"


def shingle_keys(part: TextSlice) -> np.ndarray:
    """Sorted distinct shingles of all texts of a slice: the row in the top 12 bits, the shingle's hash in the others.

    Letters A-Z count as lower case.  A text of one to four words is one shingle as a whole.
    """
    starts, ends = part.segments()
    if not len(starts):
        return np.zeros(0, np.uint64)
    words = span_hashes(rolling_sums(_LOWER[part.data]), starts, ends)
    rows = part.row_of(starts).astype(np.uint64)
    counts = np.bincount(rows.astype(np.int64), minlength=part.rows)
    first = np.cumsum(counts) - counts
    few = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = counts[few].astype(np.uint64)
    for k in range(SHINGLE - 1):
        more = counts[few] > k
        whole[more] += words[first[few][more] + k] * _FACTORS[k]
    hashes, owners = mix(whole), few.astype(np.uint64)
    if len(words) >= SHINGLE:
        n = len(words) - SHINGLE + 1
        together = rows[:n] == rows[SHINGLE - 1 :]
        sums = sum(words[k : k + n] * _FACTORS[k] for k in range(SHINGLE))
        hashes, owners = np.concatenate([hashes, mix(sums[together])]), np.concatenate([owners, rows[:n][together]])
    return np.unique((hashes >> np.uint64(12)) | (owners << _ROW_SHIFT))


def signatures(keys: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest hash of every bin, borrowed where a bin is empty, for each row that has shingles; and these rows."""
    place = (keys >> _BIN_SHIFT).astype(np.int64)
    smallest = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(keys) else np.zeros(0, int)
    bins, full = np.zeros(rows * BINS, np.uint64), np.zeros(rows * BINS, bool)
    bins[place[smallest]], full[place[smallest]] = keys[smallest] & np.uint64(2**44 - 1), True
    bins, full = bins.reshape(rows, BINS), full.reshape(rows, BINS)
    present = np.flatnonzero(full.any(1))
    bins, full = bins[present], full[present]
    row, empty = np.nonzero(~full)
    for turn in range(BINS):
        if not len(row):
            break
        lender = _LENDERS[empty, turn]
        lends = full[row, lender]
        bins[row[lends], empty[lends]] = bins[row[lends], lender[lends]]
        row, empty = row[~lends], empty[~lends]
    return bins, present


def sketch(texts: pa.Array) -> pa.Array:
    """Per text: the size of its shingle set, a 128-bit print of the set, and its bucket in every band."""
    sizes, prints_a, prints_b, buckets, lengths = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0, int)]
    for part in slices(texts):
        keys = shingle_keys(part)
        edges = np.searchsorted(keys >> _ROW_SHIFT, np.arange(part.rows + 1, dtype=np.uint64))
        values = keys & np.uint64(2**52 - 1)
        for prints, factor in ((prints_a, _FACTORS[10]), (prints_b, _FACTORS[11])):
            running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values * factor), dtype=np.uint64)])
            prints.append((running[edges[1:]] - running[edges[:-1]]).view(np.int64))
        bins, present = signatures(keys, part.rows)
        bands = (bins * _FACTORS).reshape(len(bins), BANDS, BINS // BANDS).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
        buckets.append(mix(bands).view(np.int64).ravel())
        held = np.zeros(part.rows, int)
        held[present] = BANDS
        sizes.append(np.diff(edges))
        lengths.append(held)
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(sizes)), pa.array(np.concatenate(prints_a)), pa.array(np.concatenate(prints_b)),
         pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(buckets)))],
        ["n_shingles", "print_a", "print_b", "buckets"],
    )


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """The number of shingles that every two sets share, from one bit per set and shared shingle."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    column = (np.cumsum(shared) - 1)[places]
    kept = shared[places]
    owners, column = owners[kept], column[kept]
    common = np.zeros((len(sets), len(sets)), np.int32)
    width = 1 << 15
    for begin in range(0, int(shared.sum()), width):
        inside = (column >= begin) & (column < begin + width)
        held = np.zeros((len(sets), width), bool)
        held[owners[inside], column[inside] - begin] = True
        bits = np.packbits(held, axis=1)[:, : -(-min(width, int(shared.sum()) - begin) // 64) * 8].copy().view(np.uint64)
        for row in range(len(sets)):
            common[row] += np.bitwise_count(bits[row] & bits).sum(1, dtype=np.int32)
    return common


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row that links lead to."""
    labels = np.arange(len(linked))
    while True:
        lower = np.minimum(labels, np.where(linked, labels, len(labels)).min(1))
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def compare_group(group: pa.Table, percent: int = SIMILAR_PERCENT) -> pa.Table:
    """Compare all documents of a task on their full sets; each linked one is returned with the smallest it reaches."""
    group = group.sort_by("doc_id")
    ids, sets = group["doc_id"].to_numpy(), []
    for part in slices(group["text"].combine_chunks()):
        keys = shingle_keys(part)
        sets += np.split(keys & np.uint64(2**52 - 1), np.searchsorted(keys >> _ROW_SHIFT, np.arange(1, part.rows, dtype=np.uint64)))
    sizes = np.array([len(s) for s in sets])
    common = common_shingles(sets)
    labels = smallest_reachable(100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))
    moved = labels != np.arange(len(labels))
    return pa.table({"node": ids[moved], "parent": ids[labels[moved]]})


def near_duplicate_groups(documents: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id): the smallest document that links of similar sets lead to.

    Two documents are linked when they share at least ``percent`` of the shingles that either of them has.  Documents
    without words, or without an id, are linked with nothing.  Rows that repeat an id count as one document.
    """
    found = F.arrow_udf(sketch, SKETCH)("text")
    sketches = pin(documents.select("doc_id", found.alias("s")).select("doc_id", "s.*"))
    same = ["n_shingles", "print_a", "print_b"]
    copies = sketches.filter("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    led = sketches.drop("buckets").join(copies.drop("n"), same, "left").select("doc_id", "n_shingles", F.coalesce("leader", "doc_id").alias("leader"))

    # One document stands for all with the same set.
    followers = sketches.join(copies.drop("n"), same).filter("doc_id != leader").select("doc_id")
    bucketed = sketches.join(followers, "doc_id", "left_anti").select("doc_id", F.explode("buckets").alias("bucket"))
    centres = bucketed.groupBy("bucket").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")).filter("centre < last").drop("last")
    candidates = connected_components(bucketed.join(centres, "bucket").filter("doc_id != centre").select("doc_id", "centre"))

    links = confirmed_links(documents, candidates, sketches, percent)
    confirmed = connected_components(links).withColumnRenamed("node", "leader")
    return led.join(confirmed, "leader", "left").select("doc_id", "n_shingles", F.coalesce("component", "leader").alias("component_id"))


def confirmed_links(documents: DataFrame, candidates: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Links between the members of each candidate group, confirmed on the full texts.

    Sets whose sizes differ too much cannot be similar: members meet only those of their own or the next size class.
    """
    size_class = F.floor(F.log("n_shingles") / float(np.log(100 / percent) + 1e-9)).cast("int")
    members = candidates.join(sketches.select(F.col("doc_id").alias("node"), "n_shingles"), "node").select("node", "component", size_class.alias("class")).distinct()
    per_class = members.groupBy("component", "class").count()
    classes = per_class.groupBy("component").agg(F.map_from_entries(F.collect_list(F.struct("class", "count"))).alias("sizes"))
    size = lambda k: F.coalesce(F.try_element_at("sizes", k), F.lit(0))
    own, up = F.col("class"), F.col("class") + 1
    meets = F.filter(
        F.array(F.struct(own.alias("class"), (size(own) + size(own - 1)).alias("n")), F.struct(up.alias("class"), F.when(size(up) > 0, size(up) + size(own)).otherwise(0).alias("n"))),
        lambda cell: cell["n"] > 1,
    )
    blocks = F.ceil(F.col("cell.n") / BLOCK).cast("int")
    placed = (
        members.join(classes, "component")
        .select("node", "component", F.explode(meets).alias("cell"))
        .select("node", "component", F.col("cell.class").alias("class"), blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("mine"))
        .select("node", "component", "class", "mine", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(F.col("node").alias("doc_id"), F.xxhash64("component", "class", F.least("mine", "other"), F.greatest("mine", "other")).alias("task"))
    )
    texts = documents.select("doc_id", "text").join(placed, "doc_id")
    schema = "node long, parent long"
    return texts.groupBy("task").applyInArrow(lambda group: compare_group(group, percent), schema)


def near_duplicates_of_documents(documents: DataFrame) -> DataFrame:
    """Every document with its shingle count and group; ``kept`` marks the one document of each group that stays."""
    groups = near_duplicate_groups(documents)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
