"""Whole texts of an Arrow batch as byte arrays, with segments and 64-bit hashes.

Everything here is vectorised over the bytes of many texts at once.  A batch is
worked through in slices of a few megabytes, so memory does not depend on the
batch size; a single longer text forms a slice of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

# The ASCII white space that separates words: tab to carriage return, and space.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_RANDOM = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hashes` hashes any span of ``data`` in constant time."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_RANDOM[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span; equal bytes give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(sums))[starts])


@dataclass(frozen=True)
class TextSlice:
    """Rows ``first`` to ``last`` (exclusive) of a batch: their bytes and the offset of each text."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return self.last - self.first

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The row, counted from ``first``, of sorted byte positions."""
        return np.repeat(np.arange(self.rows), np.diff(np.searchsorted(positions, self.offsets)))

    def segments(self, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of bytes that are no separators; runs end where their text ends."""
        inside = np.zeros(len(self.data) + 2, bool)
        np.logical_not(separators[self.data], out=inside[1:-1])
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        return starts, ends


def slices(texts: pa.Array, limit: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[TextSlice]:
    """Slices of a string column; null texts count as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = max(first + 1, min(last, first + rows, len(texts)))
        yield TextSlice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def unit_hash(*columns: str) -> Column:
    """A number from 0 to 1 drawn by the columns' hash, fine enough to choose a few rows of any table."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(2.0**53)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between successive offsets, zero where a row is empty."""
    sums = np.zeros(len(values) + 1, np.result_type(values, np.int64) if values.dtype.kind in "biu" else np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def symbol_table() -> np.ndarray:
    """Fold bytes to 32 symbols: white space 0, letters 1-26 in either case, digits 27, marks of a sentence 28,
    other ASCII 29, first bytes of longer characters 30 and their further bytes 31."""
    table = np.full(256, 29, np.uint8)
    table[SPACES] = 0
    for k in range(26):
        table[[65 + k, 97 + k]] = k + 1
    table[48:58] = 27
    table[list(b".,;:!?'\"()-")] = 28
    table[192:] = 30
    table[128:192] = 31
    return table


SYMBOLS = 32
SYMBOL_BITS = 5
SYMBOL_OF = symbol_table()


def windows(part: TextSlice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Code of the ``width`` symbols around every byte of every text, and the offsets of each text's codes.

    Texts are framed by ``width - 1`` spaces, so a text of n bytes has n + width - 1 windows; an empty text has none.
    """
    lengths = np.diff(part.offsets)
    pad = np.where(lengths > 0, width - 1, 0)
    offsets = np.concatenate([[0], np.cumsum(lengths + pad)])
    symbols = np.zeros(offsets[-1] + width - 1, np.uint32)
    symbols[np.arange(len(part.data)) + np.repeat(offsets[:-1] + pad - part.offsets[:-1], lengths)] = SYMBOL_OF[part.data]
    codes = np.zeros(offsets[-1], np.uint32)
    for k in range(width):
        codes <<= np.uint32(SYMBOL_BITS)
        codes |= symbols[k : k + len(codes)]
    return codes, offsets


class WindowCounts:
    """Running counts of window codes, merged whenever many distinct pieces have gathered."""

    def __init__(self, width: int):
        self.width = width
        self.codes = np.zeros(0, np.uint32)
        self.counts = np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, texts: pa.Array) -> None:
        for part in slices(texts):
            codes = np.sort(windows(part, self.width)[0])
            if len(codes):
                edges = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
                self.waiting.append((codes[edges], np.diff(np.append(edges, len(codes)))))
            if len(self.waiting) >= 16:
                self.merge()

    def merge(self) -> None:
        codes = np.concatenate([self.codes, *(c for c, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(n for _, n in self.waiting)])
        self.waiting.clear()
        if len(codes):
            order = np.argsort(codes, kind="stable")
            codes, counts = codes[order], counts[order]
            edges = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
            self.codes, self.counts = codes[edges], np.add.reduceat(counts, edges)


def count_windows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Count the windows of all texts of a task: rows (window, n), one per distinct window."""
    counts = WindowCounts(width)
    for batch in batches:
        counts.add(batch.column(0))
    counts.merge()
    yield pa.RecordBatch.from_arrays([pa.array(counts.codes.astype(np.int64)), pa.array(counts.counts)], ["window", "n"])
