"""Range asymmetric numeral system for token ids, with many interleaved coders per block.

A static frequency table is shared by all blocks of a segment.  Token ``i`` of a block
belongs to coder ``i % LANES``, so one array operation codes a token of every lane.
Blocks are independent of each other; checkpoints inside a block let a reader start in
its middle, and a checksum guards each block's tokens.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 8192
BLOCK_TOKENS = 1 << 20
CHECKPOINT_STEPS = 64
PRECISION = 17
_LOWEST = np.uint64(1 << 31)
_SHIFT = np.uint64(PRECISION)
_SLOTS = np.uint64(1 << PRECISION)
_WORD = np.uint64(32)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to ``2 ** PRECISION``, at least 1 for every symbol that occurs."""
    present = counts > 0
    spare = (1 << PRECISION) - int(present.sum())
    if spare < 0:
        raise ValueError("more distinct tokens than the precision can hold")
    scaled = np.where(present, 1 + (counts.astype(np.float64) * spare / max(int(counts.sum()), 1)).astype(np.int64), 0)
    if present.any():
        scaled[np.argmax(counts)] += (1 << PRECISION) - scaled.sum()
    return scaled.astype(np.uint32)


@dataclass(frozen=True)
class Block:
    """Coded tokens: the states at the start and at each checkpoint (with its place in ``words``), and a crc32."""

    n_tokens: int
    checkpoints: list[tuple[int, int, bytes]]
    words: bytes
    crc32: int


def encode_block(ids: np.ndarray, frequencies: np.ndarray) -> Block:
    """Code up to ``BLOCK_TOKENS`` ids, from the last to the first."""
    frequency = frequencies.astype(np.uint64)
    start = np.cumsum(frequency) - frequency
    ids = ids.astype(np.int64)
    states, groups, written, checkpoints = np.full(LANES, _LOWEST), [], 0, []
    for step in range(-(-len(ids) // LANES) - 1, -1, -1):
        symbols = ids[step * LANES : (step + 1) * LANES]
        f, x = frequency.take(symbols), states[: len(symbols)]
        full = x >= f << np.uint64(63 - PRECISION)
        groups.append(x[full].astype(np.uint32))
        written += len(groups[-1])
        x = x >> (full * _WORD)
        whole = x // f
        # The quotient moves up and the remainder finds its place among the symbol's slots.
        states[: len(symbols)] = whole * (_SLOTS - f) + x + start.take(symbols)
        if step % CHECKPOINT_STEPS == 0:
            checkpoints.append((step, written, states.astype("<u8").tobytes()))
    words = np.concatenate([*reversed(groups), np.zeros(0, np.uint32)]).astype("<u4").tobytes()
    return Block(len(ids), [(step, written - before, s) for step, before, s in reversed(checkpoints)], words, zlib.crc32(ids.astype("<u4").tobytes()))


class Decoder:
    """Decodes the blocks of one segment."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.start = np.cumsum(self.frequency) - self.frequency
        # For every slot: its symbol, the symbol's frequency, and the slot's place among those of the symbol.
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)
        self.slot_frequency = np.repeat(self.frequency, frequencies)
        self.slot_place = np.arange(len(self.symbol), dtype=np.uint64) - np.repeat(self.start, frequencies)

    def decode(self, block: Block, checkpoint: int = 0) -> np.ndarray:
        """Ids from a checkpoint to the end of the block; from the first one the checksum is verified."""
        if not block.n_tokens:
            return np.zeros(0, np.uint32)
        first, at, states = block.checkpoints[checkpoint]
        states, words = np.frombuffer(states, "<u8").astype(np.uint64), np.frombuffer(block.words, "<u4").astype(np.uint64)
        ids = np.empty(block.n_tokens - first * LANES, np.uint32)
        for begin in range(0, len(ids), LANES):
            x = states[: min(LANES, len(ids) - begin)]
            slot = (x & (_SLOTS - np.uint64(1))).view(np.int64)
            ids[begin : begin + LANES] = self.symbol.take(slot)
            x = self.slot_frequency.take(slot) * (x >> _SHIFT) + self.slot_place.take(slot)
            low = np.flatnonzero(x < _LOWEST)
            x[low] = (x[low] << _WORD) | words[at : at + len(low)]
            at += len(low)
            states[: len(x)] = x
        if checkpoint == 0 and zlib.crc32(ids.astype("<u4").tobytes()) != block.crc32:
            raise ValueError("a block of tokens is damaged: its checksum differs")
        return ids
