"""Token ids of whole texts, encoding every distinct word only once per Python worker.

Texts are cut into pieces at places that no token of the supported vocabularies
crosses: after a letter before an ASCII character that is none, and before white
space.  Special tokens of the vocabulary, such as <|endoftext|>, are pieces of their own.
The tokenizers library encodes each new piece; known ones are looked up by hash.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa

from shelfwise.llm.texts import SPACES, TextSlice, rolling_sums, slices, span_hashes

SLOTS = 1 << 21
MOST_PIECES = 1_000_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_OTHER_ASCII = np.arange(256) < 128
_OTHER_ASCII &= ~_LETTER
_VISIBLE = (np.arange(256) > 32) & (np.arange(256) < 127)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SAME = np.arange(256, dtype=np.uint8)
_SPECIAL = np.uint64(0xD6E8FEB86659FD93)


# One word of Latin letters, maybe after a space: a single token sequence in every supported vocabulary.
_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")


def byte_characters() -> dict[int, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: 256 + k for k, byte in enumerate(others)}


_BYTE_CHARACTERS = byte_characters()


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` as text, from ``folder`` or else from the one in the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def special_spans(part: TextSlice, special: re.Pattern | None) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every special token in the texts of a slice."""
    spans = []
    if special:
        whole, place = part.data.tobytes(), 0
        while found := special.search(whole, place):
            # What begins in one text and ends in the next is no token, but one may begin within it.
            inside = part.offsets[np.searchsorted(part.offsets, found.start(), "right")] >= found.end()
            place = found.end() if inside else found.start() + 1
            if inside:
                spans.append(found.span())
    return tuple(np.array(spans, np.int64).reshape(-1, 2).T)


def piece_edges(part: TextSlice, special: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Sorted byte positions that start a piece, with every text's start and the end of the last text."""
    data = part.data
    before, after = data[:-1], data[1:]
    # Letters from À to ÿ are C3 and a second byte; the signs × and ÷ among them are none.
    accented = np.zeros(len(before), bool)
    accented[1:] = (data[:-2] == 0xC3) & (before[1:] >= 0x80) & (before[1:] != 0x97) & (before[1:] != 0xB7)
    letter = _LETTER[before] | accented
    cut = (letter & _OTHER_ASCII[after]) | ((letter | _VISIBLE[before]) & SPACES[after])
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = cut
    for begin, end in zip(*special, strict=True):
        starts[begin:end] = False
        starts[[begin, end]] = True
    starts[part.offsets] = True
    starts[-1] = True
    return np.flatnonzero(starts)


class Encoder:
    """Encodes texts with one vocabulary and remembers the ids of pieces."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        special = [re.escape(token.content.encode()) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(special)) if special else None
        self.model = self.tokenizer.model
        self.lower = self.tokenizer.normalizer is not None and '"Lowercase"' in vocabulary
        self.fold = _LOWER if self.lower else _SAME
        self.forget()

    def forget(self) -> None:
        self.hashes, self.entries = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32)
        self.ids, self.starts = np.zeros(1 << 20, np.uint32), np.zeros(MOST_PIECES + 1, np.int64)
        self.known = 0

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece; single words go straight to the vocabulary's merges, which is several times faster."""
        if not _WORD.fullmatch(piece):
            return self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids
        if self.lower:
            piece = piece.strip().decode().lower().encode()
        return [token.id for token in self.model.tokenize(piece.decode("latin-1").translate(_BYTE_CHARACTERS))]

    def learn(self, pieces: list[bytes]) -> np.ndarray:
        """Encode new pieces; returns their entry numbers."""
        ids = [self.encode_piece(piece) for piece in pieces]
        flat = np.fromiter((i for piece in ids for i in piece), np.uint32)
        begin, first = self.starts[self.known], self.known
        while begin + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[begin : begin + len(flat)] = flat
        if first + len(ids) >= len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros(len(ids), np.int64)])
        self.starts[first + 1 : first + len(ids) + 1] = begin + np.cumsum([len(i) for i in ids])
        self.known += len(ids)
        return np.arange(first, self.known, dtype=np.int32)

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, and the offset of each text's ids."""
        special = special_spans(part, self.special)
        edges = piece_edges(part, special)
        starts, ends = edges[:-1], edges[1:]
        if not len(part.data):
            return np.zeros(0, np.uint32), np.zeros(part.rows + 1, np.int64)
        if self.known > MOST_PIECES:
            self.forget()
        hashes = span_hashes(rolling_sums(self.fold[part.data]), starts, ends)
        # In other case, the same letters are ordinary text.
        hashes[np.searchsorted(starts, special[0])] ^= _SPECIAL
        slots = (hashes >> np.uint64(43)).astype(np.int64)
        entries = self.entries[slots]
        missing = np.flatnonzero(self.hashes[slots] != hashes)
        if len(missing):
            new, example, place = np.unique(hashes[missing], return_index=True, return_inverse=True)
            whole = part.data.tobytes()
            learnt = self.learn([whole[starts[k] : ends[k]] for k in missing[example]])
            entries[missing] = learnt[place]
            self.hashes[slots[missing[example]]], self.entries[slots[missing[example]]] = new, learnt
        lengths = self.starts[entries + 1] - self.starts[entries]
        after = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[entries] - after[:-1], lengths) + np.arange(after[-1])]
        return ids, after[np.searchsorted(starts, part.offsets)]


_encoders: dict[int, Encoder] = {}


def encoder(vocabulary: str) -> Encoder:
    """The worker's encoder for a vocabulary; one is kept at a time."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]


def release_encoders() -> None:
    """Free the worker's vocabulary and known pieces, for tasks that come after the encoding."""
    _encoders.clear()
    pa.default_memory_pool().release_unused()


def encoded_texts(vocabulary: str, texts: pa.Array, end_id: int):
    """Yield (row, ids) for every text in order, with ``end_id`` appended; null and empty texts are just that id."""
    own = encoder(vocabulary)
    for part in slices(texts):
        ids, offsets = own.encode(part)
        closed = np.insert(ids, offsets[1:], np.uint32(end_id))
        offsets = offsets + np.arange(len(offsets))
        for row in range(part.rows):
            yield part.first + row, closed[offsets[row] : offsets[row + 1]]
