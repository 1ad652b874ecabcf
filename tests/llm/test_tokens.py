"""Token files and packing: exact round trips against the tokenizers library."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from samples import SCHEMA, documents, rows
from tokenizers import Tokenizer

from shelfwise.llm import packing, range_coder, token_files
from shelfwise.llm.tokens import encoded_texts, read_vocabulary

ODD = "It's 'stuff' don't!  a\n\n b\t c é÷x ×é  Émile's x　y é áb 12ab34 <|endoftext|> ﬁ Σας 漢字 of.  x "


def expected_ids(name, end_id, data):
    tokenizer = Tokenizer.from_str(read_vocabulary(name))
    return {k: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4") for k, text, *_ in data}


@pytest.mark.parametrize("name", [token_files.VOCABULARY, packing.VOCABULARY])
def test_special_tokens_in_a_text_are_single_ids_in_their_exact_case_only(name):
    texts = ["a log <|endoftext|> line", "a log <|ENDOFTEXT|> line", "x<|endoftext|><|startoftext|>y  <|endoftext|>", "cut <|endof", "text|> here", "<|endof<|endoftext|>", ""]
    tokenizer, vocabulary = Tokenizer.from_str(read_vocabulary(name)), read_vocabulary(name)
    for order in (texts, texts[::-1]):
        found = [ids.tolist() for _, ids in encoded_texts(vocabulary, pa.array(order), 7)]
        assert found == [[*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in order]


def test_token_files_return_all_ids_in_document_order(spark):
    data = rows() + [(-5, ODD, None, None, None)]
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_files_of_documents(documents(spark, data)).collect()}
    start, wanted = 0, {}
    for k, ids in sorted(expected_ids(token_files.VOCABULARY, token_files.END_ID, data).items()):
        wanted[k] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert found == wanted
    assert token_files.token_files_of_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_blocks_decode_from_checkpoints_and_notice_damage():
    ids = (np.random.default_rng(1).zipf(1.2, range_coder.LANES * 130 + 17) % 50_000).astype(np.uint32)
    frequencies = range_coder.scaled_frequencies(np.bincount(ids))
    block, decoder = range_coder.encode_block(ids, frequencies), range_coder.Decoder(frequencies)
    assert (decoder.decode(block) == ids).all()
    for number, (step, _, _) in enumerate(block.checkpoints):
        assert (decoder.decode(block, number) == ids[step * range_coder.LANES :]).all()
    damaged = range_coder.Block(block.n_tokens, block.checkpoints, block.words[:-4] + b"\x01\x02\x03\x04", block.crc32)
    with pytest.raises(ValueError, match="damaged"):
        decoder.decode(damaged)


def test_packing_places_every_token_once(spark):
    data = rows() + [(-5, ODD, None, None, None)]
    found = packing.pack_documents(documents(spark, data)).collect()
    pieces = {(k, n): (n * 2048, len(part), zlib.crc32(part.tobytes())) for k, ids in expected_ids(packing.VOCABULARY, 0, data).items()
              for n, part in enumerate(ids[s : s + 2048] for s in range(0, len(ids), 2048))}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == pieces and len(found) == len(pieces)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(spans)])]
        assert [offset for offset, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 2048
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_two_pieces_replace_the_shortest_when_they_fit_better():
    # Greedy takes 6 and 3 of 10; 2 and 2 fill the gap that the 3 leaves.
    assert packing.best_two_fit({6: 1, 3: 1, 2: 2}, 10)[0] == ([6, 2, 2], 1)
    counts = dict(zip(*np.unique(np.random.default_rng(2).integers(1, 400, 5000), return_counts=True), strict=True))
    plan = packing.best_two_fit({int(k): int(n) for k, n in counts.items()}, 2048)
    used = {}
    for lengths, times in plan:
        for length in lengths:
            used[length] = used.get(length, 0) + times
    assert used == counts and sum(n for _, n in plan) <= 1.005 * sum(k * n for k, n in counts.items()) / 2048 + 1
