"""Removal of repeated passages against a plain count of all strings."""

import random
from collections import Counter

import pytest
from samples import SCHEMA, documents, rows, sentence

from shelfwise.llm import repeated_passages
from shelfwise.llm.repeated_passages import COVERS, repeated_passages_of_documents, without_repeated_passages


def expected(texts, width):
    """Per text: removed stretches and remaining bytes."""
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[k : k + width] for d in data for k in range(len(d) - width + 1))
    for d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - width + 1):
            if seen[d[k : k + width]] > 1:
                gone[k : k + width] = b"\1" * width
        spans = [k for k in range(len(d)) if gone[k] and (k == 0 or not gone[k - 1])]
        yield [(k, (gone + b"\0").index(0, k) - k) for k in spans], bytes(b for b, g in zip(d, gone) if not g)


def test_every_distance_is_covered():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("width", [14, 130, 400])
def test_matches_a_count_of_all_strings(spark, monkeypatch, width):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 20_000)
    pick, data = random.Random(width), [row for row in rows() if row[0] != 204]
    shared = [sentence("fr", 90, k) for k in range(4)]
    for k in range(150):  # passages cut at any byte of shared ones, between words of their own
        text = "".join(sentence("en", pick.randrange(9), k * 10 + j) + pick.choice(shared)[pick.randrange(60) :][: width + pick.randrange(-3, 99)] for j in range(4))
        data.append((1000 + k, text, None, None, None))
    data += [(2000, "a" * 1500, None, None, None), (2001, "ab" * 300, None, None, None), (2002, "é" * 200, None, None, None), (None, "é" * 199, None, None, None)]
    found = {r.doc_id: ([tuple(s) for s in r.spans], bytes(r.kept)) for r in without_repeated_passages(documents(spark, data), width).collect()}
    assert found == {row[0]: result for row, result in zip(data, expected([row[1] for row in data], width))}


def test_digest_of_odd_tables(spark):
    found = {r.doc_id: r for r in repeated_passages_of_documents(documents(spark)).collect()}
    assert len(found) == len(rows())
    assert found[210].n_removed == found[210].n_bytes > 0 and found[210].n_spans == 1
    assert (found[200].n_bytes, found[200].n_removed, found[200].n_spans) == (0, 0, 0)
    assert found[200].kept_sha256 == found[210].kept_sha256 == found[201].kept_sha256
    assert repeated_passages_of_documents(spark.createDataFrame([], SCHEMA)).count() == 0
