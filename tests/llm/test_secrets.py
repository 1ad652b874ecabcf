"""Secrets against the rules' own expressions; all credentials are made up for the tests."""

import random
import re

import pyarrow as pa
from samples import documents

from shelfwise.llm import secret_scan
from shelfwise.llm.automaton import compile_patterns

PARTS = ["password", "='", "TOKEN", "=", ": ", "AKIA", "ABCDEFGHIJKL0123", "0123456789abcdef" * 2, "é", "\n", ",", "Secret", "api_key", "short", " ",
         "ghp_", "x" * 40, "eyJabc", ".eyJdefghijklmnop", ".", "-----BEGIN RSA ", "PRIVATE KEY-----", "xoxb-", "AIza", "sk_live_", "漢"]


def plain_spans(text):
    return sorted(
        (m.start(), number, m.end())
        for number, rule in enumerate(secret_scan.RULES)
        for m in re.finditer(rule.span.decode(), text, re.ASCII)
        if len(m[rule.group]) >= rule.least
    )


def test_spans_match_a_search_by_each_rule():
    pick = random.Random(1)
    texts = ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 40))) for _ in range(4000)]
    found = secret_scan.find_spans(secret_scan._automaton(), pa.array(texts))
    assert len(found) > 1000
    assert all(found.get(k, []) == plain_spans(text) for k, text in enumerate(texts))


def test_documents_and_masking(spark):
    data = [(1, "é password = hunter2hunter2, ok", None, None, None), (2, None, None, None, None), (3, "", None, None, None), (4, "plain", None, None, None)]
    docs = documents(spark, data)
    found = {r.doc_id: r for r in secret_scan.secrets_of_documents(docs).collect()}
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex, found[1].spans) == (1, 0, 0, "assign:2:27")
    assert found[2].base_sha256 == found[4].base_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    masked = dict(docs.select("doc_id", secret_scan.without_secrets("text")).collect())
    assert masked == {1: "é [secret], ok", 2: None, 3: "", 4: "plain"}


def test_automaton_finds_each_pattern_and_stays_small():
    automaton = compile_patterns([rb"ab+c", rb"(?:x|yz){2}"])
    import numpy as np

    for text, bits in ((b"..abbbc..", 1), (b"xyz", 2), (b"abcxx", 3), (b"ac xy", 0)):
        hits = automaton.scan(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[2]
        assert np.bitwise_or.reduce(hits, initial=0) == bits
    assert len(automaton.ends) < 12
