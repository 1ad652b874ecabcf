"""Domain mixing on texts with planted words; the insults are made up for the tests."""

import numpy as np
import pytest
from samples import SCHEMA, documents, rows, sentence

from shelfwise.llm import mixing


def test_mix_meets_its_targets_and_leaves_out_toxic_texts(spark):
    data = []
    for k in range(600):
        kind = "toxic" if k % 10 == 0 else "poor" if k % 5 == 1 else "good"
        words = sentence("en", 120, k).split()
        words = words[:5] * 24 if kind == "poor" else [*words[:60], "numskull", *words[60:], "blockhead"] if kind == "toxic" else words
        data.append((1000 + k, " ".join(words), kind, None, None))
    docs = documents(spark, data + [r for r in rows() if r[0] in (200, 201)])
    labelled = docs.filter("doc_id BETWEEN 1000 AND 1299").selectExpr("doc_id", "lang AS domain")
    found = {r.doc_id: r for r in mixing.mix_documents(docs, labelled, {"good": 0.9, "poor": 0.1}, "good").collect()}
    kinds = {k: kind for k, _, kind, *_ in data}
    assert all(found[k].copies == 0 for k, kind in kinds.items() if kind == "toxic")
    assert all(found[k].copies == 1 for k, kind in kinds.items() if kind == "good")
    totals = {name: sum(found[k].tokens * found[k].rate * found[k].domains[name] for k in kinds) for name in ("good", "poor", "toxic")}
    assert abs(totals["poor"] / totals["good"] - 1 / 9) < 0.02 and totals["toxic"] < 0.02 * totals["good"]
    assert found[200].tokens == found[201].tokens == 0


@pytest.mark.parametrize("anchor", ["good", None])
def test_scarce_domains_get_their_share(spark, anchor):
    kinds = {k: "poor" if k % 50 == 1 else "good" for k in range(1000)}
    data = [(k, " ".join(sentence("en", 120, k).split()[:5] * 24 if kind == "poor" else sentence("en", 120, k).split()), kind, None, None) for k, kind in kinds.items()]
    docs = documents(spark, data)
    found = mixing.mix_documents(docs, docs.selectExpr("doc_id", "lang AS domain"), {"good": 0.9, "poor": 0.1}, anchor).collect()
    used = {kind: sum(r.tokens * r.rate for r in found if kinds[r.doc_id] == kind) for kind in ("good", "poor")}
    copies = {kind: sum(r.tokens * r.copies for r in found if kinds[r.doc_id] == kind) for kind in ("good", "poor")}
    assert abs(used["poor"] / used["good"] - 1 / 9) < 0.01 and abs(copies["poor"] / copies["good"] - 1 / 9) < 0.04
    assert anchor or max(r.copies for r in found) == 1 and used["poor"] > 0.9 * 20 * 120


def test_few_steps_close_all_gaps_and_targets_out_of_reach_are_reported(spark):
    random = np.random.default_rng(2)
    shares = np.concatenate([random.dirichlet([9, 0.5, 0.1], 900), random.dirichlet([0.1, 0.1, 5], 100)])
    members = spark.createDataFrame([(int(n), d.tolist()) for n, d in zip(random.integers(1, 900, 1000), shares)], "tokens long, domains array<double>")
    tokens = np.array([r.tokens for r in members.collect()])
    steps, gap = mixing.fit_rates(members, np.array([0.9, 0.1, 0.0]) * (tokens @ shares)[0], tokens @ shares)
    reached = (mixing.rates_after(steps, shares) * tokens) @ shares
    assert gap < mixing.CLOSE_ENOUGH and len(steps) < 20 and abs(reached[1] / reached[0] - 1 / 9) < 0.02
    alike = spark.createDataFrame([(10, [0.5, 0.5])] * 20, "tokens long, domains array<double>")
    assert mixing.fit_rates(alike, np.array([100.0, 0.0]), np.array([100.0, 100.0]))[1] > 0.3


def test_no_labels_and_no_rows(spark):
    docs = documents(spark)
    found = mixing.mix_documents(docs, docs.filter("false").selectExpr("doc_id", "lang AS domain"), {"good": 1.0}, "good")
    assert {r.copies for r in found.collect()} == {1}
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_documents(empty, docs.selectExpr("doc_id", "lang AS domain"), {"en": 1.0}, "en").count() == 0


def test_labels_with_nulls_repeats_or_without_a_text(spark):
    docs = documents(spark)
    labels = spark.createDataFrame(
        [(0, "en"), (0, "en"), (0, None), (1, "fr"), (200, "en"), (None, "fr"), (999, "xx"), (210, "fr")], "doc_id long, domain string"
    )
    assert mixing.fit_domains(docs, labels).domains == ("en", "fr")
    assert mixing.fit_domains(docs, labels.filter("doc_id in (200, 999)")).domains == ("all",)
