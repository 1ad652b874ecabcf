"""Groups of similar documents and vectors against comparing every pair."""

import random
import re

import numpy as np
from samples import SCHEMA, documents, rows, sentence

from shelfwise.llm import near_duplicates, similar_vectors
from shelfwise.llm.components import connected_components


def grouped(n, linked):
    label = list(range(n))
    while True:
        lower = [min([label[k], *(label[j] for j in range(n) if linked[k][j])]) for k in range(n)]
        if lower == label:
            return label
        label = lower


def test_groups_match_a_comparison_of_all_pairs(spark):
    pick, data = random.Random(2), rows()
    for k in range(60):  # copies of three documents with more and more words changed, in chains and in stars
        words = (data[-1][1] if k % 3 == 0 and k else sentence("en", 150, k % 3)).split()
        for _ in range(k // 20):
            words[pick.randrange(len(words))] = f"w{pick.random()}"
        data.append((400 + k, " ".join(words).upper() if k % 7 == 0 else " ".join(words), "en", None, None))
    sets = []
    for _, text, *_ in data:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    linked = [[a is not b and bool(a) and 100 * len(a & b) >= 85 * len(a | b) for b in sets] for a in sets]
    expected = {data[k][0]: (len(sets[k]), data[label][0]) for k, label in enumerate(grouped(len(data), linked))}
    found = near_duplicates.near_duplicates_of_documents(documents(spark, data)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert near_duplicates.near_duplicates_of_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_blocks_of_a_large_group_all_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = sentence("de", 200, 5).split()
    data = [(k, " ".join([*base[:k], f"n{k}", *base[k + 1 :]]), "de", None, None) for k in range(30)]
    assert {r.component_id for r in near_duplicates.near_duplicates_of_documents(documents(spark, data)).collect()} == {0}


def test_components_of_chains_stars_and_nothing(spark):
    chain = [(k, k + 1) for k in range(100, 140)] + [(200, k) for k in range(150, 170)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {**{k: 100 for k in range(100, 141)}, **{k: 150 for k in [*range(150, 170), 200]}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_similar_vectors_match_all_cosines(spark):
    random = np.random.default_rng(4)
    x = random.normal(size=(400, 16)).astype(np.float32)
    x[100:200] = x[:100] + random.normal(size=(100, 16)) * 0.07
    x[200:230] = x[0]
    x[230:240] = x[1] * 3
    data = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0]), (905, [float("inf")] + [1.0] * 15)]
    found = {r.vec_id: r for r in similar_vectors.near_duplicates_of_embeddings(spark.createDataFrame(data + odd, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    assert {k: found[k].n_links for k in range(400)} == dict(enumerate(linked.sum(1)))
    assert [found[k].component_id for k in range(400)] == grouped(400, linked)
    assert all((found[k].n_links, found[k].component_id) == (0, k) for k, _ in odd)
    assert similar_vectors.near_duplicates_of_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_rows_that_repeat_an_id_stay_single_rows(spark):
    data = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.1]), (3, None), (3, None), (4, [-5.0, 1.0])]
    found = similar_vectors.near_duplicates_of_embeddings(spark.createDataFrame(data, "vec_id long, embedding array<float>")).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (3, 0, 3, True), (4, 0, 4, True)]


def test_vectors_of_every_length_are_compared(spark):
    data = [(0, [1.0, 2.0])] + [(k, [1.0, 2.0, 3.0 + k % 2 * 40]) for k in range(1, 7)] + [(k, [5.0, 1.0, 0.0, k / 100]) for k in range(7, 10)]
    found = similar_vectors.similar_vector_groups(spark.createDataFrame(data, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {0: (0, 0), **{k: (2, 2 - k % 2) for k in range(1, 7)}, **{k: (2, 7) for k in range(7, 10)}}
