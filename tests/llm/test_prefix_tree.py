"""The tree of shared beginnings against one built turn by turn in plain Python."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise.llm.prefix_tree import numbered_turns, prefix_tree, subtree_sums

SCHEMA = "conv_id long, turn long, role string, text string, part string, depth long"


def conversations():
    """Chat turns made up for the test; the columns ``part`` and ``depth`` clash with names used inside the library."""
    talk = {c: [("user", "hello"), ("assistant", f"answer {c % 3}"), ("user", f"more {c % 2}")][: c % 4] + [("user", "x" * c)] * (c % 3) for c in range(40)}
    talk[50] = [("user", "hello"), *[("user", f"turn {k}") for k in range(150)]]
    talk[51] = talk[50][:100] + [("user", "another way")] + talk[50][101:]
    talk |= {60 + k: talk[50][:60] for k in range(15)}
    rows = [(c, t, role, text, "p", 1) for c, turns in talk.items() for t, (role, text) in enumerate(turns)]
    odd = [(90, None, "user", None, None, None), (90, 1, None, "", "", 1), (91, None, "user", "", None, None), (91, 1, "", "", None, None), (92, 3, "b", "2", None, 0), (92, 3, "a", "9", None, 0), (92, 3, "a", "9", None, 0)]
    talk |= {90: [("user", ""), ("", "")], 91: [("user", ""), ("", "")], 92: [("a", "9"), ("a", "9"), ("b", "2")]}
    return rows + odd, talk


def plain_tree(talk):
    members = defaultdict(list)
    for c in sorted(talk):
        for d in range(len(talk[c]) + 1):
            members[tuple(talk[c][:d])].append(c)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, of in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(of) - 1) * len(path[-1][1].encode()) if path else 0
    nodes = {(of[0], len(p), members[p[:-1]][0] if p else None, len(of), children[p], leaves[p], saved[p]) for p, of in members.items()}
    return nodes, {(members[tuple(turns)][0], len(turns), c) for c, turns in talk.items()}


@pytest.mark.parametrize("task_weight", [200_000, 60])
def test_tree_matches_a_plain_one_however_components_are_split(spark, task_weight):
    rows, talk = conversations()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    everyone = spark.createDataFrame([(c,) for c in talk], "conv_id long")
    tree, ends = prefix_tree(numbered_turns(table), everyone, task_weight)
    nodes, last = plain_tree(talk)
    assert sorted(map(tuple, tree.collect()), key=str) == sorted(nodes, key=str)
    assert sorted(map(tuple, ends.collect())) == sorted(last)


def test_tree_of_nothing_and_of_conversations_without_turns(spark):
    none = numbered_turns(spark.createDataFrame([], SCHEMA))
    tree, ends = prefix_tree(none, spark.createDataFrame([], "conv_id long"))
    assert (tree.count(), ends.count()) == (0, 0)
    tree, ends = prefix_tree(none, spark.createDataFrame([(4,), (3,)], "conv_id long"))
    assert [tuple(r) for r in tree.collect()] == [(3, 0, None, 2, 0, 1, 0)]
    assert sorted(map(tuple, ends.collect())) == [(3, 0, 3), (3, 0, 4)]


def test_subtree_sums_of_random_forests_and_chains():
    random = np.random.default_rng(3)
    for n, reach in ((1, 1), (200, 200), (200, 1), (300, 3)):
        parent = np.array([-1] + [random.integers(max(0, k - reach), k) if k % 50 else -1 for k in range(1, n)])
        depth, values = np.ones(n, int), random.integers(0, 9, (n, 2))
        for k in range(n):
            depth[k] += depth[parent[k]] if parent[k] >= 0 else 0
        weight, expected = np.ones(n, int), values.copy()
        for k in range(n - 1, 0, -1):
            if parent[k] >= 0:
                weight[parent[k]] += weight[k]
                expected[parent[k]] += expected[k]
        assert (subtree_sums(parent, depth, weight, values) == expected).all()
