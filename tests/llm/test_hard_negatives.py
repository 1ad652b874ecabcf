"""Mined negatives against scoring every pair."""

import math

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, length string"


def all_pairs(data):
    rows = [(i, label, np.floor(256 * np.array(v, float))) for i, v, label, _ in data if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    expected = set()
    for anchor, label, vector in rows:
        if anchor % 10 == 0:
            scored = sorted({(-int(v @ vector), i, own) for i, own, v in rows if len(v) == len(vector)})
            for score, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
                near = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
                expected |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return expected


def test_negatives_match_all_pairs(spark, monkeypatch):
    for name, value in (("BLOCK_ROWS", 70), ("BLOCK_ANCHORS", 9), ("BUCKET_ROWS", 16)):
        monkeypatch.setattr(mining, name, value)
    random = np.random.default_rng(8)
    centres = random.normal(size=(12, 10))
    data = [(k, (centres[k % 12] * random.uniform(0.5, 2) + random.normal(size=10) * 0.2).astype(np.float32).tolist(), k % 4, "x") for k in range(300)]
    data += [(400 + k, data[20][1], k % 2, None) for k in range(20)] + [data[20], data[7]]  # ties and repeated rows
    data += [(500, None, 1, None), (510, [None] * 10, 1, None), (520, [float("nan")] * 10, 1, None), (530, data[1][1], None, None), (540, [0.0] * 10, 1, None)]
    data += [(600 + k, [1.0, k / 9], k % 3, None) for k in range(11)] + [(700, [], 1, None), (701, [], 2, None)]
    found = mining.hard_negatives(spark.createDataFrame(data, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(all_pairs(data))


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 1, None)], SCHEMA)
    assert mining.hard_negatives(table, F.col("vec_id") < 0).count() == 0
    assert mining.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_scores_beyond_the_exact_range_of_doubles(spark):
    data = [(0, [2.0**22, 1.0], 1, None), (1, [2.0**22, 3.0], 1, None), (2, [2.0**22, 2.0], 2, None), (3, [2.0**22, 4.0], 2, None)]
    found = mining.hard_negatives(spark.createDataFrame(data, SCHEMA), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == sorted(r for r in {(0, 1, 1, 2, 2**60 + 3 * 2**16, 2**60 + 2 * 2**16)})
