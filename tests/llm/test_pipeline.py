"""Stages of the corpus pipeline on small document tables."""

import corpus_pipeline
from samples import documents


def test_one_of_two_documents_that_share_82_percent_stays(spark):
    words = [f"w{k}" for k in range(204)]
    # 200 shingles each, of which 180 are common: 180 of 220 in all.
    data = [(1, " ".join(words), "en", None, None), (2, " ".join([*words[:-20], *(f"v{k}" for k in range(20))]), "en", None, None)]
    data.append((3, " ".join(words[:102] * 2), "en", None, None))
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, documents(spark, data), "").collect()} == {1, 3}
