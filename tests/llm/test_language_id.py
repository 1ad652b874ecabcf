from samples import SCHEMA, documents, rows

from shelfwise.llm import language_id


def test_held_out_documents_are_recognised_and_odd_ones_are_undetermined(spark):
    found = {r.doc_id: r for r in language_id.documents_by_language(documents(spark)).collect()}
    assert len(found) == len(rows())
    held = [(found[r[0]].lang_pred, r[2]) for r in rows()[:90] if found[r[0]].held_out]
    assert len(held) > 10 and all(a == b for a, b in held)
    assert [found[k].lang_pred for k in (200, 201, 202, 203)] == ["und"] * 4
    assert found[205].lang_pred != "und" and all(0 <= r.score <= 1 for r in found.values())


def test_no_labels_and_no_rows(spark):
    unlabelled = documents(spark, [(1, "some text", None, None, None)])
    assert language_id.documents_by_language(unlabelled).collect()[0].lang_pred == "und"
    assert language_id.documents_by_language(spark.createDataFrame([], SCHEMA)).count() == 0


def test_codewords_differ_in_several_bits():
    for n in (2, 4, 9, 40):
        codes = language_id.codewords(n)
        apart = [(a != b).sum() for k, a in enumerate(codes) for b in codes[:k]]
        assert min(apart) >= (1 if n == 2 else 3)
