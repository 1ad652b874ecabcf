"""Jobs as a whole: approximate views against exact counts, exports on disk, and the guarantee of whole loads."""

import json

from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.sources import tables


def test_approximate_quantiles_have_the_right_rank(spark, sf001):
    found = jobs.fulfillment_quantiles_approx(spark, sf001)
    lines = tables.order_facts(spark, sf001).select("store_id", "fulfillment_days").join(found, "store_id")
    shares = lines.groupBy("store_id", "lines").agg(
        *[(F.count_if(F.col("fulfillment_days") <= F.col(q)) / F.count("*")).alias(f"{q}_upto") for q in ("p50", "p90")],
        *[(F.count_if(F.col("fulfillment_days") < F.col(q)) / F.count("*")).alias(f"{q}_below") for q in ("p50", "p90")],
        F.count("*").alias("n"),
    ).collect()
    assert shares
    for row in shares:
        assert row.lines == row.n
        assert row.p50_below <= 0.501 and row.p50_upto >= 0.499
        assert row.p90_below <= 0.901 and row.p90_upto >= 0.899


def test_approximate_assortment_is_close_to_the_exact_one(spark, sf001):
    exact = {r[0]: r[1:] for r in tables.order_facts(spark, sf001).groupBy("store_id").agg(
        F.count("*"), F.count_distinct("product_id")).collect()}
    found = jobs.distinct_products_per_store_approx(spark, sf001).collect()
    assert len(found) == len(exact)
    for row in found:
        lines, products = exact[row.store_id]
        assert row.lines == lines and abs(row.approx_products - products) <= 1 + 0.05 * products


def test_dashboard_export_writes_each_dataset_in_order(spark, sf001, tmp_path):
    documents = jobs.dashboard_json_export(spark, sf001, str(tmp_path / "out")).collect()
    assert len({(d.dataset, d.position) for d in documents}) == len(documents)
    queue = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "out" / "reorder_queue")).collect()]
    assert sorted(q["priority"] for q in queue) == list(range(1, len(queue) + 1))
    assert len(queue) == jobs.reorder_queue(spark, sf001).count()


def test_a_load_that_stops_before_its_commit_changes_nothing(spark, sf001):
    for row in jobs.all_or_nothing_load(spark, sf001).collect():
        assert row.load_failed and row.same_snapshot and row.unchanged


def test_tables_are_compared_as_bags_with_one_shuffle_of_their_rows(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (2, None), (2, None), (2, None), (4, "d")], "k int, v string")
    assert jobs.bag_difference(old, new).collect() == [(4, 5, 1 + 2 + 1 + 1)]
    assert jobs.bag_difference(old, old).collect() == [(4, 4, 0)]
    assert jobs.bag_difference(old.limit(0), new.limit(0)).collect() == [(0, 0, 0)]
