"""Loads move only the rows that they must, and find the same however many rows there are."""

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenario import Files
from shelfwise.operators import quality
from shelfwise.operators.manifest import load_plan
from shelfwise.plans import loads
from shelfwise.schema import FACT_SCHEMA, RUN_SCHEMA
from shelfwise.session import small_table


def loaded(spark):
    """Six files that bring, correct, move and repeat a few orders; made up for the test."""
    files = Files()
    for k in range(1, 7):
        stock = [{"order_id": f"A{n}", "inventory_on_hand": str((7 * k * n) % 23), "reorder_level": "9"} for n in range(k % 3, 9, 2)]
        files.add(k, [*stock, {"order_id": f"B{k}", "store_id": f"S{k % 2}"}, {"order_id": "0R"}, *[{"order_id": " 0R "}] * (k % 2), {"order_id": ""}])
    extracts, rows = files.frames(spark)
    plan = load_plan(extracts, spark.createDataFrame([], RUN_SCHEMA)).cache()
    return plan, rows


def outcomes(spark, plan, rows):
    classified = loads.classified_rows(rows, plan).cache()
    accepted = loads.accepted_rows(classified)
    facts = loads.upsert(spark.createDataFrame([], FACT_SCHEMA), accepted.where("load_seq <= 2"))
    later = accepted.where("load_seq > 2").withColumn("load_seq", F.col("load_seq") - 2)
    numbered = plan.where("load_seq > 2").withColumn("load_seq", F.col("load_seq") - 2)
    tables = [
        loads.rejected_rows(classified),
        loads.upsert(facts, later),
        loads.reorder_alerts(facts, numbered, later, 4),
        loads.queue_after_each_load(facts, numbered, later, 4),
    ]
    return [sorted(str(sorted(row.asDict().items())) for row in table.collect()) for table in tables]


def test_many_rows_load_like_few(spark, monkeypatch):
    plan, rows = loaded(spark)
    few = outcomes(spark, plan, rows)
    assert all(few)
    monkeypatch.setattr(loads, "FEW_ORDERS", 0)
    assert outcomes(spark, plan, rows) == few


def test_a_small_load_leaves_the_fact_table_where_it_is(spark):
    # Without a threshold Spark broadcasts only what it is told to.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).select(F.concat(F.lit("O"), "id").alias("order_id"))
        for split in (loads.only_orders, loads.without_orders):
            assert "SortMergeJoin" not in split(facts, facts.limit(3))._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_versions_of_an_order_meet_by_one_shuffle(spark, monkeypatch):
    plan, rows = loaded(spark)
    accepted = loads.accepted_rows(loads.classified_rows(rows, plan)).cache()
    facts = loads.upsert(spark.createDataFrame([], FACT_SCHEMA), accepted.where("load_seq = 1")).cache()
    monkeypatch.setattr(loads, "FEW_ORDERS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        chain = loads.version_chain(facts, accepted.where("load_seq > 1"))
        shown = chain._jdf.queryExecution().sparkPlan().toString().split("InMemoryRelation")[0]
        assert "Join" in shown and "LeftSemi" not in shown and "struct(order_id" not in shown.split("Window")[-1]
        assert chain.where("load_seq = 0").count() == facts.join(accepted.where("load_seq > 1"), "order_id", "left_semi").count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_small_table_holds_its_values_without_a_python_process(spark):
    schema = T.StructType().add("n", T.LongType()).add("sum", T.DecimalType(38, 2)).add("parts", T.MapType(T.StringType(), T.StringType())).add("names", T.ArrayType(T.StringType()))
    rows = [{"n": 2**60, "sum": Decimal("12345678901234567890.10"), "parts": {"3": "a/ü"}, "names": ["x", "'\\"]}, {"n": None, "sum": None, "parts": None, "names": []}]
    table = small_table(spark, rows, schema)
    assert [row.asDict() for row in table.collect()] == rows and table.schema == schema
    assert "ExistingRDD" not in table._jdf.queryExecution().toString()


def test_the_validation_columns_are_put_together_once(spark):
    _, rows = loaded(spark)
    quality.parse_rows(rows)
    before = quality._parsing_stages.cache_info()
    quality.parse_rows(rows.limit(1))
    after = quality._parsing_stages.cache_info()
    assert (after.hits, after.misses) == (before.hits + 1, before.misses)
