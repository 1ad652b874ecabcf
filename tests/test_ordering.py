"""Global positions and running totals agree with a plain sort in Python, whatever the partitioning."""

from pyspark.sql import functions as F

from shelfwise.operators.ordering import with_position, with_previous, with_running_totals, with_totals_within


def test_positions_and_totals_match_a_plain_sort(spark):
    data = [(i % 7, f"k{i:04d}", (i * 37) % 11) for i in range(500)]
    df = spark.createDataFrame(data, "g int, key string, v int").repartition(13)
    order = [F.col("g").desc(), F.col("key").asc()]
    ranked = with_running_totals(df, order, {"v": "total"}, position_name="pos").collect()
    expected = sorted(data, key=lambda r: (-r[0], r[1]))
    running = 0
    by_key = {r.key: r for r in ranked}
    for pos, (g, key, v) in enumerate(expected, start=1):
        running += v
        assert (by_key[key].pos, by_key[key].total) == (pos, running)
    positions = {r.key: r.p for r in with_position(df, order, "p").collect()}
    assert positions == {r.key: r.pos for r in ranked}


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], "k string")
    assert with_position(df, [F.col("k")], "p").count() == 0


def test_positions_are_unique_over_many_rows_with_other_columns(spark):
    rows = spark.range(120_000).select(
        (F.xxhash64("id") % 5000).alias("gap"), F.col("id").alias("key"), F.repeat(F.lit("z"), F.pmod("id", F.lit(40)).cast("int")).alias("note")
    )
    placed = with_position(rows, [F.col("gap").desc(), F.col("key").asc()], "place")
    found = placed.select("gap", "key", "place").toPandas().sort_values("place")
    assert list(found.place) == list(range(1, 120_001))
    assert list(zip(-found.gap, found.key)) == sorted(zip(-found.gap, found.key))


def test_previous_values_across_ranges_of_one_large_key(spark):
    data = [("hot" if i % 3 else f"k{i % 9}", i, None if i % 10 == 0 else i * 7 % 13) for i in range(900)]
    df = spark.createDataFrame(data, "key string, at int, v int").repartition(5)
    before, expected = {}, {}
    for key, at, v in data:
        expected[at] = before.get(key)
        before[key] = v
    assert {r.at: r.earlier for r in with_previous(df, ["key"], ["at"], "v", "earlier").collect()} == expected


def test_totals_within_groups_that_span_many_ranges(spark):
    data = [("hot" if i % 3 else f"k{i % 9}" if i % 2 else None, f"{i * 7919 % 1009:04d}" * 3, i % 13) for i in range(900)]
    df = spark.createDataFrame(data, "key string, note string, v int").repartition(5)
    totals, expected = {}, []
    for key, note, v in sorted(data, key=lambda r: r[1]):
        place, total = totals.get(key, (0, 0))
        totals[key] = place + 1, total + v
        expected.append((v, *totals[key]))
    found = with_totals_within(df, ["key"], [F.col("note")], {"v": "total"}, "place", cut=[F.left("note", F.lit(2))], unused=["note"])
    assert found.columns == ["key", "v", "place", "total"]
    assert sorted((r.v, r.place, r.total) for r in found.collect()) == sorted(expected)
    assert with_totals_within(df.limit(0), ["key"], [F.col("note")], {"v": "total"}).count() == 0
