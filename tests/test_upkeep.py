"""Compaction, recovery from loads that break off, control totals, and stock transfers of a product sold everywhere."""

import os
import tempfile
from collections import Counter, defaultdict

import pytest
from brute_force import run_loads
from pyspark.sql import functions as F

from scenario import DEFAULTS, Files, store_root
from shelfwise import jobs
from shelfwise.operators import supply
from shelfwise.plans.ingest import ingest_files, ingest_pending
from shelfwise.plans.reconcile import ReconciliationError, reconcile
from shelfwise.plans.store import OrderStore, place_in_table
from shelfwise.schema import REQUIRED_COLUMNS
from shelfwise.sources.csv_extracts import MissingColumnsError


def loaded(spark, rows):
    store = OrderStore(spark, store_root(spark))
    extracts, cells = Files().add(1, rows).frames(spark)
    return store, ingest_pending(spark, store, extracts, cells)


def test_compaction_keeps_rows_and_bounds_files(spark):
    rows = [{"order_id": f"O{k}", "store_id": "hot" if k % 3 == 0 else f"S{k % 40}", "product_id": f"P{k % 3}"} for k in range(600)]
    store, _ = loaded(spark, [*rows, {"order_id": ""}])
    before, rejects = store.current(), store.current().rejects(spark).collect()
    compacted = store.compact(max_file_rows=50)
    found = compacted.facts_with_files(spark).collect()
    assert sorted(tuple(r)[:-1] for r in found) == sorted(map(tuple, before.facts(spark).collect()))
    files, pairs, sizes = Counter(r.data_file for r in found), defaultdict(set), Counter((r.store_id, r.product_id) for r in found)
    for r in found:
        pairs[r.store_id, r.product_id].add(r.data_file)
    assert max(files.values()) <= 50 and len(files) <= 1 + 3 * 600 / 50
    assert all(len(pairs[key]) <= 2 for key, n in sizes.items() if n <= 50) and max(sizes.values()) > 50
    assert compacted.rejects(spark).collect() == rejects and before.facts(spark).count() == 600
    again = store.compact(max_file_rows=50)
    assert sorted(map(tuple, again.facts(spark).collect())) == sorted(map(tuple, before.facts(spark).collect()))


def test_place_of_a_file_is_cut_from_its_path(spark):
    places = {"file:/a=b/facts/part-1.parquet": "part-1.parquet", "file:/t/facts/file_no=12/part-2.parquet": "file_no=12/part-2.parquet", "part-3": "part-3"}
    found = spark.createDataFrame([(path,) for path in places], "path string").select("path", place_in_table(F.col("path")).alias("place"))
    assert {row.path: row.place for row in found.collect()} == places
    assert "regexp" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_recovery_shows_the_committed_state_after_every_attempt(spark, odd):
    found, expected, number, last = jobs.load_recovery(spark, odd).collect(), [], 0, None
    for extract, refused, _, facts, log in run_loads(odd):
        if not refused:
            number += 1
            state = len(facts), len(log), sum(f["quantity"] * f["unit_price"] for f in facts.values())
            if number % 2 and last:
                expected.append((extract["extract_id"], False, *last))
            expected.append((extract["extract_id"], True, *state))
            last = state
    assert not found[0].committed
    assert [tuple(r)[1:] for r in found[1:]] == expected
    assert [r.attempt_seq for r in found] == list(range(1, len(found) + 1))


def test_control_totals_stop_a_load_that_lost_rows(spark):
    store, result = loaded(spark, [{"order_id": "A1"}, {"order_id": "A2", "quantity": "5"}, {"order_id": "A3", "quantity": "-5"}])
    facts = store.current().facts(spark)
    (totals,) = reconcile(facts.limit(0), facts, result).collect()
    assert (totals.rows, totals.accepted, totals.rejected, totals.current_rows, str(totals.current_revenue)) == (3, 2, 1, 2, "66.00")
    with pytest.raises(ReconciliationError, match="holds 1 rows"):
        reconcile(facts.limit(0), facts.where("order_id = 'A1'"), result)


def test_ids_repeated_in_distant_parts_of_one_large_file_are_all_rejected(spark):
    folder, header = tempfile.mkdtemp(prefix="csv-"), ",".join(REQUIRED_COLUMNS)
    lines = [",".join([f"Q{k % 4000}", *list(DEFAULTS.values())]) for k in range(4010)]
    with open(os.path.join(folder, "large.csv"), "w") as out:
        out.write("\n".join([header, *lines]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        store = OrderStore(spark, store_root(spark))
        done = ingest_files(spark, store, folder, batch_id="0123456789abcdef", multi_line=False).snapshot
        assert done.facts(spark).count() == 3990
        assert {tuple(r) for r in done.rejects(spark).groupBy("batch_id", "reasons").count().collect()} == {("0123456789abcdef", "duplicate_order_id", 20)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    with open(os.path.join(folder, "large.csv"), "w") as out:
        out.write("order_id\nQ1\n")
    with pytest.raises(MissingColumnsError):
        ingest_files(spark, store, folder, batch_id="fedcba9876543210", multi_line=False)
    assert store.current() == done


def test_transfers_of_a_product_sold_everywhere(spark):
    stock = {("P1", f"S{k:03d}"): ((k * 37) % 19, 9) for k in range(300)} | {("P2", "S1"): (0, 5), ("P2", "S2"): (40, 5), ("P3", "S1"): (0, 5)}
    rows = [{"order_id": f"{p}{s}", "store_id": s, "product_id": p, "inventory_on_hand": str(h), "reorder_level": str(r)} for (p, s), (h, r) in stock.items()]
    store, _ = loaded(spark, rows)
    found = {(r.product_id, r.from_store, r.to_store): r.units for r in supply.stock_transfer_plan(store.current().facts(spark)).collect()}
    expected = Counter()
    for product in ("P1", "P2", "P3"):
        levels = {s: h - r for (p, s), (h, r) in stock.items() if p == product}
        needs = [s for s in sorted(levels, key=lambda s: (levels[s], s)) if levels[s] <= 0 for _ in range(1 - levels[s])]
        spares = [s for s in sorted(levels, key=lambda s: (-levels[s], s)) if levels[s] > 1 for _ in range(levels[s] - 1)]
        expected.update((product, giver, taker) for giver, taker in zip(spares, needs, strict=False))
    assert found == expected
