"""Loads through the order store: keyed upsert, reject replacement, atomic commits, seeding, restarts."""

import os

import pytest

from scenario import Files, store_root
from shelfwise.operators import marts
from shelfwise.plans.ingest import ingest_files, ingest_pending, seed_if_absent
from shelfwise.plans.loads import base_totals
from shelfwise.plans.store import OrderStore
from shelfwise.sources.csv_extracts import MissingColumnsError


def load(spark, store, files):
    extracts, rows = files.frames(spark)
    return ingest_pending(spark, store, extracts, rows)


def facts_by_id(spark, store):
    return {r.order_id: r for r in store.current().facts(spark).collect()}


def test_empty_store_is_created_and_a_header_only_file_loads(spark):
    store = OrderStore(spark, store_root(spark))
    assert store.current() is None
    result = load(spark, store, Files().add(1, []))
    assert store.current() is not None and facts_by_id(spark, store) == {}
    kpis = marts.operations_kpis(store.current().facts(spark)).collect()[0]
    assert tuple(kpis) == (0, 0, 0, 0, 0.0)
    assert result.summary.count() == 1


def test_the_last_load_with_an_accepted_row_decides_each_order(spark):
    store = OrderStore(spark, store_root(spark))
    load(spark, store, Files().add(1, [{"order_id": f"N{k}", "quantity": str(k)} for k in range(1, 5)]))
    load(spark, store, Files().add(2, [{"order_id": "N2", "unit_price": "1.35"}, {"order_id": "N4", "fulfillment_days": "soon"}]))
    load(spark, store, Files().add(3, [{"order_id": "N5", "quantity": "11"}, {"order_id": "N2", "unit_price": "2.05"}]))
    facts = facts_by_id(spark, store)
    # N4 keeps its first row, because the second file's version of it was rejected.
    assert {k: (v.quantity, str(v.unit_price)) for k, v in facts.items()} == {
        "N1": (1, "8.25"), "N2": (3, "2.05"), "N3": (3, "8.25"), "N4": (4, "8.25"), "N5": (11, "8.25")}
    kpis = marts.operations_kpis(store.current().facts(spark)).collect()[0]
    assert (kpis.order_count, str(kpis.gross_revenue)) == (5, "162.90")


def test_same_file_twice_changes_nothing_and_keeps_one_reject_set(spark):
    store = OrderStore(spark, store_root(spark))
    rows = [{"order_id": "A1"}, {"order_id": "", "quantity": "x"}]
    load(spark, store, Files().add(1, rows))
    first = sorted(tuple(r) for r in store.current().facts(spark).collect())
    load(spark, store, Files().add(1, rows).add(2, rows))
    assert sorted(tuple(r) for r in store.current().facts(spark).collect()) == first
    rejects = [tuple(r) for r in store.current().rejects(spark).collect()]
    assert len(rejects) == 1 and rejects[0][1:] == ("", "missing_order_id,invalid_quantity")


def test_refused_file_changes_nothing_and_stays_pending(spark):
    store = OrderStore(spark, store_root(spark))
    load(spark, store, Files().add(1, [{"order_id": "A1"}]))
    result = load(spark, store, Files().add(1, [{"order_id": "A1"}]).add(2, [{"order_id": "B1"}], header=["order_id", "order_date"]))
    row = result.summary.collect()[0]
    assert row.refused and row.missing_columns.startswith("category, fulfillment_days")
    assert set(facts_by_id(spark, store)) == {"A1"}


def test_failure_before_commit_leaves_state_unchanged_and_restart_loads(spark):
    store = OrderStore(spark, store_root(spark))
    load(spark, store, Files().add(1, [{"order_id": "A1"}]))
    before = store.current()
    files = Files().add(1, [{"order_id": "A1"}]).add(2, [{"order_id": "A1", "quantity": "9"}, {"order_id": "", "unit_price": "NaN"}])
    extracts, rows = files.frames(spark)

    def boom():
        raise RuntimeError("stopped between the data writes and the commit")

    with pytest.raises(RuntimeError):
        ingest_pending(spark, store, extracts, rows, before_publish=boom)
    assert store.current() == before
    assert facts_by_id(spark, store)["A1"].quantity == 3
    assert store.current().rejects(spark).count() == 0
    ingest_pending(spark, store, extracts, rows)
    assert facts_by_id(spark, store)["A1"].quantity == 9
    assert store.current().rejects(spark).count() == 1


def test_groups_of_files_commit_separately_with_the_same_outcome(spark):
    files = Files()
    for i in range(1, 6):
        files.add(i, [{"order_id": f"A{j}", "quantity": str(i)} for j in range(i)])
    one, many = OrderStore(spark, store_root(spark)), OrderStore(spark, store_root(spark))
    load(spark, one, files)
    extracts, rows = files.frames(spark)
    ingest_pending(spark, many, extracts, rows, files_per_commit=2)
    assert many.current().number == one.current().number + 2
    assert sorted(tuple(r) for r in one.current().facts(spark).collect()) == sorted(
        tuple(r) for r in many.current().facts(spark).collect()
    )


def test_seed_loads_only_the_first_file_and_only_once(spark):
    store = OrderStore(spark, store_root(spark))
    files = Files().add(1, [{"order_id": "A1"}]).add(2, [{"order_id": "B1"}])
    extracts, rows = files.frames(spark)
    first = seed_if_absent(spark, store, extracts, rows)
    assert set(facts_by_id(spark, store)) == {"A1"}
    again = seed_if_absent(spark, store, extracts, rows)
    assert again == first


def test_of_several_lines_on_a_day_the_last_id_in_text_order_gives_the_stock(spark):
    store = OrderStore(spark, store_root(spark))
    stock = {"T-7": 3, "T-70": 2, "T-68": 5, "T-700": 1}
    load(spark, store, Files().add(1, [{"order_id": k, "inventory_on_hand": str(v)} for k, v in stock.items()]))
    queue = marts.reorder_queue(store.current().facts(spark)).collect()
    assert [(q.inventory_on_hand, q.stock_gap, q.recent_units, q.priority) for q in queue] == [(1, 5, 12, 1)]


def test_restock_takes_a_product_out_of_the_queue(spark):
    store = OrderStore(spark, store_root(spark))
    rows = [{"order_id": "A1", "order_date": "2025-12-03", "inventory_on_hand": "1", "reorder_level": "5"},
            {"order_id": "A2", "order_date": "2025-12-09", "inventory_on_hand": "40", "reorder_level": "5"},
            {"order_id": "B1", "store_id": "ST-02", "inventory_on_hand": "3", "reorder_level": "5"}]
    load(spark, store, Files().add(1, rows))
    facts = store.current().facts(spark)
    assert [(q.store_id, q.recent_units) for q in marts.reorder_queue(facts).collect()] == [("ST-02", 3)]
    assert marts.operations_kpis(facts).collect()[0].low_stock_lines == 2


def test_csv_files_load_end_to_end_and_views_read_the_committed_state(spark, tmp_path):
    from shelfwise.plans.views import register_current_views
    from shelfwise.schema import REQUIRED_COLUMNS

    header = ",".join(REQUIRED_COLUMNS)
    good = tmp_path / "good"
    good.mkdir()
    (good / "a.csv").write_text(header + "\nA1,2025-11-20,ST-44,SKU-7,Toys,5,3.40,2.15,18,9,2\n,2025-11-21,ST-44,SKU-7,Toys,-6,3.40,2.15,18,9,2\n")
    store = OrderStore(spark, store_root(spark))
    summary = ingest_files(spark, store, str(good)).summary.collect()
    assert [(r.accepted, r.rejected, str(r.gross_revenue), str(r.gross_margin)) for r in summary] == [(1, 1, "17.00", "6.25")]
    again = ingest_files(spark, store, str(good)).summary.collect()
    assert [(r.accepted, r.rejected, str(r.gross_revenue)) for r in again] == [(1, 1, "17.00")]

    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "b.csv").write_text("order_id,order_date\nA9,2025-11-22\n")
    before = store.current()
    with pytest.raises(MissingColumnsError, match="Missing columns: category, fulfillment_days"):
        ingest_files(spark, store, str(bad))
    assert store.current() == before

    register_current_views(spark, store)
    assert spark.sql("SELECT count(*) AS n FROM fact_orders").collect()[0].n == 1
    assert spark.sql("SELECT count(*) AS n FROM quality_rejects").collect()[0].n == 1
    assert spark.sql("SELECT order_count FROM operations_kpis").collect()[0].order_count == 1


def test_bucketed_store_rewrites_only_touched_buckets_and_ends_the_same(spark):
    files = Files()
    files.add(1, [{"order_id": f"A{j}"} for j in range(40)] + [{"order_id": ""}])
    files.add(2, [{"order_id": "A3", "quantity": "7"}, {"order_id": "B1"}])
    extracts, rows = files.frames(spark)
    plain = OrderStore(spark, store_root(spark))
    bucketed = OrderStore(spark, store_root(spark), buckets=16)
    ingest_pending(spark, plain, extracts.where("extract_id = 1"), rows)
    ingest_pending(spark, bucketed, extracts.where("extract_id = 1"), rows)
    before = bucketed.current()
    first = before.fact_parts
    ingest_pending(spark, plain, extracts, rows)
    ingest_pending(spark, bucketed, extracts, rows)
    second = bucketed.current().fact_parts
    assert sorted(map(tuple, plain.current().facts(spark).collect())) == sorted(
        map(tuple, bucketed.current().facts(spark).collect())
    )
    carried = [b for b in first if second.get(b) == first[b]]
    assert len(carried) >= len(first) - 2 and len(second) >= len(first)
    # The reject log keeps the folders of other batches, the run log grows, and the totals match a count of all rows.
    now = bucketed.current()
    assert before.reject_parts and set(before.reject_parts.items()) <= set(now.reject_parts.items())
    assert now.run_parts[:-1] == before.run_parts and now.runs(spark).count() == 2
    assert now.totals == tuple(base_totals(now.facts(spark)).first()) == plain.current().totals


def test_what_a_broken_publish_left_behind_does_not_block_the_store(spark):
    store = OrderStore(spark, store_root(spark))
    load(spark, store, Files().add(1, [{"order_id": "A1"}]))
    number = store.current().number + 1
    os.makedirs(f"{store.root}/commits/{number:012d}/_temporary/0")
    load(spark, store, Files().add(2, [{"order_id": "A2"}]))
    assert set(facts_by_id(spark, store)) == {"A1", "A2"}


def test_a_refused_csv_file_creates_no_store(spark, tmp_path):
    (tmp_path / "orders.csv").write_text("order_id,store_id\nA1,ST-3\n")
    store = OrderStore(spark, store_root(spark))
    with pytest.raises(MissingColumnsError, match="orders.csv"):
        ingest_files(spark, store, str(tmp_path))
    assert store.current() is None


def test_a_failed_seed_is_tried_again(spark, monkeypatch):
    store = OrderStore(spark, store_root(spark))
    extracts, rows = Files().add(1, [{"order_id": "A1"}]).add(2, [{"order_id": "B1"}]).frames(spark)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the first load was published")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(OrderStore, "_publish", stop)
        seed_if_absent(spark, store, extracts, rows)
    assert store.current() is None
    seed_if_absent(spark, store, extracts, rows)
    assert set(facts_by_id(spark, store)) == {"A1"}
