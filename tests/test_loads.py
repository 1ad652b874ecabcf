"""Set-based multi-load jobs against a plain-Python, file-by-file application of the same rules."""

from collections import Counter
from decimal import Decimal

import pytest

import brute_force as bf
from shelfwise.plans import loads
from shelfwise import jobs

FOLDERS = ["sf001", "odd"]


def fact_tuple(f):
    return tuple(f[c] for c in bf.FACT)


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    folder = request.getfixturevalue(request.param)
    steps = list(bf.run_loads(folder))
    return folder, steps


def test_row_validation_matches_python_rules(spark, case):
    folder, _ = case
    expected = {}
    for row in bf.table(folder, "order_extract_rows"):
        reasons, _ = bf.validate(row)
        expected[(row["extract_id"], row["row_no"])] = (bf.strip(row["order_id"]), tuple(reasons))
    got = {(r.extract_id, r.row_no): (r.order_id, tuple(r.reasons)) for r in jobs.row_validation(spark, folder).collect()}
    assert got == expected


def test_accepted_and_rejected_rows(spark, case):
    folder, _ = case
    pending = {e["extract_id"]: e for e in bf.pending_in_order(folder)}
    classified = bf.classify(folder)
    want_ok, want_bad = set(), Counter()
    for extract_id, rows in classified.items():
        e = pending.get(extract_id)
        if e is None or any(c not in e["header"] for c in bf.REQUIRED):
            continue
        for r in rows:
            if r["reasons"]:
                want_bad[(extract_id, r["row_no"], e["checksum"][:16], r["order_id"], ",".join(r["reasons"]))] += 1
            else:
                v = r["values"]
                want_ok.add((extract_id, r["row_no"], e["checksum"][:16]) + tuple(v[c] for c in bf.FACT if c != "batch_id"))
    got_ok = {tuple(r) for r in jobs.accepted_order_rows(spark, folder).collect()}
    got_bad = Counter(tuple(r) for r in jobs.rejected_order_rows(spark, folder).collect())
    assert got_ok == want_ok
    assert got_bad == want_bad


def test_ingest_final_facts_and_reject_log(spark, case):
    folder, steps = case
    _, _, _, facts, log = steps[-1] if steps else (None, None, None, {r["order_id"]: r for r in bf.table(folder, "order_facts")}, None)
    got = {tuple(r) for r in jobs.order_extract_ingest(spark, folder).collect()}
    assert got == {fact_tuple(f) for f in facts.values()}
    if steps:
        got_log = Counter(tuple(r) for r in jobs.reject_log_after_ingest(spark, folder).collect())
        assert got_log == Counter(log)


def test_run_summary_after_each_load(spark, case):
    folder, steps = case
    got = {r.extract_id: r for r in jobs.ingest_run_summary(spark, folder).collect()}
    classified = bf.classify(folder)
    for seq, (extract, refused, accepted, facts, _) in enumerate(steps, start=1):
        row = got[extract["extract_id"]]
        assert row.load_seq == seq and row.refused == refused
        rows = [] if refused else classified.get(extract["extract_id"], [])
        assert row.accepted == sum(1 for r in rows if not r["reasons"])
        assert row.rejected == sum(1 for r in rows if r["reasons"])
        assert row.gross_revenue == sum((f["quantity"] * f["unit_price"] for f in facts.values()), Decimal("0"))
        assert row.gross_margin == sum(
            (f["quantity"] * (f["unit_price"] - f["unit_cost"]) for f in facts.values()), Decimal("0")
        )


def test_kpis_and_queue_after_each_load(spark, case):
    folder, steps = case
    base = {r["order_id"]: r for r in bf.table(folder, "order_facts")}
    states = [base] + [s[3] for s in steps]
    kpis = {r.load_seq: r for r in jobs.kpis_after_each_load(spark, folder).collect()}
    queue = {r.load_seq: r for r in jobs.queue_length_after_each_load(spark, folder).collect()}
    assert sorted(kpis) == list(range(len(states))) == sorted(queue)
    for n, facts in enumerate(states):
        lines = list(facts.values())
        assert kpis[n].order_count == len(lines)
        assert kpis[n].gross_revenue == sum((f["quantity"] * f["unit_price"] for f in lines), Decimal("0"))
        assert kpis[n].low_stock_lines == sum(1 for f in lines if f["inventory_on_hand"] <= f["reorder_level"])
        length, gap = bf.queue_size(facts)
        assert (queue[n].queue_length, queue[n].total_gap) == (length, gap), n


def test_facts_as_of_third_load(spark, case):
    folder, steps = case
    base = {r["order_id"]: r for r in bf.table(folder, "order_facts")}
    states = [base] + [s[3] for s in steps]
    want = states[min(3, len(steps))]
    got = {tuple(r) for r in jobs.facts_as_of_load(spark, folder).collect()}
    assert got == {fact_tuple(f) for f in want.values()}


def test_change_counts_corrections_and_versions(spark, case):
    folder, steps = case
    before = {r["order_id"]: r for r in bf.table(folder, "order_facts")}
    want_counts, want_fixes, writes = {}, set(), {}
    for extract, refused, accepted, facts, _ in steps:
        if refused:
            continue
        counts = Counter()
        for f in accepted:
            old = before.get(f["order_id"])
            if old is None:
                counts["inserted"] += 1
            else:
                changed = [c for c in bf.FACT if c != "batch_id" and old[c] != f[c]]
                counts["changed" if changed else "unchanged"] += 1
                if changed:
                    want_fixes.add((extract["extract_id"], f["order_id"], tuple(changed), old["batch_id"], f["batch_id"],
                                    old["quantity"], f["quantity"]))
            writes.setdefault(f["order_id"], []).append(extract["extract_id"])
        want_counts[extract["extract_id"]] = (counts["inserted"], counts["changed"], counts["unchanged"])
        before = facts
    got_counts = {r.extract_id: (r.inserted, r.changed, r.unchanged) for r in jobs.fact_change_counts(spark, folder).collect()}
    assert got_counts == want_counts
    got_fixes = {(r.extract_id, r.order_id, tuple(r.changed_columns), r.old_batch_id, r.new_batch_id, r.old_quantity,
                  r.new_quantity) for r in jobs.correction_audit(spark, folder).collect()}
    assert got_fixes == want_fixes
    stored = {r["order_id"] for r in bf.table(folder, "order_facts")}
    got_versions = {r.order_id: (r.writes, r.first_extract_id, r.last_extract_id, r.existed_before)
                    for r in jobs.order_version_history(spark, folder).collect()}
    assert got_versions == {o: (len(w), w[0], w[-1], o in stored) for o, w in writes.items()}


def test_facts_are_split_by_order_without_shuffling_them_all(spark, monkeypatch):
    facts = spark.createDataFrame([(f"O{k}" if k % 50 else None, k) for k in range(3000)], "order_id string, quantity int")
    orders = spark.createDataFrame([(f"O{k}",) for k in range(0, 6000, 7)] * 2 + [(None,)], "order_id string")
    few = [sorted(r.quantity for r in split(facts, orders).collect()) for split in (loads.only_orders, loads.without_orders)]
    # Few places make many orders share one.
    monkeypatch.setattr(loads, "FEW_ORDERS", 0)
    for places in (1 << 27, 1000):
        monkeypatch.setattr(loads, "_MARKS", places)
        assert [sorted(r.quantity for r in split(facts, orders).collect()) for split in (loads.only_orders, loads.without_orders)] == few
    monkeypatch.setattr(loads, "_MARKS", 1 << 27)
    marked = loads._marked(facts, orders).where("__marked")
    assert len(few[0]) <= marked.count() < 600
