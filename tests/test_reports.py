"""JSON documents keep money exact; HTML rows escape text and format money."""

import json
import os
import tempfile
from decimal import Decimal

from scenario import Files, store_root
from shelfwise.plans import reports
from shelfwise.plans.ingest import ingest_pending
from shelfwise.plans.store import OrderStore


def test_exports_escape_markup_and_keep_money_exact(spark):
    # Store and product names carrying markup are made up for the test.
    rows = [{"order_id": "R1", "store_id": "Kiosk <7>", "product_id": 'mug "A" & co', "quantity": "4", "unit_price": "2.35",
             "unit_cost": "3.05", "inventory_on_hand": "2", "reorder_level": "9", "fulfillment_days": "3"},
            {"order_id": "R2", "store_id": "ST-58", "quantity": "7", "unit_price": "6.15", "unit_cost": "1.90"}]
    store = OrderStore(spark, store_root(spark))
    extracts, raw = Files().add(1, rows).frames(spark)
    snapshot = ingest_pending(spark, store, extracts, raw).snapshot
    facts, rejects = snapshot.facts(spark), snapshot.rejects(spark)

    docs = {(r.dataset, r.position): json.loads(r.document) for r in reports.dashboard_documents(facts, rejects).collect()}
    assert docs[("metrics", 1)]["gross_revenue"] == "52.45" and docs[("metrics", 1)]["gross_margin"] == "26.95"
    assert docs[("stores", 2)]["margin"] == "-2.80" and docs[("stores", 2)]["store_id"] == "Kiosk <7>"
    assert Decimal(docs[("stores", 1)]["revenue"]) == Decimal("43.05")
    assert docs[("reorder_queue", 1)]["product_id"] == 'mug "A" & co'
    target = os.path.join(tempfile.mkdtemp(prefix="export-"), "nested", "dashboard")
    for _ in range(2):
        reports.export_dashboard(reports.dashboard_documents(facts, rejects), target)
    assert spark.read.text(f"{target}/stores").count() == 2

    html = {(r.section, r.position): r.html for r in reports.report_rows(facts).collect()}
    assert html[("stores", 2)] == "<tr><td>Kiosk &lt;7&gt;</td><td>1</td><td>4</td><td>$9.40</td><td>$-2.80</td><td>3.00 days</td></tr>"
    assert html[("reorder_queue", 1)] == (
        "<tr><td>Kiosk &lt;7&gt;</td><td>mug &quot;A&quot; &amp; co</td><td>Garden</td><td>2</td><td>9</td><td>4</td>"
        "<td><span class='risk'>Reorder</span></td></tr>"
    )
