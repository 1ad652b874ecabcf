"""Reorder alerts equal the queues before and after each load, one file after another."""

import pytest

from brute_force import run_loads, table
from shelfwise import jobs


def positions(facts):
    latest = {}
    for fact in facts.values():
        pair = (fact["store_id"], fact["product_id"])
        if pair not in latest or (fact["order_date"], fact["order_id"]) > (latest[pair]["order_date"], latest[pair]["order_id"]):
            latest[pair] = fact
    return {pair: (fact["inventory_on_hand"], fact["reorder_level"]) for pair, fact in latest.items()}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_alerts_match_the_queue_around_each_load(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    queued = lambda stock: {pair for pair, (on_hand, level) in stock.items() if on_hand <= level}
    before = queued(positions({row["order_id"]: row for row in table(folder, "order_facts")}))
    expected = set()
    for extract, _, _, facts, _ in run_loads(folder):
        stock = positions(facts)
        after = queued(stock)
        for pair in before ^ after:
            expected.add((extract["extract_id"], *pair, "entered" if pair in after else "left", *stock.get(pair, (None, None))))
        before = after
    found = [tuple(row) for row in jobs.reorder_alerts(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected and found
