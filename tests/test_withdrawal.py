"""Withdrawn batches leave a store as if they had never been loaded.  All order rows are made up for the tests."""

import pytest

from scenario import Files, store_root
from shelfwise.plans.ingest import ingest_pending
from shelfwise.plans.store import OrderStore
from shelfwise.plans.withdrawal import withdraw_batch


def state(store):
    now = store.current()
    return sorted(map(tuple, now.facts(store.spark).collect())), sorted(map(tuple, now.rejects(store.spark).collect()))


def batch_of(extracts, extract_id):
    return extracts.where(f"extract_id = {extract_id}").first().checksum[:16]


@pytest.mark.parametrize("buckets", [None, 4])
def test_withdrawn_batches_leave_no_trace_in_any_order(spark, buckets):
    faulty = [{"order_id": "A1", "quantity": "7"}, {"order_id": " A2 ", "quantity": "7"}, {"order_id": "A3", "quantity": "x"}, {"order_id": "A4"}]
    second = [{"order_id": "A1", "quantity": "9"}, {"order_id": "A5"}, {"order_id": "A5"}]
    files = Files().add(1, [{"order_id": "A1"}, {"order_id": "A2"}]).add(2, faulty).add(3, second).add(4, faulty).add(5, [{"order_id": "A2", "quantity": "-1"}])
    extracts, rows = files.frames(spark)
    store = OrderStore(spark, store_root(spark), buckets=buckets)
    # One commit per file, so that the batches lie between other snapshots.
    ingest_pending(spark, store, extracts, rows, files_per_commit=1)

    def without(*ids):
        other = OrderStore(spark, store_root(spark))
        ingest_pending(spark, other, extracts.where(~extracts.extract_id.isin(*ids)), rows)
        return state(other)

    def stop():
        raise RuntimeError("stopped before the commit")

    before = state(store)
    with pytest.raises(RuntimeError):
        withdraw_batch(store, extracts, rows, batch_of(extracts, 2), before_publish=stop)
    assert state(store) == before
    withdraw_batch(store, extracts, rows, batch_of(extracts, 2))
    assert state(store) == without(2, 4)
    done = store.current().number
    assert withdraw_batch(store, extracts, rows, batch_of(extracts, 2)).number == done
    assert withdraw_batch(store, extracts, rows, "no such batch").number == done
    # The first batch lies in the state that orders of the third return to.
    withdraw_batch(store, extracts, rows, batch_of(extracts, 3))
    assert state(store) == without(2, 3, 4)
    ingest_pending(spark, store, extracts, rows)
    assert state(store) == without(2, 3, 4)
