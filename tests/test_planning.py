"""Demand forecast, days of cover and store segments on small fact tables built here."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise import session
from shelfwise.operators import demand, stock_control
from shelfwise.schema import FACT_SCHEMA


def facts(spark, lines):
    rows = []
    for i, (store, product, day, qty, on_hand) in enumerate(lines):
        rows.append((f"O{i}", "0123456789abcdef", day, store, product, "Home", qty, Decimal("10.00"), Decimal("4.00"),
                     on_hand, 5, 2))
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_steady_weekly_demand_is_forecast_as_is(spark):
    start = dt.date(2026, 6, 7)  # a Sunday, so that the last week is whole
    lines = [("ST-1", "P1", start + dt.timedelta(weeks=w), 7, 30) for w in range(6)]
    out = demand.demand_forecast(facts(spark, lines)).collect()[0]
    assert out.forecast_units == pytest.approx(7.0)
    assert out.weeks_observed == 6 and str(out.forecast_week) == "2026-07-13"
    assert out.suggested_order_units == 0


def test_weeks_without_sales_count_as_zero(spark):
    start = dt.date(2026, 6, 7)
    lines = [("ST-1", "P1", start, 10, 3), ("ST-1", "P1", start + dt.timedelta(weeks=2), 10, 3)]
    out = demand.demand_forecast(facts(spark, lines), alpha=0.5).collect()[0]
    weights = [0.25, 0.5, 1.0]
    assert out.forecast_units == pytest.approx((10 * 0.25 + 10 * 1.0) / sum(weights))
    assert out.suggested_order_units == 10


def test_days_of_cover_uses_the_last_four_weeks(spark):
    last = dt.date(2026, 7, 31)
    lines = [("ST-1", "P1", last - dt.timedelta(days=d), 2, 56) for d in range(0, 28, 2)]
    lines += [("ST-1", "P1", last - dt.timedelta(days=40), 100, 1), ("ST-2", "P2", last - dt.timedelta(days=60), 5, 9)]
    rows = {r.product_id: r for r in demand.days_of_cover(facts(spark, lines)).collect()}
    assert rows["P1"].window_units == 28 and rows["P1"].days_of_cover == pytest.approx(56.0)
    assert rows["P2"].window_units == 0 and rows["P2"].days_of_cover is None


def test_a_week_just_begun_and_later_stock_do_not_count(spark):
    sunday = dt.date(2026, 6, 7)
    lines = [("ST-1", "P1", sunday + dt.timedelta(weeks=w), 8, 30) for w in range(3)]
    whole = demand.demand_forecast(facts(spark, lines)).collect()
    begun = lines + [("ST-1", "P1", sunday + dt.timedelta(days=15), 1, 2)]
    assert demand.demand_forecast(facts(spark, begun)).collect() == whole
    assert demand.demand_forecast(facts(spark, begun), as_of_week="2026-06-15").collect()[0].inventory_on_hand == 30


def test_demand_forecast_takes_more_tasks_for_a_larger_table(spark, monkeypatch):
    lines = [("ST-1", f"P{k}", dt.date(2026, 6, 7), 7, 30) for k in range(40)]
    monkeypatch.setattr(session, "ROWS_PER_TASK", 4)
    assert demand.demand_forecast(facts(spark, lines)).rdd.getNumPartitions() == 10


def test_reorder_level_review_takes_more_tasks_for_a_larger_table(spark, monkeypatch):
    lines = [("ST-1", f"P{k}", dt.date(2026, 6, 7), 7, 30) for k in range(40)]
    orders = spark.createDataFrame([], "po_id string, ordered_on date, store_id string, product_id string, supplier_id string, units int")
    deliveries = spark.createDataFrame([], "po_id string, received_on date, units int")
    monkeypatch.setattr(session, "ROWS_PER_TASK", 4)
    assert stock_control.reorder_level_review(facts(spark, lines), orders, deliveries).rdd.getNumPartitions() == 10
