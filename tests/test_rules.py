"""Row quality rules on small rows built here, odd spellings included."""

import pytest
from pyspark.sql import Row

from scenario import DEFAULTS
from shelfwise.operators import quality
from shelfwise.schema import RAW_ROW_SCHEMA, REQUIRED_COLUMNS

GOOD = dict(order_id="K1", **DEFAULTS)


def rows(spark, *overrides, extract_id=1):
    data = []
    for i, change in enumerate(overrides, start=1):
        cells = dict(GOOD, order_id=f"K{i}")
        cells.update(change)
        data.append(Row(extract_id=extract_id, row_no=i, **{c: cells.get(c) for c in REQUIRED_COLUMNS},
                        extra_cells=cells.get("extra_cells")))
    return spark.createDataFrame(data, RAW_ROW_SCHEMA)


def reasons_of(spark, *overrides):
    out = quality.classify_rows(rows(spark, *overrides)).orderBy("row_no").collect()
    return [list(r.reasons) for r in out]


def test_reason_order_is_fixed(spark):
    got = reasons_of(spark, {"fulfillment_days": "-3", "unit_cost": "free", "reorder_level": "", "category": "\t", "order_date": "14.11.2025"})
    assert got == [["missing_category", "invalid_order_date", "invalid_reorder_level", "negative_fulfillment_days", "invalid_unit_cost"]]


def test_money_rules_come_after_all_integers(spark):
    got = reasons_of(spark, {"unit_price": "-1", "fulfillment_days": "x", "extra_cells": ["z"]})
    assert got == [["malformed_row", "invalid_fulfillment_days", "negative_unit_price"]]


def test_non_iso_date_gives_only_the_date_code(spark):
    for text in ["07/01/2026", "20260701", "2026-7-1", "2026-02-30", "", "0000-01-01", "2026-07-01 junk"]:
        assert reasons_of(spark, {"order_date": text}) == [["invalid_order_date"]], text


@pytest.mark.parametrize(
    "text,code",
    [("+5", None), ("-0", None), ("1_000", None), ("٣", None), (" 7 ", None), ("0", None),
     ("-1", "negative"), ("-2147483649", "negative"), ("x", "invalid"), ("1.5", "invalid"), ("1e2", "invalid"),
     ("", "invalid"), (None, "invalid"), ("3000000000", "invalid"), ("1__0", "invalid"), ("_1", "invalid"),
     ("1,5", "invalid"), ("3 days", "invalid"), ("N/A", "invalid")],
)
def test_integer_domain(spark, text, code):
    got = reasons_of(spark, {"quantity": text})
    assert got == [[f"{code}_quantity"]] if code else got == [[]]


@pytest.mark.parametrize(
    "text,code,value",
    [("1e2", None, "100.00"), (".5", None, "0.50"), ("5.", None, "5.00"), ("-0.00", None, "0.00"),
     ("0.125", None, "0.13"), ("12.345", None, "12.35"), ("9999999999.99", None, "9999999999.99"),
     ("-0.001", "negative", None), ("-Infinity", "negative", None), ("-inf", "negative", None),
     ("NaN", "invalid", None), ("Infinity", "invalid", None), ("+Infinity", "invalid", None),
     ("12345678901.00", "invalid", None), ("9999999999.995", "invalid", None), ("", "invalid", None),
     ("1_000", None, "1000.00"), ("_٣٤.५_", None, "34.50"), ("-१", "negative", None), ("in_f", "invalid", None),
     ("_", "invalid", None), ("x", "invalid", None)],
)
def test_money_domain(spark, text, code, value):
    out = quality.classify_rows(rows(spark, {"unit_price": text})).collect()[0]
    assert list(out.reasons) == ([f"{code}_unit_price"] if code else [])
    if value is not None:
        assert str(out.unit_price) == value


def test_cells_are_trimmed_of_unicode_space_and_separators(spark):
    out = quality.classify_rows(rows(spark, {"store_id": "\t ST-09\u001f ", "quantity": "　 4 "})).collect()[0]
    assert list(out.reasons) == []
    assert out.store_id == "ST-09" and out.quantity == 4


def test_blank_keys_each_get_their_code(spark):
    got = reasons_of(spark, {"store_id": ""}, {"product_id": " "}, {"category": None}, {})
    assert got == [["missing_store_id"], ["missing_product_id"], ["missing_category"], []]


def test_all_versions_of_an_id_sent_several_times_are_rejected(spark):
    sent = ["W-20", "W-3", "W-20", "W-31", "W-20\u2003", "W-3"]
    got = reasons_of(spark, *[{"order_id": k, "inventory_on_hand": str(n)} for n, k in enumerate(sent)])
    assert got == [["duplicate_order_id"]] * 3 + [[]] + [["duplicate_order_id"]] * 2


def test_invalid_row_makes_its_valid_twin_a_duplicate(spark):
    got = reasons_of(spark, {"order_id": "A1", "quantity": "-1"}, {"order_id": " A1 "})
    assert got == [["negative_quantity", "duplicate_order_id"], ["duplicate_order_id"]]


def test_blank_ids_are_never_duplicates(spark):
    got = reasons_of(spark, {"order_id": ""}, {"order_id": "  "})
    assert got == [["missing_order_id"], ["missing_order_id"]]


def test_ids_compare_exactly_after_trimming(spark):
    got = reasons_of(spark, {"order_id": "a1"}, {"order_id": "A1"})
    assert got == [[], []]


def test_short_row_fails_only_through_its_absent_fields(spark):
    short = {c: None for c in REQUIRED_COLUMNS[3:]}
    got = reasons_of(spark, short)[0]
    assert "malformed_row" not in got and "invalid_quantity" in got and "missing_product_id" in got


def test_extracts_are_independent_for_duplicates(spark):
    a = rows(spark, {"order_id": "A1"}, extract_id=1)
    b = rows(spark, {"order_id": "A1"}, extract_id=2)
    out = quality.classify_rows(a.unionByName(b)).collect()
    assert all(list(r.reasons) == [] for r in out)
