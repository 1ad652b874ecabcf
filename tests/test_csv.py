"""CSV extract files written by the test: header binding, quoting, ragged rows and byte-order marks."""

import hashlib
import os
import tempfile

import pytest

from shelfwise.plans.ingest import ingest_files
from shelfwise.plans.store import OrderStore
from shelfwise.schema import REQUIRED_COLUMNS
from shelfwise.sources.csv_extracts import MissingColumnsError, _read_positional, check_header, fingerprint_files, name_batch, scan_order_csv

HEADER = ",".join(REQUIRED_COLUMNS)


def write(folder, name, text, encoding="utf-8"):
    with open(os.path.join(folder, name), "w", encoding=encoding, newline="") as out:
        out.write(text)


def scan(spark, folder):
    rows = scan_order_csv(spark, folder, fingerprint_files(spark, folder)).collect()
    return {(os.path.basename(r.file_path), r.row_no): r for r in rows}


def test_quoting_reordering_short_long_and_empty_lines(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    reordered = list(reversed(REQUIRED_COLUMNS)) + ["promo_code"]
    lines = [
        ",".join(reordered),
        '3,8,27,2.60,"7,15",6,"Toys ""&"" Games",SKU-71,ST-52,2025-11-14,W-1,spring',
        "3,8,27,2.60,7.15,6,Toys,SKU-72,ST-52,2025-11-14,W-2,spring,extra",
        "",
        "3,8,27",
        '3,8,27,2.60,7.15,6,"two\nlines",SKU-73,ST-52,2025-11-14,W-3,',
    ]
    write(folder, "a.csv", "\n".join(lines) + "\n")
    got = scan(spark, folder)
    first = got[("a.csv", 1)]
    assert (first.order_id, first.unit_price, first.category, first.over_long) == ("W-1", "7,15", 'Toys "&" Games', False)
    long_row = got[("a.csv", 2)]
    assert long_row.over_long and list(long_row.extra_cells) == ["extra"]
    short = got[("a.csv", 3)]
    assert (short.fulfillment_days, short.reorder_level, short.inventory_on_hand, short.unit_cost) == ("3", "8", "27", None)
    assert not short.over_long and short.order_id is None
    multi = got[("a.csv", 4)]
    assert multi.category == "two\nlines" and not multi.over_long
    assert len(got) == 4


def test_empty_and_absent_cells_differ(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    write(folder, "b.csv", HEADER + "\nA1,,ST-01\n")
    row = scan(spark, folder)[("b.csv", 1)]
    assert (row.order_id, row.order_date, row.store_id, row.product_id) == ("A1", "", "ST-01", None)


def test_byte_order_mark_belongs_to_the_first_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    write(folder, "c.csv", "\ufeff" + HEADER + "\nA1,2026-07-01\n")
    row = scan(spark, folder)[("c.csv", 1)]
    assert row.order_id is None and row.order_date == "2026-07-01"
    assert row.header[0] == "\ufefforder_id"


def test_wide_headers_are_read_in_full(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    extra = [f"x{i}" for i in range(30)]
    header = extra + REQUIRED_COLUMNS
    values = ["-"] * 30 + ["W-9", "2025-11-14", "ST-52", "SKU-71", "Toys", "6", "7.15", "2.60", "27", "8", "3"]
    write(folder, "d.csv", ",".join(header) + "\n" + ",".join(values) + "\n")
    row = scan(spark, folder)[("d.csv", 1)]
    assert (row.order_id, row.fulfillment_days, row.over_long) == ("W-9", "3", False)


def test_fingerprint_is_the_sha256_of_the_bytes(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    text = HEADER + "\nA1\n"
    write(folder, "e.csv", text)
    row = fingerprint_files(spark, folder).collect()[0]
    assert row.checksum == hashlib.sha256(text.encode()).hexdigest() and row.batch_id == row.checksum[:16]


def test_missing_columns_are_named_sorted():
    try:
        check_header(["order_id", "order_date"])
    except MissingColumnsError as error:
        assert str(error).startswith("Missing columns: category, fulfillment_days, inventory_on_hand")
    else:
        raise AssertionError("header without required columns was accepted")


def test_surplus_cells_are_all_kept(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    extra = [f"x{k}" for k in range(98)] + ['"a ""b"", c"', ""]
    write(folder, "wide.csv", f"{HEADER}\nQ1{',' * 10}{',' + ','.join(extra)}\n")
    row = scan(spark, folder)[("wide.csv", 1)]
    assert row.over_long and row.order_id == "Q1"
    assert list(row.extra_cells) == [f"x{k}" for k in range(98)] + ['a "b", c', ""]


def test_quotes_inside_a_cell_and_very_long_quoted_cells(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    long = "y" * 150_000
    lines = [HEADER, 'Q1,2025-11-14,ST-3,5" tv,6" c,1,2,1,9,3,2', f'Q2,2025-11-14,ST-3,"{long}",Toys,1,2,1,9,3,2,more', 'Q3,2025-11-14,ST-3,5" tv,6" c,1,2,1,9,3,2,more']
    write(folder, "quotes.csv", "\n".join(lines) + "\n")
    got = scan(spark, folder)
    inner, quoted, surplus = (got[("quotes.csv", k)] for k in (1, 2, 3))
    assert (inner.product_id, inner.category, inner.fulfillment_days, inner.over_long) == ('5" tv', '6" c', "2", False)
    assert quoted.product_id == long and list(quoted.extra_cells) == ["more"]
    assert surplus.over_long and list(surplus.extra_cells) == ["more"]


def test_a_large_file_is_split_and_loads_under_a_given_batch_id(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    lines = [f"Q{k},2025-11-14,ST-3,SKU-{k},Toys,1,2,1,9,3,2" for k in range(1, 5001)]
    write(folder, "large.csv", "\n".join([HEADER, *lines]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        scanned = scan_order_csv(spark, folder, name_batch(spark, folder, "0123456789abcdef"), multi_line=False)
        assert {(r.order_id, r.row_no) for r in scanned.collect()} == {(f"Q{k}", k) for k in range(1, 5001)}
        assert _read_positional(spark, folder, 16, multi_line=False).rdd.getNumPartitions() > 5
        store = OrderStore(spark, tempfile.mkdtemp(prefix="store-"))
        facts = ingest_files(spark, store, folder, batch_id="0123456789abcdef", multi_line=False).snapshot.facts(spark)
        assert [tuple(r) for r in facts.groupBy("batch_id").count().collect()] == [("0123456789abcdef", 5000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    write(folder, "large.csv", "\ufeff" + HEADER + "\nQ1\n")
    assert name_batch(spark, folder, "0123456789abcdef").first().has_bom


@pytest.mark.parametrize("multi_line", [False, True])
def test_every_row_comes_once_although_files_are_cut_anew_meanwhile(spark, multi_line):
    folder = tempfile.mkdtemp(prefix="csv-")
    for name in "abcdef":
        lines = [f"{name}{k},2025-11-14,ST-3,SKU-{k},Toys,1,2,1,9,3,2" for k in range(1, 1501)]
        write(folder, f"{name}.csv", "\n".join([HEADER, *lines]) + "\n")
    setting = "spark.sql.files.minPartitionNum"
    try:
        spark.conf.set(setting, "2")
        scanned = scan_order_csv(spark, folder, multi_line=multi_line)
        spark.conf.set(setting, "23")
        rows = [(r.order_id, r.row_no) for r in scanned.collect()]
    finally:
        spark.conf.unset(setting)
    assert sorted(rows) == sorted((f"{name}{k}", k) for name in "abcdef" for k in range(1, 1501))


def test_large_files_are_hashed_line_by_line(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    texts = ["a\nb\r\n\nc", "a\nb\n", "\ufeffa\nb", "\ufeffa\nb\n", "x", "\n", "\n\n", "é\n" * 5000]
    for k, text in enumerate(texts):
        write(folder, f"{k}.csv", text)
    found = {os.path.basename(r.file_path): (r.checksum, r.has_bom) for r in fingerprint_files(spark, folder, whole_bytes=0).collect()}
    assert found == {f"{k}.csv": (hashlib.sha256(text.encode()).hexdigest(), text.startswith("\ufeff")) for k, text in enumerate(texts)}
