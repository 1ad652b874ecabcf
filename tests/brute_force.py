"""A plain-Python statement of the load rules, one file after another, for small tables.

It reads the Parquet tables with pyarrow, validates every row with Python's
own text, integer and decimal parsing, and applies pending extracts one at a
time exactly as the rules describe.  Tests compare the Spark jobs with it.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

from shelfwise.schema import FACT_COLUMNS, INTEGER_COLUMNS, KEY_TEXT_COLUMNS, MONEY_COLUMNS, REQUIRED_COLUMNS

REQUIRED, INTS, MONEY, KEYS, FACT = REQUIRED_COLUMNS, INTEGER_COLUMNS, MONEY_COLUMNS, KEY_TEXT_COLUMNS, FACT_COLUMNS

INT_RE = re.compile(r"[+-]?\d+(_\d+)*")
MONEY_RE = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|[+-]?(inf|infinity)", re.IGNORECASE)
DATE_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
CENT = Decimal("0.01")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def strip(cell):
    return "" if cell is None else cell.strip()


def parse_int(text: str):
    """(value or None, negative)."""
    if not INT_RE.fullmatch(text):
        return None, False
    value = int(text)
    if value < 0:
        return None, True
    return (value if value <= 2**31 - 1 else None), False


def parse_money(text: str):
    text = text.replace("_", "")
    if not MONEY_RE.fullmatch(text):
        return None, False
    value = Decimal(text)
    if value < 0:
        return None, True
    if value.is_infinite():
        return None, False
    rounded = value.quantize(CENT, rounding=ROUND_HALF_UP) if value.adjusted() < 20 else None
    if rounded is None or abs(rounded) >= Decimal(10) ** 10:
        return None, False
    return rounded, False


def parse_date(text: str):
    if not DATE_RE.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def validate(row: dict):
    """(reasons without the duplicate rule, parsed values)."""
    reasons, values = [], {}
    if row.get("extra_cells"):
        reasons.append("malformed_row")
    text = {c: strip(row.get(c)) for c in REQUIRED}
    for c in KEYS:
        if text[c] == "":
            reasons.append(f"missing_{c}")
        values[c] = text[c]
    values["order_date"] = parse_date(text["order_date"])
    if values["order_date"] is None:
        reasons.append("invalid_order_date")
    for c, parse in [(c, parse_int) for c in INTS] + [(c, parse_money) for c in MONEY]:
        try:
            value, negative = parse(text[c])
        except (InvalidOperation, ValueError):
            value, negative = None, False
        if negative:
            reasons.append(f"negative_{c}")
        elif value is None:
            reasons.append(f"invalid_{c}")
        values[c] = value
    return reasons, values


def pending_in_order(folder: str) -> list[dict]:
    runs = table(folder, "load_runs")
    committed = {r["extract_id"] for r in runs if r["status"] == "committed"}
    extracts = [e for e in table(folder, "order_extracts") if e["extract_id"] not in committed]
    return sorted(extracts, key=lambda e: (e["received_at"], e["extract_id"]))


def classify(folder: str) -> dict[int, list[dict]]:
    """Per pending extract id: its rows with final reasons and values."""
    by_extract: dict[int, list[dict]] = {}
    for row in table(folder, "order_extract_rows"):
        by_extract.setdefault(row["extract_id"], []).append(row)
    out = {}
    for extract_id, rows in by_extract.items():
        counts = Counter(strip(r["order_id"]) for r in rows)
        done = []
        for r in sorted(rows, key=lambda r: r["row_no"]):
            reasons, values = validate(r)
            oid = strip(r["order_id"])
            if oid and counts[oid] >= 2:
                reasons.append("duplicate_order_id")
            done.append({"row_no": r["row_no"], "reasons": reasons, "values": values, "order_id": oid})
        out[extract_id] = done
    return out


def run_loads(folder: str):
    """Apply pending loads one at a time; yields (extract, refused, accepted rows, facts, log) after each."""
    facts = {r["order_id"]: r for r in table(folder, "order_facts")}
    log = [(r["batch_id"], r["order_id"], r["reasons"]) for r in table(folder, "quality_rejects")]
    classified = classify(folder)
    for extract in pending_in_order(folder):
        header = extract["header"]
        refused = any(c not in header for c in REQUIRED)
        batch = extract["checksum"][:16]
        accepted = []
        if not refused:
            rows = classified.get(extract["extract_id"], [])
            log = [x for x in log if x[0] != batch]
            for r in rows:
                if r["reasons"]:
                    log.append((batch, r["order_id"], ",".join(r["reasons"])))
                else:
                    fact = dict(r["values"])
                    fact["batch_id"] = batch
                    accepted.append(fact)
            for fact in accepted:
                facts[fact["order_id"]] = {c: fact[c] for c in FACT}
        yield extract, refused, accepted, dict(facts), list(log)


def queue_size(facts: dict) -> tuple[int, int]:
    latest = {}
    for f in facts.values():
        key = (f["store_id"], f["product_id"])
        rank = (f["order_date"], f["order_id"])
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, f)
    queued = [f for _, f in latest.values() if f["inventory_on_hand"] <= f["reorder_level"]]
    return len(queued), sum(f["reorder_level"] - f["inventory_on_hand"] for f in queued)
