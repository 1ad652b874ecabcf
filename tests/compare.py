"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["order_facts", "quality_rejects", "order_extracts", "order_extract_rows", "load_runs", "purchase_orders", "deliveries"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).quantize(decimal.Decimal("0.01")) if value == value.quantize(decimal.Decimal("0.01")) else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def differences(spark_df, folder: str, sql: str, limit: int = 5) -> list[str]:
    """Problems found; empty when columns and row multisets agree."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark {s_cols} duckdb {d_cols}")
        return problems
    a = Counter(tuple(normalize(v) for v in r) for r in s_rows)
    b = Counter(tuple(normalize(v) for v in r) for r in d_rows)
    if a != b:
        only_s = list((a - b).elements())[:limit]
        only_d = list((b - a).elements())[:limit]
        problems.append(f"rows differ: spark {len(s_rows)} duckdb {len(d_rows)}; spark only {only_s}; duckdb only {only_d}")
    return problems
