"""Small order-store scenarios built in memory: extracts, their rows and an empty store."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import Row
from pyspark.sql import types as T

from shelfwise.schema import RAW_ROW_SCHEMA, REQUIRED_COLUMNS

DEFAULTS = dict(order_date="2025-11-14", store_id="ST-31", product_id="SKU-88", category="Garden", quantity="3",
                unit_price="8.25", unit_cost="5.10", inventory_on_hand="24", reorder_level="6", fulfillment_days="4")

EXTRACT_SCHEMA = T.StructType([
    T.StructField("extract_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("checksum", T.StringType()),
])


class Files:
    """Extract files described by rows of cells; each file gets a content checksum of its cells."""

    def __init__(self):
        self.extracts = []
        self.rows = []

    def add(self, extract_id: int, rows: list[dict], header: list[str] | None = None, same_as: int | None = None):
        header = header or list(REQUIRED_COLUMNS)
        cells = [dict(DEFAULTS, **r) for r in rows]
        digest = hashlib.sha256(repr((header, cells)).encode()).hexdigest()
        received = dt.datetime(2026, 7, 1) + dt.timedelta(hours=extract_id)
        self.extracts.append((extract_id, f"orders_{extract_id}.csv", "pos-east", received, header, digest))
        for i, c in enumerate(cells, start=1):
            self.rows.append(Row(extract_id=extract_id, row_no=i,
                                 **{k: (c.get(k) if k in header else None) for k in REQUIRED_COLUMNS},
                                 extra_cells=c.get("extra_cells")))
        return self

    def frames(self, spark):
        return (spark.createDataFrame(self.extracts, EXTRACT_SCHEMA),
                spark.createDataFrame(self.rows, RAW_ROW_SCHEMA))


def store_root(spark) -> str:
    from shelfwise.session import work_dir

    return f"{work_dir(spark)}/test-store-{uuid.uuid4().hex}"
