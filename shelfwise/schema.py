"""Column names, types and reason codes shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven columns an order extract must carry, in canonical file order.
REQUIRED_COLUMNS = [
    "order_id",
    "order_date",
    "store_id",
    "product_id",
    "category",
    "quantity",
    "unit_price",
    "unit_cost",
    "inventory_on_hand",
    "reorder_level",
    "fulfillment_days",
]

# Text columns that must not be blank once trimmed.
KEY_TEXT_COLUMNS = ["order_id", "store_id", "product_id", "category"]

# Whole-number columns, in the order their rules are checked.
INTEGER_COLUMNS = ["quantity", "inventory_on_hand", "reorder_level", "fulfillment_days"]

# Money columns, checked after all integer columns.
MONEY_COLUMNS = ["unit_price", "unit_cost"]

# The fact table, in stored column order.
FACT_COLUMNS = [
    "order_id",
    "batch_id",
    "order_date",
    "store_id",
    "product_id",
    "category",
    "quantity",
    "unit_price",
    "unit_cost",
    "inventory_on_hand",
    "reorder_level",
    "fulfillment_days",
]

# Columns compared when deciding whether an upsert changed a stored order.
FACT_VALUE_COLUMNS = [c for c in FACT_COLUMNS if c != "batch_id"]

MONEY_TYPE = T.DecimalType(12, 2)
MONEY_SUM_TYPE = T.DecimalType(38, 2)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY_TYPE),
        T.StructField("unit_cost", MONEY_TYPE),
        T.StructField("inventory_on_hand", T.IntegerType()),
        T.StructField("reorder_level", T.IntegerType()),
        T.StructField("fulfillment_days", T.IntegerType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("reasons", T.StringType()),
    ]
)

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("extract_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

# Raw extract rows: one untrimmed string cell per required column.
RAW_ROW_SCHEMA = T.StructType(
    [T.StructField("extract_id", T.LongType()), T.StructField("row_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in REQUIRED_COLUMNS]
    + [T.StructField("extra_cells", T.ArrayType(T.StringType()))]
)

# Every reason code in the fixed order rules are checked and reported.
REASON_CODES = [
    "malformed_row",
    "missing_order_id",
    "missing_store_id",
    "missing_product_id",
    "missing_category",
    "invalid_order_date",
    "negative_quantity",
    "invalid_quantity",
    "negative_inventory_on_hand",
    "invalid_inventory_on_hand",
    "negative_reorder_level",
    "invalid_reorder_level",
    "negative_fulfillment_days",
    "invalid_fulfillment_days",
    "negative_unit_price",
    "invalid_unit_price",
    "negative_unit_cost",
    "invalid_unit_cost",
    "duplicate_order_id",
]

COMMITTED = "committed"
WITHDRAWN = "withdrawn"
