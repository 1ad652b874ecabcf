"""Stock and fulfillment views over the order fact table.

Per store-and-product sequences are the skew risk here: one pair can hold a
large share of all lines.  Lines are therefore ordered in ranges that may cut
through a pair, and days over the pair's one-row-per-day summary, so no task
ever holds a whole hot pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.measures import is_low_stock, line_revenue, money_sum
from shelfwise.operators.manifest import batch_id_of
from shelfwise.operators.ordering import with_previous

PAIR = ["store_id", "product_id"]
PAIR_DAY = ["store_id", "product_id", "order_date"]


def stock_position_changes(facts: DataFrame) -> DataFrame:
    """Every line with the stock of the line just before it for the same store and product.

    Lines are ordered by date, then order id as text.
    """
    lines = facts.select("order_id", *PAIR_DAY, "inventory_on_hand")
    return with_previous(lines, PAIR, ["order_date", "order_id"], "inventory_on_hand", "previous_on_hand").select(
        "order_id",
        *PAIR_DAY,
        "inventory_on_hand",
        "previous_on_hand",
        (F.col("inventory_on_hand") - F.col("previous_on_hand")).alias("change"),
    )


def restock_events(facts: DataFrame) -> DataFrame:
    """Lines whose stock rose against the pair's previous line."""
    return (
        stock_position_changes(facts)
        .where(F.col("change") > 0)
        .select("order_id", *PAIR_DAY, "previous_on_hand", "inventory_on_hand", F.col("change").alias("increase"))
    )


def rolling_7day_units(facts: DataFrame) -> DataFrame:
    """Daily units per store and product with the total of the seven calendar days ending that day."""
    daily = facts.groupBy(*PAIR_DAY).agg(F.sum(F.col("quantity").cast("long")).alias("units"))
    day_number = F.datediff("order_date", F.lit("1970-01-01"))
    week = Window.partitionBy(*PAIR).orderBy(day_number).rangeBetween(-6, 0)
    return daily.withColumn("units_7d", F.sum("units").over(week))


def low_stock_lines_by_store(facts: DataFrame) -> DataFrame:
    """Per store: lines, lines at or below the reorder level, and their share."""
    per_store = facts.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_low_stock()).cast("long").alias("low_stock_lines")
    )
    return per_store.withColumn("low_stock_share", F.col("low_stock_lines") / F.col("lines"))


def fulfillment_days_histogram(facts: DataFrame) -> DataFrame:
    """Lines per store and fulfillment-days value."""
    return facts.groupBy("store_id", "fulfillment_days").agg(F.count(F.lit(1)).alias("lines"))


def _first_value_reaching(num: int, den: int) -> F.Column:
    """The value of a histogram row whose cumulative count reaches num/den of all lines, else null."""
    return F.when(F.col("__cum") * den >= F.col("__n") * num, F.col("fulfillment_days"))


def fulfillment_percentiles(facts: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile, and the maximum, of fulfillment days per store.

    Built from the per-store histogram: the p-th percentile is the smallest
    value whose cumulative line count reaches p of the store's lines.  Only
    the histogram (distinct values per store) is ever ordered.
    """
    hist = fulfillment_days_histogram(facts)
    upto = Window.partitionBy("store_id").orderBy("fulfillment_days").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("store_id")
    cumulative = hist.withColumn("__cum", F.sum("lines").over(upto)).withColumn("__n", F.sum("lines").over(whole))
    return cumulative.groupBy("store_id").agg(
        F.first("__n").alias("lines"),
        F.min(_first_value_reaching(1, 2)).alias("p50"),
        F.min(_first_value_reaching(9, 10)).alias("p90"),
        F.max("fulfillment_days").alias("max_days"),
    )


def revenue_anomaly_days(facts: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Store days whose revenue lies more than ``threshold`` population standard deviations from the store's mean day."""
    daily = facts.groupBy("store_id", "order_date").agg(money_sum(line_revenue()).alias("revenue"))
    stats = daily.groupBy("store_id").agg(
        F.avg(F.col("revenue").cast("double")).alias("__mean"),
        F.stddev_pop(F.col("revenue").cast("double")).alias("__sd"),
    )
    z = (F.col("revenue").cast("double") - F.col("__mean")) / F.col("__sd")
    return (
        daily.join(stats, "store_id")
        .where(F.col("__sd") > 0)
        .withColumn("z", z)
        .where(F.abs("z") > threshold)
        .select("store_id", "order_date", "revenue", "z")
    )


def category_conflicts(facts: DataFrame) -> DataFrame:
    """Products recorded under two or more category texts, with the latest line's category."""
    per_product = facts.groupBy("product_id").agg(
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.count(F.lit(1)).alias("lines"),
        F.max_by("category", F.struct("order_date", "order_id")).alias("latest_category"),
    )
    return per_product.where(F.size("categories") >= 2)


def batch_lineage_counts(facts: DataFrame, extracts: DataFrame) -> DataFrame:
    """Per batch id in the facts: rows, stores, date span and whether the manifest knows it."""
    per_batch = facts.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("store_id").alias("stores"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    known = extracts.select(batch_id_of().alias("batch_id")).distinct().withColumn("__known", F.lit(True))
    return per_batch.join(known, "batch_id", "left").select(
        "batch_id",
        "rows",
        "stores",
        "first_order_date",
        "last_order_date",
        F.coalesce(F.col("__known"), F.lit(False)).alias("in_manifest"),
    )


# DuckDB statements of the same views, over tables registered under their names.
STOCK_POSITION_CHANGES_SQL = """
SELECT order_id, store_id, product_id, order_date, inventory_on_hand,
       lag(inventory_on_hand) OVER w AS previous_on_hand,
       inventory_on_hand - lag(inventory_on_hand) OVER w AS change
FROM order_facts
WINDOW w AS (PARTITION BY store_id, product_id ORDER BY order_date, order_id)
"""

RESTOCK_EVENTS_SQL = f"""
SELECT order_id, store_id, product_id, order_date, previous_on_hand, inventory_on_hand, change AS increase
FROM ({STOCK_POSITION_CHANGES_SQL}) WHERE change > 0
"""

ROLLING_7DAY_UNITS_SQL = """
SELECT store_id, product_id, order_date, units,
       sum(units) OVER (PARTITION BY store_id, product_id ORDER BY order_date
                        RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)::BIGINT AS units_7d
FROM (SELECT store_id, product_id, order_date, sum(quantity)::BIGINT AS units FROM order_facts GROUP BY ALL)
"""

LOW_STOCK_LINES_BY_STORE_SQL = """
SELECT store_id, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE inventory_on_hand <= reorder_level)::BIGINT AS low_stock_lines,
       (count(*) FILTER (WHERE inventory_on_hand <= reorder_level))::DOUBLE / count(*)::DOUBLE AS low_stock_share
FROM order_facts GROUP BY store_id
"""

FULFILLMENT_DAYS_HISTOGRAM_SQL = """
SELECT store_id, fulfillment_days, count(*)::BIGINT AS lines FROM order_facts GROUP BY store_id, fulfillment_days
"""

FULFILLMENT_PERCENTILES_SQL = """
WITH ranked AS (
    SELECT store_id, fulfillment_days,
           row_number() OVER (PARTITION BY store_id ORDER BY fulfillment_days) AS r,
           count(*) OVER (PARTITION BY store_id) AS n
    FROM order_facts
)
SELECT store_id, max(n)::BIGINT AS lines,
       min(fulfillment_days) FILTER (WHERE r * 2 >= n) AS p50,
       min(fulfillment_days) FILTER (WHERE r * 10 >= n * 9) AS p90,
       max(fulfillment_days) AS max_days
FROM ranked GROUP BY store_id
"""

REVENUE_ANOMALY_DAYS_SQL = """
WITH d AS (
    SELECT store_id, order_date, sum(quantity * unit_price)::DECIMAL(38,2) AS revenue FROM order_facts GROUP BY ALL
), s AS (
    SELECT store_id, avg(revenue::DOUBLE) AS mean, stddev_pop(revenue::DOUBLE) AS sd FROM d GROUP BY store_id
)
SELECT store_id, order_date, revenue, (revenue::DOUBLE - mean) / sd AS z
FROM d JOIN s USING (store_id)
WHERE sd > 0 AND abs((revenue::DOUBLE - mean) / sd) > 3
"""

CATEGORY_CONFLICTS_SQL = """
SELECT product_id, list_sort(list(DISTINCT category)) AS categories, count(*)::BIGINT AS lines,
       arg_max(category, (order_date, order_id)) AS latest_category
FROM order_facts GROUP BY product_id HAVING count(DISTINCT category) >= 2
"""

BATCH_LINEAGE_COUNTS_SQL = """
SELECT batch_id, count(*)::BIGINT AS rows, count(DISTINCT store_id)::BIGINT AS stores,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       batch_id IN (SELECT substr(checksum, 1, 16) FROM order_extracts) AS in_manifest
FROM order_facts GROUP BY batch_id
"""
