"""Sales analytics over the order fact table: daily, monthly, category and product views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import month_start
from shelfwise.functions.measures import line_margin, line_revenue, money_sum, order_count
from shelfwise.operators.ordering import with_running_totals
from shelfwise.schema import MONEY_SUM_TYPE


def _units() -> F.Column:
    return F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0))


def daily_store_revenue(facts: DataFrame) -> DataFrame:
    """Per store and order date: lines, distinct orders, units, revenue and margin."""
    return facts.groupBy("store_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        order_count().alias("orders"),
        _units().alias("units"),
        money_sum(line_revenue()).alias("revenue"),
        money_sum(line_margin()).alias("margin"),
    )


def category_performance(facts: DataFrame) -> DataFrame:
    """Per category text as sent on each line: lines, units, revenue, margin, stores and products."""
    return facts.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        _units().alias("units"),
        money_sum(line_revenue()).alias("revenue"),
        money_sum(line_margin()).alias("margin"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("product_id").alias("products"),
    )


def top_products_per_store(facts: DataFrame, k: int = 10) -> DataFrame:
    """Each store's top ``k`` products by revenue, ties by product id.

    Ranking runs over the per-(store, product) totals, not the lines, and the
    window keeps only ``k`` rows per store on each side of its shuffle.
    """
    per_pair = facts.groupBy("store_id", "product_id").agg(
        money_sum(line_revenue()).alias("revenue"), _units().alias("units")
    )
    rank = F.row_number().over(Window.partitionBy("store_id").orderBy(F.col("revenue").desc(), F.col("product_id")))
    return per_pair.withColumn("rank", rank).where(F.col("rank") <= k)


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """Revenue per calendar month and store."""
    return facts.groupBy(month_start("order_date").alias("month"), "store_id").agg(
        money_sum(line_revenue()).alias("revenue")
    )


def monthly_store_rank(facts: DataFrame) -> DataFrame:
    """Per month, each store's revenue and its unique rank within the month."""
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("store_id")))
    return monthly_revenue(facts).withColumn("rank", rank)


def month_over_month_store_growth(facts: DataFrame) -> DataFrame:
    """Per store and month: revenue, the previous calendar month's revenue and the growth rate.

    The previous month is looked up by an equi-join on (store, month - 1), so
    a gap month gives null instead of bridging to an older month.
    """
    monthly = monthly_revenue(facts)
    previous = monthly.select(
        "store_id",
        F.add_months("month", 1).alias("month"),
        F.col("revenue").alias("previous_revenue"),
    )
    growth = F.when(
        F.col("previous_revenue") != 0,
        (F.col("revenue") - F.col("previous_revenue")).cast("double") / F.col("previous_revenue").cast("double"),
    )
    return monthly.join(previous, ["store_id", "month"], "left").select(
        "store_id", "month", "revenue", "previous_revenue", growth.alias("growth")
    )


def store_category_rollup(facts: DataFrame) -> DataFrame:
    """Revenue and units by store and category, with store subtotals and a grand total."""
    per_category = facts.groupBy("store_id", "category").agg(money_sum(line_revenue()).alias("revenue"), _units().alias("units"))
    sums = money_sum(F.col("revenue")).alias("revenue"), F.coalesce(F.sum("units"), F.lit(0)).alias("units")
    level = lambda name: F.lit(name).alias("level")
    none = F.lit(None).cast("string")
    stores = per_category.groupBy("store_id").agg(*sums).select(level("store"), "store_id", none.alias("category"), "revenue", "units")
    # Without grouping keys there is a total row even over an empty table.
    total = per_category.agg(*sums).select(level("total"), none.alias("store_id"), none.alias("category"), "revenue", "units")
    return per_category.select(level("store_category"), "store_id", "category", "revenue", "units").union(stores).union(total)


def abc_product_classes(facts: DataFrame) -> DataFrame:
    """Class A, B or C per product by its share of cumulative revenue, highest revenue first."""
    per_product = facts.groupBy("product_id").agg(money_sum(line_revenue()).alias("revenue"))
    ranked = with_running_totals(
        per_product,
        [F.col("revenue").desc(), F.col("product_id").asc()],
        {"revenue": "__through"},
        position_name="rank",
    )
    total = per_product.agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM_TYPE).alias("__total"))
    ranked = ranked.withColumn("__total", total.scalar())
    before = F.col("__through") - F.col("revenue")
    klass = (
        F.when(F.col("__total") == 0, F.lit("C"))
        .when(before < F.col("__total") * F.lit(0.80).cast("decimal(3,2)"), F.lit("A"))
        .when(before < F.col("__total") * F.lit(0.95).cast("decimal(3,2)"), F.lit("B"))
        .otherwise(F.lit("C"))
    )
    share = F.when(F.col("__total") != 0, F.col("__through").cast("double") / F.col("__total").cast("double"))
    return ranked.select("product_id", "revenue", "rank", share.alias("cumulative_share"), klass.alias("class"))


def product_sales_velocity(facts: DataFrame) -> DataFrame:
    """Per store and product: units, first and last date, active days and units per day."""
    per_pair = facts.groupBy("store_id", "product_id").agg(
        _units().alias("units"), F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date")
    )
    days = (F.datediff("last_date", "first_date") + 1).cast("int")
    return per_pair.select(
        "store_id",
        "product_id",
        "units",
        "first_date",
        "last_date",
        days.alias("active_days"),
        (F.col("units").cast("double") / days.cast("double")).alias("units_per_day"),
    )


def negative_margin_lines(facts: DataFrame) -> DataFrame:
    """Lines sold below cost, with their (negative or zero) margin."""
    return facts.where(F.col("unit_cost") > F.col("unit_price")).select(
        "order_id", "store_id", "product_id", "order_date", "unit_price", "unit_cost", line_margin().alias("margin")
    )


def category_share_by_month(facts: DataFrame) -> DataFrame:
    """Each category's share of its month's units."""
    per_cell = facts.groupBy(month_start("order_date").alias("month"), "category").agg(_units().alias("units"))
    per_month = per_cell.groupBy("month").agg(F.sum("units").alias("__month_units"))
    share = F.when(
        F.col("__month_units") != 0, F.col("units").cast("double") / F.col("__month_units").cast("double")
    )
    return per_cell.join(per_month, "month").select("month", "category", "units", share.alias("share"))


def fulfillment_quantiles_approx(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of fulfillment days per store, in one pass.

    ``percentile_approx`` keeps a mergeable sketch per store with rank error
    at most 1/``accuracy`` of the store's lines and returns observed values.
    """
    days = F.col("fulfillment_days")
    return facts.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(days, 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx(days, 0.9, accuracy).cast("int").alias("p90"),
    )


def distinct_products_per_store_approx(facts: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct products per store with a HyperLogLog++ sketch."""
    return facts.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("product_id", relative_error).cast("double").alias("approx_products"),
    )


def heavy_hitter_products_approx(facts: DataFrame, support: float = 0.01) -> DataFrame:
    """Products selling at least ``support`` of all units.

    Units are summed per product with map-side partial aggregation, so the
    shuffle carries one row per product per partition, and the threshold is
    applied against the grand total.  The counts are exact, which is within
    any error bound the approximate form allows.
    """
    per_product = facts.groupBy("product_id").agg(_units().alias("units"))
    total = per_product.agg(F.coalesce(F.sum("units"), F.lit(0)).alias("__total"))
    return (
        per_product.withColumn("__total", total.scalar())
        .where(F.col("units").cast("double") >= F.lit(support) * F.col("__total").cast("double"))
        .where(F.col("__total") > 0)
        .select("product_id", F.col("units").cast("double").alias("approx_units"))
    )


# DuckDB statements of the same views, over tables registered under their names.
DAILY_STORE_REVENUE_SQL = """
SELECT store_id, order_date, count(*)::BIGINT AS lines, count(DISTINCT order_id)::BIGINT AS orders,
       sum(quantity)::BIGINT AS units, sum(quantity * unit_price)::DECIMAL(38,2) AS revenue,
       sum(quantity * (unit_price - unit_cost))::DECIMAL(38,2) AS margin
FROM order_facts GROUP BY store_id, order_date
"""

CATEGORY_PERFORMANCE_SQL = """
SELECT category, count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS units,
       sum(quantity * unit_price)::DECIMAL(38,2) AS revenue,
       sum(quantity * (unit_price - unit_cost))::DECIMAL(38,2) AS margin,
       count(DISTINCT store_id)::BIGINT AS stores, count(DISTINCT product_id)::BIGINT AS products
FROM order_facts GROUP BY category
"""

TOP_PRODUCTS_PER_STORE_SQL = """
SELECT * FROM (
    SELECT store_id, product_id, sum(quantity * unit_price)::DECIMAL(38,2) AS revenue, sum(quantity)::BIGINT AS units,
           row_number() OVER (PARTITION BY store_id ORDER BY sum(quantity * unit_price) DESC, product_id)::INTEGER AS rank
    FROM order_facts GROUP BY store_id, product_id)
WHERE rank <= 10
"""

MONTHLY_STORE_RANK_SQL = """
SELECT month, store_id, revenue,
       row_number() OVER (PARTITION BY month ORDER BY revenue DESC, store_id)::INTEGER AS rank
FROM (SELECT date_trunc('month', order_date)::DATE AS month, store_id,
             sum(quantity * unit_price)::DECIMAL(38,2) AS revenue
      FROM order_facts GROUP BY ALL)
"""

MONTH_OVER_MONTH_STORE_GROWTH_SQL = """
WITH m AS (
    SELECT store_id, date_trunc('month', order_date)::DATE AS month, sum(quantity * unit_price)::DECIMAL(38,2) AS revenue
    FROM order_facts GROUP BY ALL
)
SELECT a.store_id, a.month, a.revenue, b.revenue AS previous_revenue,
       CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue)::DOUBLE / b.revenue::DOUBLE END AS growth
FROM m a LEFT JOIN m b ON a.store_id = b.store_id AND b.month = (a.month - INTERVAL 1 MONTH)::DATE
"""

STORE_CATEGORY_ROLLUP_SQL = """
SELECT 'store_category' AS level, store_id, category, sum(quantity * unit_price)::DECIMAL(38,2) AS revenue,
       sum(quantity)::BIGINT AS units FROM order_facts GROUP BY store_id, category
UNION ALL
SELECT 'store', store_id, NULL, sum(quantity * unit_price)::DECIMAL(38,2), sum(quantity)::BIGINT
FROM order_facts GROUP BY store_id
UNION ALL
SELECT 'total', NULL, NULL, coalesce(sum(quantity * unit_price), 0)::DECIMAL(38,2), coalesce(sum(quantity), 0)::BIGINT
FROM order_facts
"""

ABC_PRODUCT_CLASSES_SQL = """
WITH p AS (
    SELECT product_id, sum(quantity * unit_price)::DECIMAL(38,2) AS revenue FROM order_facts GROUP BY product_id
), r AS (
    SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id)::INTEGER AS rank,
           sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS through,
           sum(revenue) OVER () AS total
    FROM p
)
SELECT product_id, revenue, rank,
       CASE WHEN total <> 0 THEN through::DOUBLE / total::DOUBLE END AS cumulative_share,
       CASE WHEN total = 0 THEN 'C' WHEN through - revenue < total * 0.80 THEN 'A'
            WHEN through - revenue < total * 0.95 THEN 'B' ELSE 'C' END AS class
FROM r
"""

PRODUCT_SALES_VELOCITY_SQL = """
SELECT store_id, product_id, sum(quantity)::BIGINT AS units, min(order_date) AS first_date, max(order_date) AS last_date,
       (max(order_date) - min(order_date) + 1)::INTEGER AS active_days,
       sum(quantity)::DOUBLE / (max(order_date) - min(order_date) + 1)::DOUBLE AS units_per_day
FROM order_facts GROUP BY store_id, product_id
"""

NEGATIVE_MARGIN_LINES_SQL = """
SELECT order_id, store_id, product_id, order_date, unit_price, unit_cost,
       (quantity * (unit_price - unit_cost))::DECIMAL(38,2) AS margin
FROM order_facts WHERE unit_cost > unit_price
"""

CATEGORY_SHARE_BY_MONTH_SQL = """
WITH c AS (
    SELECT date_trunc('month', order_date)::DATE AS month, category, sum(quantity)::BIGINT AS units
    FROM order_facts GROUP BY ALL
)
SELECT month, category, units,
       CASE WHEN sum(units) OVER (PARTITION BY month) <> 0
            THEN units::DOUBLE / (sum(units) OVER (PARTITION BY month))::DOUBLE END AS share
FROM c
"""

HEAVY_HITTER_PRODUCTS_APPROX_SQL = """
WITH p AS (SELECT product_id, sum(quantity)::BIGINT AS units FROM order_facts GROUP BY product_id)
SELECT product_id, units::DOUBLE AS approx_units FROM p
WHERE units::DOUBLE >= 0.01 * (SELECT sum(units) FROM p)::DOUBLE AND (SELECT sum(units) FROM p) > 0
"""
