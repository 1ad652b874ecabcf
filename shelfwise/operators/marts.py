"""Decision views over the order fact table.

Each function takes a fact DataFrame with the stored columns and returns a
new DataFrame; nothing is collected.  Money sums are exact decimal(38,2),
means are rounded half away from zero to two places, and text keys compare
exactly (case, spaces and Unicode form all matter).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.measures import (
    is_low_stock,
    line_margin,
    line_revenue,
    money_sum,
    order_count,
    rounded_mean_days,
)
from shelfwise.operators.ordering import with_position


def line_revenue_margin(facts: DataFrame) -> DataFrame:
    """Revenue, margin and low-stock flag of every order line."""
    return facts.select(
        "order_id",
        line_revenue().alias("revenue"),
        line_margin().alias("margin"),
        is_low_stock().alias("low_stock"),
    )


def operations_kpis(facts: DataFrame) -> DataFrame:
    """One row of headline KPIs over the whole table; zeros when it is empty."""
    return facts.agg(
        order_count().alias("order_count"),
        money_sum(line_revenue()).alias("gross_revenue"),
        money_sum(line_margin()).alias("gross_margin"),
        F.count_if(is_low_stock()).cast("long").alias("low_stock_lines"),
        rounded_mean_days().alias("average_fulfillment_days"),
    )


def rejected_record_count(rejects: DataFrame) -> DataFrame:
    """One row: every reject log row counted, repeats included."""
    return rejects.agg(F.count(F.lit(1)).alias("rejected_records"))


def scorecard(facts: DataFrame, rejects: DataFrame) -> DataFrame:
    """Six headline metrics: the KPIs renamed for display plus the reject count."""
    kpis = operations_kpis(facts).withColumnRenamed("order_count", "orders")
    return kpis.withColumn("rejected_records", rejected_record_count(rejects).scalar())


def store_performance(facts: DataFrame) -> DataFrame:
    """Per store: orders, units, revenue, margin, mean fulfillment days and revenue rank."""
    per_store = facts.groupBy("store_id").agg(
        order_count().alias("orders"),
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).alias("units"),
        money_sum(line_revenue()).alias("revenue"),
        money_sum(line_margin()).alias("margin"),
        rounded_mean_days().alias("average_fulfillment_days"),
    )
    return with_position(per_store, [F.col("revenue").desc(), F.col("store_id").asc()], "revenue_rank")


def store_revenue_margin_series(facts: DataFrame) -> DataFrame:
    """Revenue and margin per store in revenue-rank order, as a chart series."""
    return store_performance(facts).select("store_id", "revenue", "margin", "revenue_rank")


def latest_lines(facts: DataFrame) -> DataFrame:
    """Per store and product: its latest line and the units over all its lines.

    The latest line has the greatest ``order_date``, ties to the greatest
    ``order_id`` as text.  One aggregation does both jobs, so the facts are
    scanned and shuffled once; it is partially aggregated before the shuffle,
    so a hot store and product costs no more than others.
    """
    latest_key = F.struct("order_date", "order_id")
    line = F.struct("order_id", "order_date", "category", "inventory_on_hand", "reorder_level")
    return facts.groupBy("store_id", "product_id").agg(
        F.max_by(line, latest_key).alias("latest"),
        F.sum(F.col("quantity").cast("long")).alias("recent_units"),
    )


def latest_stock_position(facts: DataFrame) -> DataFrame:
    """Current stock position of every store and product, from its latest line."""
    return latest_lines(facts).select(
        "store_id",
        "product_id",
        "latest.order_id",
        "latest.order_date",
        "latest.category",
        "latest.inventory_on_hand",
        "latest.reorder_level",
        (F.col("latest.inventory_on_hand") <= F.col("latest.reorder_level")).alias("low_stock"),
    )


def units_by_store_product(facts: DataFrame) -> DataFrame:
    """Total units per store and product over all history."""
    return facts.groupBy("store_id", "product_id").agg(F.sum(F.col("quantity").cast("long")).alias("recent_units"))


def reorder_candidates(facts: DataFrame) -> DataFrame:
    """Store-product pairs whose latest line is at or below its reorder level, unranked."""
    latest = latest_lines(facts)
    return latest.where(F.col("latest.inventory_on_hand") <= F.col("latest.reorder_level")).select(
        "store_id",
        "product_id",
        "latest.category",
        "latest.inventory_on_hand",
        "latest.reorder_level",
        "recent_units",
        (F.col("latest.reorder_level") - F.col("latest.inventory_on_hand")).alias("stock_gap"),
    )


def queue_order() -> list:
    """Queue priority: gap, then units, both descending; then store and product ascending."""
    return [
        F.col("stock_gap").desc(),
        F.col("recent_units").desc(),
        F.col("store_id").asc(),
        F.col("product_id").asc(),
    ]


def reorder_queue(facts: DataFrame) -> DataFrame:
    """Prioritised reorder queue: latest line first, low-stock test second, most urgent first."""
    return with_position(reorder_candidates(facts), queue_order(), "priority")


def filter_queue(queue: DataFrame, categories: Sequence[str] | None) -> DataFrame:
    """Keep queue rows whose category is one of ``categories``; ``None`` keeps all, ``[]`` none."""
    if categories is None:
        return queue
    if not categories:
        return queue.where(F.lit(False))
    return queue.where(F.col("category").isin(list(categories)))


def queue_by_category(facts: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Reorder queue restricted to chosen categories, keeping unfiltered priorities."""
    return filter_queue(reorder_queue(facts), categories)


def queue_categories(facts: DataFrame) -> DataFrame:
    """Sorted distinct categories of the reorder queue, as filter choices."""
    categories = reorder_candidates(facts).select("category").distinct()
    return with_position(categories, [F.col("category").asc()], "position")


def queue_gap_scale(facts: DataFrame) -> DataFrame:
    """Largest stock gap in the whole queue, at least 1."""
    return reorder_candidates(facts).agg(
        F.greatest(F.coalesce(F.max("stock_gap"), F.lit(1)), F.lit(1)).cast("int").alias("max_stock_gap")
    )


def queue_by_store(facts: DataFrame) -> DataFrame:
    """Per store with queued products: item count, total gap and largest gap."""
    return reorder_candidates(facts).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("queue_items"),
        F.sum(F.col("stock_gap").cast("long")).alias("total_gap"),
        F.max("stock_gap").alias("max_gap"),
    )


def result_sizes(facts: DataFrame) -> DataFrame:
    """Store count, queue length and whether the queue is empty, in one row."""
    stores = facts.agg(F.count_distinct("store_id").alias("store_count"))
    queue = reorder_candidates(facts).agg(F.count(F.lit(1)).alias("queue_length"))
    return stores.withColumn("queue_length", queue.scalar()).withColumn("queue_empty", F.col("queue_length") == 0)


# DuckDB statements of the same views, over tables registered under their names.
_QUEUE_SQL = """
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY order_date DESC, order_id DESC) AS rn,
           sum(quantity) OVER (PARTITION BY store_id, product_id) AS units
    FROM order_facts
), queue AS (
    SELECT store_id, product_id, category, inventory_on_hand, reorder_level, units::BIGINT AS recent_units,
           reorder_level - inventory_on_hand AS stock_gap
    FROM latest WHERE rn = 1 AND inventory_on_hand <= reorder_level
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY stock_gap DESC, recent_units DESC, store_id, product_id)::INTEGER AS priority
    FROM queue
)
"""

_STORES_SQL = """
WITH stores AS (
    SELECT store_id, count(DISTINCT order_id)::BIGINT AS orders, coalesce(sum(quantity), 0)::BIGINT AS units,
           sum(quantity * unit_price)::DECIMAL(38,2) AS revenue,
           sum(quantity * (unit_price - unit_cost))::DECIMAL(38,2) AS margin,
           round(avg(fulfillment_days::DOUBLE) * 100) / 100 AS average_fulfillment_days
    FROM order_facts GROUP BY store_id
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY revenue DESC, store_id)::INTEGER AS revenue_rank FROM stores
)
"""

OPERATIONS_KPIS_SQL = """
SELECT count(DISTINCT order_id)::BIGINT AS order_count,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(38,2) AS gross_revenue,
       coalesce(sum(quantity * (unit_price - unit_cost)), 0)::DECIMAL(38,2) AS gross_margin,
       count(*) FILTER (WHERE inventory_on_hand <= reorder_level)::BIGINT AS low_stock_lines,
       coalesce(round(avg(fulfillment_days::DOUBLE) * 100) / 100, 0)::DOUBLE AS average_fulfillment_days
FROM order_facts
"""

STORE_PERFORMANCE_SQL = _STORES_SQL + "SELECT * FROM ranked"

STORE_REVENUE_MARGIN_SERIES_SQL = _STORES_SQL + "SELECT store_id, revenue, margin, revenue_rank FROM ranked"

LATEST_STOCK_POSITION_SQL = """
SELECT store_id, product_id, order_id, order_date, category, inventory_on_hand, reorder_level,
       inventory_on_hand <= reorder_level AS low_stock
FROM (SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY order_date DESC, order_id DESC) AS rn
      FROM order_facts)
WHERE rn = 1
"""

UNITS_BY_STORE_PRODUCT_SQL = """
SELECT store_id, product_id, sum(quantity)::BIGINT AS recent_units FROM order_facts GROUP BY store_id, product_id
"""

REORDER_QUEUE_SQL = _QUEUE_SQL + "SELECT * FROM ranked"

QUEUE_BY_CATEGORY_SQL = _QUEUE_SQL + "SELECT * FROM ranked WHERE category IN ('Home', 'Garden', 'home')"

QUEUE_CATEGORIES_SQL = _QUEUE_SQL + """
SELECT category, row_number() OVER (ORDER BY category)::INTEGER AS position FROM (SELECT DISTINCT category FROM queue)
"""

QUEUE_GAP_SCALE_SQL = _QUEUE_SQL + "SELECT greatest(coalesce(max(stock_gap), 1), 1)::INTEGER AS max_stock_gap FROM queue"

QUEUE_BY_STORE_SQL = _QUEUE_SQL + """
SELECT store_id, count(*)::BIGINT AS queue_items, sum(stock_gap)::BIGINT AS total_gap, max(stock_gap) AS max_gap
FROM queue GROUP BY store_id
"""

RESULT_SIZES_SQL = _QUEUE_SQL + """
SELECT (SELECT count(DISTINCT store_id) FROM order_facts)::BIGINT AS store_count,
       (SELECT count(*) FROM queue)::BIGINT AS queue_length,
       (SELECT count(*) FROM queue) = 0 AS queue_empty
"""

LINE_REVENUE_MARGIN_SQL = """
SELECT order_id, (quantity * unit_price)::DECIMAL(38,2) AS revenue,
       (quantity * (unit_price - unit_cost))::DECIMAL(38,2) AS margin,
       inventory_on_hand <= reorder_level AS low_stock
FROM order_facts
"""

REJECTED_RECORD_COUNT_SQL = "SELECT count(*)::BIGINT AS rejected_records FROM quality_rejects"

SCORECARD_SQL = """
SELECT count(DISTINCT order_id)::BIGINT AS orders,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(38,2) AS gross_revenue,
       coalesce(sum(quantity * (unit_price - unit_cost)), 0)::DECIMAL(38,2) AS gross_margin,
       count(*) FILTER (WHERE inventory_on_hand <= reorder_level)::BIGINT AS low_stock_lines,
       coalesce(round(avg(fulfillment_days::DOUBLE) * 100) / 100, 0)::DOUBLE AS average_fulfillment_days,
       (SELECT count(*) FROM quality_rejects)::BIGINT AS rejected_records
FROM order_facts
"""
