"""The dimensional model: products with their category history, and order facts tied to the version valid on the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_days(facts: DataFrame) -> DataFrame:
    """Per product and day with lines: the product's category and the number of its version.

    The category is that of the day's line with the greatest order id.  An unbroken run of days with one category is a
    version.  The rows of a product are at most the days of the calendar.
    """
    daily = facts.groupBy("product_id", "order_date").agg(F.max_by("category", "order_id").alias("product_category"))
    in_time = Window.partitionBy("product_id").orderBy("order_date")
    starts = (~F.lag("product_category").over(in_time).eqNullSafe(F.col("product_category"))) | (F.row_number().over(in_time) == 1)
    return daily.withColumn("starts", starts.cast("int")).withColumn("product_version", F.sum("starts").over(in_time).cast("int"))


def product_dimension(days: DataFrame) -> DataFrame:
    """One row per product version, valid from its first day to the day before the next version; the last one stays valid."""
    following = F.lead("order_date").over(Window.partitionBy("product_id").orderBy("order_date"))
    return days.where("starts = 1").select(
        "product_id", "product_version", "product_category", F.col("order_date").alias("valid_from"), F.date_sub(following, 1).alias("valid_to")
    )


def write_dimensional_model(facts: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write ``products`` and ``orders`` under a new folder and read them back.

    ``orders`` are the facts with ``product_version``, which with ``product_id`` is the key of ``products``.
    """
    spark = facts.sparkSession
    days = product_days(facts)
    product_dimension(days).write.parquet(f"{folder}/products")
    facts.join(days.select("product_id", "order_date", "product_version"), ["product_id", "order_date"]).write.parquet(f"{folder}/orders")
    return spark.read.parquet(f"{folder}/products"), spark.read.parquet(f"{folder}/orders")


# DuckDB statement of the orders with their product version, over a table registered as order_facts.
DIMENSIONAL_MODEL_SQL = """
WITH daily AS (
    SELECT product_id, order_date, arg_max(category, order_id) AS product_category FROM order_facts GROUP BY ALL
), marked AS (
    SELECT *, (lag(product_category) OVER w IS DISTINCT FROM product_category)::INTEGER AS starts FROM daily
    WINDOW w AS (PARTITION BY product_id ORDER BY order_date)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY product_id ORDER BY order_date)::INTEGER AS product_version FROM marked
), versions AS (
    SELECT product_id, product_version, product_category, order_date AS valid_from,
           lead(order_date) OVER (PARTITION BY product_id ORDER BY order_date) - 1 AS valid_to
    FROM numbered WHERE starts = 1
)
SELECT f.order_id, f.product_id, v.product_version, v.product_category, v.valid_from, v.valid_to
FROM order_facts f JOIN versions v ON f.product_id = v.product_id AND f.order_date >= v.valid_from
     AND (v.valid_to IS NULL OR f.order_date <= v.valid_to)
"""
