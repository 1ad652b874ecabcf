"""How loads change months that were already reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.measures import line_revenue
from shelfwise.plans.loads import facts_after_cte
from shelfwise.schema import MONEY_SUM_TYPE

PARTS = ["revenue_before", "added_revenue", "corrected_revenue"]


def month_restatement(facts: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per store and closed month that the ``accepted`` rows change: revenue before, added by new orders, corrected, and after.

    A month is closed when ``facts`` reach its last day.  Every order counts with its stored row and its last accepted one,
    whatever lies between.  Only the rows that the loads touch are compared; all others enter through their monthly sums.
    """
    line = F.struct("store_id", F.trunc("order_date", "month").alias("month"), line_revenue().alias("revenue"))
    newest = accepted.groupBy("order_id").agg(F.max_by(line, "load_seq").alias("new"))
    both = newest.join(facts.select("order_id", line.alias("old")), "order_id", "left")

    def part(row: str, name: str, revenue: Column) -> Column:
        amounts = [(revenue if p == name else F.lit(0)).cast(MONEY_SUM_TYPE).alias(p) for p in PARTS]
        return F.struct(F.col(f"{row}.store_id").alias("store_id"), F.col(f"{row}.month").alias("month"), *amounts)

    new, old = F.col("new.revenue"), F.col("old.revenue")
    corrected = F.array(part("new", "corrected_revenue", new), part("old", "corrected_revenue", -old))
    changes = both.select(F.explode(F.when(F.col("old").isNull(), F.array(part("new", "added_revenue", new))).otherwise(corrected)).alias("c"))
    stored = facts.select(line.alias("old")).select(part("old", "revenue_before", old).alias("c"))
    months = changes.unionByName(stored).groupBy("c.store_id", "c.month").agg(*[F.sum(f"c.{p}").cast(MONEY_SUM_TYPE).alias(p) for p in PARTS])
    last = facts.agg(F.max("order_date")).scalar()
    changed = (F.col("added_revenue") != 0) | (F.col("corrected_revenue") != 0)
    after = F.col("revenue_before") + F.col("added_revenue") + F.col("corrected_revenue")
    return months.where(changed & (F.last_day("month") <= last)).withColumn("revenue_after", after.cast(MONEY_SUM_TYPE))


# DuckDB statement of the same result, over tables registered under their names.
MONTH_RESTATEMENT_SQL = f"""{facts_after_cte("1e18")}, lines AS (
    SELECT store_id, date_trunc('month', order_date)::DATE AS month, quantity * unit_price AS before, 0 AS after, 0 AS added FROM order_facts
    UNION ALL
    SELECT store_id, date_trunc('month', order_date)::DATE, 0, quantity * unit_price,
           CASE WHEN order_id IN (SELECT order_id FROM order_facts) THEN 0 ELSE quantity * unit_price END FROM final
)
SELECT store_id, month, sum(before)::DECIMAL(38,2) AS revenue_before, sum(added)::DECIMAL(38,2) AS added_revenue,
       (sum(after) - sum(before) - sum(added))::DECIMAL(38,2) AS corrected_revenue, sum(after)::DECIMAL(38,2) AS revenue_after
FROM lines WHERE last_day(month) <= (SELECT max(order_date) FROM order_facts)
GROUP BY ALL HAVING sum(added) <> 0 OR sum(after) - sum(before) - sum(added) <> 0
"""
