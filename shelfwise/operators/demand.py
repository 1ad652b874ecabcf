"""Next-week demand per store and product, and the reorder quantity it implies.

Weekly units are summed per (store, product, week).  The forecast for the
week after the history ends is an exponentially weighted mean of all weekly
totals of the pair, weeks without sales counting as zero:

    forecast = sum_t w_t * units_t / sum_t w_t,   w_t = (1 - alpha) ** (weeks from t to the last week)

The zero weeks need no rows: their weights form a geometric series whose sum
is known in closed form, so the whole forecast is one partially aggregated
group-by per pair, with no per-pair window and no dense calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.marts import latest_lines
from shelfwise.session import tasks_for


def weekly_units(facts: DataFrame) -> DataFrame:
    """Units per store, product and ISO week (weeks start on Monday)."""
    week = F.date_trunc("week", F.col("order_date")).cast("date")
    return facts.groupBy("store_id", "product_id", week.alias("week")).agg(
        F.sum(F.col("quantity").cast("long")).alias("units")
    )


def demand_forecast(facts: DataFrame, alpha: float = 0.3, as_of_week: str | None = None) -> DataFrame:
    """Forecast next week's units per store and product and suggest an order quantity.

    ``as_of_week`` (a Monday, ``YYYY-MM-DD``) ends the history used, stock
    included; by default it is the last week that the table covers up to its
    Sunday, so that a week just begun does not pass for a weak one.  Columns: store_id,
    product_id, forecast_week, weeks_observed (weeks from the pair's first
    sale through the last week), forecast_units, last_week_units,
    inventory_on_hand, reorder_level and suggested_order_units: the units
    that keep stock at or above the reorder level after the forecast demand.
    """
    if as_of_week is not None:
        last = F.lit(as_of_week).cast("date")
    else:
        last = facts.agg(F.date_sub(F.date_trunc("week", F.date_add(F.max("order_date"), 1)).cast("date"), 7)).scalar()
    facts = facts.where(F.col("order_date") < F.date_add(last, 7))
    # The number of tasks grows with the table, so that their memory does not.
    weekly = weekly_units(facts).repartition(tasks_for(facts), "store_id", "product_id")
    decay = 1.0 - alpha
    aged = weekly.withColumn("__last", last).withColumn("__age", (F.datediff("__last", "week") / 7).cast("int"))
    per_pair = aged.groupBy("store_id", "product_id").agg(
        F.sum(F.col("units") * F.pow(F.lit(decay), F.col("__age"))).alias("__weighted"),
        F.max("__age").alias("__oldest"),
        F.sum(F.when(F.col("__age") == 0, F.col("units")).otherwise(0)).alias("last_week_units"),
        F.first("__last").alias("__last"),
    )
    weeks = F.col("__oldest") + 1
    # Sum of weights over every week from the first sale to the last week: (1 - decay^weeks) / (1 - decay).
    total_weight = (F.lit(1.0) - F.pow(F.lit(decay), weeks)) / F.lit(1.0 - decay)
    forecast = per_pair.select(
        "store_id",
        "product_id",
        F.date_add("__last", 7).alias("forecast_week"),
        weeks.cast("int").alias("weeks_observed"),
        (F.col("__weighted") / total_weight).alias("forecast_units"),
        F.col("last_week_units").cast("long").alias("last_week_units"),
    )
    stock = latest_lines(facts).select(
        "store_id", "product_id", "latest.inventory_on_hand", "latest.reorder_level"
    )
    need = F.ceil(F.col("forecast_units") + F.col("reorder_level") - F.col("inventory_on_hand"))
    return forecast.join(stock, ["store_id", "product_id"]).withColumn(
        "suggested_order_units", F.greatest(need, F.lit(0)).cast("long")
    )


def days_of_cover(facts: DataFrame, window_days: int = 28) -> DataFrame:
    """Days until each store and product runs out at its recent sales rate.

    The rate is the pair's units over the ``window_days`` calendar days that
    end on the last order date of the whole table, divided by
    ``window_days``.  Stock is the latest line's on-hand.  days_of_cover is
    null when nothing sold in the window.  One partially aggregated group-by
    per pair; the table's last date is a scalar subquery.
    """
    last_day = facts.agg(F.max("order_date")).scalar()
    recent = F.when(F.col("order_date") > F.date_sub(last_day, window_days), F.col("quantity").cast("long"))
    per_pair = facts.groupBy("store_id", "product_id").agg(
        F.max_by(F.struct("inventory_on_hand", "reorder_level"), F.struct("order_date", "order_id")).alias("latest"),
        F.coalesce(F.sum(recent), F.lit(0)).alias("window_units"),
    )
    rate = F.col("window_units").cast("double") / F.lit(float(window_days))
    cover = F.when(F.col("window_units") > 0, F.col("latest.inventory_on_hand").cast("double") / rate)
    return per_pair.select(
        "store_id",
        "product_id",
        "latest.inventory_on_hand",
        "latest.reorder_level",
        "window_units",
        rate.alias("daily_rate"),
        cover.alias("days_of_cover"),
    )
