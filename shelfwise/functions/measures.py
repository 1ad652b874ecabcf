"""Exact money measures and rounding rules used by every mart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.schema import MONEY_SUM_TYPE


def line_revenue() -> Column:
    """Quantity times unit price, exact to the cent."""
    return (F.col("quantity") * F.col("unit_price")).cast(MONEY_SUM_TYPE)


def line_margin() -> Column:
    """Quantity times (unit price minus unit cost); negative below cost."""
    return (F.col("quantity") * (F.col("unit_price") - F.col("unit_cost"))).cast(MONEY_SUM_TYPE)


def is_low_stock() -> Column:
    """Stock at or below the reorder level (equal counts as low)."""
    return F.col("inventory_on_hand") <= F.col("reorder_level")


def money_sum(col: Column) -> Column:
    """Exact sum as decimal(38,2), zero over no rows."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM_TYPE)


def mean_of(total: Column, count: Column) -> Column:
    """Mean of whole numbers from an exact total and a count, null for no rows."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def two_place_mean(mean: Column) -> Column:
    """Round a mean to cents: times 100, half away from zero, then divided by 100."""
    return F.round(mean * F.lit(100.0)) / F.lit(100.0)


def rounded_mean_days(col: str = "fulfillment_days") -> Column:
    """Mean fulfillment days rounded to two places, 0 over no rows."""
    total = F.sum(F.col(col).cast("long"))
    count = F.count(F.col(col))
    return F.coalesce(two_place_mean(mean_of(total, count)), F.lit(0.0))


def order_count() -> Column:
    """Number of orders; the fact table holds every order id once, so that its rows are its orders."""
    return F.count("order_id")
