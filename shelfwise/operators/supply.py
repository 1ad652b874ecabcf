"""Restocking: how long suppliers take, what to buy, and what stores can send each other first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.marts import latest_lines
from shelfwise.operators.ordering import with_totals_within

# Demand is taken from the last four weeks.
DEMAND_DAYS = 28


def valid_slips(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every valid delivery with its purchase order and the units ``received``.

    A delivery counts when it names a purchase order, brings units and is not dated before that order.
    """
    slips = deliveries.select("po_id", "received_on", F.col("units").cast("long").alias("received"))
    return slips.join(orders, "po_id").where((F.col("received") > 0) & (F.col("received_on") >= F.col("ordered_on")))


def valid_deliveries(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Purchase orders with, over their valid deliveries, the units received and the days until the first one.

    Orders without a valid delivery have no ``lead_days`` and 0 ``received`` units.
    """
    arrived = valid_slips(orders.select("po_id", "ordered_on"), deliveries).groupBy("po_id").agg(
        F.min(F.datediff("received_on", "ordered_on")).alias("lead_days"), F.sum("received").alias("received")
    )
    return orders.join(arrived, "po_id", "left").withColumn("received", F.coalesce("received", F.lit(0)))


def lead_time_statistics(delivered: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of purchase orders: how many, how many delivered, and mean, 90th percentile and maximum of their lead times.

    The percentile is the smallest lead time that at least nine tenths of the delivered orders do not exceed.  Orders are
    counted by lead time first, so a group costs no more than its number of different lead times.
    """
    by_days = delivered.groupBy(*keys, "lead_days").agg(F.count("*").alias("n"))
    group = Window.partitionBy(*keys)
    upto = F.sum(F.when(F.col("lead_days").isNotNull(), F.col("n"))).over(group.orderBy(F.col("lead_days").asc_nulls_last()))
    total = F.sum(F.when(F.col("lead_days").isNotNull(), F.col("n"))).over(group)
    reached = F.col("lead_days").isNotNull() & (10 * upto >= 9 * total)
    known = F.when(F.col("lead_days").isNotNull(), F.col("n"))
    return by_days.withColumn("reached", reached).groupBy(*keys).agg(
        F.sum("n").alias("orders"),
        F.coalesce(F.sum(known), F.lit(0)).alias("delivered_orders"),
        (F.sum(F.col("lead_days") * F.col("n")).cast("double") / F.sum(known)).alias("mean_days"),
        F.min(F.when(F.col("reached"), F.col("lead_days"))).alias("p90_days"),
        F.max("lead_days").alias("max_days"),
    )


def with_lead_days(frame: DataFrame, delivered: DataFrame) -> DataFrame:
    """Add ``lead_days``: the 90th percentile of the product's lead times, or of all products if it was never delivered, or 0."""
    lead = lead_time_statistics(delivered, ["product_id"]).select("product_id", "p90_days")
    usual = lead_time_statistics(delivered.withColumn("all", F.lit(1)), ["all"]).select("p90_days").scalar()
    return frame.join(lead, "product_id", "left").withColumn("lead_days", F.coalesce("p90_days", usual, F.lit(0))).drop("p90_days")


def supplier_lead_time(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per product and supplier, over all stores: days from purchase order to the first goods received."""
    return lead_time_statistics(valid_deliveries(orders, deliveries), ["product_id", "supplier_id"])


def replenishment_plan(facts: DataFrame, orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What to buy now: pairs at or below their reorder level even with the goods on order.

    Each open purchase order counts with the units still to come.  The order covers the gap and the last four weeks' demand over
    the product's 90th percentile of lead times; products never delivered take that of all products.
    """
    pair = ["store_id", "product_id"]
    today = facts.agg(F.max("order_date")).scalar()
    recent = F.when(F.col("order_date") > F.date_sub(today, DEMAND_DAYS), F.col("quantity").cast("long")).otherwise(0)
    latest = F.max_by(F.struct("inventory_on_hand", "reorder_level"), F.struct("order_date", "order_id"))
    stock = facts.groupBy(*pair).agg(latest.alias("latest"), F.sum(recent).alias("units_28d"))
    delivered = valid_deliveries(orders, deliveries)
    to_come = F.greatest(F.col("units") - F.col("received"), F.lit(0))
    coming = delivered.where(F.col("cancelled_on").isNull()).groupBy(*pair).agg(F.sum(to_come).alias("on_order"))
    short = stock.join(coming, pair, "left").select(
        *pair, F.col("latest.inventory_on_hand").alias("on_hand"), "latest.reorder_level", F.coalesce("on_order", F.lit(0)).alias("on_order"), "units_28d"
    ).where(F.col("on_hand") + F.col("on_order") <= F.col("reorder_level"))
    planned = with_lead_days(short, delivered)
    demand = F.expr(f"(units_28d * lead_days + {DEMAND_DAYS - 1}) div {DEMAND_DAYS}")
    return planned.select(
        *pair, "on_hand", "reorder_level", "on_order", "units_28d", "lead_days", (F.col("reorder_level") - F.col("on_hand") - F.col("on_order") + demand).alias("order_units")
    )


def stock_transfer_plan(facts: DataFrame) -> DataFrame:
    """Which store sends how many units of a product to which store, so that gaps close before anything is bought.

    A store in the reorder queue needs one unit more than its gap; the others can spare what keeps them out of the queue.  Needed
    and spare units are numbered by running totals within each product, and unit n goes to need n.  Every end of a
    store's numbers closes one transfer; how many ends of either side lie before it says between which two stores, so no pairs
    of stores are listed, and a product sold everywhere may span many tasks.
    """
    product = ["product_id"]
    above = F.col("latest.inventory_on_hand") - F.col("latest.reorder_level")
    stores = latest_lines(facts).select("store_id", "product_id", "recent_units", above.cast("long").alias("above"))

    def numbered(side: DataFrame, order: list, name: str) -> DataFrame:
        placed = with_totals_within(side, product, order, {"units": "upto"}, "place")
        return placed.select("product_id", F.col("store_id").alias(name), F.col("place").alias(f"{name}_place"), "upto", (F.col("upto") - F.col("units")).alias(f"{name}_from"))

    short = stores.where("above <= 0").withColumn("units", 1 - F.col("above"))
    spare = stores.where("above > 1").withColumn("units", F.col("above") - 1)
    takers = numbered(short, [F.col("units").desc(), F.col("recent_units").desc(), F.col("store_id").asc()], "to_store")
    givers = numbered(spare, [F.col("units").desc(), F.col("store_id").asc()], "from_store")
    ends = takers.select("product_id", "upto", F.lit(1).alias("taker"), F.lit(0).alias("giver")).unionByName(
        givers.select("product_id", "upto", F.lit(0).alias("taker"), F.lit(1).alias("giver"))
    )
    ends = ends.groupBy("product_id", "upto").agg(F.max("taker").alias("taker"), F.max("giver").alias("giver"))
    counted = with_totals_within(ends, product, [F.col("upto").asc()], {"taker": "takers", "giver": "givers"})
    transfers = counted.select(
        "product_id", "upto", (F.col("takers") - F.col("taker") + 1).alias("to_store_place"), (F.col("givers") - F.col("giver") + 1).alias("from_store_place")
    )
    matched = transfers.join(takers.drop("upto"), ["product_id", "to_store_place"]).join(givers.drop("upto"), ["product_id", "from_store_place"])
    return matched.select("product_id", "from_store", "to_store", (F.col("upto") - F.greatest("to_store_from", "from_store_from")).alias("units"))


# DuckDB statements of the same results, over tables registered under their names.
DELIVERED_CTE = """delivered AS (
    SELECT o.*, l.lead_days, coalesce(l.received, 0) AS received FROM purchase_orders o LEFT JOIN (
        SELECT po_id, min(received_on - ordered_on)::INTEGER AS lead_days, sum(d.units) AS received
        FROM deliveries d JOIN purchase_orders p USING (po_id) WHERE d.units > 0 AND received_on >= ordered_on GROUP BY po_id
    ) l USING (po_id)
)"""

LEAD_CTE = """lead AS (
    SELECT product_id, list_sort(list(lead_days))[(9 * count(*) + 9) // 10]::INTEGER AS lead_days
    FROM delivered WHERE lead_days IS NOT NULL GROUP BY GROUPING SETS ((product_id), ())
)"""

SUPPLIER_LEAD_TIME_SQL = f"""WITH {DELIVERED_CTE}
SELECT product_id, supplier_id, count(*) AS orders, count(lead_days) AS delivered_orders, avg(lead_days) AS mean_days,
       list_sort(list(lead_days) FILTER (WHERE lead_days IS NOT NULL))[(9 * count(lead_days) + 9) // 10]::INTEGER AS p90_days,
       max(lead_days) AS max_days
FROM delivered GROUP BY product_id, supplier_id
"""

REPLENISHMENT_PLAN_SQL = f"""WITH {DELIVERED_CTE}, stock AS (
    SELECT store_id, product_id, arg_max(inventory_on_hand, (order_date, order_id)) AS on_hand,
           arg_max(reorder_level, (order_date, order_id)) AS reorder_level,
           coalesce(sum(quantity) FILTER (WHERE order_date > (SELECT max(order_date) FROM order_facts) - 28), 0)::BIGINT AS units_28d
    FROM order_facts GROUP BY ALL
), coming AS (
    SELECT store_id, product_id, sum(greatest(units - received, 0))::BIGINT AS on_order
    FROM delivered WHERE cancelled_on IS NULL GROUP BY ALL
), {LEAD_CTE}, planned AS (
    SELECT store_id, product_id, on_hand, reorder_level, coalesce(on_order, 0) AS on_order, units_28d,
           coalesce(l.lead_days, (SELECT lead_days FROM lead WHERE product_id IS NULL), 0) AS lead_days
    FROM stock LEFT JOIN coming USING (store_id, product_id) LEFT JOIN lead l USING (product_id)
)
SELECT *, (reorder_level - on_hand - on_order + (units_28d * lead_days + 27) // 28)::BIGINT AS order_units
FROM planned WHERE on_hand + on_order <= reorder_level
"""

STOCK_TRANSFER_PLAN_SQL = """
WITH stores AS (
    SELECT store_id, product_id, sum(quantity) AS sold,
           arg_max(inventory_on_hand - reorder_level, (order_date, order_id)) AS above
    FROM order_facts GROUP BY ALL
), takers AS (
    SELECT *, sum(1 - above) OVER (PARTITION BY product_id ORDER BY above, sold DESC, store_id) AS upto, upto - (1 - above) AS start
    FROM stores WHERE above <= 0
), givers AS (
    SELECT *, sum(above - 1) OVER (PARTITION BY product_id ORDER BY above DESC, store_id) AS upto, upto - (above - 1) AS start
    FROM stores WHERE above > 1
)
SELECT product_id, g.store_id AS from_store, t.store_id AS to_store,
       (least(t.upto, g.upto) - greatest(t.start, g.start))::BIGINT AS units
FROM takers t JOIN givers g USING (product_id) WHERE least(t.upto, g.upto) > greatest(t.start, g.start)
"""
