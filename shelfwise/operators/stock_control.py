"""Stock control: what stock is worth at each month end, what goes missing, and whether reorder levels still fit.

A store and product can hold a large share of all lines, so its lines are first summed up by day or month.  What is ordered
after that is at most one row per day of the calendar.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.measures import money_sum
from shelfwise.operators.supply import DELIVERED_CTE, LEAD_CTE, valid_deliveries, valid_slips, with_lead_days
from shelfwise.schema import MONEY_SUM_TYPE
from shelfwise.session import tasks_for

PAIR = ["store_id", "product_id"]


def month_end_stock_value(facts: DataFrame) -> DataFrame:
    """Per store and month: units and value of the stock at its end, and the cost of the goods sold in it.

    A product's stock is that of its latest line so far, at that line's unit cost, and carries over until a newer line.
    Only changes of stock are summed, so no product is repeated for the months in which it had no line.
    """
    month = F.trunc("order_date", "month").alias("month")
    cost = lambda units: (F.col(units) * F.col("unit_cost")).cast(MONEY_SUM_TYPE)
    position = F.struct(F.col("inventory_on_hand").cast("long").alias("units"), cost("inventory_on_hand").alias("value"))
    monthly = facts.groupBy(*PAIR, month).agg(
        F.max_by(position, F.struct("order_date", "order_id")).alias("stock"), money_sum(cost("quantity")).alias("cost_of_sales")
    )
    before = F.lag("stock").over(Window.partitionBy(*PAIR).orderBy("month"))
    rise = lambda name: F.col(f"stock.{name}") - F.coalesce(F.col(f"before.{name}"), F.lit(0))
    changes = monthly.withColumn("before", before).groupBy("store_id", "month").agg(
        F.sum(rise("units")).alias("units"), F.sum(rise("value")).alias("value"), F.sum("cost_of_sales").alias("cost_of_sales")
    )
    last = facts.agg(F.trunc(F.max("order_date"), "month")).scalar()
    stores = facts.groupBy("store_id").agg(F.trunc(F.min("order_date"), "month").alias("first")).withColumn("last", last)
    months = stores.select("store_id", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    upto = Window.partitionBy("store_id").orderBy("month")
    return months.join(changes, ["store_id", "month"], "left").select(
        "store_id",
        "month",
        F.sum("units").over(upto).alias("stock_units"),
        F.sum("value").over(upto).cast(MONEY_SUM_TYPE).alias("stock_value"),
        F.coalesce("cost_of_sales", F.lit(0)).cast(MONEY_SUM_TYPE).alias("cost_of_sales"),
    )


def stock_shrinkage(facts: DataFrame, orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per store and product: units missing from, or found beyond, what sales and deliveries should have left.

    The last line of a day gives its stock count.  Each count is compared with the one before, plus the units received and
    minus the units sold since.  Pairs with a single count are left out.
    """
    counts = facts.groupBy(*PAIR, F.col("order_date").alias("day")).agg(
        F.max_by(F.struct("inventory_on_hand", "unit_cost"), "order_id").alias("counted"), F.sum(F.col("quantity").cast("long")).alias("sold")
    )
    received = valid_slips(orders, deliveries).groupBy(*PAIR, F.col("received_on").alias("day")).agg(F.sum("received").alias("received"))
    by_day = Window.partitionBy(*PAIR).orderBy("day")
    days = counts.join(received, [*PAIR, "day"], "full").withColumn("received_so_far", F.sum(F.coalesce("received", F.lit(0))).over(by_day))
    stock = days.where(F.col("counted").isNotNull()).withColumn("on_hand", F.col("counted.inventory_on_hand").cast("long"))
    # Of a running balance without the units on hand, only its rise since the previous count matters.
    since = lambda name: F.lag(name).over(by_day)
    expected = since("on_hand") + F.col("received_so_far") - since("received_so_far") - F.col("sold")
    compared = stock.withColumn("short", expected - F.col("on_hand")).where(F.col("short").isNotNull())
    missing = F.greatest(F.col("short"), F.lit(0))
    return compared.groupBy(*PAIR).agg(
        F.count("*").alias("comparisons"),
        F.sum(missing).alias("missing_units"),
        F.sum(F.greatest(-F.col("short"), F.lit(0))).alias("surplus_units"),
        money_sum((missing * F.col("counted.unit_cost")).cast(MONEY_SUM_TYPE)).alias("missing_value"),
    )


def reorder_level_review(facts: DataFrame, orders: DataFrame, deliveries: DataFrame, service_level: float = 0.95) -> DataFrame:
    """Per store and product: the reorder level in use, and the one that would have covered demand during a delivery.

    Demand is summed over every run of ``lead_days`` days since the pair's first line, and the suggested level covers a share
    ``service_level`` of these runs.  A run's demand only changes where a day with sales enters or leaves it, so runs are
    counted in stretches between such days and never listed one by one.
    """
    today = facts.agg(F.max("order_date")).scalar()
    latest = F.max_by("reorder_level", F.struct("order_date", "order_id"))
    pairs = facts.groupBy(*PAIR).agg(latest.alias("reorder_level"), F.min("order_date").alias("first")).withColumn("today", today)
    pairs = with_lead_days(pairs, valid_deliveries(orders, deliveries)).withColumn("lead_days", F.greatest("lead_days", F.lit(1)))
    # Runs are named by their last day.
    first_end = F.least(F.date_add("first", F.col("lead_days") - 1), F.col("today"))
    daily = facts.groupBy(*PAIR, "order_date").agg(F.sum(F.col("quantity").cast("long")).alias("units"))
    enters = F.struct(F.greatest("order_date", first_end).alias("day"), F.col("units").alias("change"))
    leaves = F.struct(F.greatest(F.date_add("order_date", F.col("lead_days")), first_end).alias("day"), (-F.col("units")).alias("change"))
    changes = daily.join(pairs, PAIR).select(*PAIR, "reorder_level", "lead_days", "today", F.explode(F.array(enters, leaves)).alias("at"))
    # All that follows is done per pair, in one go: the number of tasks grows with the table, so that their memory does not.
    changes = changes.where("at.day <= today").repartition(tasks_for(facts), *PAIR)
    groups = [*PAIR, "reorder_level", "lead_days"]
    by_day = Window.partitionBy(*PAIR).orderBy("day")
    stretches = (
        changes.groupBy(*groups, "today", F.col("at.day").alias("day"))
        .agg(F.sum("at.change").alias("change"))
        .withColumn("demand", F.sum("change").over(by_day))
        .withColumn("runs", F.datediff(F.coalesce(F.lead("day").over(by_day), F.date_add("today", 1)), "day").cast("long"))
    )
    by_demand = stretches.groupBy(*groups, "demand").agg(F.sum("runs").alias("runs"))
    covered = F.sum("runs").over(Window.partitionBy(*PAIR).orderBy("demand"))
    wanted = F.sum("runs").over(Window.partitionBy(*PAIR)) * F.lit(Decimal(str(service_level)))
    return by_demand.withColumn("enough", covered >= wanted).where("enough").groupBy(*groups).agg(F.min("demand").alias("suggested_level"))


# DuckDB statements of the same results, over tables registered under their names.
MONTH_END_STOCK_VALUE_SQL = """
WITH months AS (
    SELECT store_id, unnest(generate_series(date_trunc('month', min(order_date)),
               (SELECT date_trunc('month', max(order_date)) FROM order_facts), INTERVAL 1 MONTH))::DATE AS month
    FROM order_facts GROUP BY store_id
), positions AS (
    SELECT store_id, month, product_id, arg_max(inventory_on_hand, (order_date, order_id)) AS units,
           arg_max(inventory_on_hand * unit_cost, (order_date, order_id)) AS value,
           sum(quantity * unit_cost) FILTER (WHERE order_date >= month) AS sales
    FROM months JOIN order_facts USING (store_id) WHERE order_date <= last_day(month) GROUP BY ALL
)
SELECT store_id, month, sum(units)::BIGINT AS stock_units, sum(value)::DECIMAL(38,2) AS stock_value,
       coalesce(sum(sales), 0)::DECIMAL(38,2) AS cost_of_sales
FROM positions GROUP BY ALL
"""

STOCK_SHRINKAGE_SQL = """
WITH counts AS (
    SELECT store_id, product_id, order_date, arg_max(inventory_on_hand, order_id) AS counted,
           arg_max(unit_cost, order_id) AS unit_cost, sum(quantity) AS sold
    FROM order_facts GROUP BY ALL
), steps AS (
    SELECT *, lag(counted) OVER pair AS before, lag(order_date) OVER pair AS since
    FROM counts WINDOW pair AS (PARTITION BY store_id, product_id ORDER BY order_date)
), received AS (
    SELECT store_id, product_id, received_on, d.units
    FROM deliveries d JOIN purchase_orders USING (po_id) WHERE d.units > 0 AND received_on >= ordered_on
), arrived AS (
    SELECT s.store_id, s.product_id, s.order_date, sum(r.units) AS received
    FROM steps s JOIN received r
      ON r.store_id = s.store_id AND r.product_id = s.product_id AND r.received_on > s.since AND r.received_on <= s.order_date
    GROUP BY ALL
), compared AS (
    SELECT *, before + coalesce(received, 0) - sold - counted AS short
    FROM steps LEFT JOIN arrived USING (store_id, product_id, order_date) WHERE before IS NOT NULL
)
SELECT store_id, product_id, count(*) AS comparisons, sum(greatest(short, 0))::BIGINT AS missing_units,
       sum(greatest(-short, 0))::BIGINT AS surplus_units, sum(greatest(short, 0)::BIGINT * unit_cost)::DECIMAL(38,2) AS missing_value
FROM compared GROUP BY ALL
"""

REORDER_LEVEL_REVIEW_SQL = f"""WITH {DELIVERED_CTE}, {LEAD_CTE}, pairs AS (
    SELECT store_id, product_id, arg_max(reorder_level, (order_date, order_id)) AS reorder_level, min(order_date) AS first,
           (SELECT max(order_date) FROM order_facts) AS today,
           greatest(coalesce(any_value(l.lead_days), (SELECT lead_days FROM lead WHERE product_id IS NULL), 0), 1) AS lead_days
    FROM order_facts LEFT JOIN lead l USING (product_id) GROUP BY ALL
), runs AS (
    SELECT *, unnest(generate_series(least(first + lead_days - 1, today), today, INTERVAL 1 DAY))::DATE AS last FROM pairs
), demands AS (
    SELECT r.store_id, r.product_id, r.reorder_level, r.lead_days, r.last, coalesce(sum(f.quantity), 0) AS demand
    FROM runs r LEFT JOIN order_facts f
      ON f.store_id = r.store_id AND f.product_id = r.product_id AND f.order_date > r.last - r.lead_days AND f.order_date <= r.last
    GROUP BY ALL
)
SELECT store_id, product_id, reorder_level, lead_days::INTEGER AS lead_days,
       list_sort(list(demand))[(95 * count(*) + 99) // 100]::BIGINT AS suggested_level
FROM demands GROUP BY ALL
"""
