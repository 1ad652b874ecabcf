"""Named, read-only views over a committed snapshot of the order store.

After a load, consumers read the fact table, the reject log and the three
decision views by name with Spark SQL.  Every name is bound to one committed
snapshot, so readers never see a half-finished load.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfwise.operators import marts
from shelfwise.plans.store import OrderStore, Snapshot

VIEW_NAMES = ["fact_orders", "quality_rejects", "operations_kpis", "store_performance", "reorder_queue"]


def register_views(spark: SparkSession, snapshot: Snapshot) -> list[str]:
    """Register the fact table, reject log and decision views of ``snapshot`` as temporary views."""
    facts = snapshot.facts(spark)
    views = {
        "fact_orders": facts,
        "quality_rejects": snapshot.rejects(spark),
        "operations_kpis": marts.operations_kpis(facts),
        "store_performance": marts.store_performance(facts),
        "reorder_queue": marts.reorder_queue(facts),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def register_current_views(spark: SparkSession, store: OrderStore) -> list[str]:
    """Register the views of the store's current snapshot, creating empty tables when it is absent."""
    return register_views(spark, store.ensure())
