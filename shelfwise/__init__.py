"""shelfwise: order and inventory analytics on Apache Spark.

The library validates retail order extracts, keeps rejected rows with their
reasons, upserts accepted rows into an order fact table with all-or-nothing
commits, and derives KPI, store-ranking, reorder and audit views from that
table.  Every transform is a ``DataFrame -> DataFrame`` function built from
Spark SQL built-ins, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
