"""Report-ready exports of the scorecard, store ranking and reorder queue.

Records are rendered by executors with built-in expressions: JSON with
``to_json`` (money cast to exact two-decimal strings first) and HTML table
rows with ``concat`` over escaped text.  Each export replaces earlier output
in its folder; Spark's writer creates missing parent folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.formatting import exact_money_string, money_text, two_decimals
from shelfwise.functions.text import html_escape
from shelfwise.operators import marts


def _document(df: DataFrame, money: list[str]) -> F.Column:
    fields = [exact_money_string(c).alias(c) if c in money else F.col(c) for c in df.columns]
    return F.to_json(F.struct(*fields))


def dashboard_documents(facts: DataFrame, rejects: DataFrame) -> DataFrame:
    """One JSON document per exported record: metrics, stores and reorder queue.

    Columns: dataset, position (1 for metrics, revenue rank, queue priority)
    and document.
    """
    metrics = marts.scorecard(facts, rejects)
    stores = marts.store_performance(facts)
    queue = marts.reorder_queue(facts)
    return (
        metrics.select(
            F.lit("metrics").alias("dataset"),
            F.lit(1).alias("position"),
            _document(metrics, ["gross_revenue", "gross_margin"]).alias("document"),
        )
        .unionByName(
            stores.select(
                F.lit("stores").alias("dataset"),
                F.col("revenue_rank").alias("position"),
                _document(stores, ["revenue", "margin"]).alias("document"),
            )
        )
        .unionByName(
            queue.select(
                F.lit("reorder_queue").alias("dataset"),
                F.col("priority").alias("position"),
                _document(queue, []).alias("document"),
            )
        )
    )


def export_dashboard(documents: DataFrame, output_dir: str) -> None:
    """Write each dataset as JSON Lines under ``<output_dir>/<dataset>``, in position order."""
    for dataset in ("metrics", "stores", "reorder_queue"):
        (
            documents.where(F.col("dataset") == dataset)
            .orderBy("position")
            .select("document")
            .write.mode("overwrite")
            .text(f"{output_dir.rstrip('/')}/{dataset}")
        )


def report_rows(facts: DataFrame) -> DataFrame:
    """HTML table rows for the store ranking and the reorder queue.

    Columns: section ('stores' or 'reorder_queue'), position and html.
    """
    stores = marts.store_performance(facts)
    queue = marts.reorder_queue(facts)

    def cell(value: F.Column) -> F.Column:
        return F.concat(F.lit("<td>"), value, F.lit("</td>"))

    store_html = F.concat(
        F.lit("<tr>"),
        cell(html_escape("store_id")),
        cell(F.col("orders").cast("string")),
        cell(F.col("units").cast("string")),
        cell(money_text("revenue")),
        cell(money_text("margin")),
        cell(F.concat(two_decimals("average_fulfillment_days"), F.lit(" days"))),
        F.lit("</tr>"),
    )
    queue_html = F.concat(
        F.lit("<tr>"),
        cell(html_escape("store_id")),
        cell(html_escape("product_id")),
        cell(html_escape("category")),
        cell(F.col("inventory_on_hand").cast("string")),
        cell(F.col("reorder_level").cast("string")),
        cell(F.col("recent_units").cast("string")),
        F.lit("<td><span class='risk'>Reorder</span></td></tr>"),
    )
    return stores.select(
        F.lit("stores").alias("section"), F.col("revenue_rank").alias("position"), store_html.alias("html")
    ).unionByName(
        queue.select(F.lit("reorder_queue").alias("section"), F.col("priority").alias("position"), queue_html.alias("html"))
    )


def write_report_rows(rows: DataFrame, output_dir: str) -> None:
    """Write each section's HTML rows as text under ``<output_dir>/<section>``, in position order."""
    for section in ("stores", "reorder_queue"):
        (
            rows.where(F.col("section") == section)
            .orderBy("position")
            .select("html")
            .write.mode("overwrite")
            .text(f"{output_dir.rstrip('/')}/{section}")
        )
