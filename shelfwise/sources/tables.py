"""Parquet tables of the order store, read by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schema import FACT_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The stored order fact table, in stored column order."""
    return read_table(spark, folder, "order_facts").select(*FACT_COLUMNS)


def quality_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The reject log: one row per rejected input row (a bag)."""
    return read_table(spark, folder, "quality_rejects").select("batch_id", "order_id", "reasons")


def order_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of extract files, loaded and pending."""
    return read_table(spark, folder, "order_extracts")


def order_extract_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw data rows of pending extracts, one string cell per required column."""
    return read_table(spark, folder, "order_extract_rows")


def load_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Log of load attempts per extract."""
    return read_table(spark, folder, "load_runs")


def purchase_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders placed with suppliers to restock one product at one store."""
    return read_table(spark, folder, "purchase_orders")


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Goods received against purchase orders."""
    return read_table(spark, folder, "deliveries")
