"""Locating the warehouse tables.

A warehouse root holds one Parquet dataset per table, named
``<root>/<table>.parquet``: ``item_store``, ``feed_pulls``, ``landed_items``,
``stored_stories`` and ``daily_stats``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("item_store", "feed_pulls", "landed_items", "stored_stories", "daily_stats")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table; the Parquet footer supplies the schema."""
    return spark.read.parquet(table_path(root, name))
