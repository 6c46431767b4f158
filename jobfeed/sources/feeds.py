"""Reading the landed feed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed feed tables and saved pages, one Parquet file or folder each.
FEED_TABLES = ("toots", "tweets", "slack_messages", "status_pages", "search_pages", "post_labels")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table, ``<folder>/<name>.parquet``.

    Column pruning and filters reach the Parquet scan, so callers select only
    what they need.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
