"""Rebuilding the marts, and the scheduled refresh that runs every step in order."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from jobfeed.operators import models, quality
from jobfeed.plans import ingest
from jobfeed.session import use_utc
from jobfeed.sources import catalog
from jobfeed.sources.feeds import read_table

DATABASE = ingest.DATABASE


class MartTables(NamedTuple):
    dim_jobs: str
    wkly_metrics: str


def build_mart_tables(
    spark: SparkSession,
    raw_statuses: DataFrame,
    raw_tweets: DataFrame,
    raw_chat: DataFrame,
    database: str = DATABASE,
) -> MartTables:
    """Publish the source and staging views, then store dim_jobs and wkly_metrics in full.

    ``wkly_metrics`` is computed from the stored ``dim_jobs``, so both marts
    agree even if the raw tables change in between.
    """
    use_utc(spark)
    layers = models.Layers(raw_statuses, raw_tweets, raw_chat)
    for name, view in layers.views().items():
        catalog.publish_view(view, name)
    dim_name = catalog.publish_table(spark, models.dim_jobs(spark.table("stg_jobs")), database, "dim_jobs")
    wkly_name = catalog.publish_table(spark, models.wkly_metrics(spark.table(dim_name)), database, "wkly_metrics")
    return MartTables(dim_name, wkly_name)


def build_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both marts from the landed statuses, tweets and chat messages; returns the stored wkly_metrics."""
    use_utc(spark)
    tables = build_mart_tables(
        spark,
        read_table(spark, tables_dir, "toots"),
        read_table(spark, tables_dir, "tweets"),
        read_table(spark, tables_dir, "slack_messages"),
    )
    return spark.table(tables.wkly_metrics)


def daily_refresh(
    spark: SparkSession,
    status_pages: DataFrame,
    search_pages: DataFrame,
    sheet_folder: str,
    as_of: datetime,
    database: str = DATABASE,
) -> DataFrame:
    """The scheduled run: ingest both page feeds and the chat sheet, rebuild the marts, then check them.

    The twelve key tests and the freshness grades at ``as_of`` are stored as
    the tables ``model_key_tests`` and ``source_freshness``; a failing test is
    reported there, not raised.  Returns the stored wkly_metrics.
    """
    use_utc(spark)
    statuses = ingest.ingest_status_page_rows(spark, status_pages, database)
    tweets = ingest.ingest_search_page_rows(spark, search_pages, database)
    chat = ingest.ingest_chat_sheet(spark, sheet_folder, database)
    tables = build_mart_tables(spark, statuses, tweets, chat, database)
    layers = {
        **{name: spark.table(name) for name in ("src_mastodon_jobs", "src_twitter_jobs", "src_slack_jobs", "stg_jobs")},
        "dim_jobs": spark.table(tables.dim_jobs),
        "wkly_metrics": spark.table(tables.wkly_metrics),
    }
    catalog.publish_table(spark, quality.key_test_results(layers), database, "model_key_tests")
    grades = quality.freshness(
        [
            (ingest.RAW_STATUS_TABLE, statuses, "created_at"),
            (ingest.RAW_TWEET_TABLE, tweets, "created_at"),
            (ingest.RAW_CHAT_TABLE, chat, "timestamp"),
        ],
        as_of,
    )
    catalog.publish_table(spark, grades, database, "source_freshness")
    return spark.table(tables.wkly_metrics)
