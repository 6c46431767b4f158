"""Jobs for duplicate detection, text statistics and learned classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobfeed.operators import duplicates, labels, learn, trends
from jobfeed.plans.ingest import DATABASE
from jobfeed.plans.models import layers
from jobfeed.session import use_utc
from jobfeed.sources import catalog
from jobfeed.sources.feeds import read_table


def cross_feed_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announcements found in more than one feed after folding case, Unicode form and white space."""
    return duplicates.cross_feed_duplicates(layers(spark, tables_dir).dim_jobs)


def duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of near-duplicate posts (shingle Jaccard at least 0.8, linked through chains)."""
    return duplicates.duplicate_clusters(layers(spark, tables_dir).dim_jobs)


def unique_announcements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each announcement once across all feeds, stored as a table that every run replaces."""
    found = duplicates.unique_announcements(layers(spark, tables_dir).dim_jobs)
    return spark.table(catalog.publish_table(spark, found, DATABASE, "unique_announcements"))


def near_duplicate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of near-duplicate posts across all feeds."""
    return duplicates.near_duplicate_pairs(layers(spark, tables_dir).dim_jobs)


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of text length per feed."""
    return trends.approx_text_length_quantiles(layers(spark, tables_dir).dim_jobs)


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return labels.latest_post_texts(
        read_table(spark, tables_dir, "toots"), read_table(spark, tables_dir, "tweets"), require_text=True
    )


def job_ad_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job-announcement probability for every status and tweet, learned from the hand labels."""
    return learn.job_ad_scores(read_table(spark, tables_dir, "post_labels"), _posts(spark, tables_dir))


def engagement_flag_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract, part-time and remote probabilities for every status and tweet, learned from the hand labels."""
    return learn.engagement_scores(read_table(spark, tables_dir, "post_labels"), _posts(spark, tables_dir))
