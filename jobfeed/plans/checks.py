"""Jobs for data quality, feed monitoring, labels and tweet search."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.operators import labels, page_stats, quality, search
from jobfeed.plans.models import layers
from jobfeed.session import use_utc
from jobfeed.sources import pages
from jobfeed.sources.feeds import read_table

# Grading time of the freshness report when no other is given.
DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)

# Natural key of each landed feed table.
RAW_KEYS = (("toots", "id"), ("tweets", "id"), ("slack_messages", "ts"))


def model_key_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique and not-null tests on each model's key, with violation counts."""
    return quality.key_test_results(layers(spark, tables_dir).models())


def repeated_model_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model key values held by more than one row."""
    return quality.repeated_keys(layers(spark, tables_dir).models())


def source_freshness(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Freshness grade of each landed feed at ``as_of``."""
    use_utc(spark)
    sources = [
        ("toots", read_table(spark, tables_dir, "toots"), "created_at"),
        ("tweets", read_table(spark, tables_dir, "tweets"), "created_at"),
        ("slack_messages", read_table(spark, tables_dir, "slack_messages"), "timestamp"),
    ]
    return quality.freshness(sources, as_of)


def raw_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key profile of each landed feed table."""
    use_utc(spark)
    parts = [quality.key_profile(read_table(spark, tables_dir, t), t, k) for t, k in RAW_KEYS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quarantine_bad_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved pages that cannot be ingested, with the reason."""
    use_utc(spark)
    return pages.quarantine(read_table(spark, tables_dir, "status_pages"), read_table(spark, tables_dir, "search_pages"))


def status_page_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status feed monitoring per server asked."""
    use_utc(spark)
    return page_stats.status_page_stats(read_table(spark, tables_dir, "status_pages"))


def page_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses returned on more than one saved page."""
    use_utc(spark)
    return page_stats.page_overlap(read_table(spark, tables_dir, "status_pages"))


def search_query_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search feed monitoring per search string."""
    use_utc(spark)
    return page_stats.search_query_yield(read_table(spark, tables_dir, "search_pages"))


def label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts labelled more than once and whether their labels agree."""
    use_utc(spark)
    return labels.label_agreement(read_table(spark, tables_dir, "post_labels"))


def flag_accuracy_vs_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword flag accuracy against the hand labels."""
    use_utc(spark)
    return labels.flag_accuracy(*_labelled_texts(spark, tables_dir))


def _labelled_texts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The hand labels, and the latest text of each labelled post."""
    given = read_table(spark, tables_dir, "post_labels")
    feeds = read_table(spark, tables_dir, "toots"), read_table(spark, tables_dir, "tweets")
    return given, labels.latest_post_texts(*feeds, labels=given)


def search_term_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and phrases of labelled posts, with how well each marks a job announcement."""
    use_utc(spark)
    return labels.search_term_candidates(*_labelled_texts(spark, tables_dir))


def label_coverage_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each week's posts that carry a hand label."""
    use_utc(spark)
    return labels.label_coverage_weekly(*[read_table(spark, tables_dir, t) for t in ("post_labels", "toots", "tweets")])


def timeline_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods that no saved timeline page reaches."""
    use_utc(spark)
    return page_stats.timeline_gaps(read_table(spark, tables_dir, "status_pages"))


def posts_per_search_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned and kept tweets per search string."""
    use_utc(spark)
    return page_stats.posts_per_search_term(read_table(spark, tables_dir, "search_pages"))


def boolean_search_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed tweets that meet the long boolean search, one row per tweet id."""
    use_utc(spark)
    landed = read_table(spark, tables_dir, "tweets")
    kept = landed.where(search.boolean_search("text", "context_ids", "referenced_type"))
    latest = search.latest_per_key(kept, ["id"], [F.col("loaded_at")], ["id", "text", "created_at"])
    return latest.select("id", "text", "created_at")
