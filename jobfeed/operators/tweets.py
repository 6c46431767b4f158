"""Tweet reports: languages, topic annotations, reposts and repeated-text groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfeed.functions.metrics import share
from jobfeed.functions.text import space_free_key
from jobfeed.functions.time import hours_between, week_start
from jobfeed.operators.search import is_repost
from jobfeed.operators.util import with_totals


def tweet_language_share(tweets: DataFrame) -> DataFrame:
    """Distinct tweets per declared language and their share of all distinct tweets."""
    per_lang = tweets.select("lang", "id").distinct().groupBy("lang").agg(F.count("id").alias("n_tweets"))
    totals = tweets.agg(F.count_distinct("id").alias("n_all"))
    return with_totals(per_lang, totals).select("lang", "n_tweets", share(F.col("n_tweets"), F.col("n_all")).alias("share"))


def topic_annotation_counts(tweets: DataFrame) -> DataFrame:
    """Distinct tweets per topic annotation 'domain.entity'."""
    topics = tweets.select("id", F.explode(F.array_distinct("context_ids")).alias("context_id")).where(
        F.col("context_id").isNotNull()
    )
    return (
        topics.distinct()
        .groupBy("context_id")
        .agg(F.count("id").alias("n_tweets"))
        .select("context_id", F.substring_index("context_id", ".", 1).alias("domain"), "n_tweets")
    )


def repost_share_weekly(tweets: DataFrame) -> DataFrame:
    """Per Sunday week: distinct tweets, distinct reposts and the repost share."""
    repost = is_repost("text") | F.coalesce(F.col("referenced_type") == "retweeted", F.lit(False))
    per_id = tweets.groupBy(week_start("created_at").alias("week"), "id").agg(F.max(repost).alias("is_repost"))
    counts = per_id.groupBy("week").agg(F.count("id").alias("n_tweets"), F.count_if("is_repost").alias("n_reposts"))
    return counts.withColumn("share_reposts", share(F.col("n_reposts"), F.col("n_tweets")))


def tweet_duplicate_groups(src_tweets: DataFrame) -> DataFrame:
    """Groups of tweets that staging collapses to one: size, ids, the kept id and time span."""
    groups = src_tweets.groupBy(space_free_key("tweet_text").alias("dedup_key")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("tweet_id").alias("n_ids"),
        F.max(F.struct("timestamp", "tweet_id")).alias("kept"),
        F.max("timestamp").alias("newest"),
        F.min("timestamp").alias("oldest"),
    )
    return groups.where(F.col("n_rows") >= 2).select(
        "dedup_key",
        "n_rows",
        "n_ids",
        F.col("kept.tweet_id").alias("kept_id"),
        "newest",
        "oldest",
        hours_between("newest", "oldest").alias("span_hours"),
    )
