"""The transformation layers: source models, staging, ``dim_jobs`` and the weekly mart.

Source models rename and cast one raw table each.  Staging drops chat thread
replies, keeps the newest of each repeated tweet and stacks the three feeds.
``dim_jobs`` cleans the text and sets the three job flags; ``wkly_metrics``
counts posts and flag shares per Sunday week.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobfeed.functions.keys import id_to_string, surrogate_key
from jobfeed.functions.metrics import percent
from jobfeed.functions.text import clean_text, flag_contract, flag_parttime, flag_remote, space_free_key
from jobfeed.functions.time import to_datetime, week_start

SLACK_LABEL_PREFIX = "Slack - "
TWITTER_LABEL = "Twitter"
MASTODON_LABEL = "Mastodon"

DIM_COLUMNS = ("job_id", "job_text", "is_contract", "is_parttime", "is_remote", "source", "timestamp")
FLAG_COLUMNS = ("is_contract", "is_parttime", "is_remote")


def src_mastodon_jobs(raw_statuses: DataFrame) -> DataFrame:
    """Statuses with the id as text and the time as a UTC wall-clock datetime."""
    return raw_statuses.select(
        id_to_string("id").alias("mastodon_id"),
        F.col("content").alias("mastodon_text"),
        to_datetime("created_at").alias("timestamp"),
        F.col("url").alias("url"),
        F.col("acct").alias("mastodon_account"),
    )


def src_twitter_jobs(raw_tweets: DataFrame) -> DataFrame:
    """Tweets with the id as text and the time as a UTC wall-clock datetime."""
    return raw_tweets.select(
        id_to_string("id").alias("tweet_id"),
        F.col("text").alias("tweet_text"),
        to_datetime("created_at").alias("timestamp"),
    )


def src_slack_jobs(raw_chat: DataFrame) -> DataFrame:
    """Chat messages keyed by the MD5 of their text; equal texts share a key."""
    return raw_chat.select(
        surrogate_key(["text"]).alias("slack_id"),
        F.col("text").alias("slack_text"),
        F.col("url").alias("slack_url"),
        to_datetime("timestamp").alias("timestamp"),
        F.col("thread_ts").cast("string").alias("thread_ts"),
        F.col("ts").cast("string").alias("ts"),
        F.col("workspace").alias("workspace"),
    )


def is_reply_flag(thread_ts: Column | str = "thread_ts", ts: Column | str = "ts") -> Column:
    """'no' for a standalone message or a thread parent, 'yes' for a reply.

    A row with ``thread_ts`` set and ``ts`` null is a reply.
    """
    thread_ts = F.col(thread_ts) if isinstance(thread_ts, str) else thread_ts
    ts = F.col(ts) if isinstance(ts, str) else ts
    root = thread_ts.isNull() | F.coalesce(thread_ts == ts, F.lit(False))
    return F.when(root, F.lit("no")).otherwise(F.lit("yes"))


def drop_replies(src_chat: DataFrame) -> DataFrame:
    """Standalone messages and thread parents only."""
    return src_chat.where(is_reply_flag() == "no")


def source_label(workspace: Column | str) -> Column:
    """'Slack - ' followed by the workspace; null when the workspace is null."""
    w = F.col(workspace) if isinstance(workspace, str) else workspace
    return F.concat(F.lit(SLACK_LABEL_PREFIX), w)


def latest_copies(src_tweets: DataFrame, dedup_key: Column | None = None) -> DataFrame:
    """(dedup_key, kept): per space-free text, the latest tweet; null times last, ties to the greater id.

    ``dedup_key`` may be a shorter key that is equal for the same tweets.

    Written as a grouped ``max`` over a struct rather than a ranking window:
    the aggregate combines map-side, so a text copied a million times costs one
    row per partition in the shuffle, and no group is ever held in one task.
    Struct ordering puts null first, which makes a null time lose.
    """
    best = F.max(F.struct(F.col("timestamp"), F.col("tweet_id"), F.col("tweet_text")))
    key = space_free_key("tweet_text") if dedup_key is None else dedup_key
    return src_tweets.groupBy(key.alias("dedup_key")).agg(best.alias("kept"))


def dedup_keep_latest(src_tweets: DataFrame) -> DataFrame:
    """One tweet per space-free text: the one that ``latest_copies`` keeps."""
    return latest_copies(src_tweets).select("kept.tweet_id", "kept.tweet_text", "kept.timestamp")


def staged_chat(src_chat: DataFrame, *more: Column) -> DataFrame:
    """Chat messages in the staging columns and ``more``, replies dropped."""
    return drop_replies(src_chat).select(
        F.col("slack_id").alias("job_id"),
        F.col("slack_text").alias("job_text"),
        source_label("workspace").alias("source"),
        F.col("timestamp"),
        *more,
    )


def staged_tweets(kept_tweets: DataFrame, *more: Column) -> DataFrame:
    """Tweets in the staging columns and ``more``."""
    return kept_tweets.select(
        F.col("tweet_id").alias("job_id"),
        F.col("tweet_text").alias("job_text"),
        F.lit(TWITTER_LABEL).alias("source"),
        F.col("timestamp"),
        *more,
    )


def staged_statuses(src_statuses: DataFrame, *more: Column) -> DataFrame:
    """Statuses in the staging columns and ``more``."""
    return src_statuses.select(
        F.col("mastodon_id").alias("job_id"),
        F.col("mastodon_text").alias("job_text"),
        F.lit(MASTODON_LABEL).alias("source"),
        F.col("timestamp"),
        *more,
    )


def stg_jobs(src_chat: DataFrame, src_tweets: DataFrame, src_statuses: DataFrame) -> DataFrame:
    """Bag union of the three conformed feeds in four shared columns."""
    tweets = staged_tweets(dedup_keep_latest(src_tweets))
    return staged_chat(src_chat).unionByName(tweets).unionByName(staged_statuses(src_statuses))


def dim_jobs(stg: DataFrame, *more: Column) -> DataFrame:
    """One cleaned and flagged row per staged post, with ``more`` of its columns.

    One ``select``: the flags read the staged text, not the cleaned one, so
    're*mote' is not flagged although it reads 'remote' once cleaned.
    """
    return stg.select(
        F.col("job_id"),
        clean_text("job_text").alias("job_text"),
        flag_contract("job_text").alias("is_contract"),
        flag_parttime("job_text").alias("is_parttime"),
        flag_remote("job_text").alias("is_remote"),
        F.col("source"),
        F.col("timestamp"),
        *more,
    )


def weekly_metrics(dim: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Post count and flag percentages per Sunday week (and any extra keys).

    ``count_jobs`` counts non-null job ids with repeats; each percentage is the
    flagged rows over ``count_jobs``, rounded to two decimals.
    """
    grouped = dim.groupBy(week_start("timestamp").alias("week"), *by).agg(
        F.count("job_id").alias("count_jobs"),
        *[F.count_if(F.col(flag)).alias(f"n_{flag}") for flag in FLAG_COLUMNS],
    )
    return grouped.select(
        "week",
        *by,
        "count_jobs",
        percent("n_is_contract", "count_jobs").alias("percent_contract"),
        percent("n_is_parttime", "count_jobs").alias("percent_parttime"),
        percent("n_is_remote", "count_jobs").alias("percent_remote"),
    )


def wkly_metrics(dim: DataFrame) -> DataFrame:
    """The weekly trend mart."""
    return weekly_metrics(dim)


class Layers:
    """The model layers built from the three raw tables, as lazy DataFrames."""

    def __init__(self, raw_statuses: DataFrame, raw_tweets: DataFrame, raw_chat: DataFrame):
        self.src_mastodon_jobs = src_mastodon_jobs(raw_statuses)
        self.src_twitter_jobs = src_twitter_jobs(raw_tweets)
        self.src_slack_jobs = src_slack_jobs(raw_chat)
        self.stg_jobs = stg_jobs(self.src_slack_jobs, self.src_twitter_jobs, self.src_mastodon_jobs)
        self.dim_jobs = dim_jobs(self.stg_jobs)
        self.wkly_metrics = wkly_metrics(self.dim_jobs)

    def views(self) -> dict[str, DataFrame]:
        return {
            "src_mastodon_jobs": self.src_mastodon_jobs,
            "src_twitter_jobs": self.src_twitter_jobs,
            "src_slack_jobs": self.src_slack_jobs,
            "stg_jobs": self.stg_jobs,
        }

    def models(self) -> dict[str, DataFrame]:
        return {**self.views(), "dim_jobs": self.dim_jobs, "wkly_metrics": self.wkly_metrics}
