"""Feed search as Column predicates, and the newest-posts cap.

The feeds' own search services took query strings; here each part of a query
is a predicate on landed rows, so a search runs as one filter over a table.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobfeed.functions.html import nfc
from jobfeed.functions.text import (
    all_of,
    any_of,
    flag_contract,
    flag_parttime,
    flag_remote,
    has_hashtag,
    has_hashtags,
    has_words,
    single_spaced,
    spell_out_markup,
)
from jobfeed.operators import models

# Hashtags the status feed asks for: the tag and the extra tags all required.
STATUS_TAG = "hiring"
STATUS_EXTRA_TAGS = ("data",)

# The tweet feed's active search: an exact phrase and a hashtag, no reposts.
TWEET_PHRASE = "junior data engineer"
TWEET_HASHTAG = "hiring"
RECENT_DAYS = 7

# The tweet feed's long boolean search: a role, an engagement term and a hiring signal.
ROLE_TERMS = ("BI developer", "BI engineer", "ETL", "ELT", "Business Intelligence", "Analytics")
ROLE_TERM_WITH_EXCLUSIONS = "data engineer"
ROLE_EXCLUDED_WORDS = ("senior", "lead", "sr")
ENGAGEMENT_WORDS = (
    "interim",
    "contractor",
    "contract",
    "freelance",
    "parttime",
    "part-time",
    "part time",
    "flexible",
    "months",
    "hours",
)
ENGAGEMENT_HASHTAGS = (
    "interim",
    "contractor",
    "contract",
    "freelance",
    "freelancer",
    "parttime",
    "part-time",
    "flexible",
)
SIGNAL_HASHTAG = "hiring"
SIGNAL_TOPIC = "131.1197909704803901440"

# Requests cap each feed: 20 statuses, 10 tweets.
NEWEST_CAPS = {"Mastodon": 20, "Twitter": 10}


def hashtag_filter(text: Column | str, tag: str = STATUS_TAG, extra_tags: Iterable[str] = STATUS_EXTRA_TAGS) -> Column:
    """Posts carrying the tag and all extra tags; an empty extra tag sets no condition."""
    return has_hashtags(text, [tag, *extra_tags])


def phrase_search(text: Column | str, phrase: str = TWEET_PHRASE, hashtag: str = TWEET_HASHTAG) -> Column:
    """Posts with the exact phrase as whole words and the hashtag."""
    return has_words(text, phrase) & has_hashtag(text, hashtag)


def is_repost(text: Column | str, referenced_types: Column | None = None) -> Column:
    """A text starting with 'RT @', or a referenced tweet of type 'retweeted'."""
    t = F.col(text) if isinstance(text, str) else text
    rt = F.coalesce(t.startswith("RT @"), F.lit(False))
    if referenced_types is None:
        return rt
    return rt | F.coalesce(F.array_contains(referenced_types, "retweeted"), F.lit(False))


def recent_posts(created_at: Column | str, as_of: Column, days: int = RECENT_DAYS) -> Column:
    """Posted within the ``days`` days up to and including ``as_of``."""
    c = F.col(created_at) if isinstance(created_at, str) else created_at
    start = as_of - F.make_dt_interval(F.lit(days))
    return F.coalesce((c >= start) & (c <= as_of), F.lit(False))


def role_condition(text: Column | str) -> Column:
    data_engineer = has_words(text, ROLE_TERM_WITH_EXCLUSIONS) & ~any_of(
        [has_words(text, w) for w in ROLE_EXCLUDED_WORDS]
    )
    return any_of([has_words(text, t) for t in ROLE_TERMS] + [data_engineer])


def engagement_condition(text: Column | str) -> Column:
    return any_of([has_words(text, w) for w in ENGAGEMENT_WORDS] + [has_hashtag(text, h) for h in ENGAGEMENT_HASHTAGS])


def signal_condition(text: Column | str, context_ids: Column | str) -> Column:
    ctx = F.col(context_ids) if isinstance(context_ids, str) else context_ids
    return has_hashtag(text, SIGNAL_HASHTAG) | F.coalesce(F.array_contains(ctx, SIGNAL_TOPIC), F.lit(False))


def boolean_search(text: Column | str, context_ids: Column | str, referenced_type: Column | str) -> Column:
    """Role AND engagement AND signal, reposts excluded."""
    ref = F.col(referenced_type) if isinstance(referenced_type, str) else referenced_type
    not_repost = ~is_repost(text) & ~F.coalesce(ref == "retweeted", F.lit(False))
    return all_of([role_condition(text), engagement_condition(text), signal_condition(text, context_ids), not_repost])


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """For each key, the row whose ``order`` tuple is greatest (a combining aggregate)."""
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in columns]))
    return df.groupBy(*key).agg(best.alias("_best")).select(*key, *[F.col(f"_best.{c}").alias(c) for c in columns if c not in key])


def newest_posts(dim: DataFrame, caps: dict[str, int] | None = None) -> DataFrame:
    """The newest posts per feed label, capped per label, ranked from 1.

    Order: timestamp descending with nulls last, job id descending, text
    ascending with nulls last.  The rank filter sits on a window per label;
    Spark plans it as a group limit on both sides of the shuffle, so at most
    ``cap`` rows per label leave each map task.
    """
    caps = caps or NEWEST_CAPS
    w = Window.partitionBy("source").orderBy(
        F.col("timestamp").desc_nulls_last(), F.col("job_id").desc_nulls_last(), F.col("job_text").asc_nulls_last()
    )
    cap = F.element_at(F.create_map(*[x for k, v in caps.items() for x in (F.lit(k), F.lit(v))]), F.col("source"))
    ranked = dim.where(F.col("source").isin(list(caps))).withColumn("rank", F.row_number().over(w))
    # A literal bound first, so the optimizer can push the limit below the shuffle.
    bounded = ranked.where(F.col("rank") <= F.lit(max(caps.values())))
    return bounded.where(F.col("rank") <= cap).select(
        "source", "rank", "job_id", "job_text", "is_contract", "is_parttime", "is_remote", "timestamp"
    )


def job_listing(
    dim: DataFrame,
    is_contract: bool | None = None,
    is_parttime: bool | None = None,
    is_remote: bool | None = None,
) -> DataFrame:
    """dim_jobs rows meeting every set flag condition; unset flags set no condition."""
    conditions = [
        F.col(name) == F.lit(value)
        for name, value in (("is_contract", is_contract), ("is_parttime", is_parttime), ("is_remote", is_remote))
        if value is not None
    ]
    return dim.where(all_of(conditions)) if conditions else dim


def readable_listing(src_chat: DataFrame, src_tweets: DataFrame, src_statuses: DataFrame) -> DataFrame:
    """Every dim_jobs row with its text made readable and a link to the post; tweets have none.

    The links come along through staging: ids repeat, so a join back to the feeds would multiply rows.
    """
    url = lambda c: F.col(c).cast("string").alias("url")
    staged = (
        models.staged_chat(src_chat, url("slack_url"))
        .unionByName(models.staged_tweets(models.dedup_keep_latest(src_tweets), F.lit(None).cast("string").alias("url")))
        .unionByName(models.staged_statuses(src_statuses, url("url")))
    )
    return staged.select(
        "job_id",
        single_spaced(nfc(spell_out_markup("job_text"))).alias("readable_text"),
        "url",
        flag_contract("job_text").alias("is_contract"),
        flag_parttime("job_text").alias("is_parttime"),
        flag_remote("job_text").alias("is_remote"),
        "source",
        "timestamp",
    )
