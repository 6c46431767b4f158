"""Monitoring reports over the saved response pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobfeed.functions.metrics import share
from jobfeed.functions.time import hours_between
from jobfeed.operators.search import is_repost, phrase_search, recent_posts
from jobfeed.sources.pages import json_object_members, status_page_reason, tweet_elements
from jobfeed.schemas import SEARCH_PAGE, STATUS_PAGE


def status_page_stats(pages: DataFrame) -> DataFrame:
    """Per server asked: pages, failed, malformed and empty pages, statuses and distinct statuses."""
    reason = status_page_reason()
    usable = reason.isNull()
    elements = F.when(usable, F.from_json("body", STATUS_PAGE))
    per_page = pages.select(
        "instance",
        "page_id",
        (reason == "http_error").alias("failed"),
        (reason == "malformed").alias("malformed"),
        (usable & (F.json_array_length("body") == 0)).alias("empty"),
        F.transform(elements, lambda e: e["id"]).alias("ids"),
    )
    page_counts = per_page.groupBy("instance").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(F.coalesce("failed", F.lit(False))).alias("n_failed"),
        F.count_if(F.coalesce("malformed", F.lit(False))).alias("n_malformed"),
        F.count_if(F.coalesce("empty", F.lit(False))).alias("n_empty"),
        F.coalesce(F.sum(F.when(F.col("ids").isNotNull(), F.size("ids"))), F.lit(0)).cast("bigint").alias("n_statuses"),
    )
    distinct_ids = (
        per_page.select("instance", F.explode("ids").alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
        .groupBy("instance")
        .agg(F.count(F.lit(1)).alias("n_distinct_statuses"))
    )
    out = page_counts.join(distinct_ids, "instance", "left")
    return out.select(
        "instance", "n_pages", "n_failed", "n_malformed", "n_empty", "n_statuses",
        F.coalesce("n_distinct_statuses", F.lit(0)).alias("n_distinct_statuses"),
    )


def page_overlap(pages: DataFrame) -> DataFrame:
    """Statuses found on two or more distinct usable pages, with the first and last fetch."""
    usable = pages.where(status_page_reason().isNull())
    ids = usable.select("page_id", "fetched_at", F.explode(F.from_json("body", STATUS_PAGE)).alias("s")).select(
        F.col("s.id").try_cast("bigint").alias("id"), "page_id", "fetched_at"
    ).where(F.col("id").isNotNull()).distinct()
    per_id = ids.groupBy("id").agg(
        F.count_distinct("page_id").alias("n_pages"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    return per_id.where(F.col("n_pages") >= 2)


def search_query_yield(pages: DataFrame) -> DataFrame:
    """Per search string: pages, pages with data, tweets, distinct tweets and distinct reposts."""
    members = json_object_members("body")
    with_data = F.coalesce(F.array_contains(members, "data"), F.lit(False))
    per_page = pages.select(
        "query",
        "page_id",
        with_data.alias("with_data"),
        F.when(with_data, F.from_json("body", SEARCH_PAGE)["data"]).alias("data"),
    )
    page_counts = per_page.groupBy("query").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if("with_data").alias("n_with_data"),
        F.coalesce(F.sum(F.when(F.col("data").isNotNull(), F.size("data"))), F.lit(0)).cast("bigint").alias("n_tweets"),
    )
    tweets = per_page.select("query", F.explode("data").alias("t")).select(
        "query",
        F.col("t.id").alias("id"),
        is_repost(F.col("t.text"), F.transform(F.col("t.referenced_tweets"), lambda r: r["type"])).alias("repost"),
    ).where(F.col("id").isNotNull())
    per_tweet = tweets.groupBy("query", "id").agg(F.max("repost").alias("repost"))
    tweet_counts = per_tweet.groupBy("query").agg(
        F.count(F.lit(1)).alias("n_distinct_tweets"), F.count_if("repost").alias("n_reposts")
    )
    out = page_counts.join(tweet_counts, "query", "left")
    return out.select(
        "query", "n_pages", "n_with_data", "n_tweets",
        F.coalesce("n_distinct_tweets", F.lit(0)).alias("n_distinct_tweets"),
        F.coalesce("n_reposts", F.lit(0)).alias("n_reposts"),
    )


def posts_per_search_term(pages: DataFrame) -> DataFrame:
    """Per search string: distinct tweets returned, those that ingestion would keep, and their share in percent."""
    passes = (
        phrase_search("text")
        & ~is_repost("text", F.col("referenced_types"))
        & recent_posts("created_at", F.col("fetched_at"))
    )
    tweets = tweet_elements(pages, ("query", "fetched_at")).where(F.col("id").isNotNull())
    # One row for each search string and tweet, so that a string's pages are not needed together.
    per_tweet = tweets.groupBy("query", "id").agg(F.max(passes).alias("kept"))
    counts = per_tweet.groupBy("query").agg(F.count(F.lit(1)).alias("n_tweets"), F.count_if("kept").alias("n_kept"))
    found = pages.select("query").distinct().join(counts, "query", "left").fillna(0, ["n_tweets", "n_kept"])
    return found.select("query", "n_tweets", "n_kept", share("n_kept", "n_tweets").alias("share_kept"))


def timeline_gaps(pages: DataFrame) -> DataFrame:
    """The stretches of time that no saved page of a timeline covers, between its first and last covered instant.

    A page covers the time from its earliest status up to its fetch.  Pages are first merged
    within each day and then across days, so a busy timeline is not sorted in one task.
    """
    posted = F.transform(F.from_json("body", STATUS_PAGE), lambda s: s["created_at"].try_cast("timestamp"))
    earliest = F.array_min(F.filter(posted, lambda t: t <= F.col("fetched_at")))
    covered = pages.where(status_page_reason().isNull()).select(
        "instance", "tag", earliest.alias("start"), F.col("fetched_at").alias("end")
    ).where(F.col("start").isNotNull())

    day = F.to_date("start").alias("day")
    order = Window.partitionBy("instance", "tag", "day").orderBy("start")
    within = covered.select("*", day).withColumn("reached", _reached(order))
    stretch = F.count_if(F.col("start") > F.col("reached")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    merged = within.withColumn("stretch", stretch).groupBy("instance", "tag", "day", "stretch").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )

    across = merged.withColumn("reached", _reached(Window.partitionBy("instance", "tag").orderBy("start")))
    return across.where(F.col("start") > F.col("reached")).select(
        "instance",
        "tag",
        F.col("reached").alias("gap_start"),
        F.col("start").alias("gap_end"),
        hours_between("start", "reached").alias("gap_hours"),
    )


def _reached(order):
    """The latest end of all stretches before the current one."""
    return F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
