"""Chat export reports: threads, orphans, repeated export rows and channel activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfeed.functions.time import seconds_between

SHEET_COLUMNS = ("text", "url", "timestamp", "thread_ts", "ts", "workspace", "channel", "user_name")


def is_parent():
    return F.coalesce(F.col("thread_ts") == F.col("ts"), F.lit(False))


def is_top_level():
    return F.col("thread_ts").isNull() | is_parent()


def is_reply():
    return F.col("thread_ts").isNotNull() & (F.col("ts").isNull() | ~F.coalesce(F.col("ts") == F.col("thread_ts"), F.lit(False)))


def _same_place(left: DataFrame, right: DataFrame, left_ts: str, right_ts: str):
    return (
        left["workspace"].eqNullSafe(right["workspace"])
        & (left["channel"] == right["channel"])
        & (left[left_ts] == right[right_ts])
    )


def thread_reply_stats(messages: DataFrame) -> DataFrame:
    """Per thread parent: replies, distinct repliers and seconds until the first reply.

    Replies are reduced to one row per thread before the join, so a thread
    with a million replies joins as one row.
    """
    parents = (
        messages.where(is_parent())
        .groupBy("workspace", "channel", F.col("ts").alias("parent_ts"))
        .agg(F.min("timestamp").alias("parent_time"))
    )
    replies = (
        messages.where(is_reply())
        .groupBy("workspace", "channel", "thread_ts")
        .agg(
            F.count(F.lit(1)).alias("n_replies"),
            F.count_distinct("user_name").alias("n_repliers"),
            F.min("timestamp").alias("first_reply"),
        )
    )
    joined = parents.join(replies, _same_place(parents, replies, "parent_ts", "thread_ts"), "left")
    return joined.select(
        parents["workspace"],
        parents["channel"],
        parents["parent_ts"],
        F.coalesce(replies["n_replies"], F.lit(0)).alias("n_replies"),
        F.coalesce(replies["n_repliers"], F.lit(0)).alias("n_repliers"),
        seconds_between(replies["first_reply"], parents["parent_time"]).alias("first_reply_after_s"),
    )


def orphan_replies(messages: DataFrame) -> DataFrame:
    """Replies whose thread parent is not in the export, with all their columns."""
    replies = messages.where(is_reply())
    present = messages.where(F.col("ts").isNotNull()).select("workspace", "channel", F.col("ts").alias("present_ts")).distinct()
    cond = _same_place(replies, present, "thread_ts", "present_ts")
    return replies.join(present, cond, "left_anti").select(*SHEET_COLUMNS)


def repeated_sheet_rows(messages: DataFrame) -> DataFrame:
    """Export rows that occur more than once, with their number of copies."""
    return (
        messages.groupBy(*SHEET_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def workspace_channel_activity(messages: DataFrame) -> DataFrame:
    """Per workspace and channel: messages, top-level posts, replies and distinct texts."""
    return messages.groupBy("workspace", "channel").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(is_top_level()).alias("n_top_level"),
        F.count_if(~is_top_level()).alias("n_replies"),
        F.count_distinct("text").alias("n_texts"),
    )
