"""Ingestion jobs: saved pages, landing folders and sheet exports into the raw tables.

Each job lands its rows as JSON lines in a folder of its own run, creates the
database and raw table when missing, and replaces the raw table from the
landed rows.  A page that cannot be parsed is never fatal: it is listed, with the
reason, in a table of rejected pages that each run replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.functions.html import html_to_text
from jobfeed.operators.search import (
    STATUS_EXTRA_TAGS,
    STATUS_TAG,
    TWEET_HASHTAG,
    TWEET_PHRASE,
    hashtag_filter,
    is_repost,
    latest_per_key,
    phrase_search,
    recent_posts,
)
from jobfeed.schemas import RAW_CHAT, RAW_STATUS, RAW_TWEET, REJECTED_PAGE
from jobfeed.session import new_run_id, use_utc, warehouse_root
from jobfeed.sources import catalog, files, pages
from jobfeed.sources.feeds import read_table

DATABASE = "jobfeed"
RAW_STATUS_TABLE = "raw_mastodon_jobs"
RAW_TWEET_TABLE = "raw_twitter_jobs"
RAW_CHAT_TABLE = "raw_slack_jobs"
REJECTED_STATUS_PAGES = "rejected_status_pages"
REJECTED_SEARCH_PAGES = "rejected_search_pages"


def landing_folder(spark: SparkSession, feed: str) -> str:
    """A new landing folder for one run of a feed, under the warehouse."""
    return f"{warehouse_root(spark)}/jobfeed_landing/{feed}/run={new_run_id()}"


def statuses_from_pages(status_pages: DataFrame, tag: str = STATUS_TAG, extra_tags=STATUS_EXTRA_TAGS) -> DataFrame:
    """Kept statuses of the saved tag-timeline pages, one row per status id.

    Statuses are flattened from usable pages, their HTML turned into plain
    text, and kept when the text carries the tag and every extra tag.  A status
    on several pages keeps the copy of the most recently fetched page.
    """
    elements = pages.status_elements(status_pages)
    plain = elements.withColumn("content", html_to_text("content_html"))
    kept = plain.where(hashtag_filter("content", tag, extra_tags)).withColumn("id", F.col("status_id").try_cast("bigint"))
    latest = latest_per_key(
        kept.where(F.col("id").isNotNull()),
        ["id"],
        [F.col("fetched_at"), F.col("page_id")],
        ["id", "url", "created_at", "content", "acct"],
    )
    return latest.select(*[f.name for f in RAW_STATUS.fields])


def tweets_from_pages(
    search_pages: DataFrame, phrase: str = TWEET_PHRASE, hashtag: str = TWEET_HASHTAG
) -> DataFrame:
    """Kept tweets of the saved search pages, one row per tweet id.

    A tweet is kept when it has the phrase and the hashtag, is not a repost, and
    was posted within the seven days up to its page's fetch time.  A tweet on
    several pages keeps the copy of the most recently fetched page.
    """
    elements = pages.tweet_elements(search_pages)
    kept = elements.where(
        phrase_search("text", phrase, hashtag)
        & ~is_repost("text", F.col("referenced_types"))
        & recent_posts("created_at", F.col("fetched_at"))
    )
    latest = latest_per_key(
        kept.where(F.col("id").isNotNull()),
        ["id"],
        [F.col("fetched_at"), F.col("page_id")],
        ["id", "text", "created_at"],
    )
    return latest.select(*[f.name for f in RAW_TWEET.fields])


def land_and_replace(spark: SparkSession, rows: DataFrame, feed: str, database: str, table: str, schema) -> DataFrame:
    """Land rows as JSON lines, then replace the raw table from the landed folder."""
    folder = files.write_jsonl(rows, landing_folder(spark, feed))
    landed = files.read_jsonl(spark, folder, schema)
    name = catalog.load_overwrite(spark, landed, database, table, schema)
    return spark.table(name)


def ingest_status_page_rows(spark: SparkSession, status_pages: DataFrame, database: str = DATABASE) -> DataFrame:
    """Saved status pages into the raw status table; returns the table."""
    use_utc(spark)
    rejected = pages.rejected_status_pages(status_pages)
    catalog.load_overwrite(spark, rejected, database, REJECTED_STATUS_PAGES, REJECTED_PAGE)
    rows = statuses_from_pages(status_pages)
    return land_and_replace(spark, rows, "statuses", database, RAW_STATUS_TABLE, RAW_STATUS)


def ingest_search_page_rows(spark: SparkSession, search_pages: DataFrame, database: str = DATABASE) -> DataFrame:
    """Saved search pages into the raw tweet table; returns the table."""
    use_utc(spark)
    rejected = pages.rejected_search_pages(search_pages)
    catalog.load_overwrite(spark, rejected, database, REJECTED_SEARCH_PAGES, REJECTED_PAGE)
    rows = tweets_from_pages(search_pages)
    return land_and_replace(spark, rows, "tweets", database, RAW_TWEET_TABLE, RAW_TWEET)


def ingest_status_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All saved status pages of ``tables_dir`` into the raw status table."""
    return ingest_status_page_rows(spark, read_table(spark, tables_dir, "status_pages"))


def ingest_search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All saved search pages of ``tables_dir`` into the raw tweet table."""
    return ingest_search_page_rows(spark, read_table(spark, tables_dir, "search_pages"))


def ingest_chat_sheet(spark: SparkSession, sheet_folder: str, database: str = DATABASE) -> DataFrame:
    """A CSV sheet export of chat messages into the raw chat table; returns the table."""
    use_utc(spark)
    sheet = files.read_sheet(spark, sheet_folder, RAW_CHAT)
    name = catalog.load_overwrite(spark, sheet, database, RAW_CHAT_TABLE, RAW_CHAT)
    return spark.table(name)


def reload_tweet_landing(spark: SparkSession, landing: str, database: str = DATABASE) -> DataFrame:
    """An existing JSON-lines landing folder of tweets into the raw tweet table.

    A malformed line fails the job before the table is touched.
    """
    use_utc(spark)
    landed = files.read_jsonl(spark, landing, RAW_TWEET)
    name = catalog.load_overwrite(spark, landed, database, RAW_TWEET_TABLE, RAW_TWEET)
    return spark.table(name)


def load_detected_statuses(spark: SparkSession, folder: str, database: str = DATABASE) -> DataFrame:
    """Replace the raw status table by a landing folder, with the columns and types that its lines show.

    A malformed line fails the load and leaves the table as it was.  An empty folder gives an
    empty table with the usual columns.
    """
    use_utc(spark)
    rows = files.read_detected_jsonl(spark, folder)
    if not rows.columns:
        rows = spark.createDataFrame([], RAW_STATUS)
    return spark.table(catalog.publish_table(spark, rows, database, RAW_STATUS_TABLE))
