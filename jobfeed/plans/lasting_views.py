"""The source and staging layers as views in the catalog, for readers in other sessions.

A view is stored as SQL text and always shows the current rows of the raw tables.  Its times do not
depend on the reader's session zone.  The definitions are those of ``jobfeed.operators.models``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from jobfeed.functions.keys import SURROGATE_NULL
from jobfeed.operators.models import MASTODON_LABEL, SLACK_LABEL_PREFIX, TWITTER_LABEL
from jobfeed.plans.ingest import DATABASE, RAW_CHAT_TABLE, RAW_STATUS_TABLE, RAW_TWEET_TABLE
from jobfeed.sources import catalog

# An instant as its UTC wall-clock datetime, whatever the session zone.
UTC_DATETIME = "TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros({0}) * INTERVAL '0.000001' SECOND"

SRC_MASTODON_JOBS = f"""
SELECT CAST(id AS STRING) AS mastodon_id, content AS mastodon_text, {UTC_DATETIME.format("created_at")} AS timestamp,
       url, acct AS mastodon_account
FROM {{raw_statuses}}
"""

SRC_TWITTER_JOBS = f"""
SELECT CAST(id AS STRING) AS tweet_id, text AS tweet_text, {UTC_DATETIME.format("created_at")} AS timestamp
FROM {{raw_tweets}}
"""

SRC_SLACK_JOBS = f"""
SELECT md5(coalesce(text, '{SURROGATE_NULL}')) AS slack_id, text AS slack_text, url AS slack_url,
       {UTC_DATETIME.format("timestamp")} AS timestamp, CAST(thread_ts AS STRING) AS thread_ts, CAST(ts AS STRING) AS ts, workspace
FROM {{raw_chat}}
"""

STG_JOBS = f"""
SELECT slack_id AS job_id, slack_text AS job_text, '{SLACK_LABEL_PREFIX}' || workspace AS source, timestamp
FROM {{database}}.src_slack_jobs
WHERE thread_ts IS NULL OR thread_ts = ts
UNION ALL
SELECT kept.tweet_id, kept.tweet_text, '{TWITTER_LABEL}', kept.timestamp
FROM (
    SELECT max(struct(timestamp, tweet_id, tweet_text)) AS kept
    FROM {{database}}.src_twitter_jobs
    GROUP BY replace(tweet_text, ' ', '')
)
UNION ALL
SELECT mastodon_id, mastodon_text, '{MASTODON_LABEL}', timestamp
FROM {{database}}.src_mastodon_jobs
"""

VIEWS = {
    "src_mastodon_jobs": SRC_MASTODON_JOBS,
    "src_twitter_jobs": SRC_TWITTER_JOBS,
    "src_slack_jobs": SRC_SLACK_JOBS,
    "stg_jobs": STG_JOBS,
}


def publish_lasting_views(
    spark: SparkSession,
    database: str = DATABASE,
    raw_statuses: str = RAW_STATUS_TABLE,
    raw_tweets: str = RAW_TWEET_TABLE,
    raw_chat: str = RAW_CHAT_TABLE,
) -> None:
    """Create or replace the three source views and the staging view over the raw tables of a database.

    With a catalog that outlives the application, such as a Hive metastore, so do the views.
    """
    names = {"raw_statuses": raw_statuses, "raw_tweets": raw_tweets, "raw_chat": raw_chat}
    tables = {k: catalog.qualified(database, v) for k, v in names.items()}
    for name, sql in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {catalog.qualified(database, name)} AS {sql.format(database=f'`{database}`', **tables)}")
