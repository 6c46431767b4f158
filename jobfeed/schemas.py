"""Fixed schemas of raw tables, landing files and saved response pages."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw status table, as the status feed lands it.
RAW_STATUS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
        T.StructField("acct", T.StringType()),
    ]
)

# Raw status table with the load time that the landed history carries.
RAW_STATUS_HISTORY = T.StructType(RAW_STATUS.fields + [T.StructField("loaded_at", T.TimestampType())])

# Raw tweet table.
RAW_TWEET = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Raw chat table, as the sheet export delivers it.
RAW_CHAT = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("thread_ts", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("workspace", T.StringType()),
    ]
)

# A response page that ingestion set aside, and why.
REJECTED_PAGE = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

# One element of a saved status page: only the members the jobs read.
STATUS_ELEMENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("account", T.StructType([T.StructField("acct", T.StringType())])),
    ]
)
STATUS_PAGE = T.ArrayType(STATUS_ELEMENT)

# One element of the data member of a saved search page.
TWEET_ELEMENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("author_id", T.StringType()),
        T.StructField(
            "referenced_tweets",
            T.ArrayType(
                T.StructType([T.StructField("type", T.StringType()), T.StructField("id", T.StringType())])
            ),
        ),
    ]
)
SEARCH_PAGE = T.StructType([T.StructField("data", T.ArrayType(TWEET_ELEMENT))])


def ddl(schema: T.StructType) -> str:
    """Column list of a schema in SQL DDL form, for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
