"""Data-quality checks: key tests, repeated keys, key profiles and freshness grades."""

from __future__ import annotations

from datetime import datetime, timezone
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobfeed.functions.time import hours_between

# The key column of each model; each is tested for uniqueness and for nulls.
MODEL_KEYS = (
    ("wkly_metrics", "week"),
    ("dim_jobs", "job_id"),
    ("stg_jobs", "job_id"),
    ("src_slack_jobs", "slack_id"),
    ("src_twitter_jobs", "tweet_id"),
    ("src_mastodon_jobs", "mastodon_id"),
)

# Freshness limits in hours: pass up to the first, warn up to the second.
WARN_AFTER_HOURS = 24.0
ERROR_AFTER_HOURS = 48.0


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value, null keys forming one group."""
    return df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Each non-null key value held by more than one row, with its row count."""
    return key_counts(df, key).where(F.col("key").isNotNull() & (F.col("n") > 1))


def check_not_null(df: DataFrame, key: str) -> DataFrame:
    """The rows whose key is null."""
    return df.where(F.col(key).isNull())


def key_test_results(models: Mapping[str, DataFrame], keys: Sequence[tuple[str, str]] = MODEL_KEYS) -> DataFrame:
    """One row per (model, test) with the number of violations and pass or fail.

    Both tests of a model come from one grouped count of its key, so each model
    is scanned once.  Failing tests are reported, not raised.
    """
    parts = []
    for model, column in keys:
        counts = key_counts(models[model], column)
        stats = counts.agg(
            F.count_if(F.col("key").isNotNull() & (F.col("n") > 1)).cast("bigint").alias("unique"),
            F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("not_null"),
        )
        parts.append(
            stats.select(
                F.lit(model).alias("model"),
                F.lit(column).alias("column_name"),
                F.inline(
                    F.array(
                        F.struct(F.lit("unique").alias("test"), F.col("unique").alias("failures")),
                        F.struct(F.lit("not_null").alias("test"), F.col("not_null").alias("failures")),
                    )
                ),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def key_value_text(c: Column) -> Column:
    """A key value as text; datetimes as 'YYYY-MM-DD HH:MM:SS'."""
    return c.cast("string")


def repeated_keys(models: Mapping[str, DataFrame], keys: Sequence[tuple[str, str]] = MODEL_KEYS) -> DataFrame:
    """Every non-null model key value held by two or more rows, with its row count."""
    parts = []
    for model, column in keys:
        df = models[model]
        value = df[column]
        if dict(df.dtypes)[column].startswith("timestamp"):
            value = F.date_format(value, "yyyy-MM-dd HH:mm:ss")
        parts.append(
            check_unique(df.select(key_value_text(value).alias("key_value")), "key_value").select(
                F.lit(model).alias("model"),
                F.lit(column).alias("column_name"),
                F.col("key").alias("key_value"),
                F.col("n").alias("n_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, null keys, distinct keys, repeated keys and distinct rows of one table.

    Two combining aggregates in a chain: distinct rows first, then keys, so a
    key held by a third of the table still reaches one task as a few partial
    counts.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = rows.groupBy(F.col(key).alias("key")).agg(
        F.sum("copies").alias("n"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null_keys"),
        F.count("key").cast("bigint").alias("n_distinct_keys"),
        F.count_if(F.col("key").isNotNull() & (F.col("n") > 1)).cast("bigint").alias("n_repeated_keys"),
        F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
    )


def freshness(sources: Sequence[tuple[str, DataFrame, str]], as_of: datetime) -> DataFrame:
    """Grade each source by the age of its newest non-null time at ``as_of`` (a UTC instant).

    'pass' up to 24 hours, 'warn' up to 48, 'error' beyond or when there is no
    time at all.  Times after ``as_of`` have a negative age and pass.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    as_of_col = F.lit(as_of).cast("timestamp")
    parts = []
    for name, df, column in sources:
        parts.append(df.agg(F.max(F.col(column)).cast("timestamp").alias("newest")).select(F.lit(name).alias("source_table"), "newest"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = hours_between(as_of_col, F.col("newest"))
    status = (
        F.when(F.col("newest").isNull(), F.lit("error"))
        .when(F.col("age_hours") <= WARN_AFTER_HOURS, F.lit("pass"))
        .when(F.col("age_hours") <= ERROR_AFTER_HOURS, F.lit("warn"))
        .otherwise(F.lit("error"))
    )
    return out.withColumn("age_hours", age).withColumn("status", status)
