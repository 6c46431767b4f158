"""Keeping both marts up to date batch by batch, rewriting only the weeks that a batch changes.

The marts are stored by week.  Chat messages and statuses never change once they are in, so
each batch adds those of a week as a partition of their own and no later batch rewrites them.
For tweets a newer copy replaces the one that staging kept so far, which may stand in
another week; the tweets of a week are therefore one partition, rewritten when one comes or goes.
A stored tweet has a short key of its text, by which its copies are found without moving texts.

A batch is first worked out in full and stored aside, then noted in the ledger, then put in
place, then noted as applied.  Putting it in place writes whole partitions, so it can be repeated:
a run that was cut off is completed by the next call, and no batch counts twice.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.functions.text import short_key, space_free_key, spacing
from jobfeed.functions.time import week_start
from jobfeed.operators import models
from jobfeed.session import Scratch, freeing_shuffles, new_run_id, use_utc
from jobfeed.sources import catalog

DATABASE = "jobfeed"
#: The week of posts without a time: a Monday, on which no week starts.
NO_WEEK = date(1900, 1, 1)
#: The partition of a week's tweets; other posts are in one named after their batch.
TWEETS, POSTS_OF = "tweets", "posts of "

DIM_DDL = (
    "job_id STRING, job_text STRING, is_contract BOOLEAN, is_parttime BOOLEAN, is_remote BOOLEAN, "
    "source STRING, timestamp TIMESTAMP_NTZ, dedup_key BINARY, spacing STRING, part STRING, week_day DATE"
)
WEEKLY_DDL = (
    "week TIMESTAMP_NTZ, count_jobs BIGINT, percent_contract DOUBLE, percent_parttime DOUBLE, "
    "percent_remote DOUBLE, week_day DATE"
)
LEDGER_DDL = "batch STRING, state STRING, staging STRING, weeks ARRAY<DATE>, at TIMESTAMP"
WORKED_OUT, APPLIED = "worked out", "applied"


class IncrementalMarts(NamedTuple):
    """The names of the stored tables."""

    dim_jobs: str
    wkly_metrics: str
    ledger: str


def ensure_marts(spark: SparkSession, database: str = DATABASE) -> IncrementalMarts:
    """Create the empty marts and the ledger where they are missing."""
    use_utc(spark)
    catalog.ensure_database(spark, database)
    tables = IncrementalMarts(*[catalog.qualified(database, t) for t in ("dim_jobs", "wkly_metrics", "mart_batches")])
    for name, ddl, by in zip(tables, (DIM_DDL, WEEKLY_DDL, LEDGER_DDL), ("part, week_day", "week_day", None)):
        partitioned = f" PARTITIONED BY ({by})" if by else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet OPTIONS (compression 'zstd'){partitioned}")
    return tables


def read_marts(spark: SparkSession, database: str = DATABASE) -> tuple[DataFrame, DataFrame]:
    """The stored dim_jobs and wkly_metrics, in the columns of a full rebuild."""
    tables = ensure_marts(spark, database)
    return spark.table(tables.dim_jobs).select(*models.DIM_COLUMNS), spark.table(tables.wkly_metrics).drop("week_day")


def apply_batch(
    spark: SparkSession,
    batch: str,
    raw_statuses: DataFrame,
    raw_tweets: DataFrame,
    raw_chat: DataFrame,
    database: str = DATABASE,
) -> bool:
    """Add a batch of landed rows to both marts; returns False, changing nothing, if it was applied before.

    ``batch`` names the batch in the ledger.  Afterwards both marts hold what a rebuild over
    all rows so far gives: late posts count in their own old week, repeated rows count
    each time, and a week that loses its last post disappears.  One batch is applied at a time.
    """
    tables = ensure_marts(spark, database)
    noted = {r["batch"]: r for r in spark.table(tables.ledger).where(F.col("state") == WORKED_OUT).collect()}
    applied = {r["batch"] for r in spark.table(tables.ledger).where(F.col("state") == APPLIED).select("batch").collect()}
    for name in noted.keys() - applied:
        _put_in_place(spark, tables, name, noted[name]["staging"], noted[name]["weeks"])
    if batch in noted or batch in applied:
        return False

    staging = f"{database}.batch_{new_run_id()}"
    weeks = _work_out(spark, tables, batch, staging, raw_statuses, raw_tweets, raw_chat)
    _note(spark, tables, batch, WORKED_OUT, staging, weeks)
    _put_in_place(spark, tables, batch, staging, weeks)
    spark.sql(f"DROP TABLE {staging}")
    return True


def _with_week(dim: DataFrame) -> DataFrame:
    """dim_jobs rows with the date of their week; posts without a time share a date of their own."""
    return dim.withColumn("week_day", F.coalesce(week_start("timestamp").cast("date"), F.lit(NO_WEEK)))


def _work_out(spark, tables: IncrementalMarts, batch: str, staging: str, raw_statuses, raw_tweets, raw_chat) -> list[date]:
    """Store the full new contents of every partition that the batch changes; returns the weeks concerned."""
    scratch = Scratch(spark)
    age = lambda id_, spaces: F.struct("timestamp", F.col(id_).alias("tweet_id"), spaces.alias("spacing"))
    incoming = models.latest_copies(models.src_twitter_jobs(raw_tweets), short_key(space_free_key("tweet_text")))
    incoming = incoming.select("dedup_key", "kept.*").withColumn("age", age("tweet_id", spacing("tweet_text")))
    stored = spark.table(tables.dim_jobs).where(F.col("part") == TWEETS)
    known = stored.select("dedup_key", age("job_id", F.col("spacing")).alias("known"), F.col("week_day").alias("replaced_week"))
    changed = incoming.join(known, "dedup_key", "left").where("known is null or age > known")

    more = [F.col("dedup_key"), F.col("spacing"), F.lit(TWEETS).alias("part"), F.col("replaced_week")]
    tweets = models.staged_tweets(changed.withColumn("spacing", F.col("age.spacing")), *more)
    posts = models.staged_chat(models.src_slack_jobs(raw_chat)).unionByName(
        models.staged_statuses(models.src_mastodon_jobs(raw_statuses))
    )
    added = models.dim_jobs(tweets, *more).unionByName(
        models.dim_jobs(posts, F.lit(POSTS_OF + batch).alias("part")), allowMissingColumns=True
    )
    columns = [*stored.columns, "replaced_week"]
    with freeing_shuffles(spark):
        added = _with_week(added).select(*columns).hint("rebalance", F.col("week_day"))
        added.write.format("parquet").option("compression", "zstd").saveAsTable(staging)

    # Stored apart, so that the planner knows how few they are and leaves the stored tweets where they lie.
    replaced = scratch.keep(
        spark.table(staging).where("replaced_week is not null").select("dedup_key", "part", F.col("replaced_week").alias("week_day"))
    )
    # Two rows for each week that changes: a few thousand at most.
    places = spark.table(staging).select("part", "week_day").union(replaced.select("part", "week_day")).distinct().collect()
    rewritten = stored.where(F.col("week_day").isin([week for part, week in places if part == TWEETS]))
    remaining = rewritten.join(replaced, "dedup_key", "left_anti").withColumn("replaced_week", F.lit(None).cast("date"))
    with freeing_shuffles(spark):
        remaining.select(*columns).write.insertInto(staging)
    scratch.drop(replaced)
    return sorted({week for _, week in places})


def _put_in_place(spark, tables: IncrementalMarts, batch: str, staging: str, weeks: list[date]) -> None:
    """Write the partitions that were worked out into both marts; doing it again gives the same tables."""
    new = spark.table(staging)
    # Stored week by week already, so it need not be shuffled again.
    catalog.replace_partitions(spark, new.drop("replaced_week"), tables.dim_jobs)
    for (week,) in _emptied_weeks(new).collect():
        _drop_partition(spark, tables.dim_jobs, week, f"part = '{TWEETS}', ")

    dim = spark.table(tables.dim_jobs).where(F.col("week_day").isin(weeks))
    metrics = models.weekly_metrics(dim)
    metrics = metrics.withColumn("week_day", F.coalesce(F.col("week").cast("date"), F.lit(NO_WEEK)))
    # One row a week, so the posts are read once for both: the new rows and the weeks that have none.
    found = metrics.collect()
    catalog.replace_partitions(spark, spark.createDataFrame(found, metrics.schema), tables.wkly_metrics, "week_day")
    for week in set(weeks) - {r["week_day"] for r in found}:
        _drop_partition(spark, tables.wkly_metrics, week)
    _note(spark, tables, batch, APPLIED, staging, weeks)


def _emptied_weeks(new: DataFrame) -> DataFrame:
    """The weeks that a tweet left and that no tweet is written to."""
    tweets = new.where(F.col("part") == TWEETS)
    weeks = tweets.select(F.expr("stack(2, week_day, true, replaced_week, false) as (week_day, filled)"))
    return weeks.groupBy("week_day").agg(F.max("filled").alias("filled")).where("week_day is not null and not filled").select("week_day")


def _drop_partition(spark, name: str, week: date, part: str = "") -> None:
    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({part}week_day = DATE '{week.isoformat()}')")


def _note(spark, tables: IncrementalMarts, batch: str, state: str, staging: str, weeks: list[date]) -> None:
    row = spark.createDataFrame([(batch, state, staging, weeks)], "batch string, state string, staging string, weeks array<date>")
    row.withColumn("at", F.current_timestamp()).coalesce(1).write.insertInto(tables.ledger)
