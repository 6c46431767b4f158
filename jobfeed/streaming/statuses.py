"""Streaming jobs over landed status files.

Each job reads a landing folder as a file stream, records its progress in a
checkpoint folder, and can be stopped and started again from that progress
without losing or repeating rows.  ``available_now`` runs process what has
landed so far and stop, which is how a scheduler drives them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.functions.metrics import percent
from jobfeed.functions.text import clean_text, flag_contract, flag_parttime, flag_remote, hashtags
from jobfeed.functions.time import hours_between, to_datetime, week_start
from jobfeed.schemas import RAW_STATUS_HISTORY
from jobfeed.session import use_utc

LATE_LIMIT_HOURS = 48


def status_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed status files (Parquet) of a folder as a stream with the history schema."""
    reader = spark.readStream.schema(RAW_STATUS_HISTORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def run_available(query) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_statuses(
    spark: SparkSession, landing: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Append every landed status row to the target folder, exactly once.

    The file sink commits each batch in its metadata log together with the
    checkpoint's offsets, so a restart after a stop or a crash resumes from
    the last committed batch: no row is lost and none is written twice.
    """
    use_utc(spark)
    stream = status_stream(spark, landing, max_files_per_trigger)
    query = (
        stream.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The committed rows of a streamed target folder."""
    return spark.read.schema(RAW_STATUS_HISTORY).parquet(target)


def weekly_status_counts(stream: DataFrame) -> DataFrame:
    """Running per-week counts of landed statuses and of each flag (state: one row per week)."""
    text = F.col("content")
    rows = stream.select(
        week_start(to_datetime("created_at")).alias("week"),
        F.col("id"),
        flag_contract(text).alias("c"),
        flag_parttime(text).alias("p"),
        flag_remote(text).alias("r"),
    )
    return rows.groupBy("week").agg(
        F.count("id").alias("count_jobs"),
        F.count_if("c").alias("n_contract"),
        F.count_if("p").alias("n_parttime"),
        F.count_if("r").alias("n_remote"),
    )


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    return counts.select(
        "week",
        "count_jobs",
        percent("n_contract", "count_jobs").alias("percent_contract"),
        percent("n_parttime", "count_jobs").alias("percent_parttime"),
        percent("n_remote", "count_jobs").alias("percent_remote"),
    )


def stream_weekly_metrics(
    spark: SparkSession, landing: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Keep the weekly status metrics in ``target`` up to date as statuses land.

    No row is dropped for lateness: a post landing weeks late updates its own
    week.  The state holds one row per calendar week, so each batch writes the
    whole (small) weekly table, which also makes a replayed batch harmless.
    """
    use_utc(spark)
    counts = weekly_status_counts(status_stream(spark, landing, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        metrics_from_counts(batch).write.mode("overwrite").parquet(target)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def counted_hashtags(stream: DataFrame, late_limit_hours: int = LATE_LIMIT_HOURS) -> DataFrame:
    """(created_at, hour, tag, id) of statuses landing at most ``late_limit_hours`` after posting."""
    on_time = stream.where(
        F.col("created_at").isNotNull() & (hours_between("loaded_at", "created_at") <= F.lit(float(late_limit_hours)))
    )
    return on_time.select(
        "created_at",
        F.date_trunc("hour", "created_at").alias("hour"),
        F.explode(hashtags(clean_text("content"))).alias("tag"),
        "id",
    )


def hourly_hashtag_counts(hits: DataFrame) -> DataFrame:
    """Distinct statuses per (UTC hour, tag)."""
    return hits.groupBy("hour", "tag").agg(F.count_distinct("id").alias("n_posts"))


def _closed_before(spark: SparkSession, loads: str, late_limit_hours: int, batches: int | None = None) -> str | None:
    """The hour before which no counted row can still land, after all batches or the first few."""
    seen = spark.read.schema("latest timestamp, batch bigint").parquet(loads)
    if batches is not None:
        seen = seen.where(F.col("batch") < batches)
    bound = F.date_trunc("hour", F.max("latest") - F.expr(f"INTERVAL {late_limit_hours} HOURS"))
    return seen.agg(bound.cast("string").alias("bound")).first()["bound"]


def stream_hourly_hashtags(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    late_limit_hours: int = LATE_LIMIT_HOURS,
    max_files_per_trigger: int | None = None,
) -> str | None:
    """Append each closed hour's hashtag counts to ``target``; returns the hour before which all are closed.

    Rows landing more than ``late_limit_hours`` after posting are left out.  An
    hour is closed once rows loaded that much after its end have landed, so
    files must land in load order.  The time of posting closes nothing: a post
    dated in the future hides no other.

    Hits wait in the checkpoint folder, by day, until their hour is closed.  Every
    batch writes folders of its own, so a repeated batch replaces what it wrote.
    """
    use_utc(spark)
    hits, loads = f"{checkpoint}/hits", f"{checkpoint}/loads"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        found = counted_hashtags(batch, late_limit_hours).select("hour", "tag", "id", F.to_date("hour").alias("day")).distinct()
        found.write.mode("overwrite").partitionBy("day").parquet(f"{hits}/batch={batch_id}")
        batch.agg(F.max("loaded_at").alias("latest")).write.mode("overwrite").parquet(f"{loads}/batch={batch_id}")
        start = _closed_before(session, loads, late_limit_hours, batch_id)
        end = F.lit(_closed_before(session, loads, late_limit_hours, batch_id + 1)).cast("timestamp")
        closed = session.read.schema(found.schema).parquet(hits).where((F.col("day") <= F.to_date(end)) & (F.col("hour") < end))
        if start:
            start = F.lit(start).cast("timestamp")
            closed = closed.where((F.col("day") >= F.to_date(start)) & (F.col("hour") >= start))
        hourly_hashtag_counts(closed).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    query = (
        status_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return _closed_before(spark, loads, late_limit_hours)


def final_hourly_counts(
    spark: SparkSession, target: str, landing: str, closed_before: str | None, late_limit_hours: int = LATE_LIMIT_HOURS
) -> DataFrame:
    """The complete hourly table once every file has landed.

    The closed hours come from ``target``; those from ``closed_before`` on are
    counted in batch from the landing folder.
    """
    closed = spark.read.schema("hour timestamp, tag string, n_posts bigint").parquet(target).select("hour", "tag", "n_posts")
    landed = spark.read.schema(RAW_STATUS_HISTORY).parquet(landing)
    if closed_before:
        landed = landed.where(F.col("created_at") >= F.lit(closed_before).cast("timestamp"))
    return closed.unionByName(hourly_hashtag_counts(counted_hashtags(landed, late_limit_hours)))
