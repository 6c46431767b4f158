"""Hourly hashtag counts and kept tweets on made-up posts that land in several loads."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from jobfeed.schemas import RAW_STATUS_HISTORY
from jobfeed.streaming import statuses


def at(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_a_post_dated_in_the_future_hides_no_other(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / x) for x in ("landing", "target", "checkpoint"))
    loads = [
        [(1, at(2024, 1, 1, 10, 10), at(2024, 1, 1, 11)), (2, at(2030, 1, 1, 5), at(2024, 1, 1, 11))],
        [(3, at(2024, 1, 1, 10, 40), at(2024, 1, 2, 10)), (1, at(2024, 1, 1, 10, 11), at(2024, 1, 2, 10))],
        [(4, at(2024, 1, 1, 10, 50), at(2024, 2, 1)), (5, at(2024, 2, 1), at(2024, 2, 1))],
    ]
    for load in loads:
        rows = spark.createDataFrame(load, "id long, created_at timestamp, loaded_at timestamp").withColumn("content", F.lit("#Job"))
        fields = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_STATUS_HISTORY]
        rows.select(*fields).write.mode("append").parquet(landing)
        closed_before = statuses.stream_hourly_hashtags(spark, landing, target, checkpoint)
    counts = lambda df: {(r.hour, r.n_posts) for r in df.select(F.col("hour").cast("string"), "n_posts").collect()}
    assert counts(spark.read.parquet(target)) == {("2024-01-01 10:00:00", 2)}
    final = statuses.final_hourly_counts(spark, target, landing, closed_before)
    assert counts(final) == {("2024-01-01 10:00:00", 2), ("2024-02-01 00:00:00", 1), ("2030-01-01 05:00:00", 1)}
