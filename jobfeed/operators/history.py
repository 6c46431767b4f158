"""Reports over the landed status and tweet history: loads, lateness and edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobfeed.functions.time import hours_between

LATE_AFTER_HOURS = 24.0


def late_arrivals(toots: DataFrame, tweets: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Per feed and UTC load day: rows landing over a day late, their distinct ids, the worst lateness."""
    rows = toots.select(F.lit("toots").alias("source_table"), F.col("id").cast("string").alias("id"), "created_at", "loaded_at").unionByName(
        tweets.select(F.lit("tweets").alias("source_table"), F.col("id").cast("string").alias("id"), "created_at", "loaded_at")
    )
    late = rows.withColumn("late_hours", hours_between("loaded_at", "created_at")).where(
        F.col("created_at").isNotNull() & (F.col("late_hours") > late_after_hours)
    )
    return late.groupBy("source_table", F.to_date("loaded_at").alias("load_day")).agg(
        F.count(F.lit(1)).alias("n_late_rows"),
        F.count_distinct("id").alias("n_late_ids"),
        F.max("late_hours").alias("max_late_hours"),
    )


def status_load_summary(toots: DataFrame) -> DataFrame:
    """Per load (one loaded_at value): rows, ids, ids new to the history, relanded ids, exact repeats.

    Rows are first reduced to one per (load, id); a window over each id's
    loads then finds the first load of every id.
    """
    per_row = toots.groupBy(*toots.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = per_row.groupBy("loaded_at", "id").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    first = F.min("loaded_at").over(Window.partitionBy("id"))
    marked = per_id.withColumn("is_new", F.col("loaded_at") == first)
    out = marked.groupBy("loaded_at").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.count("id").alias("n_ids"),
        F.count_if(F.col("is_new") & F.col("id").isNotNull()).alias("n_new_ids"),
        F.sum("distinct_rows").cast("bigint").alias("distinct_rows"),
    )
    return out.select(
        "loaded_at",
        "n_rows",
        "n_ids",
        "n_new_ids",
        (F.col("n_ids") - F.col("n_new_ids")).alias("n_relanded_ids"),
        (F.col("n_rows") - F.col("distinct_rows")).alias("n_repeat_rows"),
    )


def edited_statuses(toots: DataFrame) -> DataFrame:
    """Statuses with two or more distinct non-null texts, with the latest text."""
    latest = F.max_by(F.col("content"), F.when(F.col("content").isNotNull(), F.col("loaded_at")))
    per_id = toots.groupBy("id").agg(
        F.count_distinct("content").alias("n_versions"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        latest.alias("latest_content"),
    )
    return per_id.where(F.col("n_versions") >= 2)


def latest_rows(history: DataFrame, key: str = "id", order: str = "loaded_at") -> DataFrame:
    """For each key, its row with the greatest ``order`` value (all columns kept)."""
    others = [c for c in history.columns if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order))
    return history.groupBy(key).agg(best.alias("_r")).select(key, *[F.col(f"_r.{c}").alias(c) for c in others])


def version_spans(rows: DataFrame, values: list[str], key: str = "id", start: str = "valid_from") -> DataFrame:
    """The versions of each key with the span in which each held: ``start`` to ``valid_to``, null for the last.

    A row starts a version when any of ``values`` differs from the key's row before it; nulls equal
    nulls.  Rows of one key and time are copies and are combined before the shuffle.
    """
    loaded = rows.groupBy(key, start).agg(F.max(F.struct(*values)).alias("_now"))
    order = Window.partitionBy(key).orderBy(start)
    before = F.lag(F.struct("_now")).over(order)
    starts = loaded.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before._now") != F.col("_now")))
    return starts.withColumn("valid_to", F.lead(start).over(order)).select(key, "_now.*", start, "valid_to")
