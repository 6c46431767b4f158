"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``totals`` is a global aggregate, so it has exactly one row; it is
    broadcast on a constant key, which keeps ``df`` where it is.
    """
    key = "_totals_key"
    return df.withColumn(key, F.lit(0)).join(F.broadcast(totals.withColumn(key, F.lit(0))), key).drop(key)


def feed_of(source: str = "source"):
    """Feed of a dim_jobs label: 'Mastodon', 'Twitter', or 'Slack' for chat labels and null."""
    s = F.col(source)
    return F.when(s == "Mastodon", F.lit("Mastodon")).when(s == "Twitter", F.lit("Twitter")).when(
        s.isNull() | s.startswith("Slack - "), F.lit("Slack")
    ).otherwise(s)
