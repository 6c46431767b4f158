"""Hashtag and link reports over dim_jobs texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfeed.functions.text import hashtags, link_hosts
from jobfeed.functions.time import week_start
from jobfeed.operators.trends import any_flag
from jobfeed.operators.util import with_totals

TOP_HASHTAGS = 20
HEAVY_SHARE = 0.01


def tagged(dim: DataFrame) -> DataFrame:
    """One row per (dim_jobs row, distinct tag of its cleaned text)."""
    return dim.select(week_start("timestamp").alias("week"), F.explode(hashtags("job_text")).alias("tag"))


def hashtag_weekly_counts(dim: DataFrame) -> DataFrame:
    """Rows carrying each tag, per Sunday week."""
    return tagged(dim).groupBy("week", "tag").agg(F.count(F.lit(1)).alias("n_posts"))


def hashtag_totals(dim: DataFrame) -> DataFrame:
    """Rows carrying each tag over all weeks."""
    return tagged(dim).groupBy("tag").agg(F.count(F.lit(1)).alias("n_posts"))


def top_hashtags(dim: DataFrame, n: int = TOP_HASHTAGS) -> DataFrame:
    """The ``n`` tags carried by the most rows, ranked; ties go to the smaller tag.

    ``orderBy(...).limit(n)`` is planned as a top-k on each partition, so only
    ``n`` rows per partition reach the final merge.
    """
    top = hashtag_totals(dim).orderBy(F.col("n_posts").desc(), F.col("tag").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(_rank_window()))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "tag", "n_posts")


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.col("n_posts").desc(), F.col("tag").asc())


def hashtag_pairs(dim: DataFrame) -> DataFrame:
    """Rows carrying both tags of each unordered pair, the smaller tag first.

    Pairs are formed inside each row from its own sorted tag set, with array
    functions in the JVM; rows are never paired with each other.
    """
    # The tags are projected first, so the pair lambdas read a column instead
    # of re-running the tag extraction for every element.
    tags = F.col("tags")
    pairs = F.flatten(
        F.transform(
            tags,
            lambda a, i: F.transform(F.slice(tags, i + 2, F.greatest(F.size(tags) - i - 1, F.lit(0))), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))),
        )
    )
    with_tags = dim.select(F.array_sort(hashtags("job_text")).alias("tags"))
    exploded = with_tags.select(F.explode(pairs).alias("p")).select("p.tag_a", "p.tag_b")
    return exploded.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_posts"))


def heavy_hashtags(dim: DataFrame, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Tags carried by at least ``min_share`` of all dim_jobs rows, with their counts.

    Counting is exact: a combining aggregate keeps one partial count per tag
    and partition, so memory per task is bounded by the tags it sees, and the
    result meets any looser error bound.
    """
    totals = dim.agg(F.count(F.lit(1)).alias("n_rows"))
    counts = hashtag_totals(dim)
    joined = with_totals(counts, totals)
    return joined.where(F.col("n_posts") >= F.lit(min_share) * F.col("n_rows")).select(
        "tag", F.col("n_posts").cast("bigint").alias("approx_posts")
    )


def link_domains(dim: DataFrame) -> DataFrame:
    """Rows linking to each host at least once, and how many of them carry a flag."""
    links = dim.select(F.explode(link_hosts("job_text")).alias("host"), any_flag().alias("flagged"))
    return links.groupBy("host").agg(F.count(F.lit(1)).alias("n_posts"), F.count_if("flagged").alias("n_flagged"))
