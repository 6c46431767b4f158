"""Status author reports over the landed status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobfeed.functions.metrics import share
from jobfeed.functions.time import week_start
from jobfeed.operators.util import with_totals

TOP_ACCOUNTS = 10
# Relative standard deviation of the distinct-author estimate.
AUTHOR_RSD = 0.01


def account_activity(toots: DataFrame) -> DataFrame:
    """Per author: distinct posts, landed rows, first and last post, distinct posts mentioning remote."""
    remote = F.coalesce(F.lower("content").contains("remote"), F.lit(False))
    per_post = toots.groupBy("acct", "id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("created_at").alias("first"),
        F.max("created_at").alias("last"),
        F.max(remote).alias("remote"),
    )
    return per_post.groupBy("acct").agg(
        F.count("id").alias("n_posts"),
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.min("first").alias("first_post"),
        F.max("last").alias("last_post"),
        F.count_if(F.col("remote") & F.col("id").isNotNull()).alias("n_remote"),
    )


def top_accounts_weekly(toots: DataFrame, n: int = TOP_ACCOUNTS) -> DataFrame:
    """Per Sunday week, the ``n`` authors with the most distinct posts."""
    posts = (
        toots.where(F.col("created_at").isNotNull())
        .select(week_start("created_at").alias("week"), "acct", "id")
        .distinct()
        .groupBy("week", "acct")
        .agg(F.count("id").alias("n_posts"))
    )
    w = Window.partitionBy("week").orderBy(F.col("n_posts").desc(), F.col("acct").asc())
    ranked = posts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("week", F.col("rank").cast("int").alias("rank"), "acct", "n_posts")


def server_of(acct: str = "acct"):
    """The part of an account after its last '@', lower-cased; null without '@'."""
    a = F.col(acct)
    return F.when(a.contains("@"), F.lower(F.substring_index(a, "@", -1)))


def server_share(toots: DataFrame) -> DataFrame:
    """Distinct posts per author home server and their share of all distinct posts."""
    per_server = toots.select(server_of().alias("server"), "id").distinct().groupBy("server").agg(
        F.count("id").alias("n_posts")
    )
    totals = toots.agg(F.count_distinct("id").alias("n_all"))
    return with_totals(per_server, totals).select("server", "n_posts", share(F.col("n_posts"), F.col("n_all")).alias("share"))


def approx_weekly_authors(toots: DataFrame, rsd: float = AUTHOR_RSD) -> DataFrame:
    """Per Sunday week, exact rows and a HyperLogLog estimate of distinct authors."""
    return (
        toots.where(F.col("created_at").isNotNull())
        .groupBy(week_start("created_at").alias("week"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("acct", rsd).cast("double").alias("approx_authors"))
    )
