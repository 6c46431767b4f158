"""Trend reports over dim_jobs: weekly, daily and hourly views of volume and flags."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobfeed.functions.metrics import share
from jobfeed.functions.text import ALL_FLAG_KEYWORDS, has_words, matched_keywords
from jobfeed.functions.time import week_start
from jobfeed.operators.models import FLAG_COLUMNS, weekly_metrics
from jobfeed.operators.util import feed_of, with_totals

# Role terms of the long tweet search, counted week by week.
ROLE_REPORT_TERMS = ("BI developer", "BI engineer", "ETL", "ELT", "data engineer", "Business Intelligence", "Analytics")

ROLLING_DAYS = 7


def any_flag():
    return F.col("is_contract") | F.col("is_parttime") | F.col("is_remote")


def weekly_metrics_by_source(dim: DataFrame) -> DataFrame:
    """The weekly mart split by the dim_jobs source label."""
    return weekly_metrics(dim, by=("source",))


def weekly_share_change(wkly: DataFrame) -> DataFrame:
    """Week-over-week change of each rounded percentage, in points.

    The window runs over the mart's rows, one per calendar week that has
    posts, so it is a few hundred rows however large the feeds grow.
    """
    w = Window.orderBy("week")
    weeks = wkly.where(F.col("week").isNotNull())
    out = weeks.select(
        "week",
        F.lag("week").over(w).alias("prev_week"),
        "count_jobs",
        *[
            (F.col(f"percent_{f}") - F.lag(f"percent_{f}").over(w)).alias(f"delta_{f}")
            for f in ("contract", "parttime", "remote")
        ],
    )
    return out


def weekly_metrics_filled(wkly: DataFrame) -> DataFrame:
    """The weekly mart with every missing Sunday between the first and last week added as zero posts."""
    bounds = wkly.where(F.col("week").isNotNull()).agg(F.min("week").alias("lo"), F.max("week").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    missing = calendar.join(wkly.select("week"), "week", "left_anti").select(
        "week",
        F.lit(0).cast("bigint").alias("count_jobs"),
        F.lit(None).cast("double").alias("percent_contract"),
        F.lit(None).cast("double").alias("percent_parttime"),
        F.lit(None).cast("double").alias("percent_remote"),
    )
    return wkly.unionByName(missing)


def flag_combination_weekly(dim: DataFrame) -> DataFrame:
    """Rows per week and combination of the three flags, with the share of the week."""
    counts = dim.groupBy(week_start("timestamp").alias("week"), *FLAG_COLUMNS).agg(F.count(F.lit(1)).alias("n_jobs"))
    week_total = F.sum("n_jobs").over(Window.partitionBy("week"))
    return counts.withColumn("share", share(F.col("n_jobs"), week_total))


def keyword_hits_weekly(stg: DataFrame, keywords: Sequence[str] = ALL_FLAG_KEYWORDS) -> DataFrame:
    """Rows per week matching each flag keyword in the staged (uncleaned) text."""
    hits = stg.select(week_start("timestamp").alias("week"), F.explode(matched_keywords("job_text", keywords)).alias("keyword"))
    return hits.groupBy("week", "keyword").agg(F.count(F.lit(1)).alias("n_posts"))


def role_weekly_counts(dim: DataFrame, roles: Sequence[str] = ROLE_REPORT_TERMS) -> DataFrame:
    """Rows per week naming each role term as whole words in the cleaned text."""
    named = F.array_compact(
        F.array(*[F.when(has_words("job_text", r, flexible_space=True), F.lit(r)) for r in roles])
    )
    hits = dim.select(week_start("timestamp").alias("week"), F.explode(named).alias("role"))
    return hits.groupBy("week", "role").agg(F.count(F.lit(1)).alias("n_posts"))


def rolling_remote_share(dim: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Per calendar day, the posts of the trailing ``days`` days and the share flagged remote.

    Each day's counts are sent to the ``days`` days whose window holds it and
    summed there, so no step orders the whole series in one task.
    """
    daily = (
        dim.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_remote").alias("r"))
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("d"), F.date_add(F.col("d"), days - 1))).alias("day"), "n", "r"
    )
    windows = spread.groupBy("day").agg(F.sum("n").alias("n_7d"), F.sum("r").alias("remote_7d"))
    bounds = daily.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    out = calendar.join(windows, "day", "left")
    return out.select(
        "day",
        F.coalesce("n_7d", F.lit(0)).cast("bigint").alias("n_7d"),
        F.coalesce("remote_7d", F.lit(0)).cast("bigint").alias("remote_7d"),
    ).withColumn("share_remote_7d", share(F.col("remote_7d"), F.col("n_7d")))


def daily_post_counts(dim: DataFrame) -> DataFrame:
    """Rows per day and feed, and how many carry a flag."""
    return dim.groupBy(F.to_date("timestamp").alias("day"), feed_of().alias("feed")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(any_flag()).alias("n_flagged")
    )


def posts_by_hour_weekday(dim: DataFrame) -> DataFrame:
    """Rows per weekday (1 = Sunday) and UTC hour, with the share flagged remote."""
    counts = dim.where(F.col("timestamp").isNotNull()).groupBy(
        F.dayofweek("timestamp").alias("weekday"), F.hour("timestamp").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n_posts"), F.count_if("is_remote").alias("n_remote"))
    return counts.select("weekday", "hour", "n_posts", share(F.col("n_remote"), F.col("n_posts")).alias("share_remote"))


# Relative rank error of the approximate percentiles (1 / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_text_length_quantiles(dim: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per feed: exact count of cleaned text lengths (code points) and approximate p50, p90 and p99.

    ``percentile_approx`` keeps a mergeable sketch per partition, so memory is
    bounded however many texts a feed has.
    """
    lengths = dim.where(F.col("job_text").isNotNull()).select(feed_of().alias("feed"), F.length("job_text").alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    out = lengths.groupBy("feed").agg(F.count(F.lit(1)).alias("n_texts"), q.alias("q"))
    return out.select(
        "feed", "n_texts", *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    )


# A slope is told from noise when it is this many standard errors from zero (95 % of a normal distribution).
CLEAR_ERRORS = 1.96


def flag_share_trends(dim: DataFrame) -> DataFrame:
    """Per flag: the slope of its share in percentage points a week, its standard error, and whether it rises or falls.

    The line is the least-squares fit of every post's flag (100 or 0) on its week.  It follows from
    sums per week, which are whole numbers and combine before the shuffle.
    """
    names = [f.removeprefix("is_") for f in FLAG_COLUMNS]
    weekly = dim.where(F.col("timestamp").isNotNull()).groupBy(week_start("timestamp").alias("week")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(f).alias(name) for f, name in zip(FLAG_COLUMNS, names)]
    )
    numbered = with_totals(weekly, weekly.agg(F.min("week").alias("first")))
    x = F.datediff("week", "first") / 7
    # Products of two of these sums stay exact in 38 digits.
    total = lambda c: F.coalesce(F.sum(c.cast("bigint")), F.lit(0)).cast("decimal(19,0)")
    sums = numbered.withColumn("x", x.cast("bigint")).agg(
        total(F.col("n")).alias("n"),
        total(F.col("x") * F.col("n")).alias("x"),
        total(F.col("x") * F.col("x") * F.col("n")).alias("xx"),
        *[total(F.col(name)).alias(name) for name in names],
        *[total(F.col("x") * F.col(name)).alias(f"x_{name}") for name in names],
    )
    flags = F.array(*[F.struct(F.lit(n).alias("flag"), F.col(n).alias("y"), F.col(f"x_{n}").alias("xy")) for n in names])
    spread = lambda a, b, product: (F.col("n") * product - a * b).cast("double")
    fitted = sums.select("n", "x", "xx", F.inline(flags)).select(
        "flag",
        F.col("n").cast("bigint").alias("n_posts"),
        spread(F.col("x"), F.col("x"), F.col("xx")).alias("s_xx"),
        spread(F.col("x"), F.col("y"), F.col("xy")).alias("s_xy"),
        spread(F.col("y"), F.col("y"), F.col("y")).alias("s_yy"),
    )
    has_line = (F.col("n_posts") >= 3) & (F.col("s_xx") > 0)
    residual = F.greatest(F.col("s_yy") - F.col("s_xy") * F.col("s_xy") / F.nullif("s_xx", F.lit(0.0)), F.lit(0.0))
    slope = F.when(has_line, 100 * F.col("s_xy") / F.nullif("s_xx", F.lit(0.0)))
    error = F.when(has_line, 100 * F.sqrt(residual / F.nullif(F.col("n_posts") - 2, F.lit(0)) / F.nullif("s_xx", F.lit(0.0))))
    limit = CLEAR_ERRORS * F.col("std_error")
    trend = F.when(F.col("slope") > limit, "rising").when(F.col("slope") < -limit, "falling").otherwise("unclear")
    return fitted.select("flag", "n_posts", slope.alias("slope"), error.alias("std_error")).withColumn("trend", trend)
