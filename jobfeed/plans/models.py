"""Jobs that return one model layer or a report on dim_jobs, built from the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobfeed.operators import authors, chat, history, models, search, tags, trends, tweets
from jobfeed.session import use_utc
from jobfeed.sources.feeds import read_table


def layers(spark: SparkSession, tables_dir: str) -> models.Layers:
    """The model layers over the landed statuses, tweets and chat messages."""
    use_utc(spark)
    return models.Layers(
        read_table(spark, tables_dir, "toots"),
        read_table(spark, tables_dir, "tweets"),
        read_table(spark, tables_dir, "slack_messages"),
    )


def src_mastodon_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source layer for statuses."""
    return layers(spark, tables_dir).src_mastodon_jobs


def src_twitter_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source layer for tweets."""
    return layers(spark, tables_dir).src_twitter_jobs


def src_slack_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source layer for chat messages."""
    return layers(spark, tables_dir).src_slack_jobs


def stg_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging layer: the three feeds stacked, replies and repeated tweets dropped."""
    return layers(spark, tables_dir).stg_jobs


def dim_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned and flagged posts."""
    return layers(spark, tables_dir).dim_jobs


def wkly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly post counts and flag percentages."""
    return layers(spark, tables_dir).wkly_metrics


def job_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard listing: remote roles that are not part-time."""
    return search.job_listing(layers(spark, tables_dir).dim_jobs, is_remote=True, is_parttime=False)


def readable_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with readable text and a link to it."""
    src = layers(spark, tables_dir)
    return search.readable_listing(src.src_slack_jobs, src.src_twitter_jobs, src.src_mastodon_jobs)


def newest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 newest statuses and 10 newest tweets of dim_jobs."""
    return search.newest_posts(layers(spark, tables_dir).dim_jobs)


def weekly_metrics_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly mart per feed label."""
    return trends.weekly_metrics_by_source(layers(spark, tables_dir).dim_jobs)


def weekly_share_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week change of the flag percentages."""
    return trends.weekly_share_change(layers(spark, tables_dir).wkly_metrics)


def weekly_metrics_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly mart with empty weeks as zero posts."""
    return trends.weekly_metrics_filled(layers(spark, tables_dir).wkly_metrics)


def flag_share_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the shares of contract, part-time and remote posts rise or fall over the whole period."""
    return trends.flag_share_trends(layers(spark, tables_dir).dim_jobs)


def flag_combination_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly counts of each flag combination."""
    return trends.flag_combination_weekly(layers(spark, tables_dir).dim_jobs)


def keyword_hits_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly counts of each flag keyword."""
    return trends.keyword_hits_weekly(layers(spark, tables_dir).stg_jobs)


def role_weekly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly counts of each role term of the long search."""
    return trends.role_weekly_counts(layers(spark, tables_dir).dim_jobs)


def rolling_remote_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling post count and remote share per day."""
    return trends.rolling_remote_share(layers(spark, tables_dir).dim_jobs)


def daily_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per day and feed."""
    return trends.daily_post_counts(layers(spark, tables_dir).dim_jobs)


def posts_by_hour_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts by weekday and UTC hour."""
    return trends.posts_by_hour_weekday(layers(spark, tables_dir).dim_jobs)


def hashtag_weekly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly posts per hashtag."""
    return tags.hashtag_weekly_counts(layers(spark, tables_dir).dim_jobs)


def top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most used hashtags."""
    return tags.top_hashtags(layers(spark, tables_dir).dim_jobs)


def hashtag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-occurring hashtag pairs."""
    return tags.hashtag_pairs(layers(spark, tables_dir).dim_jobs)


def approx_heavy_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags carried by at least 1% of posts."""
    return tags.heavy_hashtags(layers(spark, tables_dir).dim_jobs)


def link_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts that posts link to."""
    return tags.link_domains(layers(spark, tables_dir).dim_jobs)


def account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status author activity."""
    use_utc(spark)
    return authors.account_activity(read_table(spark, tables_dir, "toots"))


def top_accounts_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest status authors per week."""
    use_utc(spark)
    return authors.top_accounts_weekly(read_table(spark, tables_dir, "toots"))


def server_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of distinct statuses per author home server."""
    use_utc(spark)
    return authors.server_share(read_table(spark, tables_dir, "toots"))


def approx_weekly_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct status authors per week."""
    use_utc(spark)
    return authors.approx_weekly_authors(read_table(spark, tables_dir, "toots"))


def workspace_channel_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat activity per workspace and channel."""
    use_utc(spark)
    return chat.workspace_channel_activity(read_table(spark, tables_dir, "slack_messages"))


def thread_reply_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies per chat thread parent."""
    use_utc(spark)
    return chat.thread_reply_stats(read_table(spark, tables_dir, "slack_messages"))


def orphan_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat replies whose parent is missing from the export."""
    use_utc(spark)
    return chat.orphan_replies(read_table(spark, tables_dir, "slack_messages"))


def repeated_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat export rows present more than once."""
    use_utc(spark)
    return chat.repeated_sheet_rows(read_table(spark, tables_dir, "slack_messages"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts landing over a day late, per feed and load day."""
    use_utc(spark)
    return history.late_arrivals(read_table(spark, tables_dir, "toots"), read_table(spark, tables_dir, "tweets"))


def status_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status load: rows, ids, new and relanded ids, repeats."""
    use_utc(spark)
    return history.status_load_summary(read_table(spark, tables_dir, "toots"))


def edited_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses whose text changed between loads."""
    use_utc(spark)
    return history.edited_statuses(read_table(spark, tables_dir, "toots"))


def tweet_language_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of distinct tweets per language."""
    use_utc(spark)
    return tweets.tweet_language_share(read_table(spark, tables_dir, "tweets"))


def topic_annotation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tweets per topic annotation."""
    use_utc(spark)
    return tweets.topic_annotation_counts(read_table(spark, tables_dir, "tweets"))


def repost_share_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly share of tweets that are reposts."""
    use_utc(spark)
    return tweets.repost_share_weekly(read_table(spark, tables_dir, "tweets"))


def tweet_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of repeated tweets that staging collapses."""
    return tweets.tweet_duplicate_groups(layers(spark, tables_dir).src_twitter_jobs)
