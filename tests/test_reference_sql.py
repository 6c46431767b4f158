"""Each job against its reference SQL, run in DuckDB over the same tables.

The small scale checks ordinary data; the odd tables add nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from jobfeed.plans import checks, checks_sql, models, models_sql, similarity
from tests.conftest import assert_same_rows

CASES = {
    "src_mastodon_jobs": (models.src_mastodon_jobs, models_sql.SRC_MASTODON_JOBS),
    "src_twitter_jobs": (models.src_twitter_jobs, models_sql.SRC_TWITTER_JOBS),
    "src_slack_jobs": (models.src_slack_jobs, models_sql.SRC_SLACK_JOBS),
    "stg_jobs": (models.stg_jobs, models_sql.STG_JOBS),
    "dim_jobs": (models.dim_jobs, models_sql.DIM_JOBS),
    "wkly_metrics": (models.wkly_metrics, models_sql.WKLY_METRICS),
    "job_listing": (models.job_listing, models_sql.JOB_LISTING),
    "newest_posts": (models.newest_posts, models_sql.NEWEST_POSTS),
    "weekly_metrics_by_source": (models.weekly_metrics_by_source, models_sql.WEEKLY_METRICS_BY_SOURCE),
    "weekly_share_change": (models.weekly_share_change, models_sql.WEEKLY_SHARE_CHANGE),
    "weekly_metrics_filled": (models.weekly_metrics_filled, models_sql.WEEKLY_METRICS_FILLED),
    "flag_combination_weekly": (models.flag_combination_weekly, models_sql.FLAG_COMBINATION_WEEKLY),
    "keyword_hits_weekly": (models.keyword_hits_weekly, models_sql.KEYWORD_HITS_WEEKLY),
    "role_weekly_counts": (models.role_weekly_counts, models_sql.ROLE_WEEKLY_COUNTS),
    "rolling_remote_share": (models.rolling_remote_share, models_sql.ROLLING_REMOTE_SHARE),
    "daily_post_counts": (models.daily_post_counts, models_sql.DAILY_POST_COUNTS),
    "posts_by_hour_weekday": (models.posts_by_hour_weekday, models_sql.POSTS_BY_HOUR_WEEKDAY),
    "hashtag_weekly_counts": (models.hashtag_weekly_counts, models_sql.HASHTAG_WEEKLY_COUNTS),
    "top_hashtags": (models.top_hashtags, models_sql.TOP_HASHTAGS),
    "hashtag_pairs": (models.hashtag_pairs, models_sql.HASHTAG_PAIRS),
    "approx_heavy_hashtags": (models.approx_heavy_hashtags, models_sql.APPROX_HEAVY_HASHTAGS),
    "link_domains": (models.link_domains, models_sql.LINK_DOMAINS),
    "tweet_duplicate_groups": (models.tweet_duplicate_groups, models_sql.TWEET_DUPLICATE_GROUPS),
    "cross_feed_duplicates": (similarity.cross_feed_duplicates, models_sql.CROSS_FEED_DUPLICATES),
    "account_activity": (models.account_activity, models_sql.ACCOUNT_ACTIVITY),
    "top_accounts_weekly": (models.top_accounts_weekly, models_sql.TOP_ACCOUNTS_WEEKLY),
    "server_share": (models.server_share, models_sql.SERVER_SHARE),
    "workspace_channel_activity": (models.workspace_channel_activity, models_sql.WORKSPACE_CHANNEL_ACTIVITY),
    "thread_reply_stats": (models.thread_reply_stats, models_sql.THREAD_REPLY_STATS),
    "orphan_replies": (models.orphan_replies, models_sql.ORPHAN_REPLIES),
    "repeated_sheet_rows": (models.repeated_sheet_rows, models_sql.REPEATED_SHEET_ROWS),
    "late_arrivals": (models.late_arrivals, models_sql.LATE_ARRIVALS),
    "status_load_summary": (models.status_load_summary, models_sql.STATUS_LOAD_SUMMARY),
    "edited_statuses": (models.edited_statuses, models_sql.EDITED_STATUSES),
    "tweet_language_share": (models.tweet_language_share, models_sql.TWEET_LANGUAGE_SHARE),
    "topic_annotation_counts": (models.topic_annotation_counts, models_sql.TOPIC_ANNOTATION_COUNTS),
    "repost_share_weekly": (models.repost_share_weekly, models_sql.REPOST_SHARE_WEEKLY),
    "model_key_tests": (checks.model_key_tests, checks_sql.MODEL_KEY_TESTS),
    "repeated_model_keys": (checks.repeated_model_keys, checks_sql.REPEATED_MODEL_KEYS),
    "source_freshness": (checks.source_freshness, checks_sql.SOURCE_FRESHNESS),
    "raw_key_profile": (checks.raw_key_profile, checks_sql.RAW_KEY_PROFILE),
    "label_agreement": (checks.label_agreement, checks_sql.LABEL_AGREEMENT),
    "flag_accuracy_vs_labels": (checks.flag_accuracy_vs_labels, checks_sql.FLAG_ACCURACY_VS_LABELS),
    "boolean_search_tweets": (checks.boolean_search_tweets, checks_sql.BOOLEAN_SEARCH_TWEETS),
    "quarantine_bad_pages": (checks.quarantine_bad_pages, checks_sql.QUARANTINE_BAD_PAGES),
    "status_page_stats": (checks.status_page_stats, checks_sql.STATUS_PAGE_STATS),
    "page_overlap": (checks.page_overlap, checks_sql.PAGE_OVERLAP),
    "search_query_yield": (checks.search_query_yield, checks_sql.SEARCH_QUERY_YIELD),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_job_matches_reference_sql(spark, small_dir, odd_dir, name, folder):
    job, sql = CASES[name]
    tables_dir = small_dir if folder == "small" else odd_dir
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
