"""Reference SQL (DuckDB dialect) for the model layers and dim_jobs reports.

Each constant computes one query's result from the landed tables, registered
as views under their names (``toots``, ``tweets``, ``slack_messages``).  The
tests run them in DuckDB and compare with the Spark jobs.
"""

# The model layers as common table expressions, shared by the queries below.
MODEL_LAYERS = r"""
src_mastodon_jobs AS (
  SELECT CAST(id AS VARCHAR) AS mastodon_id, content AS mastodon_text,
         created_at AT TIME ZONE 'UTC' AS timestamp, url, acct AS mastodon_account
  FROM toots
),
src_twitter_jobs AS (
  SELECT CAST(id AS VARCHAR) AS tweet_id, text AS tweet_text, created_at AT TIME ZONE 'UTC' AS timestamp
  FROM tweets
),
src_slack_jobs AS (
  SELECT md5(coalesce(text, '_dbt_utils_surrogate_key_null_')) AS slack_id, text AS slack_text, url AS slack_url,
         "timestamp" AT TIME ZONE 'UTC' AS timestamp, thread_ts, ts, workspace
  FROM slack_messages
),
stg_jobs AS (
  SELECT slack_id AS job_id, slack_text AS job_text, 'Slack - ' || workspace AS source, timestamp
  FROM src_slack_jobs WHERE thread_ts IS NULL OR thread_ts = ts
  UNION ALL
  SELECT tweet_id, tweet_text, 'Twitter', timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY replace(tweet_text, ' ', '')
                                 ORDER BY timestamp DESC NULLS LAST, tweet_id DESC, tweet_text DESC) AS rn
    FROM src_twitter_jobs) WHERE rn = 1
  UNION ALL
  SELECT mastodon_id, mastodon_text, 'Mastodon', timestamp FROM src_mastodon_jobs
),
dim_jobs AS (
  SELECT job_id,
         replace(replace(replace(job_text, chr(65533), ''), '*', ''), '&amp', '&') AS job_text,
         coalesce(lower(job_text) LIKE '%contract%' OR lower(job_text) LIKE '%freelance%'
                  OR lower(job_text) LIKE '%interim%', false) AS is_contract,
         coalesce(lower(job_text) LIKE '%part-time%' OR lower(job_text) LIKE '%parttime%'
                  OR lower(job_text) LIKE '%part time%', false) AS is_parttime,
         coalesce(lower(job_text) LIKE '%remote%', false) AS is_remote,
         source, timestamp
  FROM stg_jobs
),
dim_weeks AS (
  SELECT *, CAST(CAST(timestamp AS DATE) - CAST(dayofweek(timestamp) AS INTEGER) AS TIMESTAMP) AS week
  FROM dim_jobs
),
wkly_metrics AS (
  SELECT week, count(job_id) AS count_jobs,
         round(CAST(sum(CASE WHEN is_contract THEN 1 ELSE 0 END) AS DOUBLE) / count(job_id) * 100 * 100) / 100 AS percent_contract,
         round(CAST(sum(CASE WHEN is_parttime THEN 1 ELSE 0 END) AS DOUBLE) / count(job_id) * 100 * 100) / 100 AS percent_parttime,
         round(CAST(sum(CASE WHEN is_remote THEN 1 ELSE 0 END) AS DOUBLE) / count(job_id) * 100 * 100) / 100 AS percent_remote
  FROM dim_weeks GROUP BY week
),
dim_tags AS (
  SELECT week, timestamp, source, job_id, is_contract, is_parttime, is_remote,
         list_distinct(list_transform(regexp_extract_all(job_text, '#([\pL\p{Nd}_]+)', 1), lambda x: lower(x))) AS tags
  FROM dim_weeks
)
"""


def _with(body: str) -> str:
    return "WITH " + MODEL_LAYERS + body


SRC_MASTODON_JOBS = _with("SELECT * FROM src_mastodon_jobs")
SRC_TWITTER_JOBS = _with("SELECT * FROM src_twitter_jobs")
SRC_SLACK_JOBS = _with("SELECT * FROM src_slack_jobs")
STG_JOBS = _with("SELECT * FROM stg_jobs")
DIM_JOBS = _with("SELECT * FROM dim_jobs")
WKLY_METRICS = _with("SELECT * FROM wkly_metrics")

JOB_LISTING = _with("SELECT * FROM dim_jobs WHERE is_remote = true AND is_parttime = false")

NEWEST_POSTS = _with(
    r"""
SELECT source, CAST(rank AS INTEGER) AS rank, job_id, job_text, is_contract, is_parttime, is_remote, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY timestamp DESC NULLS LAST, job_id DESC,
                                                            job_text ASC NULLS LAST) AS rank
  FROM dim_jobs WHERE source IN ('Mastodon', 'Twitter'))
WHERE (source = 'Mastodon' AND rank <= 20) OR (source = 'Twitter' AND rank <= 10)
"""
)

WEEKLY_METRICS_BY_SOURCE = _with(
    r"""
SELECT week, source, count(job_id) AS count_jobs,
       round(CAST(sum(CASE WHEN is_contract THEN 1 ELSE 0 END) AS DOUBLE) / count(job_id) * 100 * 100) / 100 AS percent_contract,
       round(CAST(sum(CASE WHEN is_parttime THEN 1 ELSE 0 END) AS DOUBLE) / count(job_id) * 100 * 100) / 100 AS percent_parttime,
       round(CAST(sum(CASE WHEN is_remote THEN 1 ELSE 0 END) AS DOUBLE) / count(job_id) * 100 * 100) / 100 AS percent_remote
FROM dim_weeks GROUP BY week, source
"""
)

WEEKLY_SHARE_CHANGE = _with(
    r"""
SELECT week, lag(week) OVER w AS prev_week, count_jobs,
       percent_contract - lag(percent_contract) OVER w AS delta_contract,
       percent_parttime - lag(percent_parttime) OVER w AS delta_parttime,
       percent_remote - lag(percent_remote) OVER w AS delta_remote
FROM wkly_metrics WHERE week IS NOT NULL
WINDOW w AS (ORDER BY week)
"""
)

WEEKLY_METRICS_FILLED = _with(
    r"""
SELECT * FROM wkly_metrics
UNION ALL
SELECT g.week, CAST(0 AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS week
      FROM wkly_metrics WHERE week IS NOT NULL) g
WHERE g.week NOT IN (SELECT week FROM wkly_metrics WHERE week IS NOT NULL)
"""
)

FLAG_COMBINATION_WEEKLY = _with(
    r"""
SELECT week, is_contract, is_parttime, is_remote, count(*) AS n_jobs,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY week) * 100 AS share
FROM dim_weeks GROUP BY week, is_contract, is_parttime, is_remote
"""
)

KEYWORD_HITS_WEEKLY = (
    "WITH "
    + MODEL_LAYERS
    + r""",
kw AS (SELECT unnest(['contract', 'freelance', 'interim', 'part-time', 'parttime', 'part time', 'remote']) AS keyword),
stg_weeks AS (
  SELECT job_text, CAST(CAST(timestamp AS DATE) - CAST(dayofweek(timestamp) AS INTEGER) AS TIMESTAMP) AS week FROM stg_jobs
)
SELECT s.week, kw.keyword, count(*) AS n_posts
FROM stg_weeks s JOIN kw ON contains(lower(s.job_text), kw.keyword)
GROUP BY s.week, kw.keyword
"""
)

ROLE_WEEKLY_COUNTS = (
    "WITH "
    + MODEL_LAYERS
    + r""",
roles AS (
  SELECT * FROM (VALUES
    ('BI developer', '(^|[^\pL\p{Nd}_])(?i:bi)[\s\pZ\x{1C}-\x{1F}\x{85}]+(?i:developer)([^\pL\p{Nd}_]|$)'),
    ('BI engineer', '(^|[^\pL\p{Nd}_])(?i:bi)[\s\pZ\x{1C}-\x{1F}\x{85}]+(?i:engineer)([^\pL\p{Nd}_]|$)'),
    ('ETL', '(^|[^\pL\p{Nd}_])(?i:etl)([^\pL\p{Nd}_]|$)'),
    ('ELT', '(^|[^\pL\p{Nd}_])(?i:elt)([^\pL\p{Nd}_]|$)'),
    ('data engineer', '(^|[^\pL\p{Nd}_])(?i:data)[\s\pZ\x{1C}-\x{1F}\x{85}]+(?i:engineer)([^\pL\p{Nd}_]|$)'),
    ('Business Intelligence', '(^|[^\pL\p{Nd}_])(?i:business)[\s\pZ\x{1C}-\x{1F}\x{85}]+(?i:intelligence)([^\pL\p{Nd}_]|$)'),
    ('Analytics', '(^|[^\pL\p{Nd}_])(?i:analytics)([^\pL\p{Nd}_]|$)')
  ) t(role, pattern)
)
SELECT d.week, r.role, count(*) AS n_posts
FROM dim_weeks d JOIN roles r ON regexp_matches(d.job_text, r.pattern)
GROUP BY d.week, r.role
"""
)

ROLLING_REMOTE_SHARE = _with(
    r"""
, days AS (
  SELECT CAST(timestamp AS DATE) AS d, count(*) AS n, sum(CASE WHEN is_remote THEN 1 ELSE 0 END) AS r
  FROM dim_jobs WHERE timestamp IS NOT NULL GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM days
)
SELECT cal.day, CAST(coalesce(sum(days.n), 0) AS BIGINT) AS n_7d, CAST(coalesce(sum(days.r), 0) AS BIGINT) AS remote_7d,
       CASE WHEN coalesce(sum(days.n), 0) = 0 THEN NULL
            ELSE CAST(coalesce(sum(days.r), 0) AS DOUBLE) / sum(days.n) * 100 END AS share_remote_7d
FROM cal LEFT JOIN days ON days.d BETWEEN cal.day - 6 AND cal.day
GROUP BY cal.day
"""
)

DAILY_POST_COUNTS = _with(
    r"""
SELECT CAST(timestamp AS DATE) AS day,
       CASE WHEN source = 'Mastodon' THEN 'Mastodon' WHEN source = 'Twitter' THEN 'Twitter' ELSE 'Slack' END AS feed,
       count(*) AS n_posts, count(*) FILTER (WHERE is_contract OR is_parttime OR is_remote) AS n_flagged
FROM dim_jobs GROUP BY 1, 2
"""
)

POSTS_BY_HOUR_WEEKDAY = _with(
    r"""
SELECT CAST(dayofweek(timestamp) + 1 AS INTEGER) AS weekday, CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS n_posts,
       CAST(count(*) FILTER (WHERE is_remote) AS DOUBLE) / count(*) * 100 AS share_remote
FROM dim_jobs WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""
)

HASHTAG_WEEKLY_COUNTS = _with(
    r"""
SELECT week, tag, count(*) AS n_posts FROM (SELECT week, unnest(tags) AS tag FROM dim_tags) GROUP BY week, tag
"""
)

TOP_HASHTAGS = _with(
    r"""
SELECT CAST(rank AS INTEGER) AS rank, tag, n_posts FROM (
  SELECT tag, n_posts, row_number() OVER (ORDER BY n_posts DESC, tag ASC) AS rank FROM (
    SELECT tag, count(*) AS n_posts FROM (SELECT unnest(tags) AS tag FROM dim_tags) GROUP BY tag))
WHERE rank <= 20
"""
)

HASHTAG_PAIRS = _with(
    r"""
, t AS (SELECT row_number() OVER () AS rid, unnest(tags) AS tag FROM dim_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_posts
FROM t a JOIN t b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY 1, 2
"""
)

APPROX_HEAVY_HASHTAGS = _with(
    r"""
SELECT tag, count(*) AS approx_posts FROM (SELECT unnest(tags) AS tag FROM dim_tags) GROUP BY tag
HAVING count(*) >= 0.01 * (SELECT count(*) FROM dim_jobs)
"""
)

LINK_DOMAINS = _with(
    r"""
SELECT host, count(*) AS n_posts, count(*) FILTER (WHERE is_contract OR is_parttime OR is_remote) AS n_flagged FROM (
  SELECT unnest(list_distinct(list_filter(list_transform(
           regexp_extract_all(job_text, '(?i)https?://([^\s\pZ\x{1C}-\x{1F}\x{85}/?#|>:)]+)', 1), lambda x: lower(x)),
           lambda x: length(x) > 0))) AS host,
         is_contract, is_parttime, is_remote
  FROM dim_jobs)
GROUP BY host
"""
)

TWEET_DUPLICATE_GROUPS = _with(
    r"""
SELECT replace(tweet_text, ' ', '') AS dedup_key, count(*) AS n_rows, count(DISTINCT tweet_id) AS n_ids,
       arg_max(tweet_id, (timestamp IS NOT NULL, timestamp, tweet_id)) AS kept_id,
       max(timestamp) AS newest, min(timestamp) AS oldest,
       CAST(epoch_us(max(timestamp)) - epoch_us(min(timestamp)) AS DOUBLE) / 3600000000 AS span_hours
FROM src_twitter_jobs GROUP BY 1 HAVING count(*) >= 2
"""
)

# Reports over the landed tables themselves.

ACCOUNT_ACTIVITY = r"""
SELECT acct, count(DISTINCT id) AS n_posts, count(*) AS n_rows,
       min(created_at) AT TIME ZONE 'UTC' AS first_post, max(created_at) AT TIME ZONE 'UTC' AS last_post,
       count(DISTINCT id) FILTER (WHERE contains(lower(content), 'remote')) AS n_remote
FROM toots GROUP BY acct
"""

TOP_ACCOUNTS_WEEKLY = r"""
WITH posts AS (
  SELECT CAST(CAST(created_at AT TIME ZONE 'UTC' AS DATE) - CAST(dayofweek(created_at AT TIME ZONE 'UTC') AS INTEGER) AS TIMESTAMP) AS week,
         acct, count(DISTINCT id) AS n_posts
  FROM toots WHERE created_at IS NOT NULL GROUP BY 1, 2
)
SELECT week, CAST(rank AS INTEGER) AS rank, acct, n_posts FROM (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY n_posts DESC, acct ASC) AS rank FROM posts)
WHERE rank <= 10
"""

SERVER_SHARE = r"""
SELECT CASE WHEN contains(acct, '@') THEN lower(split_part(acct, '@', -1)) END AS server,
       count(DISTINCT id) AS n_posts,
       CAST(count(DISTINCT id) AS DOUBLE) / (SELECT count(DISTINCT id) FROM toots) * 100 AS share
FROM toots GROUP BY 1
"""

WORKSPACE_CHANNEL_ACTIVITY = r"""
SELECT workspace, channel, count(*) AS n_messages,
       count(*) FILTER (WHERE thread_ts IS NULL OR thread_ts = ts) AS n_top_level,
       count(*) FILTER (WHERE NOT (thread_ts IS NULL OR coalesce(thread_ts = ts, false))) AS n_replies,
       count(DISTINCT text) AS n_texts
FROM slack_messages GROUP BY workspace, channel
"""

THREAD_REPLY_STATS = r"""
WITH parents AS (
  SELECT workspace, channel, ts AS parent_ts, min("timestamp") AS parent_time
  FROM slack_messages WHERE thread_ts = ts GROUP BY 1, 2, 3
), replies AS (
  SELECT * FROM slack_messages WHERE thread_ts IS NOT NULL AND (ts IS NULL OR ts <> thread_ts)
)
SELECT p.workspace, p.channel, p.parent_ts, count(r.thread_ts) AS n_replies, count(DISTINCT r.user_name) AS n_repliers,
       CAST(epoch_us(min(r."timestamp")) - epoch_us(p.parent_time) AS DOUBLE) / 1000000 AS first_reply_after_s
FROM parents p LEFT JOIN replies r
  ON p.workspace IS NOT DISTINCT FROM r.workspace AND p.channel = r.channel AND p.parent_ts = r.thread_ts
GROUP BY p.workspace, p.channel, p.parent_ts, p.parent_time
"""

ORPHAN_REPLIES = r"""
SELECT text, url, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", thread_ts, ts, workspace, channel, user_name
FROM slack_messages r
WHERE thread_ts IS NOT NULL AND (ts IS NULL OR ts <> thread_ts)
  AND NOT EXISTS (SELECT 1 FROM slack_messages p
                  WHERE p.workspace IS NOT DISTINCT FROM r.workspace AND p.channel = r.channel AND p.ts = r.thread_ts)
"""

REPEATED_SHEET_ROWS = r"""
SELECT text, url, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", thread_ts, ts, workspace, channel, user_name, count(*) AS n_copies
FROM slack_messages GROUP BY ALL HAVING count(*) >= 2
"""

LATE_ARRIVALS = r"""
WITH rows AS (
  SELECT 'toots' AS source_table, CAST(id AS VARCHAR) AS id, created_at, loaded_at FROM toots
  UNION ALL
  SELECT 'tweets', id, created_at, loaded_at FROM tweets
), late AS (
  SELECT *, CAST(epoch_us(loaded_at) - epoch_us(created_at) AS DOUBLE) / 3600000000 AS late_hours
  FROM rows WHERE created_at IS NOT NULL
)
SELECT source_table, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day, count(*) AS n_late_rows,
       count(DISTINCT id) AS n_late_ids, max(late_hours) AS max_late_hours
FROM late WHERE late_hours > 24 GROUP BY 1, 2
"""

STATUS_LOAD_SUMMARY = r"""
WITH firsts AS (SELECT id, min(loaded_at) AS first_load FROM toots GROUP BY id),
loads AS (
  SELECT loaded_at, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM toots GROUP BY loaded_at
),
new_ids AS (
  SELECT t.loaded_at, count(DISTINCT t.id) AS n_new_ids
  FROM toots t JOIN firsts f ON t.id = f.id AND t.loaded_at = f.first_load GROUP BY t.loaded_at
),
distinct_rows AS (
  SELECT loaded_at, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM toots) GROUP BY loaded_at
)
SELECT l.loaded_at AT TIME ZONE 'UTC' AS loaded_at, l.n_rows, l.n_ids, coalesce(n.n_new_ids, 0) AS n_new_ids,
       l.n_ids - coalesce(n.n_new_ids, 0) AS n_relanded_ids, l.n_rows - d.n_distinct AS n_repeat_rows
FROM loads l LEFT JOIN new_ids n ON l.loaded_at = n.loaded_at JOIN distinct_rows d ON l.loaded_at = d.loaded_at
"""

EDITED_STATUSES = r"""
SELECT id, count(DISTINCT content) AS n_versions,
       min(loaded_at) AT TIME ZONE 'UTC' AS first_loaded, max(loaded_at) AT TIME ZONE 'UTC' AS last_loaded,
       arg_max(content, loaded_at) FILTER (WHERE content IS NOT NULL) AS latest_content
FROM toots GROUP BY id HAVING count(DISTINCT content) >= 2
"""

TWEET_LANGUAGE_SHARE = r"""
SELECT lang, count(DISTINCT id) AS n_tweets,
       CAST(count(DISTINCT id) AS DOUBLE) / (SELECT count(DISTINCT id) FROM tweets) * 100 AS share
FROM tweets GROUP BY lang
"""

TOPIC_ANNOTATION_COUNTS = r"""
SELECT context_id, split_part(context_id, '.', 1) AS domain, count(DISTINCT id) AS n_tweets
FROM (SELECT id, unnest(context_ids) AS context_id FROM tweets)
WHERE context_id IS NOT NULL GROUP BY context_id
"""

REPOST_SHARE_WEEKLY = r"""
WITH per_id AS (
  SELECT CAST(CAST(created_at AT TIME ZONE 'UTC' AS DATE) - CAST(dayofweek(created_at AT TIME ZONE 'UTC') AS INTEGER) AS TIMESTAMP) AS week,
         id, bool_or(coalesce(starts_with(text, 'RT @'), false) OR coalesce(referenced_type = 'retweeted', false)) AS repost
  FROM tweets GROUP BY 1, 2
)
SELECT week, count(*) AS n_tweets, count(*) FILTER (WHERE repost) AS n_reposts,
       CAST(count(*) FILTER (WHERE repost) AS DOUBLE) / count(*) * 100 AS share_reposts
FROM per_id GROUP BY week
"""

CROSS_FEED_DUPLICATES = _with(
    r"""
, keyed AS (
  SELECT regexp_replace(lower(nfc_normalize(job_text)), '[\s\pZ\x{1C}-\x{1F}\x{85}]', '', 'g') AS text_key,
         CASE WHEN source = 'Mastodon' THEN 'Mastodon' WHEN source = 'Twitter' THEN 'Twitter' ELSE 'Slack' END AS feed,
         timestamp
  FROM dim_jobs
)
SELECT text_key, CAST(count(DISTINCT feed) AS INTEGER) AS n_feeds, count(*) AS n_posts,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM keyed WHERE text_key IS NOT NULL AND length(text_key) > 0
GROUP BY text_key HAVING count(DISTINCT feed) >= 2
"""
)
