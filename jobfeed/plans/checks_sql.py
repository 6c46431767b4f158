"""Reference SQL (DuckDB dialect) for the quality, monitoring and label jobs.

Each constant computes one job's result from the landed tables, registered as
views under their names.
"""

from jobfeed.plans.models_sql import MODEL_LAYERS

MODEL_KEY_TESTS = (
    "WITH "
    + MODEL_LAYERS
    + r""",
keys AS (
  SELECT 'wkly_metrics' AS model, 'week' AS column_name, CAST(week AS VARCHAR) AS k FROM wkly_metrics
  UNION ALL SELECT 'dim_jobs', 'job_id', job_id FROM dim_jobs
  UNION ALL SELECT 'stg_jobs', 'job_id', job_id FROM stg_jobs
  UNION ALL SELECT 'src_slack_jobs', 'slack_id', slack_id FROM src_slack_jobs
  UNION ALL SELECT 'src_twitter_jobs', 'tweet_id', tweet_id FROM src_twitter_jobs
  UNION ALL SELECT 'src_mastodon_jobs', 'mastodon_id', mastodon_id FROM src_mastodon_jobs
),
counts AS (SELECT model, column_name, k, count(*) AS n FROM keys GROUP BY ALL),
results AS (
  SELECT model, column_name, 'unique' AS test, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS failures FROM counts GROUP BY ALL
  UNION ALL
  SELECT model, column_name, 'not_null', coalesce(sum(n) FILTER (WHERE k IS NULL), 0) FROM counts GROUP BY ALL
)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM results
"""
)

REPEATED_MODEL_KEYS = (
    "WITH "
    + MODEL_LAYERS
    + r""",
keys AS (
  SELECT 'wkly_metrics' AS model, 'week' AS column_name, strftime(week, '%Y-%m-%d %H:%M:%S') AS k FROM wkly_metrics
  UNION ALL SELECT 'dim_jobs', 'job_id', job_id FROM dim_jobs
  UNION ALL SELECT 'stg_jobs', 'job_id', job_id FROM stg_jobs
  UNION ALL SELECT 'src_slack_jobs', 'slack_id', slack_id FROM src_slack_jobs
  UNION ALL SELECT 'src_twitter_jobs', 'tweet_id', tweet_id FROM src_twitter_jobs
  UNION ALL SELECT 'src_mastodon_jobs', 'mastodon_id', mastodon_id FROM src_mastodon_jobs
)
SELECT model, column_name, k AS key_value, count(*) AS n_rows FROM keys WHERE k IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""
)

SOURCE_FRESHNESS = r"""
WITH newest AS (
  SELECT 'toots' AS source_table, max(created_at) AS newest FROM toots
  UNION ALL SELECT 'tweets', max(created_at) FROM tweets
  UNION ALL SELECT 'slack_messages', max("timestamp") FROM slack_messages
), aged AS (
  SELECT source_table, newest,
         CAST(epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(newest) AS DOUBLE) / 3600000000 AS age_hours
  FROM newest
)
SELECT source_table, newest AT TIME ZONE 'UTC' AS newest, age_hours,
       CASE WHEN newest IS NULL THEN 'error' WHEN age_hours <= 24 THEN 'pass'
            WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM aged
"""

RAW_KEY_PROFILE = r"""
SELECT 'toots' AS table_name, 'id' AS key_column, count(*) AS n_rows, count(*) FILTER (WHERE id IS NULL) AS n_null_keys,
       count(DISTINCT id) AS n_distinct_keys,
       (SELECT count(*) FROM (SELECT id FROM toots WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS n_repeated_keys,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM toots)) AS n_distinct_rows
FROM toots
UNION ALL
SELECT 'tweets', 'id', count(*), count(*) FILTER (WHERE id IS NULL), count(DISTINCT id),
       (SELECT count(*) FROM (SELECT id FROM tweets WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tweets))
FROM tweets
UNION ALL
SELECT 'slack_messages', 'ts', count(*), count(*) FILTER (WHERE ts IS NULL), count(DISTINCT ts),
       (SELECT count(*) FROM (SELECT ts FROM slack_messages WHERE ts IS NOT NULL GROUP BY ts HAVING count(*) > 1)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM slack_messages))
FROM slack_messages
"""

LABEL_AGREEMENT = r"""
SELECT source, post_ref, count(*) AS n_labels, count(DISTINCT labeler) AS n_labelers,
       count(DISTINCT is_job_ad) = 1 AS agree_job_ad,
       count(DISTINCT (is_contract, is_parttime, is_remote)) = 1 AS agree_flags
FROM post_labels GROUP BY source, post_ref HAVING count(*) >= 2
"""

FLAG_ACCURACY_VS_LABELS = r"""
WITH posts AS (
  SELECT 'mastodon' AS source, CAST(id AS VARCHAR) AS post_ref, arg_max_null(content, loaded_at) AS text FROM toots GROUP BY 1, 2
  UNION ALL
  SELECT 'twitter', id, arg_max_null(text, loaded_at) FROM tweets GROUP BY 1, 2
), matched AS (
  SELECT l.*, coalesce(lower(p.text) LIKE '%contract%' OR lower(p.text) LIKE '%freelance%' OR lower(p.text) LIKE '%interim%', false) AS k_contract,
         coalesce(lower(p.text) LIKE '%part-time%' OR lower(p.text) LIKE '%parttime%' OR lower(p.text) LIKE '%part time%', false) AS k_parttime,
         coalesce(lower(p.text) LIKE '%remote%', false) AS k_remote
  FROM post_labels l JOIN posts p ON l.source = p.source AND l.post_ref = p.post_ref
), cells AS (
  SELECT 'contract' AS flag, k_contract AS k, is_contract AS l FROM matched
  UNION ALL SELECT 'parttime', k_parttime, is_parttime FROM matched
  UNION ALL SELECT 'remote', k_remote, is_remote FROM matched
), counts AS (
  SELECT flag, count(*) FILTER (WHERE k AND l) AS tp, count(*) FILTER (WHERE k AND NOT l) AS fp,
         count(*) FILTER (WHERE NOT k AND l) AS fn, count(*) FILTER (WHERE NOT k AND NOT l) AS tn
  FROM cells GROUP BY flag
)
SELECT flag, tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall
FROM counts
"""

BOOLEAN_SEARCH_TWEETS = r"""
WITH t AS (
  SELECT *, lower(text) AS lt FROM tweets
), kept AS (
  SELECT * FROM t WHERE
    (regexp_matches(lt, '(^|[^\pL\p{Nd}_])(bi developer|bi engineer|etl|elt|business intelligence|analytics)([^\pL\p{Nd}_]|$)')
     OR (regexp_matches(lt, '(^|[^\pL\p{Nd}_])data engineer([^\pL\p{Nd}_]|$)')
         AND NOT regexp_matches(lt, '(^|[^\pL\p{Nd}_])(senior|lead|sr)([^\pL\p{Nd}_]|$)')))
    AND (regexp_matches(lt, '(^|[^\pL\p{Nd}_])(interim|contractor|contract|freelance|parttime|part-time|part time|flexible|months|hours)([^\pL\p{Nd}_]|$)')
         OR regexp_matches(lt, '#(interim|contractor|contract|freelance|freelancer|parttime|part-time|flexible)([^\pL\p{Nd}_]|$)'))
    AND (regexp_matches(lt, '#hiring([^\pL\p{Nd}_]|$)') OR coalesce(list_contains(context_ids, '131.1197909704803901440'), false))
    AND NOT coalesce(starts_with(text, 'RT @'), false)
    AND NOT coalesce(referenced_type = 'retweeted', false)
)
SELECT id, arg_max(text, loaded_at) AS text, arg_max(created_at, loaded_at) AT TIME ZONE 'UTC' AS created_at
FROM kept GROUP BY id
"""

QUARANTINE_BAD_PAGES = r"""
SELECT 'status_pages' AS source_table, page_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       CASE WHEN status_code IS DISTINCT FROM 200 OR body IS NULL THEN 'http_error'
            WHEN NOT coalesce(json_valid(body) AND json_type(body) = 'ARRAY', false) THEN 'malformed' END AS reason
FROM status_pages
WHERE status_code IS DISTINCT FROM 200 OR body IS NULL OR NOT coalesce(json_valid(body) AND json_type(body) = 'ARRAY', false)
UNION ALL
SELECT 'search_pages', page_id, fetched_at AT TIME ZONE 'UTC',
       CASE WHEN body IS NULL OR NOT coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) THEN 'malformed'
            ELSE 'api_error' END
FROM search_pages
WHERE body IS NULL OR NOT coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false)
   OR (json_exists(body, '$.errors') AND NOT json_exists(body, '$.data'))
"""

STATUS_PAGE_STATS = r"""
WITH p AS (
  SELECT *, status_code IS DISTINCT FROM 200 OR body IS NULL AS failed,
         coalesce(json_valid(body) AND json_type(body) = 'ARRAY', false) AS is_array
  FROM status_pages
), usable AS (SELECT * FROM p WHERE NOT failed AND is_array),
elements AS (
  SELECT instance, unnest(from_json(body, '[{"id":"VARCHAR"}]')) AS e FROM usable
)
SELECT p.instance, count(*) AS n_pages, count(*) FILTER (WHERE failed) AS n_failed,
       count(*) FILTER (WHERE NOT failed AND NOT is_array) AS n_malformed,
       count(*) FILTER (WHERE NOT failed AND is_array AND json_array_length(body) = 0) AS n_empty,
       coalesce(max(e.n), 0) AS n_statuses, coalesce(max(e.d), 0) AS n_distinct_statuses
FROM p LEFT JOIN (SELECT instance, count(*) AS n, count(DISTINCT e.id) AS d FROM elements GROUP BY instance) e
  ON p.instance = e.instance
GROUP BY p.instance
"""

PAGE_OVERLAP = r"""
WITH usable AS (
  SELECT * FROM status_pages
  WHERE status_code = 200 AND body IS NOT NULL AND coalesce(json_valid(body) AND json_type(body) = 'ARRAY', false)
), ids AS (
  SELECT DISTINCT page_id, fetched_at, CAST(e.id AS BIGINT) AS id
  FROM (SELECT page_id, fetched_at, unnest(from_json(body, '[{"id":"VARCHAR"}]')) AS e FROM usable)
  WHERE e.id IS NOT NULL
)
SELECT id, count(DISTINCT page_id) AS n_pages, min(fetched_at) AT TIME ZONE 'UTC' AS first_fetched,
       max(fetched_at) AT TIME ZONE 'UTC' AS last_fetched
FROM ids GROUP BY id HAVING count(DISTINCT page_id) >= 2
"""

SEARCH_QUERY_YIELD = r"""
WITH p AS (
  SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT' AND json_exists(body, '$.data'), false) AS with_data
  FROM search_pages
), tw AS (
  SELECT query, t.id AS id,
         coalesce(starts_with(t.text, 'RT @'), false)
         OR coalesce(list_contains(list_transform(t.referenced_tweets, lambda r: r.type), 'retweeted'), false) AS repost
  FROM (SELECT query, unnest(from_json(json_extract(body, '$.data'),
          '[{"id":"VARCHAR","text":"VARCHAR","referenced_tweets":[{"type":"VARCHAR"}]}]')) AS t
        FROM p WHERE with_data)
), per_tweet AS (
  SELECT query, id, bool_or(repost) AS repost FROM tw WHERE id IS NOT NULL GROUP BY 1, 2
), tweet_counts AS (
  SELECT query, count(*) AS n_distinct_tweets, count(*) FILTER (WHERE repost) AS n_reposts FROM per_tweet GROUP BY 1
), element_counts AS (
  SELECT query, count(*) AS n_tweets FROM tw GROUP BY 1
), page_counts AS (
  SELECT query, count(*) AS n_pages, count(*) FILTER (WHERE with_data) AS n_with_data FROM p GROUP BY 1
)
SELECT pc.query, pc.n_pages, pc.n_with_data, coalesce(ec.n_tweets, 0) AS n_tweets,
       coalesce(tc.n_distinct_tweets, 0) AS n_distinct_tweets, coalesce(tc.n_reposts, 0) AS n_reposts
FROM page_counts pc LEFT JOIN element_counts ec ON pc.query = ec.query LEFT JOIN tweet_counts tc ON pc.query = tc.query
"""
