"""Reference SQL (DuckDB dialect) for the ingestion, load, mart and export jobs."""

from jobfeed.plans.models_sql import MODEL_LAYERS, WKLY_METRICS

# build_marts stores exactly the weekly mart of the landed tables.
BUILD_MARTS = WKLY_METRICS

INGEST_SEARCH_PAGES = r"""
WITH p AS (
  SELECT page_id, fetched_at, body FROM search_pages
  WHERE coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false)
    AND NOT (json_exists(body, '$.errors') AND NOT json_exists(body, '$.data'))
), t AS (
  SELECT page_id, fetched_at, unnest(from_json(json_extract(body, '$.data'),
           '[{"id":"VARCHAR","text":"VARCHAR","created_at":"TIMESTAMPTZ","referenced_tweets":[{"type":"VARCHAR"}]}]')) AS e
  FROM p WHERE json_exists(body, '$.data')
), kept AS (
  SELECT page_id, fetched_at, e.id AS id, e.text AS text, e.created_at AS created_at FROM t
  WHERE regexp_matches(lower(e.text), '(^|[^\pL\p{Nd}_])junior data engineer([^\pL\p{Nd}_]|$)')
    AND regexp_matches(lower(e.text), '#hiring([^\pL\p{Nd}_]|$)')
    AND NOT starts_with(e.text, 'RT @')
    AND NOT coalesce(list_contains(list_transform(e.referenced_tweets, lambda r: r.type), 'retweeted'), false)
    AND e.created_at >= fetched_at - INTERVAL 7 DAY AND e.created_at <= fetched_at
    AND e.id IS NOT NULL
)
SELECT id, text, created_at AT TIME ZONE 'UTC' AS created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC) AS rn FROM kept)
WHERE rn = 1
"""

UPSERT_STATUS_HISTORY = r"""
SELECT id, url, created_at AT TIME ZONE 'UTC' AS created_at, content, acct, loaded_at AT TIME ZONE 'UTC' AS loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM toots)
WHERE rn = 1
"""

LISTING_EXPORT_BY_WEEK = "WITH " + MODEL_LAYERS + "SELECT job_id, job_text, is_contract, is_parttime, is_remote, source, timestamp, week FROM dim_weeks"
