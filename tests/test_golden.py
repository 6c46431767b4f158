"""Hand-made rows with the expected output of each layer, and single-operator cases."""

from __future__ import annotations

import hashlib
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from jobfeed.functions.html import html_to_text
from jobfeed.functions.metrics import percent
from jobfeed.operators import models, quality, search
from jobfeed.schemas import RAW_STATUS, RAW_TWEET
from jobfeed.sources import catalog, files, pages

UTC = timezone.utc


def ts(s):
    return datetime.fromisoformat(s.replace("Z", "+00:00"))


@pytest.fixture(scope="module")
def golden(spark):
    # Made-up posts for the test: chat rows at week edges with a repeated reply text,
    # tweets with space, case and tab variants, statuses with colliding-as-double ids.
    chat = spark.createDataFrame(
        [
            ("*Remote* contract analyst", "https://chat.example/1", ts("2024-01-06T23:59:59Z"), None, "1704585599.000100", "alpha"),
            ("Part-time R&amp;D role", "https://chat.example/2", ts("2024-01-07T00:00:00Z"), "1704585600.000200", "1704585600.000200", "beta"),
            ("thanks", "https://chat.example/3", ts("2024-01-07T00:05:00Z"), "1704585600.000200", "1704585900.000300", "beta"),
            ("thanks", "https://chat.example/4", ts("2024-01-07T00:06:00Z"), "1704585600.000200", None, "beta"),
            (None, "https://chat.example/5", ts("2024-01-08T00:00:00Z"), None, "1704672000.000500", None),
        ],
        "text string, url string, timestamp timestamp, thread_ts string, ts string, workspace string",
    )
    tweets = spark.createDataFrame(
        [
            ("101", "Interim BI lead", ts("2024-01-05T09:00:00Z")),
            ("102", "Interim  BI lead", ts("2024-01-09T09:00:00Z")),
            ("103", "interim BI lead", ts("2024-01-10T09:00:00Z")),
            ("104", "Interim\tBI lead", ts("2024-01-11T09:00:00Z")),
            ("105", "part time dev", ts("2024-01-15T09:00:00Z")),
            ("106", "parttime dev", ts("2024-01-15T09:00:00Z")),
        ],
        RAW_TWEET,
    )
    statuses = spark.createDataFrame(
        [
            (110000000000000001, "https://social.example/1", ts("2024-01-16T12:00:00Z"), "re*mote subcontractor�", "a@social.example"),
            (110000000000000002, "https://social.example/2", ts("2024-01-14T04:30:00Z"), "Not remote", "b@social.example"),
            (110000000000000003, "https://social.example/3", None, "Freelance editor, part time", "c@social.example"),
        ],
        RAW_STATUS,
    )
    return models.Layers(statuses, tweets, chat)


def md5(s: str) -> str:
    return hashlib.md5(s.encode()).hexdigest()


def test_dim_jobs_golden(golden):
    got = {tuple(r) for r in golden.dim_jobs.collect()}
    want = {
        (md5("*Remote* contract analyst"), "Remote contract analyst", True, False, True, "Slack - alpha", datetime(2024, 1, 6, 23, 59, 59)),
        (md5("Part-time R&amp;D role"), "Part-time R&;D role", False, True, False, "Slack - beta", datetime(2024, 1, 7)),
        ("f14cc5cdce0420f4a5a6b6d9d7b85f39", None, False, False, False, None, datetime(2024, 1, 8)),
        ("102", "Interim  BI lead", True, False, False, "Twitter", datetime(2024, 1, 9, 9)),
        ("103", "interim BI lead", True, False, False, "Twitter", datetime(2024, 1, 10, 9)),
        ("104", "Interim\tBI lead", True, False, False, "Twitter", datetime(2024, 1, 11, 9)),
        ("106", "parttime dev", False, True, False, "Twitter", datetime(2024, 1, 15, 9)),
        ("110000000000000001", "remote subcontractor", True, False, False, "Mastodon", datetime(2024, 1, 16, 12)),
        ("110000000000000002", "Not remote", False, False, True, "Mastodon", datetime(2024, 1, 14, 4, 30)),
        ("110000000000000003", "Freelance editor, part time", True, True, False, "Mastodon", None),
    }
    assert got == want


def test_wkly_metrics_golden(golden):
    got = {tuple(r) for r in golden.wkly_metrics.collect()}
    assert got == {
        (datetime(2023, 12, 31), 1, 100.0, 0.0, 100.0),
        (datetime(2024, 1, 7), 5, 60.0, 20.0, 0.0),
        (datetime(2024, 1, 14), 3, 33.33, 33.33, 33.33),
        (None, 1, 100.0, 100.0, 0.0),
    }


def test_exactly_two_key_tests_fail(golden):
    results = {(r.model, r.test): r.status for r in quality.key_test_results(golden.models()).collect()}
    assert len(results) == 12
    failing = {k for k, v in results.items() if v == "fail"}
    assert failing == {("src_slack_jobs", "unique"), ("wkly_metrics", "not_null")}


@pytest.mark.parametrize(
    "html,text",
    [
        ("<p>One</p><p>Two<br>Three</p>", "OneTwoThree"),
        ('<a href="/t">#<span>hiring</span></a> R&amp;D', "#hiring R&D"),
        ("&lt;b&gt; and 1 < 2", "<b> and 1 < 2"),
        ('<script>var t="</p>";</script><!-- c -->ok', "ok"),
        (None, None),
    ],
)
def test_html_to_text(spark, html, text):
    df = spark.createDataFrame([(html,)], "body string")
    assert df.select(html_to_text("body")).first()[0] == text


def test_empty_pages_give_no_rows(spark):
    statuses = spark.createDataFrame([(1, ts("2024-01-01T00:00:00Z"), 200, "[]")], "page_id long, fetched_at timestamp, status_code int, body string")
    searches = spark.createDataFrame([(1, ts("2024-01-01T00:00:00Z"), '{"meta": {"result_count": 0}}')], "page_id long, fetched_at timestamp, body string")
    assert pages.status_elements(statuses).count() == 0
    assert pages.tweet_elements(searches).count() == 0
    assert pages.quarantine(statuses, searches).count() == 0


@pytest.mark.parametrize(
    "text,kept",
    [("x9#Hiring #data", True), ("#hiringnow #data", False), ("#hiring data", False), (None, False)],
)
def test_hashtag_filter(spark, text, kept):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(search.hashtag_filter("t")).first()[0] is kept


@pytest.mark.parametrize(
    "text,kept",
    [
        ("Junior Data Engineer #hiring", True),
        ("RT @a: Junior Data Engineer #hiring", False),
        ("junior data engineering #hiring", False),
    ],
)
def test_phrase_search_without_reposts(spark, text, kept):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(search.phrase_search("t") & ~search.is_repost("t")).first()[0] is kept


@pytest.mark.parametrize(
    "text,kept",
    [("senior data engineer contract #hiring", False), ("senior ETL contract #hiring", True)],
)
def test_boolean_search(spark, text, kept):
    df = spark.createDataFrame([(text, None, None)], "t string, ctx array<string>, ref string")
    assert df.select(search.boolean_search("t", "ctx", "ref")).first()[0] is kept


def test_percent_rounding(spark):
    df = spark.createDataFrame([(1, 3), (23, 160), (23, 4000), (0, 0)], "n long, d long")
    assert [r[0] for r in df.select(percent("n", "d")).collect()] == [33.33, 14.37, 0.57, None]


def test_freshness_grades(spark):
    as_of = datetime(2025, 1, 3, tzinfo=UTC)
    frames = [
        (name, spark.createDataFrame([(t,)], "t timestamp"), "t")
        for name, t in [("a", ts("2025-01-02T00:00:00Z")), ("b", ts("2025-01-01T23:00:00Z")), ("c", ts("2024-12-31T23:00:00Z"))]
    ]
    frames.append(("d", spark.createDataFrame([], "t timestamp"), "t"))
    got = {r.source_table: r.status for r in quality.freshness(frames, as_of).collect()}
    assert got == {"a": "pass", "b": "warn", "c": "error", "d": "error"}


def test_loads_replace_append_and_refuse(spark):
    db = "golden_loads"
    three = spark.createDataFrame([("1", "a", None), ("2", "b", None), ("3", "c", None)], RAW_TWEET)
    two = spark.createDataFrame([("4", "d", None), ("5", "e", None)], RAW_TWEET)
    catalog.load_overwrite(spark, three, db, "t", RAW_TWEET)
    assert spark.table(f"{db}.t").count() == 3
    catalog.load_overwrite(spark, two, db, "t", RAW_TWEET)
    assert spark.table(f"{db}.t").count() == 2
    catalog.load_append(spark, three, db, "t", RAW_TWEET)
    assert spark.table(f"{db}.t").count() == 5
    with pytest.raises(catalog.TableNotEmptyError):
        catalog.load_if_empty(spark, two, db, "t", RAW_TWEET)
    assert spark.table(f"{db}.t").count() == 5
    catalog.load_if_empty(spark, two, db, "empty", RAW_TWEET)
    assert spark.table(f"{db}.empty").count() == 2


def test_malformed_landing_line_keeps_previous_table(spark):
    db = "golden_landing"
    catalog.load_overwrite(spark, spark.createDataFrame([("1", "kept", None)], RAW_TWEET), db, "t", RAW_TWEET)
    folder = tempfile.mkdtemp(prefix="run-landing-")
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        # A deliberately truncated JSON line, made up for the test.
        f.write('{"id": "2", "text": "ok", "created_at": "2024-01-01T00:00:00.000000Z"}\n{"id": "3", "text": "cut\n')
    with pytest.raises(Exception):
        catalog.load_overwrite(spark, files.read_jsonl(spark, folder, RAW_TWEET), db, "t", RAW_TWEET)
    assert [r.text for r in spark.table(f"{db}.t").collect()] == ["kept"]


def test_jsonl_round_trip_keeps_text(spark):
    # Made-up text with a quote, a backslash, a newline, a tab, a no-break space and an emoji.
    text = 'say "hi" \\ back\nslash\tand nbsp 🚀'
    df = spark.createDataFrame([("1", text, ts("2024-01-01T00:00:00.123456Z"))], RAW_TWEET)
    folder = os.path.join(tempfile.mkdtemp(prefix="run-jsonl-"), "landing")
    files.write_jsonl(df, folder)
    back = files.read_jsonl(spark, folder, RAW_TWEET).collect()
    assert [(r.id, r.text) for r in back] == [("1", text)]
    assert back[0].created_at == df.first().created_at


def test_sheet_with_quoted_newlines(spark):
    folder = tempfile.mkdtemp(prefix="run-sheet-")
    with open(os.path.join(folder, "sheet.csv"), "w") as f:
        # A made-up sheet export: a quoted cell with a newline and doubled quotes, an empty thread_ts.
        f.write('"text","url","timestamp","thread_ts","ts","workspace","channel"\n')
        f.write('"line one\nsays ""hi"", ok","https://chat.example/1","2024-01-01T10:00:00.000000Z",,"1.2","w","#jobs"\n')
    from jobfeed.schemas import RAW_CHAT

    rows = files.read_sheet(spark, folder, RAW_CHAT).collect()
    assert len(rows) == 1
    assert rows[0].text == 'line one\nsays "hi", ok'
    assert rows[0].thread_ts is None
    assert rows[0].timestamp == ts("2024-01-01T10:00:00Z").replace(tzinfo=None)


def test_newest_posts_caps(spark):
    rows = [(f"{i:03d}", "t", False, False, False, src, datetime(2024, 1, 1, i % 24)) for i in range(40) for src in ("Mastodon", "Twitter", "Slack - a")]
    dim = spark.createDataFrame(rows, "job_id string, job_text string, is_contract boolean, is_parttime boolean, is_remote boolean, source string, timestamp timestamp_ntz")
    got = search.newest_posts(dim).groupBy("source").agg(F.count("*"), F.min("rank"), F.max("rank")).collect()
    assert sorted(tuple(r) for r in got) == [("Mastodon", 20, 1, 20), ("Twitter", 10, 1, 10)]
