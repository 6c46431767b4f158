"""Hand-written response pages and HTML with the results they must give."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from jobfeed.functions.html import html_to_text
from jobfeed.plans import ingest, loads
from jobfeed.session import new_run_id
from jobfeed.sources import catalog, pages

PAGES = "page_id long, fetched_at timestamp, status_code int, body string"
NOW = datetime(2024, 5, 1)


def test_usable_pages(spark):
    # Made-up bodies, some of them deliberately broken.
    arrays = {"[]": True, "[1]\n": True, " \t[{}] ": True, "[1] [2]": False, "[1] junk]": False, "[1": False, "{}": False, "": False}
    objects = {"{}": True, '{"a":1}\r\n': True, "{} {}": False, '{"a":1} x}': False, '{"a":': False, "[]": False, "": False}
    array = spark.createDataFrame([(b,) for b in arrays], "b string").select("b", pages.is_json_array("b"))
    assert {r[0]: r[1] for r in array.collect()} == arrays
    found = spark.createDataFrame([(b,) for b in objects], "b string").select("b", pages.json_object_members("b").isNotNull())
    assert {r[0]: r[1] for r in found.collect()} == objects


def test_html_to_text(spark):
    expected = {
        '<a title="a>b">x</a>': "x",
        "<a title='>' href=x>y</a>": "y",
        "a<!-- never closed": "a",
        "a<!-- > -->b": "ab",
        "<?php x ?>b": "b",
        "<script>1 < 2": "",
        '<a title="open>x</a>': "x",
        "<p>it's</p><p>1 < 2 &amp; 3</p>\n": "it's1 < 2 & 3\n",
        "<p " + "a=1 " * 50_000 + ">long</p>": "long",
    }
    got = spark.createDataFrame([(h,) for h in expected], "h string").select("h", html_to_text("h"))
    assert {r[0]: r[1] for r in got.collect()} == expected


def test_bad_values_stop_nothing_and_bad_pages_are_listed(spark):
    # Made-up statuses: one with a time that is none, one with an id that is none.
    text = "#hiring #data"
    body = f'[{{"id":"1","created_at":"","content":"{text}"}},{{"id":"x","content":"{text}"}},{{"id":"2","created_at":"2024-04-30T10:00:00-05:00","content":"{text}"}}]\n'
    rows = [(1, NOW, 200, body), (2, NOW, 200, "[1"), (3, NOW, 500, None)]
    database = f"pages_{new_run_id()}"
    out = ingest.ingest_status_page_rows(spark, spark.createDataFrame(rows, PAGES), database)
    assert {r.id: r.created_at is None for r in out.collect()} == {1: True, 2: False}
    rejected = spark.table(f"{database}.{ingest.REJECTED_STATUS_PAGES}")
    assert {(r.page_id, r.reason) for r in rejected.collect()} == {(2, "malformed"), (3, "http_error")}


def test_failed_rebuild_keeps_the_mart(spark):
    database = f"marts_{new_run_id()}"
    catalog.publish_table(spark, spark.range(3), database, "mart")
    with pytest.raises(Exception, match="no such mart"):
        catalog.publish_table(spark, spark.range(3).select(F.raise_error(F.lit("no such mart")).cast("long").alias("id")), database, "mart")
    assert spark.table(f"{database}.mart").count() == 3
    assert [t.name for t in spark.catalog.listTables(database) if not t.isTemporary] == ["mart"]


def test_merges_rewrite_only_the_days_they_touch(spark):
    def load(day, loaded, text):
        at = int(datetime(2024, 3, day, 12).timestamp() * 1000) << 16
        return [(at + i, None, None, text, None, datetime(2024, 4, loaded)) for i in range(3)]

    columns = "id long, url string, created_at timestamp, content string, acct string, loaded_at timestamp"
    database = f"merges_{new_run_id()}"
    merge = lambda rows: loads.merge_status_loads(spark, spark.createDataFrame(rows, columns), database, "current")
    files = lambda: {r[0]: r[1] for r in spark.table(f"{database}.current").select("day", F.input_file_name()).distinct().collect()}
    merge(load(1, 1, "old") + load(5, 1, "old"))
    before = files()
    for _ in range(2):
        state = merge(load(5, 2, "new"))
        assert sorted(r.content for r in state.collect()) == ["new"] * 3 + ["old"] * 3
    after = files()
    changed = {str(day) for day in before if before[day] != after[day]}
    assert changed == {"2024-03-05"}
