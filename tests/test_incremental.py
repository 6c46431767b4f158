"""Marts kept up to date by batches, and status versions, against full computations over all rows so far."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from jobfeed.operators import models
from jobfeed.plans import incremental, loads
from jobfeed.sources.feeds import read_table
from tests.conftest import rows_of_spark


def new_database() -> str:
    return f"test_{uuid.uuid4().hex[:10]}"


def files_by_week(spark, table: str) -> dict:
    files = spark.table(table).select("week_day", F.input_file_name().alias("f")).distinct().collect()
    return {(r.week_day, r.f) for r in files}


def test_every_batch_equals_a_full_rebuild(spark, odd_dir):
    cuts = ["2024-01-01", "2024-04-15", "2024-07-01", "2025-12-31"]
    feeds = [
        (read_table(spark, odd_dir, "toots"), "loaded_at"),
        (read_table(spark, odd_dir, "tweets"), "loaded_at"),
        (read_table(spark, odd_dir, "slack_messages"), "timestamp"),
    ]
    database = new_database()
    for low, high in zip(cuts, cuts[1:]):
        batch = [t.where((F.col(c) >= low) & (F.col(c) < high)) for t, c in feeds]
        assert incremental.apply_batch(spark, high, *batch, database=database)
        so_far = models.Layers(*[t.where((F.col(c) >= cuts[0]) & (F.col(c) < high)) for t, c in feeds])
        dim, metrics = incremental.read_marts(spark, database)
        assert rows_of_spark(dim) == rows_of_spark(so_far.dim_jobs)
        assert rows_of_spark(metrics) == rows_of_spark(so_far.wkly_metrics)
    before = files_by_week(spark, f"{database}.dim_jobs")
    assert not incremental.apply_batch(spark, high, *batch, database=database)
    assert files_by_week(spark, f"{database}.dim_jobs") == before


@pytest.fixture
def feeds(spark):
    """Builds the three raw feeds from made-up tweets (id, text, day of January 2024)."""

    def build(*tweets):
        rows = [(i, text, datetime(2024, 1, day)) for i, text, day in tweets]
        statuses = spark.createDataFrame([], "id long, url string, created_at timestamp, content string, acct string")
        chat = spark.createDataFrame([], "text string, url string, timestamp timestamp, thread_ts string, ts string, workspace string")
        return statuses, spark.createDataFrame(rows, "id string, text string, created_at timestamp"), chat

    return build


def test_newer_copy_empties_the_older_week_and_others_stay_unwritten(spark, feeds):
    database = new_database()
    incremental.apply_batch(spark, "1", *feeds(("1", "remote job", 2), ("2", "other", 9)), database=database)
    before = files_by_week(spark, f"{database}.wkly_metrics")
    incremental.apply_batch(spark, "2", *feeds(("3", "remotejob", 16), ("4", "other", 8)), database=database)
    dim, metrics = incremental.read_marts(spark, database)
    assert sorted((r.job_id, r.timestamp.day) for r in dim.collect()) == [("2", 9), ("3", 16)]
    assert sorted((r.week.day, r.count_jobs) for r in metrics.collect()) == [(7, 1), (14, 1)]
    kept = {f for f in before if f[0].day == 7}
    assert kept and kept <= files_by_week(spark, f"{database}.wkly_metrics")


def test_later_batches_leave_stored_statuses_unwritten(spark, feeds):
    database = new_database()
    _, _, chat = feeds()
    columns = "id long, url string, created_at timestamp, content string, acct string"
    status = lambda id_: spark.createDataFrame([(id_, "u", datetime(2024, 1, 2), "text", "a")], columns)
    tweet = lambda *row: feeds(row)[1]
    incremental.apply_batch(spark, "01", status(1), tweet("1", "remote job", 2), chat, database=database)
    files = lambda: {r.job_id: r.f for r in spark.table(f"{database}.dim_jobs").select("job_id", F.input_file_name().alias("f")).collect()}
    before = files()
    incremental.apply_batch(spark, "02", status(2), tweet("3", "remotejob", 3), chat, database=database)
    after = files()
    assert sorted(after) == ["1", "2", "3"] and after["1"] == before["1"]
    assert [r.count_jobs for r in incremental.read_marts(spark, database)[1].collect()] == [3]


def test_copies_of_one_id_and_time_that_differ_in_spaces(spark, feeds):
    # Made-up spellings of one text; the greatest in code-point order is kept, whichever comes first.
    texts = ["a b\tc", "ab\tc", "ab \tc", "ab\tc ", " ab\tc", "ab\t c", "a  b\tc"]
    for order in (texts, texts[::-1]):
        database = new_database()
        for n, text in enumerate(order):
            incremental.apply_batch(spark, str(n), *feeds(("1", text, 2)), database=database)
        assert [r.job_text for r in incremental.read_marts(spark, database)[0].collect()] == [max(texts)]


def test_emptied_weeks_take_one_pass_over_the_new_rows(spark):
    first, second, third = (datetime(2024, 1, day).date() for day in (7, 14, 21))
    # Tweets leave three weeks; one of those gets another tweet, and one only a post of another feed.
    rows = [("tweets", second, first), ("tweets", second, None), ("tweets", incremental.NO_WEEK, second), ("tweets", second, third)]
    rows += [("posts of 1", third, None), ("posts of 1", first, None), ("tweets", second, first)]
    table = f"{new_database()}_rows"
    spark.createDataFrame(rows, "part string, week_day date, replaced_week date").write.saveAsTable(table)
    emptied = incremental._emptied_weeks(spark.table(table))
    assert emptied._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert sorted(r.week_day for r in emptied.collect()) == [first, third]


def test_batch_cut_off_before_it_was_in_place_is_completed(spark, feeds, monkeypatch):
    database = new_database()
    with monkeypatch.context() as m:
        m.setattr(incremental, "_put_in_place", lambda *a: (_ for _ in ()).throw(OSError("cut off")))
        with pytest.raises(OSError):
            incremental.apply_batch(spark, "1", *feeds(("1", "a", 2)), database=database)
    assert incremental.read_marts(spark, database)[0].count() == 0
    assert not incremental.apply_batch(spark, "1", *feeds(("1", "a", 2)), database=database)
    assert incremental.read_marts(spark, database)[0].count() == 1


def plain_versions(rows):
    """The versions that a plain reading of the loads in time order gives."""
    out = {}
    for id_, *values, loaded in sorted(set(rows), key=lambda r: r[-1]):
        versions = out.setdefault(id_, [])
        if not versions or versions[-1][0] != values:
            if versions:
                versions[-1][2] = loaded
            versions.append([values, loaded, None])
    return sorted(((id_, *v, a, b) for id_, vs in out.items() for v, a, b in vs), key=str)


def test_versions_of_a_text_changed_back(spark):
    day = datetime(2024, 3, 1)
    texts = ["a", "a", "b", "b", "a", None, None, "a"]
    rows = [(1 << 40, "u", day, t, "x", day + timedelta(hours=i)) for i, t in enumerate(texts)]
    rows += [(2 << 40, "u", None, "only", "y", day)] * 3
    columns = "id long, url string, created_at timestamp, content string, acct string, loaded_at timestamp"
    database = new_database()
    load = lambda part: loads.snapshot_status_loads(spark, spark.createDataFrame(part, columns), database)
    for at in range(len(texts)):
        out = load([r for r in rows if r[-1] == day + timedelta(hours=at)])
    want = plain_versions(rows)
    assert len(want) == 6
    assert sorted(map(tuple, out.collect()), key=str) == want
    # Loads applied again, one and all, change nothing.
    assert sorted(map(tuple, load(rows[2:3]).collect()), key=str) == want
    assert sorted(map(tuple, load(rows).collect()), key=str) == want


def test_snapshot_of_landed_statuses(spark, odd_dir):
    history = read_table(spark, odd_dir, "toots").select("id", "url", "created_at", "content", "acct", "loaded_at")
    database = new_database()
    loads.snapshot_status_loads(spark, history.where("loaded_at < '2024-06-01'"), database)
    out = loads.snapshot_status_loads(spark, history.where("loaded_at >= '2024-06-01'"), database)
    got = sorted(map(tuple, out.collect()), key=str)
    assert got == plain_versions(map(tuple, history.collect()))
    assert sum(r[-1] is None for r in got) == history.select("id").distinct().count()
