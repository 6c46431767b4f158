"""Landing folders with detected columns, and views that other sessions read."""

from __future__ import annotations

import uuid
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from jobfeed.operators.models import Layers
from jobfeed.plans import ingest, lasting_views
from jobfeed.sources import catalog, files
from jobfeed.sources.feeds import read_table
from tests.conftest import rows_of_spark


@pytest.fixture
def database():
    return f"test_{uuid.uuid4().hex[:10]}"


def landing(tmp_path, *lines):
    folder = tmp_path / uuid.uuid4().hex
    folder.mkdir()
    for i, line in enumerate(lines):
        (folder / f"part-{i}.json").write_text(line + "\n", encoding="utf-8")
    return str(folder)


def test_columns_and_types_are_detected_from_every_line(spark, tmp_path, database):
    lines = [
        '{"id": 111222333444555666, "created_at": "2024-01-02T03:04:05.123456Z", "content": "2024", "code": "007"}',
        '{"id": 111222333444555667, "created_at": "2024-01-02T05:04:05+02:00", "content": " 2024-01-02T03:04:05Z and more"}',
        '{"id": 3, "created_at": null, "rare": "2024-01-02", "mixed": "2024-01-02T03:04:05Z"}\n\n{"id": 3, "mixed": "soon"}',
    ]
    table = ingest.load_detected_statuses(spark, landing(tmp_path, *lines), database)
    assert dict(table.dtypes) == {
        "id": "bigint", "created_at": "timestamp", "content": "string", "code": "string", "rare": "string", "mixed": "string"
    }
    rows = {r.id: r for r in table.withColumn("us", F.unix_micros("created_at")).collect()}
    assert table.count() == 4
    assert rows[111222333444555666].us == 1704164645123456
    assert rows[111222333444555667].us == 1704164645000000
    assert rows[111222333444555666].code == "007"
    again = ingest.load_detected_statuses(spark, landing(tmp_path, *lines), database)
    assert again.count() == 4


@pytest.mark.parametrize("line", ['{"id": 2', '{"id": 2} {"id": 3}', "[1]", "text", "{'id': 2}"])
def test_malformed_line_leaves_the_table_as_it_was(spark, tmp_path, database, line):
    ingest.load_detected_statuses(spark, landing(tmp_path, '{"id": 1}'), database)
    with pytest.raises((files.MalformedLineError, Py4JJavaError)):
        ingest.load_detected_statuses(spark, landing(tmp_path, '{"id": 5}', line), database)
    table = spark.table(f"{database}.{ingest.RAW_STATUS_TABLE}")
    assert [tuple(r) for r in table.collect()] == [(1,)]


def test_empty_landing_folder_gives_an_empty_table(spark, tmp_path, database):
    assert ingest.load_detected_statuses(spark, landing(tmp_path), database).columns == ["id", "url", "created_at", "content", "acct"]


def test_other_sessions_read_current_rows(spark, odd_dir, database):
    feeds = [read_table(spark, odd_dir, t) for t in ("toots", "tweets", "slack_messages")]
    names = [ingest.RAW_STATUS_TABLE, ingest.RAW_TWEET_TABLE, ingest.RAW_CHAT_TABLE]
    spark.sql(f"CREATE DATABASE {database}")
    early = F.col("created_at") < datetime(2024, 6, 1)
    for name, rows in zip(names, feeds):
        (rows.where(early) if "created_at" in rows.columns else rows.limit(5)).write.saveAsTable(f"{database}.{name}")
    lasting_views.publish_lasting_views(spark, database)
    for name, rows in zip(names, feeds):
        rows.write.insertInto(f"{database}.{name}", overwrite=True)
    reader = spark.newSession()
    reader.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    layers = Layers(*feeds)
    for name, layer in layers.views().items():
        view = reader.table(f"{database}.{name}")
        assert view.dtypes == layer.dtypes
        assert rows_of_spark(view) == rows_of_spark(layer)
    lasting_views.publish_lasting_views(spark, database)
    assert reader.table(f"{database}.stg_jobs").count() == layers.stg_jobs.count()


def test_published_table_leaves_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    held = lambda: {f for folder in folders for f in Path(folder.getPath()).rglob("shuffle_*.data")}
    before = held()
    counts = spark.range(50_000).groupBy((F.col("id") % 40_000).alias("k")).count()
    name = catalog.publish_table(spark, counts, f"test_{uuid.uuid4().hex[:10]}", "counts")
    assert spark.table(name).count() == 40_000
    # The count itself shuffles one row per task; the aggregate behind the table has left nothing.
    assert sum(f.stat().st_size for f in held() - before) < 10_000
