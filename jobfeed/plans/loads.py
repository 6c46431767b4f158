"""Loading the landed status history: appends, guarded first loads and keyed merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.operators.history import latest_rows, version_spans
from jobfeed.schemas import RAW_STATUS, RAW_STATUS_HISTORY, ddl
from jobfeed.session import use_utc
from jobfeed.sources import catalog

DATABASE = "jobfeed"
HISTORY_TABLE = "raw_mastodon_history"
CURRENT_TABLE = "mastodon_current"
SNAPSHOT_TABLE = "mastodon_snapshot"


def append_status_load(spark: SparkSession, load: DataFrame, database: str = DATABASE, table: str = HISTORY_TABLE) -> DataFrame:
    """Append a load to the raw status history, keeping every earlier row and every repeat."""
    use_utc(spark)
    name = catalog.load_append(spark, load, database, table, RAW_STATUS_HISTORY)
    return spark.table(name)


def load_status_into_empty(spark: SparkSession, load: DataFrame, database: str = DATABASE, table: str = HISTORY_TABLE) -> DataFrame:
    """Load into the raw status history only when it is empty; raises ``TableNotEmptyError`` otherwise."""
    use_utc(spark)
    name = catalog.load_if_empty(spark, load, database, table, RAW_STATUS_HISTORY)
    return spark.table(name)


def posting_day(status_id: str = "id") -> Column:
    """The day a status was posted: its id holds the time in milliseconds above the lowest 16 bits."""
    return F.timestamp_millis(F.shiftright(status_id, 16)).cast("date")


def ensure_current_table(spark: SparkSession, database: str, table: str) -> str:
    """The keyed current-state table, partitioned by the day that its key tells."""
    catalog.ensure_database(spark, database)
    name = catalog.qualified(database, table)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl(RAW_STATUS_HISTORY)}, day DATE) USING parquet PARTITIONED BY (day)"
    )
    return name


def merge_status_loads(
    spark: SparkSession,
    loads: DataFrame,
    database: str = DATABASE,
    table: str = CURRENT_TABLE,
) -> DataFrame:
    """Merge status loads into the current-state table keyed by id; the newest load wins.

    New ids are inserted and known ids take the row of their newest load.  A
    status id holds its posting time in milliseconds above its lowest 16 bits,
    and the table is partitioned by that day.  Only the days that the loads touch
    are read and rewritten (dynamic partition overwrite), so a load of recent
    statuses costs a small rewrite however large the table.  Merging a load again leaves the table unchanged, and batching
    does not change the result.
    """
    use_utc(spark)
    name = ensure_current_table(spark, database, table)
    columns = [f.name for f in RAW_STATUS_HISTORY.fields]
    day = posting_day()
    incoming = latest_rows(loads.select(*columns)).withColumn("day", day)
    touched = incoming.select("day").distinct()
    current = spark.table(name).join(touched, "day", "left_semi")
    merged = latest_rows(current.select(*columns).unionByName(incoming.select(*columns))).withColumn("day", day)
    catalog.replace_partitions(spark, merged.select(*columns, "day"), name, "day")
    return spark.table(name).select(*columns)


def snapshot_status_loads(
    spark: SparkSession,
    loads: DataFrame,
    database: str = DATABASE,
    table: str = SNAPSHOT_TABLE,
) -> DataFrame:
    """Add status loads to the snapshot table, which keeps every version of a status and the time it held.

    A version starts at the load that brings it (``valid_from``) and is closed when a load with
    other values lands (``valid_to``, null for the current one).  One call may bring many loads;
    calls come in the order of their loads.  A load that was applied before changes nothing.

    The table is partitioned by the day of posting that the id tells, and only the days of the
    incoming statuses are read and rewritten.
    """
    use_utc(spark)
    catalog.ensure_database(spark, database)
    name = catalog.qualified(database, table)
    values = [f.name for f in RAW_STATUS.fields]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl(RAW_STATUS)}, valid_from TIMESTAMP, valid_to TIMESTAMP, day DATE) "
        "USING parquet PARTITIONED BY (day)"
    )
    incoming = loads.select(*values, F.col("loaded_at").alias("valid_from")).withColumn("day", posting_day())
    known = spark.table(name).join(incoming.select("day").distinct(), "day", "left_semi")
    versions = version_spans(known.select(*values, "valid_from").unionByName(incoming.drop("day")), values[1:])
    catalog.replace_partitions(
        spark, versions.select(*values, "valid_from", "valid_to", posting_day().alias("day")), name, "day"
    )
    return spark.table(name).drop("day")
