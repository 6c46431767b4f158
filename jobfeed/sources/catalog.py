"""Databases, raw tables and published layers in the session catalog.

Loads come in three dispositions: replace the table, append to it, or load
only into an empty table.  A replacement is staged first, so a load that fails
(a malformed landing line, say) leaves the previous table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobfeed.schemas import ddl
from jobfeed.session import freeing_shuffles, new_run_id


class TableNotEmptyError(RuntimeError):
    """Raised when a load into an empty table finds rows already there."""


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the database when it is missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def ensure_table(spark: SparkSession, database: str, table: str, schema: T.StructType) -> str:
    """Create an empty Parquet table with the schema when it is missing; leave an existing one alone."""
    ensure_database(spark, database)
    name = qualified(database, table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING parquet")
    return name


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def load_overwrite(spark: SparkSession, df: DataFrame, database: str, table: str, schema: T.StructType) -> str:
    """Replace the table's rows with ``df``.

    The rows are first written to a staging table; only when that write has
    succeeded is the target replaced from it.  A failing input therefore never
    touches the target.
    """
    name = ensure_table(spark, database, table, schema)
    staging = qualified(database, f"{table}__staging_{new_run_id()}")
    try:
        _conform(df, schema).write.format("parquet").saveAsTable(staging)
        spark.table(staging).write.insertInto(name, overwrite=True)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
    return name


def load_append(spark: SparkSession, df: DataFrame, database: str, table: str, schema: T.StructType) -> str:
    """Add ``df``'s rows to the table, keeping every earlier row and every repeat."""
    name = ensure_table(spark, database, table, schema)
    _conform(df, schema).write.insertInto(name, overwrite=False)
    return name


def load_if_empty(spark: SparkSession, df: DataFrame, database: str, table: str, schema: T.StructType) -> str:
    """Load into the table only when it has no rows; raise and change nothing otherwise.

    The check and the write are two steps, so this assumes a single writer.
    """
    name = ensure_table(spark, database, table, schema)
    if not spark.table(name).isEmpty():
        raise TableNotEmptyError(f"{database}.{table} already holds rows; refusing to load")
    _conform(df, schema).write.insertInto(name, overwrite=False)
    return name


def publish_view(df: DataFrame, name: str) -> None:
    """Expose a layer as a session view under its name."""
    df.createOrReplaceTempView(name)


def publish_table(spark: SparkSession, df: DataFrame, database: str, table: str, partition_by: tuple[str, ...] = ()) -> str:
    """Store a mart as a table, rebuilt in full on every call.

    The mart is computed into a staging table first, so a rebuild that fails
    leaves the previous mart as it was.  The staging table goes only when the mart
    is complete: if copying it fails, it still holds the new rows.
    """
    ensure_database(spark, database)
    name = qualified(database, table)
    staging = qualified(database, f"{table}__staging_{new_run_id()}")
    with freeing_shuffles(spark):
        df.write.format("parquet").saveAsTable(staging)
    writer = spark.table(staging).write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    spark.sql(f"DROP TABLE {staging}")
    return name


def replace_partitions(spark: SparkSession, df: DataFrame, name: str, partition: str | None = None) -> None:
    """Replace those partitions of a table that ``df`` has rows for, and leave all others unwritten.

    The partition columns are the last ones of both.  With ``partition``, one of them, the rows are first shuffled
    by it, so that each partition gets one file, or several if it is large.
    """
    setting = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        rows = df.hint("rebalance", F.col(partition)) if partition else df
        rows.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(setting, previous)
