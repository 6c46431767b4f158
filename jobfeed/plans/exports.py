"""Publishing dim_jobs for downstream readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobfeed.functions.time import week_start
from jobfeed.plans.models import layers
from jobfeed.sources import catalog

DATABASE = "jobfeed"
EXPORT_TABLE = "listing_by_week"


def export_listing_by_week(spark: SparkSession, dim: DataFrame, database: str = DATABASE, table: str = EXPORT_TABLE) -> DataFrame:
    """Write dim_jobs as a table whose folder is partitioned by Sunday week; replaced wholly on each run.

    Rows with a null time go to the null partition.  Readers filtering on
    ``week`` read only the matching folders.
    """
    out = dim.withColumn("week", week_start("timestamp"))
    name = catalog.publish_table(spark, out, database, table, partition_by=("week",))
    return spark.table(name)


def listing_export_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dim_jobs of the landed tables exported by week, read back."""
    return export_listing_by_week(spark, layers(spark, tables_dir).dim_jobs)
