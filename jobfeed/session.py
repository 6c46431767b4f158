"""Session settings the jobs rely on."""

from __future__ import annotations

import atexit
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Make the session read and write wall-clock times in UTC.

    Every model turns instants into UTC wall-clock datetimes; casting between
    ``timestamp`` and ``timestamp_ntz`` uses the session zone, so it must be UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, set on the context if it is not yet.

    Taken from the running context first, then from ``spark.checkpoint.dir``.
    When neither names one, a folder under the warehouse is used, which is
    shared storage on a cluster, unlike a machine-local temporary folder.
    """
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get())
    folder = spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_root(spark)}/jobfeed_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def warehouse_root(spark: SparkSession) -> str:
    """The folder under which managed tables and landing folders live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_id() -> str:
    """A fresh identifier for folders that one run creates."""
    return uuid.uuid4().hex[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """Run a block with a session setting, then restore the previous value."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def freeing_shuffles(spark: SparkSession):
    """For writing a table: what the write shuffled leaves the executors' disks when it ends."""
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


class Scratch:
    """Intermediate tables of one run, in a folder of its own under the shared checkpoint folder.

    ``keep`` writes a DataFrame as Parquet and reads it back.  This cuts its
    lineage, so a lost executor costs a reread and not a recomputation, and it
    tells the planner the table's true size.  Shuffle files go with the write, so
    a run of many steps takes the disk of its largest one.  Results that are still lazy read
    these tables, so the folder goes when the Python process ends;
    ``drop`` removes one table earlier.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark).rstrip('/')}/tables-{new_run_id()}"
        self.paths: dict[int, str] = {}
        atexit.register(self._remove_all)

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{new_run_id()}"
        with freeing_shuffles(self.spark):
            df.write.option("compression", "zstd").parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(kept)] = path
        return kept

    def drop(self, kept: DataFrame) -> None:
        """Remove a table that ``keep`` returned and that nothing reads any more."""
        path = self.paths.pop(id(kept), None)
        if path is not None:
            self._remove(path)

    def _remove(self, path: str) -> None:
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)

    def _remove_all(self) -> None:
        if self.spark.sparkContext._jsc is not None:
            self._remove(self.folder)
