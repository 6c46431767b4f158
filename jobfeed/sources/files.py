"""JSON-lines landing folders and CSV sheet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobfeed.sources.pages import json_object_members

# A text that is a time: date, time of day, up to six decimals, and an offset or none (then UTC).
ISO_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?$"

# Instants in landing files: ISO 8601 in UTC with microseconds.
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_jsonl(df: DataFrame, folder: str) -> str:
    """Write one JSON object per line into a new folder.

    Null members are written as ``null`` rather than left out, and Spark's
    encoder escapes quotes, backslashes and control characters.  The folder
    must not exist yet: every load lands in a folder of its own.
    """
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", ISO_INSTANT)
        .json(folder)
    )
    return folder


def read_jsonl(spark: SparkSession, folder: str, schema: T.StructType, fail_fast: bool = True) -> DataFrame:
    """Read a JSON-lines folder with a fixed schema; a malformed line fails the read."""
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST" if fail_fast else "PERMISSIVE")
        .option("timestampFormat", ISO_INSTANT)
        .json(folder)
    )


class MalformedLineError(ValueError):
    """Raised when a landing folder holds a line that is not one complete JSON object."""


def read_detected_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Read a JSON-lines folder with the columns and types that its lines show.

    All lines are looked at, so a member of a single line becomes a column.  Whole numbers
    become 64-bit integers; a text member becomes an instant if all its values are ISO 8601
    times, and stays as it is otherwise.  A malformed line raises an error;
    blank lines are skipped.  Without any line there are no columns.
    """
    lines = spark.read.text(folder).where(F.trim("value") != "")
    found = lines.agg(F.count(F.lit(1)).alias("n"), F.count_if(json_object_members("value").isNull()).alias("malformed")).first()
    if found["malformed"]:
        raise MalformedLineError(f"{folder} holds {found['malformed']} lines that are not one complete JSON object")
    if not found["n"]:
        return spark.createDataFrame([], T.StructType([]))
    rows = spark.read.option("mode", "FAILFAST").option("allowSingleQuotes", "false").json(folder)
    texts = [f.name for f in rows.schema.fields if f.dataType == T.StringType()]
    if not texts:
        return rows
    is_time = lambda c: F.col(f"`{c}`").rlike(ISO_TIME) & F.col(f"`{c}`").try_cast("timestamp").isNotNull()
    # Null for a member without values, which stays text.
    times = rows.agg(*[F.bool_and(F.when(F.col(f"`{c}`").isNotNull(), is_time(c))).alias(c) for c in texts]).first()
    return rows.withColumns({c: F.col(f"`{c}`").cast("timestamp") for c in texts if times[c]})


def read_sheet(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a CSV sheet export with a header row into the schema's columns.

    Columns are matched by header name, so further sheet columns are accepted
    and left out; quoted cells may hold commas, doubled quotes and newlines, and
    an empty cell reads as null.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(folder)
    )
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
