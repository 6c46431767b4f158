"""Column expressions that several corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: digits, ASCII letters and everything beyond ASCII, without a break.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: What separates words.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key(*columns: Column | str) -> Column:
    """A 64-bit key of some values, never null, so that equal rows share it and null ids can be joined."""
    return F.xxhash64(*columns)


def batched(function: Callable, returns: str) -> Callable:
    """A pandas function as a column function that runs once for each row.

    Spark moves a filter on the result of a deterministic function below it and
    so runs the function twice, with twice the Python workers.
    """
    return F.pandas_udf(function, returns).asNondeterministic()


def keeps_all_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator return columns of its first table whose names start with an underscore.

    The operators use such names for columns of their own, so the caller's have
    other names while the operator runs.
    """

    @wraps(operator)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        mark = "given "
        while any(c.startswith(mark) for c in rows.columns):
            mark += " "
        renamed = {c: mark + c for c in rows.columns if c.startswith("_")}
        if not renamed:
            return operator(rows, *args, **kwargs)
        new = lambda value: renamed.get(value, value) if isinstance(value, str) else value
        found = operator(
            rows.toDF(*map(new, rows.columns)), *map(new, args), **{name: new(value) for name, value in kwargs.items()}
        )
        old = {v: k for k, v in renamed.items()}
        return found.toDF(*[old.get(c, c) for c in found.columns])

    return run
