"""Ratio expressions of the trend marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobfeed.functions.text import col_of


def share(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` in double arithmetic, unrounded; null when whole is 0."""
    return F.try_divide(col_of(part).cast("double"), col_of(whole).cast("double")) * F.lit(100.0)


def percent(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` rounded to two decimals, halves away from zero; null when whole is 0.

    Divides first and multiplies second, as the weekly mart does: 23 of 160 is
    14.37, not 14.38.
    """
    p = share(part, whole)
    return F.round(p * F.lit(100.0)) / F.lit(100.0)
