"""Key expressions."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobfeed.functions.text import col_of

# Stand-in that the surrogate key hashes in place of a null value.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def id_to_string(c: Column | str) -> Column:
    """Ids as decimal text, so that they share a column with hash keys."""
    return col_of(c).cast("string")


def surrogate_key(columns: Sequence[Column | str]) -> Column:
    """Lowercase hex MD5 of the columns joined by '-', a null column hashed as a fixed text."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit(SURROGATE_NULL)) for c in columns]
    joined = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    return F.md5(joined)
