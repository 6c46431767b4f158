"""HTML bodies to plain text, and Unicode folding that Spark SQL lacks.

Markup is removed in the JVM with one regular expression; only the decoding of
character references, which needs the full HTML5 entity table, runs in Python
as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import html
import unicodedata

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobfeed.functions.text import col_of

# The helpers below run on executors; ship them by value so that executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Comments, script and style elements with their content, then any other tag or
# processing instruction.  What is left open ends with the text; ``>`` in a quoted
# attribute value does not end a tag.
MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|(?!.))|<script\b.*?(?:</script\s*>|(?!.))|<style\b.*?(?:</style\s*>|(?!.))"
    r"""|<[a-z/!?](?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
)


def _unescape(s: str | None) -> str | None:
    if s is None or "&" not in s:
        return s
    return html.unescape(s)


@F.pandas_udf(T.StringType())
def unescape_entities(texts: pd.Series) -> pd.Series:
    """Decode HTML character references (named, decimal and hex)."""
    return texts.map(_unescape, na_action="ignore")


def strip_markup(body: Column | str) -> Column:
    """Drop comments, scripts, styles and tags, putting nothing in their place."""
    return F.regexp_replace(col_of(body), MARKUP_PATTERN, "")


def html_to_text(body: Column | str) -> Column:
    """Plain text of an HTML fragment: markup stripped first, entities decoded second.

    Text nodes join with no separator, so ``<p>One</p><p>Two</p>`` gives
    ``OneTwo``; white space and case are kept and null stays null.
    """
    stripped = strip_markup(body)
    # Only texts with a reference are sent to Python; the others go as nulls.
    return F.coalesce(unescape_entities(F.when(stripped.contains("&"), stripped)), stripped)


def _nfc(s: str | None) -> str | None:
    if s is None or s.isascii():
        return s
    return unicodedata.normalize("NFC", s)


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC) of each text."""
    return texts.map(_nfc, na_action="ignore")
