"""Sharding: records dealt into shards of near-equal bytes, by ranges between sampled splitters.

Records are ordered by a key.  A sample that prefers large records gives the quantiles at
which the order is cut into many small ranges, overfull ranges are cut again, and each
shard takes several ranges, so that all shards end up with nearly the same number of bytes.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from jobfeed.llm.text import batched
from jobfeed.session import Scratch

#: Small ranges for each shard; a shard's size is off by about one range.
RANGES_PER_SHARD = 256
#: Records drawn for each range, on average.
DRAWN_PER_RANGE = 16
#: A range is overfull from this many times its share on.
OVERFULL = 2.0
#: Records with one text stay in one shard up to this part of a shard's share.
WHOLE_TEXT = 0.25
#: The least value of a key's second part.
FIRST = -(2**63)


def shard_records(
    records: DataFrame,
    shards: int,
    text: str = "text",
    doc: str = "doc_id",
    ranges_per_shard: int = RANGES_PER_SHARD,
    scratch: Scratch | None = None,
) -> DataFrame:
    """``doc``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (from 0, without gaps) of every record.

    A record's size is the UTF-8 length of its text plus one.  Records with the same text share
    a shard, unless they would fill more than ``WHOLE_TEXT`` of it: such a group is dealt out
    range by range.

    A null text counts as an empty one: size 1, checksum 0.  Records with a null or repeated id are placed
    one by one.  An empty table gives an empty result.  A record larger than a shard's share
    makes that shard larger than the others.
    """
    scratch = scratch or Scratch(records.sparkSession)
    given = F.coalesce(F.col(text), F.lit(""))
    # The number of the row tells repeated rows apart; writing the keys fixes it.
    keys = scratch.keep(
        records.select(
            F.col(doc).alias("doc"),
            (F.octet_length(given) + 1).cast("long").alias("size"),
            F.crc32(given.cast("binary")).alias("text_crc32"),
            F.xxhash64(given).alias("text_key"),
            F.xxhash64(F.col(doc), F.monotonically_increasing_id()).alias("row_key"),
        )
    )
    total = keys.agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes")).first()
    if not total["rows"]:
        return _public_rows(keys.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}), doc)
    # Weights count rows as well as bytes, so that a range of tiny records stays small too.
    weight = F.col("size") / (2.0 * total["bytes"]) + F.lit(0.5 / total["rows"])
    weighted = keys.withColumn("weight", weight)
    ranges = _measured(weighted, _splitters(weighted, shards * ranges_per_shard))
    places = _deal(ranges, shards)
    known = keys.sparkSession.createDataFrame(places)
    cuts = ranges[["text_key", "row_key"]]
    order = W.partitionBy("range").orderBy("text_key", "row_key")
    placed = (
        keys.withColumn("range", _range_of(cuts)("text_key", "row_key"))
        .withColumn("nth", F.row_number().over(order) - 1)
        # One row for each range: their number depends on that of the shards alone.
        .join(F.broadcast(known), "range")
        .withColumn("slot", F.col("before") + F.col("nth"))
    )
    return _public_rows(placed, doc)


def _public_rows(placed: DataFrame, doc: str) -> DataFrame:
    return placed.select(F.col("doc").alias(doc), "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot")


def _splitters(keys: DataFrame, ranges: int) -> pd.DataFrame:
    """The first keys of at least ``ranges`` ranges, none of them overfull unless a single record fills it.

    The driver receives the sample alone, whose size follows from ``ranges``.
    """
    share = 1.0 / ranges
    cuts = pd.DataFrame({"text_key": [FIRST], "row_key": [FIRST]})
    full, rate = keys, DRAWN_PER_RANGE * ranges
    while True:
        found = _quantiles(_drawn(full, rate), share)
        more = pd.concat([cuts, found]).drop_duplicates().sort_values(["text_key", "row_key"], ignore_index=True)
        if len(more) == len(cuts):
            return cuts
        cuts = more
        sizes = _measured(keys, cuts)
        overfull = sizes[(sizes["weight"] > OVERFULL * share) & (sizes["rows"] > 1)]["range"]
        if not len(overfull):
            return cuts
        # These ranges hold a part of the records, so no more draws than before show them more closely.
        part = sizes[sizes["range"].isin(overfull)]["weight"].sum()
        rate = min(4 * rate, DRAWN_PER_RANGE * ranges / part)
        full = keys.where(_range_of(cuts)("text_key", "row_key").isin([int(r) for r in overfull]))


def _drawn(keys: DataFrame, rate: float) -> pd.DataFrame:
    """A sample in which a record stands with a chance of ``rate`` times its weight, and the weight it stands for.

    The draw is a hash of the key: a task that runs again draws the same records.
    """
    chance = F.col("weight") * rate
    draw = (F.xxhash64("row_key", "text_key").bitwiseAND(F.lit(2**52 - 1))) / F.lit(float(2**52))
    return (
        keys.where(draw < chance)
        .select("text_key", "row_key", F.greatest("weight", F.lit(1.0 / rate)).alias("weight"))
        .toPandas()
        .sort_values(["text_key", "row_key"], ignore_index=True)
    )


def _quantiles(sample: pd.DataFrame, share: float) -> pd.DataFrame:
    """A cut after each ``share`` of the sampled weight, moved to the start of a text that is not overfull itself."""
    before = sample["weight"].cumsum() - sample["weight"]
    step = np.floor(before / share)
    cuts = sample[step.diff().fillna(0) > 0][["text_key", "row_key"]]
    of_text = sample.groupby("text_key")["weight"].sum()
    heavy = of_text.index[of_text > share]
    starts = pd.DataFrame({"text_key": pd.concat([cuts["text_key"], pd.Series(heavy, dtype="int64")]), "row_key": FIRST})
    # What follows an overfull text starts a range of its own.
    after = pd.DataFrame({"text_key": heavy[heavy < 2**63 - 1] + 1, "row_key": FIRST})
    return pd.concat([starts, after, cuts[cuts["text_key"].isin(heavy)]]).astype("int64")


def _range_of(cuts: pd.DataFrame) -> Callable:
    """A column function for the number of the range that a key lies in: that of the last cut that is not beyond it."""
    texts = cuts["text_key"].to_numpy(np.int64)
    rows = cuts["row_key"].to_numpy(np.int64)

    def find(text_key: pd.Series, row_key: pd.Series) -> pd.Series:
        t, r = text_key.to_numpy(), row_key.to_numpy()
        low, high = np.searchsorted(texts, t, side="left"), np.searchsorted(texts, t, side="right")
        found = high - 1
        # Only a text that was cut itself has several cuts.
        cut = high - low > 1
        for start, end in set(zip(low[cut], high[cut])):
            here = cut & (low == start)
            found[here] = start + np.searchsorted(rows[start:end], r[here], side="right") - 1
        return pd.Series(found)

    return batched(find, "long")


def _measured(keys: DataFrame, cuts: pd.DataFrame) -> pd.DataFrame:
    """The cuts with the number, rows, bytes and weight of the range that starts at each."""
    found = (
        keys.groupBy(_range_of(cuts)("text_key", "row_key").alias("range"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"), F.sum("weight").alias("weight"))
        .toPandas()
    )
    return cuts.assign(range=np.arange(len(cuts))).merge(found, "left", "range").fillna({"rows": 0, "bytes": 0, "weight": 0})


def _deal(ranges: pd.DataFrame, shards: int) -> pd.DataFrame:
    """The shard of each range and the rows before it there: the largest ranges first, each to the emptiest shard.

    The ranges of one text go to one shard together, unless they would fill too much of it.
    """
    ranges = ranges[ranges["rows"] > 0]
    of_text = ranges.groupby("text_key")["bytes"].transform("sum")
    whole = of_text <= WHOLE_TEXT * ranges["bytes"].sum() / shards
    units = ranges.assign(unit=ranges["range"].where(~whole, ranges.groupby("text_key")["range"].transform("min")))
    units["unit_bytes"] = units.groupby("unit")["bytes"].transform("sum")
    units = units.sort_values(["unit_bytes", "unit", "range"], ascending=[False, True, True])
    filled = [(0, 0, shard) for shard in range(shards)]
    out = []
    for _, unit in units.groupby("unit", sort=False):
        size, rows, shard = heapq.heappop(filled)
        for r in unit.itertuples():
            out.append((int(r.range), shard, rows))
            size, rows = size + int(r.bytes), rows + int(r.rows)
        heapq.heappush(filled, (size, rows, shard))
    return pd.DataFrame(out, columns=["range", "shard", "before"])
