"""N-gram Jaccard join: texts whose sets of word shingles are alike, with Bayesian pruning of candidates.

Texts with the same shingle set are one set.  Sets that agree in a band of
MinHash values are candidates.  Their sketches are compared 64 bits at a time,
and a pair is dropped as soon as the probability that it reaches the threshold,
given the bits seen, falls below a tolerance.  The rest is verified exactly.

A band that thousands of near copies share would give millions of pairs.  So
each set is first compared with the most typical set of each of its bands
only.  Then only those that this did not connect are compared with the others
in their bands.  No connection is lost, and the pairs stay in proportion to the texts.

All similar pairs of a set lie within its group.  They are counted there exactly, in
blocks of bounded size, and only the counts leave a block, never the pairs.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobfeed.llm.shingles import HASHES, PARITY_BITS, parity, shingle_hashes, signature
from jobfeed.llm.text import WORD, batched, keeps_all_columns, row_key
from jobfeed.operators.graph import connected_components
from jobfeed.session import Scratch

SIMILARITY = 0.8
#: A candidate is dropped when it is less likely than this to reach the threshold.
TOLERANCE = 1e-6
#: Sets of one group, and shingles in them, that a task compares at once; larger groups are split into parts that meet in pairs.
PART = 2000
PART_SHINGLES = 2_000_000
#: A text with more than one in so many rows has its copies dealt to so many parts.
COPY_PARTS = 200
#: Shingles whose holders are compared at once.
_COLUMNS = 4096
_ADDED = ("group_id", "n_links", "group_key")


def most_differing_bits(similarity: float, tolerance: float) -> list[int]:
    """For 64, 128, ... bits seen, how many may differ before a pair is dropped.

    Two sets of similarity s agree in a bit with probability (1 + s) / 2.  Every
    similarity is taken as equally likely beforehand.
    """
    s = np.linspace(0, 1, 4001)[1:-1]
    limits = []
    for seen in range(64, HASHES + 1, 64):
        differing = np.arange(seen + 1)[:, None]
        log = (seen - differing) * np.log((1 + s) / 2) + differing * np.log((1 - s) / 2)
        weight = np.exp(log - log.max(1, keepdims=True))
        likely = weight[:, s >= similarity].sum(1) / weight.sum(1)
        limits.append(int(np.flatnonzero(likely >= tolerance).max()))
    return limits


def _may_reach(a: str, b: str, similarity: float, tolerance: float) -> Column:
    """Whether two sketches leave a pair likely enough, with one comparison for every 64 bits."""
    apart = [F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(HASHES // 64)]
    limits = most_differing_bits(similarity, tolerance)
    return reduce(lambda x, y: x & y, [reduce(add, apart[: k + 1]) <= n for k, n in enumerate(limits)])


def _sign(texts: pd.Series) -> pd.DataFrame:
    found = [signature(s) if len(s) else (None, None, None) for s in map(shingle_hashes, texts)]
    # As objects first: next to a null, pandas would turn the 64-bit numbers into floats and round them.
    return pd.DataFrame(found, columns=["node", "bands", "sketch"], index=texts.index, dtype=object).astype({"node": "Int64"})


def _few_enough_differ(similarity: float) -> Column:
    """False only where sets a and b surely have too many shingles that the other lacks."""
    least = reduce(add, [F.bit_count(F.col("parity_a")[k].bitwiseXOR(F.col("parity_b")[k])) for k in range(PARITY_BITS // 64)])
    return least <= (F.col("size_a") + F.col("size_b")) * F.lit((1 - similarity) / (1 + similarity)) + F.lit(1e-9)


def _shingles(texts: pd.Series) -> pd.DataFrame:
    found = [(s.astype(np.int64), parity(s)) for s in map(shingle_hashes, texts)]
    return pd.DataFrame(found, columns=["shingles", "parity"], index=texts.index)


@keeps_all_columns
def group_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc: str = "doc_id",
    similarity: float = SIMILARITY,
    tolerance: float = TOLERANCE,
    scratch: Scratch | None = None,
) -> DataFrame:
    """``docs`` with ``group_id``, ``n_links`` and ``group_key``.

    Documents are in one group if a chain of texts connects them in which each
    next one has at least the given Jaccard similarity.  ``group_id`` is the least
    ``doc`` of the group, ``n_links`` the number of other shingle sets in the group that have at
    least the given similarity with the document's, and ``group_key`` a number that only this group has.

    A null or empty text, or one without a word, is like no other: its group is
    itself and its key null.  Repeated rows are in one group.  Columns of
    ``docs`` with these three names are replaced.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    given = docs.drop(*_ADDED).withColumn("_text_key", row_key(text))
    texts = given.select("_text_key", F.col(text).alias("text"))
    groups, components, shingled = _groups_of_texts(texts, similarity, tolerance, scratch)
    counts = scratch.keep(_count_links(components, shingled, similarity)).select("node", "n_links")
    copies = scratch.keep(given.groupBy("_text_key").agg(F.min(doc).alias("least"), F.count(F.lit(1)).alias("copies")))
    known = groups.join(copies, "_text_key").join(counts, "node", "left")
    ids = known.groupBy("group_key").agg(F.min("least").alias("group_id"))
    labels = known.join(ids, "group_key").select("_text_key", *_ADDED)
    return (
        _join_copies(given, labels, copies, doc)
        .withColumn("group_id", F.when(F.col("group_key").isNull(), F.col(doc)).otherwise(F.col("group_id")))
        .withColumn("n_links", F.coalesce("n_links", F.lit(0).cast("long")))
        .select(*[F.col(f"`{c}`") for c in docs.columns if c not in _ADDED], *_ADDED)
    )


@keeps_all_columns
def drop_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc: str = "doc_id",
    similarity: float = SIMILARITY,
    tolerance: float = TOLERANCE,
    scratch: Scratch | None = None,
) -> DataFrame:
    """One row of each group that ``group_near_duplicates`` finds: one with the least ``doc``, null if it has no other.

    Every row with a null or empty text, or one without a word, stays.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    given = docs.withColumn("_text_key", row_key(text)).withColumn("_row_key", row_key(doc, text))
    groups, _, _ = _groups_of_texts(given.select("_text_key", F.col(text).alias("text")), similarity, tolerance, scratch)
    least = F.min(F.struct(F.col(doc).isNull(), F.col(doc), "_row_key")).alias("least")
    first = given.groupBy("_text_key").agg(least).join(groups, "_text_key").groupBy("group_key").agg(F.min("least").alias("least"))
    chosen = scratch.keep(first.select("least._row_key"))
    kept = given.join(chosen, "_row_key", "left_semi").dropDuplicates(["_row_key"])
    wordless = given.where(~F.coalesce(F.col(text).rlike(WORD), F.lit(False)))
    return kept.unionByName(wordless).select(*[F.col(f"`{c}`") for c in docs.columns])


def _groups_of_texts(
    texts: DataFrame, similarity: float, tolerance: float, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(_text_key, node, group_key) of every text with a word, (node, component) of the sets with links, and the sets' shingles."""
    sign = batched(_sign, "node long, bands array<long>, sketch array<long>")
    signed = scratch.keep(texts.select("_text_key", sign("text").alias("s")).select("_text_key", "s.*").where("node is not null"))
    sets = scratch.keep(signed.dropDuplicates(["node"]).select("node", "bands", "sketch"))
    links, shingled = _find_links(texts, signed, sets, similarity, tolerance, scratch)
    components = connected_components(links, scratch).withColumnRenamed("vertex", "node")
    different = signed.groupBy("_text_key").agg(F.min("node").alias("node"))
    groups = different.join(components, "node", "left").select("_text_key", "node", F.coalesce("component", "node").alias("group_key"))
    return scratch.keep(groups), components, shingled


def _join_copies(given: DataFrame, labels: DataFrame, copies: DataFrame, doc: str) -> DataFrame:
    """``given`` with the labels of its texts; the copies of a text that makes up much of the table go to many tasks."""
    total = copies.agg(F.sum("copies")).first()[0] or 0
    # Fewer than COPY_PARTS texts can have more than this share of the rows, so they fit on every executor.
    often = copies.where(F.col("copies") > total / COPY_PARTS).select("_text_key", F.lit(COPY_PARTS).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = given.join(F.broadcast(often), "_text_key", "left").withColumn("_part", F.pmod(row_key(doc), parts).cast("int")).drop("parts")
    spread = labels.join(F.broadcast(often), "_text_key", "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.join(spread.drop("parts"), ["_text_key", "_part"], "left").drop("_text_key", "_part")


def _find_links(
    texts: DataFrame, signed: DataFrame, sets: DataFrame, similarity: float, tolerance: float, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Verified links (a, b) that connect all sets which links of any kind connect, and the shingles of these sets."""
    banded = sets.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowd = scratch.keep(banded.join(shared, "band"))
    shingled = _shingled(texts, signed, crowd.select("node").distinct(), scratch)
    # The set that shares its bands with the most others is the most typical one.
    typical = crowd.groupBy("node").agg(F.sum("n").alias("met"))
    hubs = scratch.keep(
        crowd.join(typical, "node").groupBy("band").agg(F.max(F.struct("met", "node")).alias("m")).select("band", F.col("m.node").alias("hub"))
    )
    sketches = sets.select("node", "sketch")
    may_reach = _may_reach("sketch_a", "sketch_b", similarity, tolerance)
    stars = (
        crowd.join(hubs, "band")
        .where("node != hub")
        .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
        .distinct()
        .join(sketches.toDF("a", "sketch_a"), "a")
        .join(sketches.toDF("b", "sketch_b"), "b")
        .where(may_reach)
        .select("a", "b")
    )
    first = _verified(stars, shingled, similarity, scratch)

    components = connected_components(first, scratch)
    placed = crowd.join(components.withColumnRenamed("vertex", "node"), "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("part")
    )
    hub_parts = placed.join(hubs, (placed["band"] == hubs["band"]) & (placed["node"] == hubs["hub"])).select(
        hubs["band"], "hub", F.col("part").alias("hub_part")
    )
    placed = placed.join(hub_parts, "band")
    strays = placed.where("part != hub_part").select("band").distinct()
    contested = scratch.keep(placed.join(strays, "band", "left_semi"))
    described = contested.join(sketches, "node").join(_common_shingles(contested, shingled), "node")
    columns = ("node", "part", "sketch", "parity", "size", "common")
    side = lambda rows, name: rows.select("band", *[F.col(c).alias(f"{c}_{name}") for c in columns])
    # No more shingles can be common to both than either has in common with any set here.
    common = F.least("common_a", "common_b")
    enough = common >= (F.col("size_a") + F.col("size_b") - common) * F.lit(similarity) - F.lit(1e-9)
    second = (
        side(described.where("part != hub_part"), "a")
        .join(side(described.where("node != hub"), "b"), "band")
        .where((F.col("part_a") != F.col("part_b")) & enough & may_reach & _few_enough_differ(similarity))
        .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
        .distinct()
    )
    return scratch.keep(first.unionByName(_verified(second, shingled, similarity, scratch))), shingled


def _count_links(components: DataFrame, shingled: DataFrame, similarity: float) -> DataFrame:
    """(node, component, n_links): with how many other sets of its component each set is similar enough."""
    members = components.join(shingled.select("node", "shingles"), "node")
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / PART, F.sum(F.size("shingles")) / PART_SHINGLES)).cast("int")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("n"), parts.alias("parts"))
    # What connects two sets is one link.
    pairs = components.join(sizes.where("n = 2"), "component").select("node", "component", F.lit(1).cast("long").alias("n_links"))
    meeting = (
        members.join(sizes.where("n > 2"), "component")
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("component", "node", "shingles", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )

    def count(block: pd.DataFrame) -> pd.DataFrame:
        return _block_counts(block, similarity)

    counted = meeting.groupBy("component", "low", "high").applyInPandas(count, "node long, component long, n long")
    return pairs.unionByName(counted.groupBy("node", "component").agg(F.sum("n").alias("n_links")))


def _block_counts(block: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """How many sets of the other part, or of the only one, each set of a block is similar enough to."""
    second = (block["part"] != block["low"]).to_numpy()
    order = np.argsort(second, kind="stable")
    sets = [block["shingles"].iat[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    rows = int((~second).sum())
    start = rows if block["low"].iat[0] != block["high"].iat[0] else 0
    common = _common_counts(sets, sizes, rows, start)
    linked = common >= (sizes[:rows, None] + sizes[start:] - common) * similarity - 1e-9
    if not start:
        linked = np.triu(linked, 1)
    counts = np.zeros(len(sets), np.int64)
    counts[:rows] += linked.sum(1)
    counts[start:] += linked.sum(0)
    return pd.DataFrame({"node": block["node"].to_numpy()[order], "component": block["component"].to_numpy(), "n": counts})


def _common_counts(sets: list[np.ndarray], sizes: np.ndarray, rows: int, start: int) -> np.ndarray:
    """How many shingles each of the first ``rows`` sets shares with each set from ``start`` on; of two sets in both, the earlier is the row.

    Shingles that many sets hold are counted by matrix products, the others
    by going through their pairs of holders, so neither kind can take long.
    """
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    holders = np.bincount(shingle)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = np.zeros((rows, len(sets) - start), np.float32)
    many = max(2, len(sets) // 16)

    often = np.flatnonzero(holders > many)
    place = np.full(len(holders), -1)
    place[often] = np.arange(len(often))
    at = place[shingle]
    for first in range(0, len(often), _COLUMNS):
        some = (at >= first) & (at < first + _COLUMNS)
        holds = np.zeros((len(sets), min(_COLUMNS, len(often) - first)), np.float32)
        holds[owner[some], at[some] - first] = 1
        common += holds[:rows] @ holds[start:].T

    some = np.flatnonzero((holders[shingle] > 1) & (holders[shingle] <= many))
    some = some[np.argsort(shingle[some], kind="stable")]
    shingle, owner = shingle[some], owner[some]
    for apart in range(1, many):
        same = np.flatnonzero(shingle[apart:] == shingle[:-apart])
        if not len(same):
            break
        a, b = owner[same], owner[same + apart]
        met = (a < rows) & (b >= start)
        np.add.at(common, (a[met], b[met] - start), 1)
    return common


def _shingled(texts: DataFrame, signed: DataFrame, nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, shingles, parity) of some sets, each read from one of its texts."""
    chosen = signed.join(nodes, "node").groupBy("node").agg(F.min("_text_key").alias("_text_key"))
    # The nodes grow with the texts, so they are never worth sending to every executor.
    found = texts.join(scratch.keep(chosen).hint("merge"), "_text_key").dropDuplicates(["node"])
    shingles = batched(_shingles, "shingles array<long>, parity array<long>")
    return scratch.keep(found.select("node", shingles("text").alias("s")).select("node", "s.*"))


def _common_shingles(contested: DataFrame, shingled: DataFrame) -> DataFrame:
    """(node, parity, size, common): each set's size, and how many of its shingles another of these sets has too."""
    members = shingled.join(contested.select("node").distinct(), "node")
    counted = members.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
    alone = counted.agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("node")).where("n = 1")
    own = alone.groupBy("node").agg(F.count(F.lit(1)).alias("own"))
    size = F.size("shingles")
    return members.join(own, "node", "left").select(
        "node", "parity", size.alias("size"), (size - F.coalesce("own", F.lit(0))).alias("common")
    )


def _verified(pairs: DataFrame, shingled: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """The pairs whose shingle sets have at least the given Jaccard similarity."""
    sets = shingled.select("node", "shingles")
    compared = scratch.keep(pairs).join(sets.toDF("a", "s_a"), "a").join(sets.toDF("b", "s_b"), "b")
    common = F.size(F.array_intersect("s_a", "s_b"))
    union = F.size("s_a") + F.size("s_b") - common
    return scratch.keep(compared.where(common >= union * F.lit(similarity) - F.lit(1e-9)).select("a", "b"))
