"""Finding the same announcement more than once: folded-text matches and near-duplicate clusters.

Near-duplicates use word shingles and the Jaccard similarity of shingle sets.
All pairs above the threshold are found exactly with a prefix-filter
similarity join: shingles are ranked rarest first, and two sets with Jaccard
at least ``t`` lack few of each other's, so they share some of the first ones.
Posts built from the same phrases share those too without being similar.  Bits that count
shingles by parity tell them apart inside the join, so hardly any other pair leaves it.
Identical shingle sets are collapsed first, so a text copied a million
times is one set, not a million-squared pairs.  Clusters are the connected
components of the similarity graph.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobfeed.functions.html import nfc
from jobfeed.functions.text import SPACE_CLASS
from jobfeed.operators.graph import connected_components
from jobfeed.operators.models import FLAG_COLUMNS
from jobfeed.operators.util import feed_of
from jobfeed.session import Scratch

JACCARD_THRESHOLD = 0.8
SHINGLE_WORDS = 3
# Slack for comparisons of small integer ratios against a fractional threshold.
EPSILON = 1e-9
# Sets of so many shingles find similar ones by two shared shingles, others by one.
PAIRED_SIZES = (4, 64)
# Fewer shingles than this count as common; their frequencies are held in every task.
COMMON_SHINGLES = 200_000


def text_key(text: Column | str) -> Column:
    """Cleaned text folded for matching: NFC, lower-cased, every white-space character removed."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.lower(nfc(t)), "[" + SPACE_CLASS + "]", "")


def cross_feed_duplicates(dim: DataFrame) -> DataFrame:
    """Folded texts posted in two or more feeds, with their posts and first and last time."""
    keyed = dim.select(text_key("job_text").alias("text_key"), feed_of().alias("feed"), "timestamp")
    groups = keyed.where(F.col("text_key").isNotNull() & (F.length("text_key") > 0)).groupBy("text_key").agg(
        # A set of a few names, and not a distinct count, which would shuffle the texts once more.
        F.size(F.collect_set("feed")).alias("n_feeds"),
        F.count(F.lit(1)).alias("n_posts"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return groups.where(F.col("n_feeds") >= 2)


def words(text: Column | str) -> Column:
    """The lower-cased text split on runs of white space, empty words dropped."""
    t = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(t), "[" + SPACE_CLASS + "]+"), lambda w: F.length(w) > 0)


def shingles(text: Column | str) -> Column:
    """Distinct runs of three consecutive words of the lower-cased text, as strings.

    A text of fewer than three words has its whole word list as its one
    shingle.  The runs come from zipping the word list with itself shifted by
    one and two.  The list is passed on as the one element of an array, so each text is
    split once and not at every mention of its words.
    """

    def runs(w: Column) -> Column:
        zipped = F.arrays_zip(*[F.slice(w, start, F.greatest(F.size(w), F.lit(1))) for start in (1, 2, 3)])
        full = F.filter(zipped, lambda s: s["2"].isNotNull())
        short = F.array(F.array_join(w, " "))
        return F.when(F.size(w) < SHINGLE_WORDS, short).otherwise(F.transform(full, lambda s: F.concat_ws(" ", s["0"], s["1"], s["2"])))

    return F.array_sort(F.array_distinct(F.transform(F.array(words(text)), runs)[0]))


def posts_with_text(dim: DataFrame) -> DataFrame:
    """One row per job id with a non-null text: its greatest text."""
    return dim.where(F.col("job_text").isNotNull()).groupBy("job_id").agg(F.max("job_text").alias("text"))


def shingle_sets(posts: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """(members, sets): each post's set id, and one row per distinct shingle set with its least job id.

    Shingles are held as 64-bit hashes, a third of their text, and a set's id is the hash of
    those.  Both are stored: shingling every text once is the expensive step.
    """
    hashes = F.transform(shingles("text"), lambda s: F.xxhash64(s))
    stored = scratch.keep(posts.select("job_id", hashes.alias("shingles")))
    hashed = stored.withColumn("set_id", F.xxhash64("shingles"))
    sets = hashed.groupBy("set_id").agg(F.min("job_id").alias("first_id"), F.any_value("shingles").alias("shingles"))
    members, sets = scratch.keep(hashed.select("job_id", "set_id")), scratch.keep(sets)
    scratch.drop(stored)
    return members, sets


def _parity(shingle_hashes: Column, shift: int) -> Column:
    """64 bits, each the parity of the number of shingles that fall on it."""
    bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, shift).bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate(shingle_hashes, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(bit(h)))


def shingle_frequencies(sets: DataFrame, scratch: Scratch) -> tuple[DataFrame, list]:
    """(shared, common): how many sets hold each shingle that several do, and the rows of those that very many do."""
    tokens = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("df"))
    shared = scratch.keep(tokens.where("df > 1"))
    total = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    is_common = F.col("df") > total / COMMON_SHINGLES
    # Fewer than COMMON_SHINGLES can be that frequent, whatever the number of sets.
    return shared.where(~is_common), shared.where(is_common).collect()


def _common_last(common: list):
    """A function on Arrow batches of sets: the frequencies of common shingles, which go last, by frequency; others get 0."""
    known = np.array(sorted((r["shingle"], r["df"]) for r in common), np.int64).reshape(-1, 2)

    def arrange(batches):
        for batch in batches:
            lists = batch.column("shingles")
            sizes, held = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
            df = np.zeros(len(held), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known[:, 0], held), len(known) - 1)
                df = np.where(known[at, 0] == held, known[at, 1], 0)
            order = np.lexsort((held, df, np.repeat(np.arange(len(sizes)), sizes)))
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            columns = [pa.ListArray.from_arrays(ends, pa.array(values[order])) for values in (held, df)]
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), *columns], ["set_id", "shingles", "dfs"])

    return arrange


def set_profiles(sets: DataFrame, scratch: Scratch, threshold: float) -> DataFrame:
    """What it takes to find the sets similar to each one: its size, parity bits and rarest shingles.

    With its shingles ordered rarest first, a set has few that a similar set lacks: at most ``spare``,
    or ``fewer`` if the other set is no smaller.  ``rare`` holds the shingles up to there that other
    sets have too, with their places; ``met`` is how often sets hold them.  Sets without any are left out.

    Most shingles of a text are common ones.  Every task knows how frequent those are, so only the
    others are shuffled to find that out.
    """
    shared, common = shingle_frequencies(sets, scratch)
    arranged = sets.select("set_id", "shingles").mapInArrow(_common_last(common), "set_id long, shingles array<long>, dfs array<long>")
    size = F.size("shingles")
    # A tolerance keeps rounding from lowering a bound; a higher one only adds candidates.
    least_size = F.ceil(size * F.lit(threshold) - F.lit(EPSILON)).cast("int")
    fewer = size - F.ceil(size * F.lit(2 * threshold / (1 + threshold)) - F.lit(EPSILON)).cast("int")
    n_others = F.size(F.filter("dfs", lambda df: df == 0))
    others = arranged.select("set_id", F.explode(F.slice("shingles", F.lit(1), n_others)).alias("shingle"))
    found = others.join(shared, "shingle").groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("df", "shingle"))).alias("found"))
    measured = arranged.select(
        "set_id", size.alias("size"), least_size.alias("least_size"), fewer.alias("fewer"),
        _parity(F.col("shingles"), 3).alias("bits"),
        _parity(F.col("shingles"), 23).alias("more_bits"),
        n_others.alias("n_others"),
        *[
            F.slice(c, n_others + 1, F.greatest(size - least_size + 2, F.lit(0))).alias(f"common_{c}")
            for c in ("dfs", "shingles")
        ],
    )
    common_ones = F.transform(F.arrays_zip("common_dfs", "common_shingles"), lambda s: F.struct(s["common_dfs"].alias("df"), s["common_shingles"].alias("shingle")))
    alone = F.col("n_others") - F.coalesce(F.size("found"), F.lit(0))
    span = F.col("size") - F.col("least_size") + 2
    start = F.slice("order", F.lit(1), F.greatest(span - F.col("alone"), F.lit(0)))
    profiles = (
        measured.join(found, "set_id", "left")
        .withColumn("alone", alone)
        .withColumn("order", F.when(F.col("found").isNull(), common_ones).otherwise(F.concat("found", common_ones)))
        .withColumn("start", start)
    )
    placed = F.transform("start", lambda s, at: F.struct((at + F.col("alone")).alias("at"), s["df"].alias("df"), s["shingle"].alias("shingle")))
    met = F.aggregate("start", F.least("alone", span).cast("long"), lambda total, s: total + s["df"])
    return profiles.where(F.size("start") > 0).select(
        "set_id", "size", "least_size", "fewer", "bits", "more_bits", met.alias("met"), placed.alias("rare")
    )


def with_keys(profiles: DataFrame) -> DataFrame:
    """The profiles once per ``key``; similar sets have one in common.

    The first two shingles that both sets have are among the rarest of each, so every two of those
    are a key; of long sets, which have many such pairs, every single one is.  ``as_smaller`` marks
    the keys by which a set is found by sets of at least its size.
    """
    low, high = PAIRED_SIZES
    none = F.slice("rare", 1, 0)
    # A set looks for smaller ones by the kinds of key that those have.
    by_two = F.when((F.col("size") >= low) & (F.col("least_size") <= high), F.slice("rare", F.col("_i") + 2, F.size("rare")))
    by_one = F.when(
        ((F.col("least_size") < low) | (F.col("size") > high)) & (F.col("_s.at") <= F.col("size") - F.col("least_size")),
        F.array(F.lit(None).cast(profiles.schema["rare"].dataType.elementType)),
    )
    others = F.concat(by_two.otherwise(none), by_one.otherwise(none))
    keyed = profiles.select("*", F.posexplode("rare").alias("_i", "_s")).select("*", F.explode(others).alias("_t"))
    paired, alone = F.col("size").between(low, high), F.col("_t").isNull()
    return keyed.select(
        *[c for c in profiles.columns if c not in ("least_size", "fewer", "rare")],
        F.when(alone, F.col("_s.shingle")).otherwise(F.xxhash64("_s.shingle", "_t.shingle")).alias("key"),
        F.when(alone, ~paired & (F.col("_s.at") <= F.col("fewer")))
        .otherwise(paired & (F.col("_t.at") <= F.col("fewer") + 1)).alias("as_smaller"),
    )


def _may_be_similar(a: str, b: str, threshold: float) -> Column:
    """Whether two sets can be similar, by their sizes and by how many parities differ: no more than shingles do."""
    differing = F.greatest(*[F.bit_count(F.col(f"{a}.{bits}").bitwiseXOR(F.col(f"{b}.{bits}"))) for bits in ("bits", "more_bits")])
    smaller, larger = (f(f"{a}.size", f"{b}.size") for f in (F.least, F.greatest))
    both = F.col(f"{a}.size") + F.col(f"{b}.size")
    return (smaller + F.lit(EPSILON) >= larger * F.lit(threshold)) & (
        differing <= both * F.lit((1 - threshold) / (1 + threshold)) + F.lit(EPSILON)
    )


def _is_smaller(a: str, b: str) -> Column:
    """Whether set ``a`` comes before ``b`` by size, then id."""
    return F.struct(f"{a}.size", f"{a}.set_id") < F.struct(f"{b}.size", f"{b}.set_id")


def _pair(a: str, b: str) -> tuple[Column, Column]:
    ids = F.col(f"{a}.set_id"), F.col(f"{b}.set_id")
    return F.least(*ids).alias("set_a"), F.greatest(*ids).alias("set_b")


def _scored(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The candidates (set_a, set_b) with Jaccard at least ``threshold``, computed from their shingles."""
    sa = sets.select(F.col("set_id").alias("set_a"), F.col("shingles").alias("sh_a"))
    sb = sets.select(F.col("set_id").alias("set_b"), F.col("shingles").alias("sh_b"))
    common = F.size(F.array_intersect("sh_a", "sh_b"))
    scored = candidates.join(sa, "set_a").join(sb, "set_b").select(
        "set_a", "set_b", common.alias("common"), (F.size("sh_a") + F.size("sh_b") - common).alias("union")
    )
    kept = scored.where(F.col("common") + F.lit(EPSILON) >= F.col("union") * F.lit(threshold))
    return kept.select("set_a", "set_b", (F.col("common") / F.col("union")).alias("jaccard"))


def similar_set_pairs(sets: DataFrame, scratch: Scratch, threshold: float = JACCARD_THRESHOLD) -> DataFrame:
    """Every pair of distinct shingle sets with Jaccard at least ``threshold`` (set_a < set_b), exactly."""
    profiles = scratch.keep(set_profiles(sets, scratch, threshold))
    keyed = with_keys(profiles)
    a, b = keyed.where("as_smaller").alias("a"), keyed.alias("b")
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & _is_smaller("a", "b") & _may_be_similar("a", "b", threshold))
    return _scored(scratch.keep(met.select(*_pair("a", "b")).distinct()), sets, threshold)


def similar_set_components(sets: DataFrame, scratch: Scratch, threshold: float = JACCARD_THRESHOLD) -> DataFrame:
    """(set_id, component): the sets that have a similar one, and the least set that chains of similar sets reach.

    Thousands of variants of one text are all similar, so not all pairs are made.  Each set is
    first compared with the most typical set of each of its keys.  Only sets that
    this left apart are then compared with the others that share a key with them.
    """
    profiles = scratch.keep(set_profiles(sets, scratch, threshold))
    about = ["set_id", "size", "bits", "more_bits"]
    keyed = with_keys(profiles)
    hub = F.max(F.struct("met", *about)).alias("hub")
    hubs = scratch.keep(keyed.groupBy("key").agg(hub, F.count(F.lit(1)).alias("n")).where("n > 1").select("key", *[f"hub.{c}" for c in about]))
    same_key = F.col("a.key") == F.col("b.key")
    stars = keyed.alias("a").join(hubs.alias("b"), same_key & (F.col("a.set_id") != F.col("b.set_id")) & _may_be_similar("a", "b", threshold))
    candidates = scratch.keep(stars.select(*_pair("a", "b")).distinct())
    first = scratch.keep(_scored(candidates, sets, threshold).select("set_a", "set_b"))
    components = connected_components(first, scratch).withColumnRenamed("vertex", "set_id")

    part = F.coalesce("component", "set_id")
    hub_parts = hubs.join(components, "set_id", "left").select("key", part.alias("hub_part"))
    placed = with_keys(profiles.join(components, "set_id", "left").withColumn("part", part).drop("component", "met")).join(hub_parts, "key")
    a, b = placed.where("part != hub_part").alias("a"), placed.alias("b")
    finds = F.when(_is_smaller("a", "b"), F.col("a.as_smaller")).otherwise(F.col("b.as_smaller"))
    apart = a.join(b, same_key & (F.col("a.part") != F.col("b.part")) & finds & _may_be_similar("a", "b", threshold))
    candidates = scratch.keep(apart.select(*_pair("a", "b")).distinct())
    second = scratch.keep(_scored(candidates, sets, threshold).select("set_a", "set_b"))
    if second.isEmpty():
        return components
    return connected_components(first.unionByName(second), scratch).withColumnRenamed("vertex", "set_id")


def duplicate_clusters(dim: DataFrame, threshold: float = JACCARD_THRESHOLD) -> DataFrame:
    """Posts in clusters of two or more near-duplicates, with the cluster id and size."""
    scratch = Scratch(dim.sparkSession)
    members, sets = shingle_sets(posts_with_text(dim), scratch)
    # Only sets with a link are in the component table; any other set is its own cluster.
    components = similar_set_components(sets, scratch, threshold)
    clustered = members.join(components, "set_id", "left").select("job_id", F.coalesce("component", "set_id").alias("label"))
    clusters = clustered.groupBy("label").agg(F.min("job_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(clusters.where(F.col("cluster_size") >= 2), "label").select("job_id", "cluster_id", "cluster_size")


def near_duplicate_pairs(dim: DataFrame, threshold: float = JACCARD_THRESHOLD) -> DataFrame:
    """Pairs of posts whose shingle sets have Jaccard at least ``threshold``.

    Posts with identical shingle sets are listed as a pair with their set's
    representative (the least job id), not as all pairs among them; distinct
    sets above the threshold are listed through their representatives.
    """
    scratch = Scratch(dim.sparkSession)
    members, sets = shingle_sets(posts_with_text(dim), scratch)
    first = sets.select("set_id", "first_id")
    identical = members.join(first, "set_id").where(F.col("job_id") != F.col("first_id")).select(
        F.col("first_id").alias("job_id_a"), F.col("job_id").alias("job_id_b"), F.lit(1.0).alias("jaccard")
    )
    named = similar_set_pairs(sets, scratch, threshold)
    for side in ("a", "b"):
        named = named.join(first.toDF(f"set_{side}", f"first_{side}"), f"set_{side}")
    similar = named.select(
        F.least("first_a", "first_b").alias("job_id_a"), F.greatest("first_a", "first_b").alias("job_id_b"), "jaccard"
    )
    return identical.unionByName(similar)


def unique_announcements(dim: DataFrame, threshold: float = JACCARD_THRESHOLD) -> DataFrame:
    """One row per announcement: a cluster of near-duplicate posts, or a post that is in none.

    Shows the latest wording, every flag that any copy has, the feeds it appeared in and for how
    long.  All columns are combining aggregates, so a much-copied announcement never meets in one task.
    """
    posts = dim.where(F.col("job_text").isNotNull())
    latest = F.max(F.struct("timestamp", "job_id", "job_text"))
    known = posts.join(duplicate_clusters(dim, threshold).select("job_id", "cluster_id"), "job_id", "left")
    return (
        known.groupBy(F.coalesce("cluster_id", "job_id").alias("announcement_id"))
        .agg(
            latest.alias("latest"),
            F.count_distinct("job_id").alias("n_posts"),
            *[F.max(flag).alias(flag) for flag in FLAG_COLUMNS],
            F.array_sort(F.collect_set("source")).alias("sources"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .select("announcement_id", "latest.job_text", "n_posts", *FLAG_COLUMNS, "sources", "first_seen", "last_seen")
    )
