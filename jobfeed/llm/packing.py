"""Best-fit packing: token sequences of a fixed length, filled from whole documents."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from jobfeed.llm.configurations import Layout, pack_lengths
from jobfeed.llm.tokens import token_ids
from jobfeed.session import Scratch

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: Pieces handed to Spark at once.
BATCH_PIECES = 2000
#: Rows up to which the table of ranks is sent to every executor; a row takes 20 bytes.
BROADCAST_ROWS = 200_000


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    text: str = "text",
    doc: str = "doc_id",
    length: int = SEQUENCE_TOKENS,
    end: int = END_OF_DOCUMENT,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Every document's tokens, and the place of each piece in a sequence of at most ``length`` tokens.

    Returns ``doc``, ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``,
    ``ids``, ``sequence_id`` and ``offset``.  ``ids`` holds the token ids as little-endian unsigned
    32-bit numbers, the form that training jobs map into memory.  A document ends with the id ``end`` and is cut only if it is
    longer than a sequence: then all pieces but the first are full.
    The pieces of a sequence follow each other from offset 0 without a gap.

    A null or empty text is a document of the end id alone.  Repeated rows are
    packed as often as they occur.  ``tokenizer`` is the path of a
    ``tokenizer.json`` that every executor can read.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    kind = dict(docs.dtypes)[doc]
    cut = partial(_pieces, tokenizer=tokenizer, size=length, end=end)
    pieces = scratch.keep(
        docs.select(F.col(doc).alias("doc"), F.col(text).alias("text")).mapInPandas(
            cut, f"doc {kind}, piece int, start long, length int, ids binary, task int, nth long"
        )
    )
    # Pieces of one length are interchangeable: those of the first task take the first places for it, and so on.
    counts = scratch.keep(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(pack_lengths(histogram, length))
    earlier = W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    ranks = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if counts.count() <= BROADCAST_ROWS:
        ranks = F.broadcast(ranks)

    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        return _place(places, lengths, ranks)

    placed = F.pandas_udf(place, "sequence_id long, offset long")
    return (
        pieces.join(ranks, ["length", "task"])
        .withColumn("_at", placed("length", F.col("before") + F.col("nth")))
        .select(F.col("doc").alias(doc), "piece", "start", "length", "ids", "_at.sequence_id", "_at.offset")
    )


def _pieces(batches: Iterator[pd.DataFrame], tokenizer: str, size: int, end: int) -> Iterator[pd.DataFrame]:
    """Tokenise and cut documents; number the pieces of each length within the task."""
    task, seen, rows = TaskContext.get().partitionId(), Counter(), []
    names = ["doc", "piece", "start", "length", "ids", "task", "nth"]
    for batch in batches:
        for doc, text in zip(batch["doc"], batch["text"]):
            ids = np.append(token_ids(text, tokenizer) if text else [], end).astype("<u4")
            first = len(ids) % size or size
            for piece, start in enumerate([0, *range(first, len(ids), size)]):
                part = ids[start : start + size if piece else first]
                rows.append((doc, piece, start, len(part), part.tobytes(), task, seen[len(part)]))
                seen[len(part)] += 1
                if len(rows) >= BATCH_PIECES:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
    if rows:
        yield pd.DataFrame(rows, columns=names)


def _places(layout: Layout) -> dict[int, np.ndarray]:
    """For each length, the runs of bins that hold it: pieces placed before the run, pieces in a bin, first bin, offset there."""
    places, placed, first = defaultdict(list), Counter(), 0
    for held, bins in layout:
        offset = 0
        for length, each in held:
            places[length].append((placed[length], each, first, offset))
            placed[length] += each * bins
            offset += each * length
        first += bins
    return {length: np.array(runs, np.int64) for length, runs in places.items()}


def _place(places: dict[int, np.ndarray], lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
    out = np.empty((len(lengths), 2), np.int64)
    for length, rows in lengths.groupby(lengths).indices.items():
        runs, rank = places[length], ranks.to_numpy()[rows]
        run = runs[np.searchsorted(runs[:, 0], rank, side="right") - 1]
        within = rank - run[:, 0]
        out[rows, 0] = run[:, 2] + within // run[:, 1]
        out[rows, 1] = run[:, 3] + within % run[:, 1] * length
    return pd.DataFrame(out, columns=["sequence_id", "offset"])
