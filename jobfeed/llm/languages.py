"""Language ID: the language family first, then linear support vector machines between the languages within it.

Closely related languages share most of their letter sequences, so the models
that tell them apart are trained on those languages only.  A text is read
whole, as hashed counts of its letter sequences of length one to three.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobfeed.llm.text import batched, keeps_all_columns

#: Families of languages; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "la"),
    "slavic": ("ru", "uk", "be", "bg", "mk", "sr", "hr", "bs", "sl", "cs", "sk", "pl"),
    "baltic": ("lt", "lv"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indic": ("hi", "mr", "ne", "bn", "gu", "pa", "ur"),
    "semitic": ("ar", "he", "mt"),
    "malayic": ("id", "ms", "jv", "tl"),
}
UNDETERMINED = "und"
#: Training texts taken in all, shared evenly among the languages; the model is fitted on Spark's driver.
TRAINING_TEXTS = 3000
FEATURE_BITS = 11
#: Characters of a text read at once.
CHUNK = 1 << 20
#: Texts whose features are held at once.
BLOCK_TEXTS = 256
_RESULT = "language string, score double"


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def features(text: str) -> np.ndarray | None:
    """Hashed counts of letter sequences with unit length; null if the text has no letter.

    Anything that is no letter counts as a space, and runs of spaces as one.
    """
    counts = np.zeros(1 << FEATURE_BITS)
    any_letter = False
    for start in range(0, len(text), CHUNK):
        part = text[max(0, start - 2) : start + CHUNK].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        letter = _letters()[codes]
        if not letter.any():
            continue
        any_letter = True
        codes = np.where(letter, codes, np.uint32(32))
        spaced = np.empty(len(codes), bool)
        spaced[0], spaced[1:] = True, letter[1:] | letter[:-1]
        codes = np.concatenate([[32], codes[spaced], [32]]).astype(np.uint32)
        mixed = codes * np.uint32(0x9E3779B1)
        for _ in range(3):
            counts += np.bincount(mixed >> np.uint32(32 - FEATURE_BITS), minlength=len(counts))
            if len(mixed) < 2:
                break
            mixed = (mixed[:-1] ^ (mixed[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[len(codes) - len(mixed) + 1 :] * np.uint32(0x9E3779B1)
    if not any_letter:
        return None
    counts = np.sqrt(counts)
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def fit_svm(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, passes: int = 15) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by dual coordinate descent."""
    y, weights, dual = np.where(positive, 1.0, -1.0), np.zeros(x.shape[1]), np.zeros(len(x))
    norm, order = (x.astype(float) ** 2).sum(1) + 0.5 / cost, np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            gradient = y[i] * (x[i] @ weights) - 1 + dual[i] * 0.5 / cost
            change = max(dual[i] - gradient / norm[i], 0.0) - dual[i]
            if change:
                dual[i] += change
                weights += change * y[i] * x[i]
    return weights.astype(np.float32)


@dataclass
class OneVersusOne:
    """A classifier for each pair of labels; the label that wins most of its pairs is the answer."""

    labels: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> OneVersusOne:
        labels = sorted(set(y))
        pairs = [fit_svm(x[np.isin(y, p)], y[np.isin(y, p)] == p[0]) for p in combinations(labels, 2)]
        return cls(labels, np.array(pairs, np.float32).reshape(len(pairs), x.shape[1]))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The label of each row, and how sure it is: the logistic value of its least margin, from 0 to 1."""
        margins = x @ self.weights.T
        ahead = np.full((len(x), len(self.labels), len(self.labels)), np.inf)
        for k, (i, j) in enumerate(combinations(range(len(self.labels)), 2)):
            ahead[:, i, j], ahead[:, j, i] = margins[:, k], -margins[:, k]
        diagonal = np.arange(len(self.labels))
        wins = (ahead > 0).sum(2) + np.tanh(np.where(np.isinf(ahead), 0, ahead).sum(2)) / 2
        best = wins.argmax(1)
        least = ahead[np.arange(len(x)), best].min(1) if len(diagonal) > 1 else np.full(len(x), np.inf)
        return np.array(self.labels, object)[best], 1 / (1 + np.exp(-4 * least))


@dataclass
class LanguageModel:
    """A model between families, and one between the languages of each family."""

    families: OneVersusOne
    languages: dict[str, OneVersusOne]

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """The language and score of each text, a block of texts at a time so that memory stays small."""
        blocks = [self._predict(texts.iloc[at : at + BLOCK_TEXTS]) for at in range(0, max(1, len(texts)), BLOCK_TEXTS)]
        return pd.concat(blocks)

    def _predict(self, texts: pd.Series) -> pd.DataFrame:
        found = [features(t) if t else None for t in texts]
        out = pd.DataFrame({"language": UNDETERMINED, "score": 0.0}, index=texts.index)
        known = np.array([f is not None for f in found], bool)
        if known.any():
            x = np.array([f for f in found if f is not None])
            family, sure = self.families.predict(x)
            language = np.empty(len(x), object)
            for name in set(family):
                rows = family == name
                language[rows], within = self.languages[name].predict(x[rows])
                sure[rows] *= within
            out.loc[known, "language"], out.loc[known, "score"] = language, sure
        return out


def train_languages(
    labelled: DataFrame, text: str = "text", language: str = "lang", families: dict = FAMILIES, training_texts: int = TRAINING_TEXTS
) -> LanguageModel | None:
    """Fit a model on a sample of about ``training_texts`` distinct labelled texts, as many for each language.

    The sample is taken by a hash of the text, so the same texts give the same
    model.  Rows with a null text or language are left out; without any other row there
    is no model.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("language"), F.xxhash64(F.col(text), F.lit(7)).alias("h")
    )
    sizes = {r[0]: r[1] for r in known.groupBy("language").agg(F.approx_count_distinct("h")).collect()}
    if not sizes:
        return None
    each, steps = training_texts / len(sizes), 1 << 20
    share = F.create_map(*[F.lit(v) for name, n in sizes.items() for v in (name, int(steps * min(1.0, each / n)))])
    sample = known.where(F.pmod("h", F.lit(steps)) < share[F.col("language")]).dropDuplicates(["h", "language"])
    rows = sample.select("language", "h", _packed_features("text").alias("x")).where("x is not null").toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["language", "h"])
    x, y = np.array([np.frombuffer(b, np.float32) for b in rows["x"]]), rows["language"].to_numpy(object)
    family_of = {name: family for family, names in families.items() for name in names}
    family = np.array([family_of.get(name, name) for name in y], object)
    within = {f: OneVersusOne.fit(x[family == f], y[family == f]) for f in set(family)}
    return LanguageModel(OneVersusOne.fit(x, family), within)


def _packed_features(text: str) -> Column:
    def pack(texts: pd.Series) -> pd.Series:
        found = (features(t) for t in texts)
        return pd.Series([None if f is None else f.tobytes() for f in found], texts.index, object)

    return batched(pack, "binary")(text)


@keeps_all_columns
def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``language`` and ``score``, from 0 to 1.

    A text that is null, empty or without a letter has the language ``und`` and score
    0, and so has every text if there is no model.  Repeated rows get the same
    result.  Columns of ``docs`` with these two names are replaced.
    """
    kept = docs.drop("language", "score")
    if model is None:
        return kept.withColumn("language", F.lit(UNDETERMINED)).withColumn("score", F.lit(0.0))

    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)

    return kept.withColumn("_found", batched(predict, _RESULT)(F.col(text))).select(*[F.col(f"`{c}`") for c in kept.columns], "_found.language", "_found.score")

