"""Language ID, decontamination and packing: held-out accuracy, a brute-force search and exact round trips."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobfeed.llm import configurations, decontamination, languages, packing

COMMON = {
    "en": "the of and to in is that it was for on are with as his they at be this have from or had by but what some we can out other were all there when up use your how said an each she",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie einem über",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont mais comme ou si leur avec cette ces aux entre fait été aussi deux même",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus le ya o este sí porque esta entre cuando muy sin sobre también me hasta hay donde",
}


def sentences(language: str, n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return [" ".join(pick.choices(COMMON[language].split(), k=pick.randint(8, 40))) + "." for _ in range(n)]


def test_languages_of_texts_not_trained_on(spark):
    rows = [(t, c) for c in COMMON for t in sentences(c, 60, 1)] + [("untold", None), (None, "en")]
    model = languages.train_languages(spark.createDataFrame(rows, "text string, lang string"))
    held_out = [(t, c, "x") for c in COMMON for t in sentences(c, 30, 2)]
    odd = [(None, "und", "x"), ("", "und", "x"), ("12 -- \n", "und", "x"), ("the " * 600000, "en", "x")]
    df = spark.createDataFrame(held_out + odd, "text string, expected string, language string")
    found = languages.identify_languages(df, model).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert sum(r.language == r.expected for r in found[:-4]) >= 0.98 * len(held_out)
    assert [r.language for r in found[-4:]] == ["und", "und", "und", "en"]


def test_languages_with_too_little_to_learn_from(spark):
    docs = spark.createDataFrame([("the words",), (None,)], "text string")
    assert languages.train_languages(spark.createDataFrame([], "text string, lang string")) is None
    assert [r.language for r in languages.identify_languages(docs, None).collect()] == ["und", "und"]
    one = languages.train_languages(spark.createDataFrame([("only one", "en")], "text string, lang string"))
    assert [r.language for r in languages.identify_languages(docs, one).collect()] == ["en", "und"]


def plain_contamination(text, items, size):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    have, hit, found = cut(text), set(), set()
    for item, item_text in items:
        want = cut(item_text)
        n = min(size, len(want))
        for i in range(len(want) - n + 1 if n else 0):
            for k in range(len(have) - n + 1):
                if have[k : k + n] == want[i : i + n]:
                    hit.update(range(k, k + n))
                    found.add(str(item))
    return len(have), len(hit), sorted(found)


def test_contamination_equals_a_brute_force_search(spark):
    pick = random.Random(3)
    draw = lambda n: " ".join(pick.choice(["a", "B", "É", "é", "c1", "d", "x-y"]) for _ in range(n))
    items = [(i, draw(pick.randint(1, 12))) for i in range(12)] + [(50, None), (51, " -- "), (52, "q"), (52, "q")]
    texts = [draw(pick.randint(0, 60)) for _ in range(60)] + [None, "", "...", "Q q! Q", "a b " * 3000]
    texts += [f"{t}, {items[i % 12][1]}; {t}" for i, t in enumerate(texts[:20])] + texts[:3]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n_hit int")
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), size=4)
    want = Counter((t, *map(str, plain_contamination(t, items, 4))) for t in texts)
    assert Counter((r.text, str(r.n_words), str(r.n_hit), str(r["items"])) for r in found.collect()) == want
    none = decontamination.find_contamination(docs, spark.createDataFrame([], "item_id long, text string"))
    assert {r.n_hit for r in none.collect()} == {0}


@pytest.mark.parametrize("n", [0, 1, 40, 4000])
def test_packed_lengths_are_the_given_ones_in_few_bins(n):
    pick = random.Random(n)
    counts = Counter(min(100, int(pick.lognormvariate(3, 1)) + 1) for _ in range(n))
    layout, packed = configurations.pack_lengths(dict(counts), 100), Counter()
    for held, bins in layout:
        assert sum(length * each for length, each in held) <= 100
        packed.update({length: each * bins for length, each in held})
    assert packed == counts
    assert sum(b for _, b in layout) <= 1.02 * sum(x * k for x, k in counts.items()) / 100 + 2


def test_packed_documents_can_be_read_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pick = random.Random(5)
    texts = [" ".join(sentences("en", pick.randint(1, 12), i)) for i in range(80)]
    texts += [None, "", "<|endoftext|> in a text", " " * 5000, "Größe 𝒳 \U0001f600"] + texts[:3]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack_documents(docs.repartition(5), path, length=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    plain = Tokenizer.from_file(path)
    for i, t in enumerate(texts):
        ids = [x for _, start, part in sorted(pieces[i]) for x in part]
        assert ids == [*plain.encode(t or "", add_special_tokens=False).ids, 2]
        assert all(len(part) == 64 for piece, _, part in pieces[i] if piece)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_greek_capitals_match_whatever_follows_them(spark):
    docs = spark.createDataFrame([(1, "ΟΔΟΣ.ΑΒ x"), (2, "ΟΔΟ")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "ΟΔΟΣ")], "item_id string, text string")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in decontamination.find_contamination(docs, items).collect()}
    assert found == {1: (1, ["a"]), 2: (0, [])}
