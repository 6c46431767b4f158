"""HTML extraction: the main text of web pages, by a conditional random field over their blocks.

A page is a sequence of leaf blocks.  Features of a block are the elements
around it, their names, and the length, links and punctuation of its text.
The model knows how the labels of neighbouring blocks go together, and the most
likely labels of the whole page decide what belongs to the article.
"""

from __future__ import annotations

from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfeed.llm.html_blocks import Block, Element, leaf_blocks
from jobfeed.llm.labelled_pages import labelled_pages
from jobfeed.llm.sequence_labels import ChainModel, fit_chain

TRAINING_PAGES = 600
#: Elements that say little about the part of the page they are in.
PLAIN_TAGS = frozenset(("html", "body", "div", "p", "ul", "li", "table", "tr", "tbody"))


class Surroundings:
    """What is around the blocks of one page, worked out once for each element.

    ``weight`` is the sum of what the elements add, ``section`` the nearest tag that is not a plain one.
    """

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.known: dict[Element | None, tuple[float, str]] = {None: (0.0, "none")}

    def of(self, element: Element | None) -> tuple[float, str]:
        path = []
        while element not in self.known:
            path.append(element)
            element = element.parent
        weight, section = self.known[element]
        for inner in reversed(path):
            weight += sum(self.weights.get(f, 0.0) for f in inner.adds)
            section = section if inner.tag in PLAIN_TAGS else inner.tag
            self.known[inner] = weight, section
        return weight, section


def block_features(block: Block, around: Surroundings) -> list[str]:
    """What the model knows about a block, without what the elements around it add."""
    text, size = block.text, len(block.text)
    return [
        "any",
        f"nearest {around.of(block.within)[1]}",
        f"leaf {block.within.tag if block.within else 'none'}",
        f"length {min(size.bit_length(), 10)}",
        f"links {round(4 * block.link_chars / size)}",
        f"ends {text[-1] in '.!?…:;»”'}",
        f"rights {text[0] == '©' or text[:9].lower() == 'copyright'}",
    ]


def all_features(blocks: list[Block]) -> list[list[str]]:
    """All that the model learns from in the blocks of a page."""
    around, found = Surroundings({}), []
    for block in blocks:
        features, element = block_features(block, around), block.within
        while element:
            features += element.adds
            element = element.parent
        found.append(features)
    return found


@cache
def trained_model(pages: int = TRAINING_PAGES) -> ChainModel:
    """The model, trained on made-up labelled pages; this takes a few seconds."""
    examples = []
    for html, main in labelled_pages(pages):
        blocks, known = leaf_blocks(html), set(main)
        examples.append((all_features(blocks), [b.text in known for b in blocks]))
    return fit_chain(examples)


def main_text(html: str | None, model: ChainModel) -> str:
    """The blocks of a page's article, one to a line."""
    blocks = leaf_blocks(html or "")
    around = Surroundings(model.features)
    scores = model.scores([block_features(b, around) for b in blocks])
    labels = model.decode([score + around.of(b.within)[0] for b, score in zip(blocks, scores)])
    return "\n".join(b.text for b, kept in zip(blocks, labels) if kept)


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with ``text``, the main text of each page.

    Blocks follow each other in page order, one to a line; within a block white space is one space.
    A null or empty page and one without an article have an empty text.
    Repeated rows get the same text.  A column of ``pages`` named like ``text`` is replaced.
    """
    model = trained_model()

    def extract(found: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, model) for h in found], found.index, object)

    return pages.withColumn(text, F.pandas_udf(extract, "string")(F.col(html)))
