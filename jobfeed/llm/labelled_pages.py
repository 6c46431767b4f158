"""Made-up web pages whose main text is known, to train the extraction of main text.

The pages vary in how sites are built: elements with a meaning, plain ones with
telling names, or plain ones alone.  Their words mean nothing, so a model can
only learn from structure, lengths, links and punctuation.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

#: Class names and ids that sites give to the main text.
MAIN_NAMES = "article article-body content main-content post post-content entry entry-content story story-body text body-text page-content blog-post news markdown prose".split()
#: Kinds of other parts: elements used for them, names given to them, and what they hold.
OTHER_PARTS = (
    ("nav div ul", "nav menu navbar main-menu navigation topnav breadcrumb breadcrumbs site-nav", "links"),
    ("header div", "header site-header masthead top-bar branding logo", "short"),
    ("footer div", "footer site-footer colophon bottom copyright legal", "rights"),
    ("aside div section", "sidebar side-bar widget right-rail rail aside complementary", "mixed"),
    ("div aside section", "ad ads advert advertisement adbox banner sponsored sponsor promo promotion", "prose"),
    ("div section dialog", "cookie cookies cookie-notice notice consent gdpr popup modal alert overlay", "prose"),
    ("form div", "form signup newsletter subscribe subscription login search contact-form", "form"),
    ("section div", "comments comment comment-list responses discussion disqus replies reader-comments", "comments"),
    ("div section", "related related-posts more recommended recommendations trending popular tags", "links"),
    ("div ul", "share social social-share sharing follow pager pagination toolbar", "links"),
)
_LETTERS = "abcdefghijklmnopqrstuvwxyzéü"


class _Writer:
    def __init__(self, seed: int):
        self.pick = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        word = lambda: "".join(self.pick.choices(_LETTERS, k=self.pick.randint(2, 11)))
        return " ".join(word() for _ in range(self.pick.randint(low, high)))

    def sentences(self, low: int, high: int) -> str:
        return " ".join(self.words(1, 18).capitalize() + self.pick.choice("...?!") for _ in range(self.pick.randint(low, high)))

    def element(self, tag: str, inside: str, names: str = "") -> str:
        named = f' {self.pick.choice(["class", "class", "id"])}="{names}"' if names else ""
        return f"<{tag}{named}>{inside}</{tag}>"

    def links(self) -> str:
        made = [f'<a href="/{i}">{self.words(1, 4)}</a>' for i in range(self.pick.randint(2, 7))]
        return self.element("ul", "".join(f"<li>{a}</li>" for a in made)) if self.pick.random() < 0.7 else " ".join(made)

    def other(self, kind: str) -> str:
        p = lambda: self.element(self.pick.choice(["p", "div", "p"]), self.sentences(1, 4))
        if kind == "links":
            return (self.element("h3", self.words(1, 3)) if self.pick.random() < 0.3 else "") + self.links()
        if kind == "short":
            return self.element(self.pick.choice(["p", "div", "h1", "h2"]), self.words(1, 6)) + (self.links() if self.pick.random() < 0.4 else "")
        if kind == "rights":
            return self.pick.choice(["&copy; ", "Copyright 2024 ", "", "© 2023 "]) + self.sentences(1, 2) + (self.links() if self.pick.random() < 0.4 else "")
        if kind == "form":
            return f'<label>{self.words(1, 3)}</label><input name="q">{p()}<button>{self.words(1, 2)}</button>'
        if kind == "comments":
            one = lambda: self.element(self.pick.choice(["div", "li", "article"]), self.element("p", self.words(1, 2)) + p(), self.pick.choice(["", "comment", "reply"]))
            return self.element("h3", self.words(1, 3)) + "".join(one() for _ in range(self.pick.randint(1, 5)))
        if kind == "mixed":
            return self.element("h3", self.words(1, 3)) + self.pick.choice([p(), self.links()])
        return self.sentences(1, 3) if self.pick.random() < 0.5 else p()

    def part(self) -> str:
        tags, names, kind = self.pick.choice(OTHER_PARTS)
        tag = self.pick.choice(tags.split())
        plain = ("div", "section", "ul")
        name = self.pick.choice(names.split()) if tag in plain or self.pick.random() < 0.5 else ""
        return self.element(tag, self.other(kind), name)

    def main(self) -> tuple[str, list[str]]:
        blocks, made = [], []

        def add(tag: str, text: str, wrap: str = "{}") -> None:
            blocks.append(text)
            made.append(wrap.format(self.element(tag, text)))

        heading = self.pick.random()
        if heading < 0.9:
            add("h1", self.sentences(1, 2) if heading < 0.5 else self.words(2, 9), "<header>{}</header>" if heading < 0.15 else "{}")
        for _ in range(int(self.pick.choice([0, 1, 3, 6, 12]) * self.pick.random() + 1)):
            kind = self.pick.random()
            if kind < 0.75:
                add("p", self.sentences(1, self.pick.choice([1, 3, 8])))
            elif kind < 0.82:
                add(self.pick.choice(["h2", "h3"]), self.words(1, 8))
            elif kind < 0.88:
                add("p", self.sentences(1, 3), "<blockquote>{}</blockquote>")
            elif kind < 0.94:
                for _ in range(self.pick.randint(2, 5)):
                    add("li", self.words(2, 15), "<ul>{}</ul>")
            else:
                add(self.pick.choice(["pre", "figcaption", "td", "div"]), self.words(2, 20))
        return "".join(made), blocks


def labelled_pages(count: int, seed: int = 0) -> Iterator[tuple[str, list[str]]]:
    """Pages as HTML, each with the blocks of its main text in order."""
    for n in range(count):
        w = _Writer(seed * 1_000_003 + n)
        main, blocks = w.main()
        if w.pick.random() < 0.35:  # parts that stand within the article
            main += w.part()
        style = w.pick.random()
        if style < 0.5:
            main = w.element(w.pick.choice(["article", "article", "main"]), main, w.pick.choice(["", *MAIN_NAMES]))
        elif style < 0.85:
            main = w.element(w.pick.choice(["div", "section"]), main, w.pick.choice(MAIN_NAMES))
        elif style < 0.95:
            main = w.element("div", main)
        before = "".join(w.part() for _ in range(w.pick.randint(0, 4)))
        after = "".join(w.part() for _ in range(w.pick.randint(0, 5)))
        body = before + main + after
        yield f"<html><head><title>{w.words(2, 6)}</title></head><body>{w.element('div', body, 'page') if w.pick.random() < 0.3 else body}</body></html>", blocks
