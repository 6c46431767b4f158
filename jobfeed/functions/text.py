"""Text expressions: cleaning, keyword flags, hashtags, links and word search."""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword lists of the three job flags; a flag is set when the lower-cased
# text contains any of its words as a substring.
CONTRACT_KEYWORDS = ("contract", "freelance", "interim")
PARTTIME_KEYWORDS = ("part-time", "parttime", "part time")
REMOTE_KEYWORDS = ("remote",)
FLAG_KEYWORDS = {
    "contract": CONTRACT_KEYWORDS,
    "parttime": PARTTIME_KEYWORDS,
    "remote": REMOTE_KEYWORDS,
}
ALL_FLAG_KEYWORDS = CONTRACT_KEYWORDS + PARTTIME_KEYWORDS + REMOTE_KEYWORDS

# Noise removed from post texts, in this order: the replacement character,
# asterisks, and the entity '&amp' (matched without its semicolon).
REPLACEMENT_CHAR = "�"

# Characters of a word or hashtag: Unicode letters, decimal digits, underscore.
WORD_CHARS = r"\p{L}\p{Nd}_"
HASHTAG_PATTERN = r"#([" + WORD_CHARS + r"]+)"

# White space: ASCII white space, every Unicode separator, and the C0
# separators and next-line character that Unicode also counts as space.
SPACE_CLASS = r"\s\p{Z}\x{1C}-\x{1F}\x{85}"

# A link: http:// or https://, then the host up to the first character that
# cannot belong to it.
LINK_PATTERN = r"(?i)https?://([^" + SPACE_CLASS + r"/?#|>:)]+)"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """Remove U+FFFD, then '*', then turn '&amp' into '&'; null stays null."""
    t = col_of(text)
    t = F.replace(t, F.lit(REPLACEMENT_CHAR), F.lit(""))
    t = F.replace(t, F.lit("*"), F.lit(""))
    return F.replace(t, F.lit("&amp"), F.lit("&"))


# A link in a chat message, and one with a label: <https://example.com|label>.
CHAT_LINK = r"<(https?://[^<>|]*)>"
LABELLED_CHAT_LINK = r"<(https?://[^<>|]*)\|([^<>]+)>"


def spell_out_markup(text: Column | str) -> Column:
    """A post without noise characters, its chat links and character references written out for a reader."""
    t = F.translate(col_of(text), REPLACEMENT_CHAR + "*", "")
    t = F.regexp_replace(t, LABELLED_CHAT_LINK, "$2 ($1)")
    t = F.regexp_replace(t, CHAT_LINK, "$1")
    # '&amp;lt;' must give '&lt;', so ampersands come last.
    t = F.replace(F.replace(t, F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">"))
    return F.regexp_replace(t, "&amp;?", "&")


def single_spaced(text: Column | str) -> Column:
    """Every run of white space as one space, and none at the ends."""
    return F.trim(F.regexp_replace(col_of(text), f"[{SPACE_CLASS}]+", " "))


def contains_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """True when the lower-cased text contains any keyword; false for null text."""
    lowered = F.lower(col_of(text))
    hits = [lowered.contains(k.lower()) for k in keywords]
    return F.coalesce(reduce(lambda a, b: a | b, hits), F.lit(False))


def flag_contract(text: Column | str) -> Column:
    return contains_any(text, CONTRACT_KEYWORDS)


def flag_parttime(text: Column | str) -> Column:
    return contains_any(text, PARTTIME_KEYWORDS)


def flag_remote(text: Column | str) -> Column:
    return contains_any(text, REMOTE_KEYWORDS)


def matched_keywords(text: Column | str, keywords: Sequence[str] = ALL_FLAG_KEYWORDS) -> Column:
    """Array of the keywords that the lower-cased text contains (each once)."""
    lowered = F.lower(col_of(text))
    return F.array_compact(F.array(*[F.when(lowered.contains(k), F.lit(k)) for k in keywords]))


def space_free_key(text: Column | str) -> Column:
    """The text with every U+0020 removed; tabs, other spaces and case still count."""
    return F.replace(col_of(text), F.lit(" "), F.lit(""))


def short_key(text: Column | str) -> Column:
    """16 bytes of the SHA-256 digest of a text, for joins that need not move the text; no bytes for null."""
    return F.unhex(F.coalesce(F.substring(F.sha2(col_of(text), 256), 1, 32), F.lit("")))


def spacing(text: Column | str) -> Column:
    """The text with one letter for every character above U+0020.

    Texts that differ only in spaces sort by it as they do themselves, and it takes little room once compressed.
    """
    return F.regexp_replace(col_of(text), r"[^\x00-\x20]", "a")


def hashtags(text: Column | str) -> Column:
    """Distinct lower-cased hashtags of a text: '#' and the longest run of word characters.

    No boundary is needed before '#', so tags glued to a word or inside a URL count.
    """
    found = F.regexp_extract_all(col_of(text), F.lit(HASHTAG_PATTERN), 1)
    return F.array_distinct(F.transform(found, F.lower))


def has_hashtags(text: Column | str, tags: Iterable[str]) -> Column:
    """True when the text carries every tag (case-insensitive); an empty list is no condition."""
    wanted = [t.lower().lstrip("#") for t in tags if t and t.strip("#")]
    if not wanted:
        return F.lit(True)
    found = hashtags(text)
    return F.coalesce(reduce(lambda a, b: a & b, [F.array_contains(found, t) for t in wanted]), F.lit(False))


def link_hosts(text: Column | str) -> Column:
    """Distinct lower-cased hosts of the http(s) links in a text, empty hosts left out."""
    found = F.regexp_extract_all(col_of(text), F.lit(LINK_PATTERN), 1)
    return F.array_distinct(F.filter(F.transform(found, F.lower), lambda h: F.length(h) > 0))


def _escape(term: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in term)


def word_pattern(term: str, flexible_space: bool = False) -> str:
    """Regex for a term as whole words, case-insensitive.

    A boundary is a change between a word character (letter, digit, underscore)
    and any other character, or an end of the text.  With ``flexible_space`` the
    words may be separated by any run of white space.
    """
    words = [_escape(w) for w in term.split(" ")]
    sep = "[" + SPACE_CLASS + "]+" if flexible_space else " "
    body = sep.join(words)
    return r"(?i)(?<![" + WORD_CHARS + r"])" + body + r"(?![" + WORD_CHARS + r"])"


def hashtag_pattern(tag: str) -> str:
    """Regex for '#tag' not followed by a word character, case-insensitive."""
    return r"(?i)#" + _escape(tag.lstrip("#")) + r"(?![" + WORD_CHARS + r"])"


def has_words(text: Column | str, term: str, flexible_space: bool = False) -> Column:
    """True when the text contains the term as whole words; false for null text."""
    return F.coalesce(col_of(text).rlike(word_pattern(term, flexible_space)), F.lit(False))


def has_hashtag(text: Column | str, tag: str) -> Column:
    return F.coalesce(col_of(text).rlike(hashtag_pattern(tag)), F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)
