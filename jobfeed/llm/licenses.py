"""License scans: sentence-rule recognition of the licences that a text states.

A text is cut into sentences, each sentence is normalised and mapped to the
identifier of a known licence sentence, and the sequence of identifiers is
matched against ordered licence rules.  Reading whole sentences tells licences
apart that share most of their words, and a passing mention of a licence is
no match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts and sentences without any of these words state no licence.
HINT = r"(?i)licen[cs]e|copyright|permission|redistribut|warrant|liab|public domain|all rights reserved|endorse"

_SPDX_NAME = r"[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?"
_SPDX_TERM = rf"[ \t(]*{_SPDX_NAME}(?:[ \t]+with[ \t]+{_SPDX_NAME})?[ \t)]*"
#: A licence tag of a source file, with one licence or several joined by AND and OR.
SPDX_TAG = rf"(?i)SPDX-License-Identifier:{_SPDX_TERM}(?:(?<=[ \t)])(?:and|or)(?=[ \t(]){_SPDX_TERM})*"
#: Each licence of such a tag; what follows WITH is an exception, not a licence.
SPDX_LICENSE = rf"(?i)(?:identifier:|[ \t)](?:and|or)(?=[ \t(]))[ \t(]*({_SPDX_NAME})"

#: The beginning of a sentence that puts something under a licence.
GRANTED = r"(?:.* )?(?:released|licensed|distributed|available|modify it) under (?:the )?(?:terms of )?(?:the )?"
#: A sentence that denies it.
DENIED = r"\b(?:not|never|no longer|nor) (?:been |be |yet )?(?:released|licensed|distributed|available)\b"
#: What marks the lines of a comment in source files.
COMMENT_MARKS = r"(?m)^[ \t]*(?:/\*+|\*+/|\*+|//+|#+|--+|;+)(?=[ \t]|$)|[ \t]*\*+/[ \t]*$"

#: Known licence sentences: identifier, and the normalised sentence as a pattern.
#: Normalised means lower case, with every run of other characters than letters, digits and points as one space.
#: What the first group holds, a version, is added to the identifier.
SENTENCES = (
    ("copyright", r"(?:portions )?copyright (?:c )?.*"),
    ("rights-reserved", r"all rights reserved"),
    ("cc-by-nc-sa", r".*licensed under (?:a |the )?(?:cc|creative commons) (?:by nc sa|attribution noncommercial sharealike)(?: ([0-9.]+))?.*"),
    ("cc-by-nc-nd", r".*licensed under (?:a |the )?(?:cc|creative commons) (?:by nc nd|attribution noncommercial noderivatives)(?: ([0-9.]+))?.*"),
    ("cc-by-nc", r".*licensed under (?:a |the )?(?:cc|creative commons) (?:by nc|attribution noncommercial)(?: ([0-9.]+))?.*"),
    ("cc-by-sa", r".*licensed under (?:a |the )?(?:cc|creative commons) (?:by sa|attribution sharealike)(?: ([0-9.]+))?.*"),
    ("cc-by-nd", r".*licensed under (?:a |the )?(?:cc|creative commons) (?:by nd|attribution noderivatives)(?: ([0-9.]+))?.*"),
    ("cc-by", r".*licensed under (?:a |the )?(?:cc|creative commons) (?:by|attribution)(?: ([0-9.]+))?.*"),
    ("mit-named", r"(?:.* )?(?:released|licensed|distributed|available) under the (?:terms of the )?mit license.*"),
    ("bsd-named", r"(?:.* )?(?:released|licensed|distributed|available) under the (?:terms of the )?bsd (?:([23]) clause )?license.*"),
    ("apache-named", r"(?:.* )?licensed under the apache license(?: version)?(?: ([0-9.]+))?(?: the license)?.*"),
    ("apache-named", r"apache license version ([0-9.]+) january 2004.*"),
    ("agpl-named", GRANTED + r"gnu affero general public license(?:.*?version ([0-9.]+))?.*"),
    ("agpl-named", r"gnu affero general public license(?: version ([0-9.]+).*)?"),
    ("lgpl-named", GRANTED + r"gnu (?:lesser|library) general public license(?:.*?version ([0-9.]+))?.*"),
    ("lgpl-named", r"gnu (?:lesser|library) general public license(?: version ([0-9.]+).*)?"),
    ("gpl-named", GRANTED + r"gnu general public license(?:.*?version ([0-9.]+))?.*"),
    ("gpl-named", r"gnu general public license(?: version ([0-9.]+).*)?"),
    ("mpl-named", r".*subject to the terms of the mozilla public license v(?:ersion)? ?\.? ?([0-9.]+).*"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files .*"),
    ("mit-notice", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit-as-is", r"the software is provided as is without warranty of any kind express or implied .*"),
    ("mit-liability", r"in no event shall the authors or copyright holders be liable for any claim damages or other liability .*"),
    ("isc-grant", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted .*"),
    ("isc-as-is", r"the software is provided as is and the author disclaims all warranties .*"),
    ("bsd-grant", r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met.*"),
    ("bsd-endorse", r".*neither the name of .* may be used to endorse or promote products derived from this software .*"),
    ("bsd-as-is", r"this software is provided by .* as is and any express or implied warranties .* are disclaimed"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("public-domain", r"(?:.* )?(?:placed|released|dedicated) (?:in|into|to) the public domain.*"),
)

#: Licences by the sequence of sentence identifiers that states them, the more telling first.
#: ``~`` stands for a version, which is added to the name.
RULES = (
    ("MIT", "mit-grant,(?:mit-notice,)?(?:mit-as-is,)?(?:mit-liability,)?"),
    ("ISC", "isc-grant,(?:isc-as-is,)?"),
    ("BSD-3-Clause", "bsd-grant,bsd-endorse,(?:bsd-as-is,)?"),
    ("BSD-2-Clause", "bsd-grant,(?:bsd-as-is,)?"),
    ("Unlicense", "unlicense,"),
    ("AGPL~", "agpl-named~,(?:agpl-named~,)*"),
    ("LGPL~", "lgpl-named~,(?:lgpl-named~,)*"),
    ("GPL~", "gpl-named~,(?:gpl-named~,)*"),
    ("Apache~", "apache-named~,"),
    ("MPL~", "mpl-named~,"),
    ("BSD~", "bsd-named~,"),
    ("MIT", "mit-named,"),
    ("CC-BY-NC-SA~", "cc-by-nc-sa~,"),
    ("CC-BY-NC-ND~", "cc-by-nc-nd~,"),
    ("CC-BY-NC~", "cc-by-nc~,"),
    ("CC-BY-SA~", "cc-by-sa~,"),
    ("CC-BY-ND~", "cc-by-nd~,"),
    ("CC-BY~", "cc-by~,"),
    ("Public-Domain", "public-domain,"),
    ("All-Rights-Reserved", "(?:copyright,)?rights-reserved,"),
)
#: Begins the sentence identifier of an SPDX tag; the licence's own name follows.
SPDX = "spdx:"
_VERSION = "((?:-[0-9][0-9.]*)?)"
_ADDED = ("licenses", "license_sentences")


def normalised(sentence: Column) -> Column:
    """A sentence in lower case, with runs of spaces and punctuation as one space and no point at its end."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}.]+", " "), r"\.+(?= |$)", ""))


def sentences(text: Column) -> Column:
    """The sentences of a text that hold a licence word, in order.

    A sentence ends at ``.``, ``!`` or ``?`` before white space, or at a blank line, but not
    within a version such as ``v. 2.0``.  An SPDX tag is a sentence for each licence in it.  One that
    spans lines and is not known as a whole may be several statements without
    points, so its lines are taken one by one.  The marks of comment lines are left out.
    """
    apart = F.regexp_replace(F.regexp_replace(text, COMMENT_MARKS, ""), SPDX_TAG, "\n\n$0\n\n")
    cut = F.filter(F.split(apart, r"(?<=[.!?])(?!(?<=\b[vV]\.)\s+[0-9])\s+|\n\s*\n"), lambda s: s.rlike(HINT))
    tagged = lambda s: F.transform(
        F.regexp_extract_all(s, F.lit(SPDX_LICENSE), F.lit(1)), lambda name: F.concat(F.lit("SPDX-License-Identifier: "), name)
    )
    return F.flatten(
        F.transform(
            cut,
            lambda s: F.when(s.rlike(f"^{SPDX_TAG}$"), tagged(s))
            .when(sentence_id(s).isNotNull(), F.array(s))
            .otherwise(F.split(s, "\n")),
        )
    )


def sentence_id(sentence: Column) -> Column:
    """The identifier of a known licence sentence, with its version; null for any other sentence."""
    plain = normalised(sentence)
    known = F.lit(None).cast("string")
    for name, pattern in reversed(SENTENCES):
        whole = f"^(?:{pattern})$"
        identifier = F.lit(name)
        if "(" in pattern.replace("(?:", ""):
            version = F.regexp_replace(F.regexp_extract(plain, whole, 1), r"\.$", "")
            identifier = F.concat(identifier, F.when(version != "", F.concat(F.lit("-"), version)).otherwise(""))
        known = F.when(plain.rlike(whole), identifier).otherwise(known)
    known = F.when(~plain.rlike(DENIED), known)
    spdx = F.regexp_extract(sentence, f"^(?i:SPDX-License-Identifier): ({_SPDX_NAME})$", 1)
    return F.when(spdx.isin("", "NONE", "NOASSERTION"), known).otherwise(F.concat(F.lit(SPDX), spdx))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``license_sentences`` and ``licenses``, two arrays of strings.

    The first has the identifiers of the known licence sentences in order, the
    second the licences they state, each once, in the order of the rules; those that
    only SPDX tags name come last, as written there.  A sentence counts for one rule only.

    A text that is null, empty or states no licence has two empty arrays.
    Repeated rows stay.  Columns of ``docs`` with these two names are replaced.
    """
    none = F.array().cast("array<string>")
    found = F.when(
        F.col(text).rlike(HINT), F.array_compact(F.transform(sentences(F.col(text)), sentence_id))
    )
    rules = F.array(
        *[F.struct(F.lit(n).alias("name"), F.lit("(?<![^,])" + p.replace("~", _VERSION)).alias("pattern")) for n, p in RULES]
    )
    start = F.struct(F.concat(F.array_join("license_sentences", ","), F.lit(",")).alias("left"), none.alias("names"))

    def apply_rule(state: Column, rule: Column) -> Column:
        # A version is the same in every sentence of one match, or else each sentence would be its own licence.
        hits = F.regexp_extract_all(state["left"], rule["pattern"], F.lit(0))
        version = lambda hit: F.regexp_extract(hit, r"-([0-9][0-9.]*),", 1)
        named = F.transform(
            hits,
            lambda hit: F.when(
                rule["name"].endswith("~"),
                F.concat(F.rtrim(rule["name"], F.lit("~")), F.when(version(hit) != "", F.concat(F.lit("-"), version(hit))).otherwise("")),
            ).otherwise(rule["name"]),
        )
        return F.struct(
            F.regexp_replace(state["left"], rule["pattern"], F.lit(",")).alias("left"),
            F.concat(state["names"], F.array_distinct(named)).alias("names"),
        )

    tags = F.filter("license_sentences", lambda s: s.startswith(SPDX))
    tagged = F.transform(tags, lambda s: F.substring(s, len(SPDX) + 1, 1 << 30))
    names = F.aggregate(rules, start, apply_rule, lambda state: F.array_distinct(F.concat(state["names"], tagged)))
    return (
        docs.drop(*_ADDED)
        .withColumn("license_sentences", F.coalesce(found, none))
        .withColumn("licenses", F.when(F.size("license_sentences") > 0, names).otherwise(none))
    )
