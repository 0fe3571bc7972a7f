"""Licences recognised by their sentences, in SQL expressions only.

Texts are cut into sentences, each is normalised (lower case, letters and digits
only, and the plus of "GPLv2+") and looked up among the sentences of ``license_rules``, which are cut in the
same way.  A licence is found where all sentences of one of its wordings follow one
another.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.license_rules import RESERVED, RULES
from tarmac.llm.text_columns import bind

SENTENCE_END = r"(?<=[.!?:;])\s+|\n[ \t\r*#/;%=>-]*\n|[ ,]+(?=[Aa][Ll][Ll] [Rr][Ii][Gg][Hh][Tt][Ss] [Rr][Ee][Ss][Ee][Rr][Vv][Ee][Dd])"
"""White space after a stop, a line without words, or the end of a holder's name."""

COPYRIGHT_LINE = r"(?im)^\W{0,9}(?:copyright\W{1,3}(?:c\)|\d{4}|©|\[|<)|\(c\) |©)[^\n]*\n"
"""A line that names a holder; a licence may begin right below it."""

HOLDER = r"(?is)(\bneither\W+the\W+names?\W+of\b).{1,150}?(\bnor\W+the\W+names\W+of\b)"
"""The BSD licences name their holder within a sentence."""

STATEMENT = r"^(?:this \w+ is )?(?:licensed|released|distributed) under (?:the terms of )?(?:the |an? )?"
"""How a normalised sentence leads up to a licence's name."""

SPDX_ID = r"\(*[A-Za-z0-9](?:[\w.+-]*[A-Za-z0-9+])?\)*"
SPDX_LINE = rf"SPDX-License-Identifier:[ \t]*({SPDX_ID}(?: +(?:AND|OR|WITH) +{SPDX_ID})*)"

LEAST_WORDS = 3
"""Shorter pieces, such as the numbers of a list, are no sentences."""

MARKERS = ["licens", "released", "distribut", "reserved", "dedicated"]
"""Every wording holds one of these, so other texts need not be cut."""


def _normalise(sentence: Column) -> Column:
    return F.regexp_replace(F.trim(F.regexp_replace(F.lower(sentence), r"(?:[^\p{L}\p{N}+]|(?<!\d)\+)+", " ")), STATEMENT, "licensed under ")


def plain_sentences(text: str) -> list[str]:
    """The normalised sentences of a known wording."""
    pieces = (re.sub(r"(?:[^\w+]|_|(?<!\d)\+)+", " ", piece.lower()).split() for piece in re.split(SENTENCE_END, text))
    return [re.sub(STATEMENT, "licensed under ", " ".join(words)) for words in pieces if len(words) >= LEAST_WORDS]


KNOWN = sorted({sentence for _, text in RULES for sentence in plain_sentences(text)})


def recognised(text: Column) -> Column:
    """The known sentences of a text, normalised, in its order.

    A piece that is not known as a whole is looked up without its first line, which
    may be a title, and line by line."""

    def parts(piece: Column) -> Column:
        lines = F.transform(F.split(piece, "\n"), _normalise)
        below = _normalise(F.regexp_replace(piece, r"^[^\n]*\n", ""))
        return bind(_normalise(piece), lambda whole: F.when(whole.isin(KNOWN) | ~F.contains(piece, F.lit("\n")), F.array(whole)).otherwise(F.concat(F.array(below), F.array_except(lines, F.array(below)))))

    text = F.regexp_replace(F.regexp_replace(text, COPYRIGHT_LINE, "$0\n"), HOLDER, "$1 the copyright holder $2")
    pieces = F.split(text, SENTENCE_END)
    return F.filter(F.flatten(F.transform(pieces, parts)), lambda s: s.isin(KNOWN))


def licenses_of(sentences: Column) -> Column:
    """Licences whose wordings stand in a row of known sentences.  Longer wordings
    come first and use up their sentences, so a part of one is no other licence."""
    rules = sorted(((name, plain_sentences(text)) for name, text in RULES), key=lambda rule: -len(rule[1]))
    table = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{s}>" for s in row)).alias("row")) for name, row in rules))
    start = F.struct(F.array_join(F.transform(sentences, lambda s: F.concat(F.lit("<"), s, F.lit(">"))), "").alias("left"), F.array().cast("array<string>").alias("names"))

    def use(state: Column, rule: Column) -> Column:
        found = F.struct(F.replace(state["left"], rule["row"], F.lit("|")).alias("left"), F.array_append(state["names"], rule["name"]).alias("names"))
        return F.when(F.contains(state["left"], rule["row"]), found).otherwise(state)

    return F.aggregate(table, start, use, lambda state: state["names"])


def declared(text: Column) -> Column:
    """Licences of the SPDX lines; old names of the GNU licences become current ones."""
    ids = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(SPDX_LINE), F.lit(1)), lambda x: F.split(F.regexp_replace(x, r"[()]", ""), " +(?:AND|OR) +")))
    later = F.transform(ids, lambda x: F.regexp_replace(x, r"^([AL]?GPL-[\d.]+)\+", "$1-or-later"))
    return F.transform(later, lambda x: F.regexp_replace(x, r"^([AL]?GPL-[\d.]+)(?= |$)", "$1-only"))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, licenses, sentences)`` for each row with a licence: their names in
    alphabetical order and the recognised sentences in the text's order.

    Sentences may be wrapped over lines, also within comments, or stand on a line of
    their own.  Null and empty texts have no licence; repeated rows are each reported;
    a null identifier stays null.  SPDX lines count as well, without a sentence, and
    reserved rights are reported where no licence is found."""
    text = F.col(f"`{text_col}`")
    return (
        docs.where(F.lower(text).rlike("|".join(MARKERS)))
        .select(F.col(f"`{id_col}`").alias("doc_id"), recognised(text).alias("sentences"), declared(text).alias("declared"))
        .where((F.size("sentences") > 0) | (F.size("declared") > 0))
        .select("doc_id", F.array_sort(F.array_distinct(F.concat(licenses_of(F.col("sentences")), "declared"))).alias("licenses"), "sentences")
        .where(F.size("licenses") > 0)
        .withColumn("licenses", F.when(F.size("licenses") > 1, F.array_remove("licenses", RESERVED)).otherwise(F.col("licenses")))
    )
