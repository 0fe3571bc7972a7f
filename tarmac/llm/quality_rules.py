"""Rules that tell running prose from junk, in SQL expressions only.

A document's histograms of character classes and of common words are compared
with reference histograms of each language by Jensen-Shannon distance (base 2,
0 to 1).  The nearest language counts, so the language need not be known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.text_columns import BLANKS, SHINGLE_WORDS, bind, shingle_hashes, words

CHARACTER_CLASSES = {
    "lower": (r"\p{Ll}", 0.93),
    "upper": (r"\p{Lu}", 0.03),
    "digit": (r"\p{Nd}", 0.005),
    "punctuation": (r".,;:!?'\"()\-", 0.03),
}
"""Class: its characters, and its share of the characters of running prose that
are not white space.  What no class holds counts as symbols, the remaining share."""

COMMON_WORDS = {
    "en": {"the": 0.062, "of": 0.031, "and": 0.029, "to": 0.026, "in": 0.021, "a": 0.021, "is": 0.011, "that": 0.011, "for": 0.009, "was": 0.009, "it": 0.009, "on": 0.007},
    "de": {"der": 0.033, "die": 0.033, "und": 0.028, "in": 0.018, "den": 0.012, "von": 0.011, "zu": 0.010, "das": 0.010, "mit": 0.009, "sich": 0.008, "des": 0.008, "auf": 0.007},
    "fr": {"de": 0.050, "la": 0.030, "le": 0.025, "et": 0.024, "les": 0.021, "des": 0.018, "en": 0.015, "un": 0.013, "du": 0.012, "une": 0.011, "que": 0.010, "est": 0.010},
    "es": {"de": 0.061, "la": 0.037, "que": 0.031, "el": 0.028, "en": 0.026, "y": 0.025, "a": 0.020, "los": 0.017, "se": 0.011, "del": 0.011, "las": 0.010, "un": 0.010},
}
"""Share of all words that the commonest words of a language have in prose."""

CHARACTER_DISTANCE = 0.2
WORD_DISTANCE = 0.3
LEAST_CHARACTERS = 150
LEAST_WORDS = 60


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance between counts and reference shares."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)

    def term(p: Column, m: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    def of(n: Column) -> Column:
        parts = F.zip_with(counts, reference, lambda x, q: (term(x / n, (x / n + q) / 2) + term(q, (x / n + q) / 2)) / 2)
        return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))

    return F.when(total > 0, bind(total, of)).otherwise(0.0)


def character_distance(text: Column) -> Column:
    """Distance of the text's character classes from those of prose."""
    counts = [F.length(F.regexp_replace(text, f"[^{chars}]++", "")) for chars, _ in CHARACTER_CLASSES.values()]
    shares = [share for _, share in CHARACTER_CLASSES.values()]

    def of(c: Column) -> Column:
        held = F.slice(c, 1, len(counts))
        symbols = F.element_at(c, -1) - F.aggregate(held, F.lit(0.0), lambda a, x: a + x)
        return bind(F.concat(held, F.array(symbols)), lambda h: divergence(h, F.array(*map(F.lit, [*shares, 1 - sum(shares)]))))

    everything = F.length(F.regexp_replace(text, f"[{BLANKS}]++", ""))
    return bind(F.array(*(c.cast("double") for c in [*counts, everything])), of)


def word_distance(found: Column) -> Column:
    """Distance of the common words from those of the nearest language."""

    def to(language: dict[str, float], common: Column) -> Column:
        names = F.array(*map(F.lit, language))
        counts = F.transform(names, lambda name: F.size(F.filter(common, lambda w: w == name)).cast("double"))
        rest = F.size(found) - F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return bind(F.concat(counts, F.array(rest)), lambda h: divergence(h, F.array(*map(F.lit, [*language.values(), 1 - sum(language.values())]))))

    every = sorted({name for language in COMMON_WORDS.values() for name in language})
    lowered = F.filter(F.transform(found, F.lower), lambda w: w.isin(every))
    return bind(lowered, lambda common: F.least(*(to(language, common) for language in COMMON_WORDS.values())))


def repeated_words(found: Column) -> Column:
    """How many words lie in a window of five words that the text has twice or
    more, the first included.  Windows are told apart by 64-bit hashes."""

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, j: F.least(F.lit(SHINGLE_WORDS), F.coalesce(F.get(at, j + 1) - p, F.lit(SHINGLE_WORDS))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda a, x: a + x)

    def repeats(ordered: Column) -> Column:
        same = F.filter(
            ordered,
            lambda s, j: (F.coalesce(F.get(ordered, j + 1)["h"] == s["h"], F.lit(False)))
            | ((j > 0) & F.coalesce(F.get(ordered, j - 1)["h"] == s["h"], F.lit(False))),
        )
        return bind(F.sort_array(F.transform(same, lambda s: s["i"])), covered)

    def of(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")).otherwise(bind(ordered, repeats))

    return bind(shingle_hashes(found), of)


def assess_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its counts, its two distances and
    ``kept``.

    The base rule rejects texts of under 10 words or with over a fifth of the
    words in repeated windows; then the distances decide, each only on texts
    long enough for its histogram (``LEAST_CHARACTERS``, ``LEAST_WORDS``).  A
    null text has no words and is rejected; repeated rows are each judged."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))

    def measured(found: Column) -> Column:
        return F.struct(
            F.size(found).cast("bigint").alias("n_words"),
            repeated_words(found).alias("n_repeat_words"),
            word_distance(found).alias("word_distance"),
        )

    rows = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"),
        bind(words(text), measured).alias("m"),
        F.length(F.regexp_replace(text, f"[{BLANKS}]++", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]++", "")).cast("bigint").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        character_distance(text).alias("character_distance"),
    )
    failed = (F.col("m.n_words") < 10) | (100 * F.col("m.n_repeat_words") > 20 * F.col("m.n_words"))
    odd_characters = (F.col("word_chars") >= LEAST_CHARACTERS) & (F.col("character_distance") > CHARACTER_DISTANCE)
    odd_words = (F.col("m.n_words") >= LEAST_WORDS) & (F.col("m.word_distance") > WORD_DISTANCE)
    return rows.select(
        "doc_id",
        "m.n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "m.n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~odd_characters & ~odd_words).alias("kept"),
        "character_distance",
        "m.word_distance",
    )
