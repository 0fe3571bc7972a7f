"""Credentials in documents, found by a trigram index and regular expressions.

Each rule's expression yields a Boolean query over trigrams that every match must
hold.  The index lists the documents of each trigram in use; a rule is tried only
on documents in the intersection of its lists.  A rule whose matches need no
particular trigram is tried on every document.  SQL expressions only.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as syntax
from re import _parser as parser

from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.stored import small_side, stored
from tarmac.llm.text_columns import bind, lower_ascii, running, stretch, text_blocks


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of group ``group``
    (0: the whole match); shorter matches are passed over, their text consumed."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("payment", r"sk_live_[0-9A-Za-z]{24,}"),
]
MOST_STRINGS = 64


def _strings(op, arg) -> set[str] | None:
    """All strings a part of an expression can match, in lower case; None if
    there are too many to list."""
    if op is syntax.LITERAL:
        return {chr(arg).lower()}
    if op is syntax.SUBPATTERN:
        return _sequence(arg[-1])
    if op is syntax.BRANCH:
        parts = [_sequence(p) for p in arg[1]]
        return None if None in parts else set().union(*parts)
    if op is syntax.IN and all(o is syntax.LITERAL for o, _ in arg):
        return {chr(a).lower() for _, a in arg}
    if op is syntax.MAX_REPEAT and arg[1] == 1:
        inner = _sequence(arg[2])
        return inner if inner is None or arg[0] else inner | {""}
    return None


def _sequence(parts) -> set[str] | None:
    found = {""}
    for op, arg in parts:
        more = _strings(op, arg)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """A conjunction of alternatives: of each inner list, at least one set of
    trigrams lies wholly in any text that matches.  Empty: nothing is needed."""
    runs, run = [], {""}
    for op, arg in [*parser.parse(pattern), (None, None)]:
        more = None if op is None else _strings(op, arg)
        if more is not None and len(run) * len(more) <= MOST_STRINGS:
            run = {a + b for a in run for b in more}
            continue
        runs.append(run)
        run = more or {""}
    runs.append(run)
    options = [{frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in r} for r in runs if min(map(len, r)) >= 3]
    return [sorted((o for o in part if not any(less < o for less in part)), key=sorted) for part in options]


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``(candidate, kinds)``: for each document that may match, the rules with
    mandatory trigrams that its trigrams allow."""
    queries = [(rule.kind, part, i, trigrams) for rule in rules for part, options in enumerate(trigram_query(rule.pattern)) for i, trigrams in enumerate(options)]
    used = sorted({t for *_, trigrams in queries for t in trigrams})
    lowered = lower_ascii(F.coalesce("text", F.lit("")))
    held = bind(lowered, lambda text: F.filter(F.array(*map(F.lit, used)), lambda t: F.contains(text, t)))
    postings = docs.select(F.col("doc_id").alias("candidate"), F.explode(held).alias("trigram"))
    wanted = docs.sparkSession.createDataFrame(
        [(t, kind, part, i, len(trigrams)) for kind, part, i, trigrams in queries for t in trigrams],
        "trigram string, kind string, part int, option int, needed int",
    )
    parts = docs.sparkSession.createDataFrame([(r.kind, n) for r in rules if (n := len(trigram_query(r.pattern)))], "kind string, parts int")
    return (
        postings.join(F.broadcast(wanted), "trigram")
        .groupBy("candidate", "kind", "part", "option")
        .agg(F.count_distinct("trigram").alias("n"), F.max("needed").alias("needed"))
        .where("n = needed")
        .groupBy("candidate", "kind")
        .agg(F.count_distinct("part").alias("n"))
        .join(F.broadcast(parts), "kind")
        .where("n = parts")
        .groupBy("candidate")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def matches(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches, leftmost first and not overlapping, as structs of
    start, order, end (in characters, end exclusive) and kind."""
    kind = "array<struct<start:int,order:int,end:int,kind:string>>"

    def placed(pieces: Column) -> Column:
        # Gaps and matches take turns, so their lengths add up to each place.
        lengths = F.transform(pieces["whole"], lambda m, i: F.length(F.get(pieces["gaps"], i)) + F.length(m))
        place = lambda end, i: F.struct(
            (end - F.length(F.get(pieces["whole"], i))).alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind")
        )
        every = F.transform(running(lengths, lambda a, b: a + b), place)
        return F.filter(every, lambda m, i: F.length(F.get(pieces["measured"], i)) >= rule.least)

    pattern = F.lit(rule.pattern)
    pieces = F.struct(
        F.split(text, rule.pattern, -1).alias("gaps"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("measured"),
    )
    return F.when(text.rlike(rule.pattern), bind(pieces, placed)).otherwise(F.array().cast(kind))


def find_secrets(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` with ``secrets``: all matches of all rules, ordered by start and
    then by the order of the rules.

    Null and empty texts have none; repeated rows and null identifiers are each
    searched; a column of ``docs`` named ``secrets`` is replaced."""
    rules = RULES if rules is None else rules
    allowed = small_side(stored(candidates(docs, rules), "secret-candidates"))
    everywhere = [rule.kind for rule in rules if not trigram_query(rule.pattern)]
    text = F.coalesce("text", F.lit(""))
    found = F.concat(
        *(
            F.when(F.lit(rule.kind in everywhere) | F.array_contains("kinds", rule.kind), matches(text, rule, order)).otherwise(
                F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
            )
            for order, rule in enumerate(rules)
        )
    )
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "secrets"]
    joined = docs.select(F.struct(*kept).alias("row"), "doc_id", "text").join(allowed, F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
    return joined.select("row", F.array_sort(found).alias("secrets")).select("row.*", "secrets")


def redact(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with each secret replaced; overlapping ones by a single mark."""

    def joined(found: Column) -> Column:
        # What lies before a secret: all from the furthest end of the earlier ones.
        since = lambda i: F.when(i == 0, 0).otherwise(F.get(found["reach"], i - 1))
        piece = lambda s, i: F.when(s["start"] >= since(i), F.concat(stretch(found["blocks"], since(i), s["start"]), F.lit(mark))).otherwise("")
        rest = stretch(found["blocks"], F.element_at(found["reach"], -1), F.length(text))
        return F.concat(F.array_join(F.transform(secrets, piece), ""), rest)

    found = F.struct(running(F.transform(secrets, lambda s: s["end"]), F.greatest).alias("reach"), text_blocks(text).alias("blocks"))
    return F.when(F.size(secrets) > 0, bind(found, joined)).otherwise(text)
