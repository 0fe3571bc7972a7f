"""Mixing the sources of a corpus to target weights.

Words are added up by source, each source's share of the mix gives the rate at which its
documents repeat, and every document is taken as often as the whole part of that rate,
plus once more with a probability equal to the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.stored import small_side, stored
from tarmac.llm.text_columns import BLANKS

MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    """Runs of characters that are not ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANKS}]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """How many words the mix should take from each source.

    ``sizes`` has ``source`` and ``source_size``, ``weights`` has ``source`` and
    ``weight``.  The targets share the sum of all sizes by weight.  None exceeds
    ``most_repeats`` times its source's size; what is left over goes to the others by
    weight.  A source without a weight gets 0, and a null source is one of its own."""
    weighed = sizes.join(weights.select(F.col("source").alias("named"), "weight"), F.col("source").eqNullSafe(F.col("named")), "left")
    weighed = stored(weighed.select("source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight")), "source-sizes")
    most = F.col("source_size") * most_repeats
    level, full = 0.0, -1
    while True:
        # Words per unit of weight, once the sources that are full at the last level are set aside.
        above = most < F.lit(level) * F.col("weight")
        total, taken, open_weight, now_full = weighed.agg(
            F.sum("source_size"), F.sum(F.when(above, most)), F.sum(F.when(~above, F.col("weight"))), F.count(F.when(above, 1))
        ).first()
        if now_full == full or not open_weight:
            break
        level, full = ((total or 0) - (taken or 0)) / open_weight, now_full
    return weighed.select("source", "source_size", F.least(F.lit(level) * F.col("weight"), most.cast("double")).alias("target"))


def copies(size: Column, target: Column, draw: Column) -> Column:
    """How often a document is taken, by the rate of its source and its own draw."""
    rate = F.when(size > 0, target / size).otherwise(0.0)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def draw(doc_id: Column, text: Column, seed: int) -> Column:
    """A number from 0 to 1 that depends on the row and ``seed`` alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 11) / F.lit(2.0**53)


def _of_source(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``rows`` (with ``source``) and the numbers of their sources."""
    known = small_side(targets.select(F.col("source").alias("named"), "source_size", "target"))
    return rows.join(known, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")


def plan_mix(docs: DataFrame, weights: DataFrame, seed: int = 0, most_repeats: int = MOST_REPEATS, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` and ``copies``, the times that the mix takes it.

    Documents without words count as size 0; a source of only such documents is never
    taken.  Equal rows are taken equally often, and the same ``seed`` gives the same mix."""
    doc_id, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    sized = stored(docs.select(doc_id.alias("doc_id"), F.col(f"`{source_col}`").alias("source"), word_count(text).alias("size"), draw(doc_id, text, seed).alias("draw")), "document-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    found = _of_source(sized, stored(source_targets(sizes, weights, most_repeats), "source-targets"))
    return found.withColumn("copies", copies(F.col("source_size"), F.col("target"), F.col("draw"))).drop("draw")


def emit_mix(docs: DataFrame, targets: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of the mix themselves, with all their columns, each as often as
    ``plan_mix`` says for the same ``seed``.  ``targets`` comes from ``source_targets``."""
    whole = docs.select(F.struct("*").alias("row"), F.col(f"`{source_col}`").alias("source"))
    own = draw(F.col(f"row.`{id_col}`"), F.col(f"row.`{text_col}`"), seed)
    times = copies(F.col("source_size"), F.col("target"), own)
    return _of_source(whole, targets).select("row", F.explode(F.array_repeat(F.lit(1), times))).select("row.*")
