"""Benchmark passages inside training documents, in DataFrame operations only.

Test items are short and documents long, so similarity of the whole texts says
little; what counts is containment, the share of an item's five-word shingles
that the document has.  Items are split by size.  A small item is looked up by
all its shingles, a large one by the minima of ``SIGNATURE`` hash functions, each
of which the document holds with a probability equal to the containment.  Documents that
hold enough of an item's signature are then compared shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.stored import small_side, stored
from tarmac.llm.text_columns import SHINGLE_WORDS, bind, lower_ascii, shingle_hashes, words

LEAST_CONTAINMENT = 0.75
SIGNATURE = 32
SIGNATURE_HITS = 12
"""Of 32 draws with a chance of 0.75 each, fewer than 12 hit once in 300,000 cases."""


def _normalised_words(text: Column) -> Column:
    return words(lower_ascii(F.coalesce(text, F.lit(""))))


def _shingles(text: Column) -> Column:
    """The distinct shingles themselves, for the exact comparison."""
    return bind(
        _normalised_words(text),
        lambda w: F.when(F.size(w) < SHINGLE_WORDS, F.array().cast("array<string>")).otherwise(
            F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS), lambda i: F.concat_ws(" ", F.slice(w, i + 1, SHINGLE_WORDS))))
        ),
    )


def item_signatures(items: DataFrame) -> DataFrame:
    """``(shingle, item_id, draws, needed)``: the shingles by which an item is
    searched, how many hash functions chose each and how many must be found."""
    shingle = items.select("item_id", F.explode(F.array_distinct(bind(_normalised_words(F.col("text")), shingle_hashes))).alias("shingle"))
    sizes = shingle.groupBy("item_id").agg(F.count("*").alias("n"))
    sized = shingle.join(sizes, "item_id")
    small = sized.where(F.col("n") <= SIGNATURE).select("shingle", "item_id", F.lit(1).cast("bigint").alias("draws"), F.ceil(F.col("n") * LEAST_CONTAINMENT).alias("needed"))
    large = (
        sized.where(F.col("n") > SIGNATURE)
        .select("item_id", "shingle", F.explode(F.sequence(F.lit(1), F.lit(SIGNATURE))).alias("draw"))
        .groupBy("item_id", "draw")
        .agg(F.min_by("shingle", F.xxhash64("shingle", "draw")).alias("shingle"))
        .groupBy("shingle", "item_id")
        .agg(F.count("*").alias("draws"))
        .withColumn("needed", F.lit(SIGNATURE_HITS).cast("bigint"))
    )
    return small.unionByName(large)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, matched, item_shingles, containment)`` for each document
    and benchmark item with a containment of 0.75 or more.

    Case (A to Z) is ignored.  Null texts and texts of fewer than five words have no
    shingles and match nothing; a repeated item counts once; repeated documents
    give a row each.  Null identifiers of documents are kept, items without an
    identifier are skipped."""
    items = benchmark.where("item_id is not null").select("item_id", "text").distinct()
    signatures = stored(item_signatures(items), "item-signatures")
    probes = docs.select("doc_id", F.explode(F.array_distinct(bind(_normalised_words(F.col("text")), shingle_hashes))).alias("shingle"))
    candidates = stored(
        probes.join(small_side(signatures), "shingle")
        .groupBy("doc_id", "item_id")
        .agg(F.sum("draws").alias("found"), F.max("needed").alias("needed"))
        .where("found >= needed")
        .select(F.col("doc_id").alias("candidate"), "item_id"),
        "containment-candidates",
    )
    item_sets = stored(items.select("item_id", _shingles(F.col("text")).alias("item_set")), "item-shingles")
    return (
        docs.select("doc_id", "text")
        .join(small_side(candidates), F.col("doc_id").eqNullSafe(F.col("candidate")))
        .join(small_side(item_sets), "item_id")
        .select(
            "doc_id",
            "item_id",
            F.size(F.array_intersect(_shingles(F.col("text")), "item_set")).cast("bigint").alias("matched"),
            F.size("item_set").cast("bigint").alias("item_shingles"),
        )
        .withColumn("containment", F.try_divide("matched", "item_shingles"))
        .where(F.col("containment") >= LEAST_CONTAINMENT)
    )
