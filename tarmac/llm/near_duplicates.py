"""Near-duplicate documents by circulant MinHash.

A document is its set of five-word shingles.  One permutation places the shingles
on a ring, a second one, shifted by one place for each coordinate, gives all
coordinates of the signature.  Documents that agree on all rows of a band are
compared by their full sets, and links of a Jaccard similarity of 0.75 or more
join them into components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.batches import id_and_text, slices, text_buffer
from tarmac.llm.components import connected_components
from tarmac.llm.hashing import mix, shingle_sets, word_hashes
from tarmac.llm.stored import small_side, stored

PERCENT = 75
BANDS, ROWS = 70, 6
"""A pair at the threshold misses one band with 1 - 0.75**6, all 70 once in 900,000 cases."""
RING = 1 << 20
RANDOM_TURNS = 3
PARITIES = [f"parity{k}" for k in range(16)]
"""Columns of a document's parity sketch: 1,024 bits, each set if an odd number of its shingles fall on it."""


@lru_cache(maxsize=1)
def _windows() -> np.ndarray:
    """Row p: the second permutation's values for place p at every shift."""
    ring = np.random.default_rng(9).permutation(RING).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.r_[ring, ring[: BANDS * ROWS]], BANDS * ROWS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minima of all coordinates over a set of shingle hashes."""
    places = (mix(shingles) >> np.uint64(44)).astype(np.int64)
    least = np.full(BANDS * ROWS, RING, dtype=np.uint32)
    for i in range(0, len(places), 1024):
        np.minimum(least, _windows()[places[i : i + 1024]].min(axis=0), out=least)
    return least


def band_keys(shingles: np.ndarray) -> np.ndarray:
    rows = signature(shingles).reshape(ROWS, BANDS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in rows:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    bits = np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=64 * len(PARITIES))
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def may_link(a: str, b: str) -> Column:
    """Whether the sketches of two documents (structs with ``size``) leave room for a link.

    Each bit that differs takes at least one shingle that only one of the two has, so
    this is false only for pairs that are not similar enough."""
    differ = reduce(Column.__add__, (F.bit_count(F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))) for p in PARITIES))
    return (100 + PERCENT) * differ <= (100 - PERCENT) * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _per_text(docs: DataFrame, columns: str, of) -> DataFrame:
    """``doc_id`` and what ``of`` makes of each text's shingle set."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(*word_hashes(*text_buffer(batch.column("text"))))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **of(sets)})

    return docs.mapInArrow(run, f"doc_id {kind}, {columns}")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, digest, bands)``: documents of equal digest have
    equal sets; ``bands`` is empty for a document without words."""

    def of(sets: list[np.ndarray]) -> dict[str, pa.Array]:
        return {
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            "bands": pa.array([band_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
        }

    return _per_text(docs, "n_shingles bigint, digest binary, bands array<bigint>", of)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"
    )
    common = both.select("a", "b", F.size(F.array_intersect("x", "y")).alias("common"), (F.size("x") + F.size("y")).alias("total"))
    return common.where(100 * F.col("common") >= PERCENT * (F.col("total") - F.col("common"))).select("a", "b")


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``:
    ``component_id`` is the smallest identifier reachable over links, and ``kept``
    says whether that is the document itself.

    A null or blank text has no shingles and is linked with nothing.  Rows that
    repeat an identifier count as one document.  A row without an identifier
    cannot be linked to; it is kept unless other documents equal it.

    Copies with equal sets are joined first, so only one of them is compared.
    Each band's documents are then compared with single members of it, and only
    those that stay apart and whose parity sketches leave room for a link are compared
    with each other."""
    rows = id_and_text(docs, id_col, text_col)
    prints = stored(fingerprints(rows), "fingerprints")
    classes = stored(prints.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("head"), F.any_value("bands").alias("bands")), "classes")
    members = classes.where("head is not null").select("head", F.explode("bands").alias("band"))
    shared = stored(members.groupBy("band").agg(F.count("*").alias("n"), F.min("head").alias("low"), F.max("head").alias("high")).where("low < high").select("band", "n"), "bands")
    members = stored(members.join(small_side(shared), "band"), "band-members")
    # A text that many others were made from shares the most bands: it comes first as a centre.
    weights = small_side(stored(members.groupBy("head").agg(F.sum("n").alias("weight")), "weights"))
    members = stored(members.join(weights, "head").select("band", "head", "weight"), "weighted-members")
    centres = stored(members.groupBy("band").agg(F.max(F.struct("weight", "head")).alias("centre")), "centres")
    heads = small_side(stored(members.select(F.col("head").alias("doc_id")).distinct(), "compared"))

    def of(sets: list[np.ndarray]) -> dict[str, pa.Array]:
        sketches = np.array([parity_sketch(s) for s in sets], dtype=np.int64).reshape(len(sets), len(PARITIES))
        return {
            "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
            "size": pa.array([len(s) for s in sets], pa.int64()),
            **{p: pa.array(column) for p, column in zip(PARITIES, np.ascontiguousarray(sketches.T))},
        }

    columns = ", ".join(f"{c} bigint" for c in ("size", *PARITIES))
    sets = stored(_per_text(rows.join(heads, "doc_id", "left_semi"), f"shingles array<bigint>, {columns}", of), "shingle-sets")
    sketches = sets.select(F.col("doc_id").alias("head"), F.struct("size", *PARITIES).alias("sketch"))

    # First each document with its heaviest centre, then with one random member of each band
    # it shares, so that large groups grow together; last what is still apart.
    nearest = members.join(small_side(centres), "band").groupBy(F.col("head").alias("a")).agg(F.max("centre").alias("c"))
    first = nearest.select("a", F.col("c.head").alias("b")).where("a <> b")
    links = stored(confirmed(first, sets), "confirmed")
    joined = connected_components(links)
    for turn in range(RANDOM_TURNS + 1):
        label = joined.select(F.col("node").alias("head"), "component")
        placed = members.join(label, "head", "left").withColumn("component", F.coalesce("component", "head"))
        spread = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        apart = stored(placed.join(spread.select("band"), "band").join(sketches, "head").select("band", "head", "component", "sketch"), "apart")
        if apart.isEmpty():
            break
        other = apart
        if turn < RANDOM_TURNS:
            chosen = F.min_by(F.struct("head", "component", "sketch"), F.xxhash64("head", "band", F.lit(turn)))
            other = apart.groupBy("band").agg(chosen.alias("c")).select("band", "c.*")
        pairs = (
            apart.select("band", F.col("head").alias("a"), F.col("component").alias("of_a"), F.col("sketch").alias("sketch_a"))
            .join(other.select("band", F.col("head").alias("b"), F.col("component").alias("of_b"), F.col("sketch").alias("sketch_b")), "band")
            .where("of_a <> of_b" if turn < RANDOM_TURNS else "of_a < of_b")
            .where(may_link("sketch_a", "sketch_b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        more = stored(confirmed(pairs, sets), "confirmed")
        if not more.isEmpty():
            links = links.union(more)
            joined = connected_components(links)
    heads_of = classes.select("digest", "head").join(joined.withColumnRenamed("node", "head"), "head", "left")
    final = stored(heads_of.select("digest", F.coalesce("component", "head").alias("component")), "components")
    known = prints.select("doc_id", "n_shingles", "digest").join(small_side(final), "digest", "left")
    component = F.coalesce("component", "doc_id")
    return known.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))
