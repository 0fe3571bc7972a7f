"""Ranked search for words, exact for every query.

The index keeps, for each shard of documents, the documents of each term, and for the
shard's commonest terms the largest score that two of them reach together in one document.
A search adds up a query's terms from the weightiest down.  Once the terms left
cannot lift a document it has not met among the best, it only follows the
documents already met.  What the rest can add is bounded by the pairs' joint maxima, which
is tighter than the sum of each term's own maximum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tarmac.llm.batches import id_and_text, slices, text_buffer
from tarmac.llm.stored import stored
from tarmac.llm.text_columns import lower_ascii

# Runs of ASCII letters and digits and of all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Each byte as terms spell it: A to Z in lower case, and a blank for what no term holds.
SPELLED = np.array([b if b >= 128 or chr(b).isalnum() else 0x20 for b in b"".join(bytes([b]).lower() for b in range(256))], dtype=np.uint8)
SHARD_BYTES = 16_000_000
"""Text of a shard; a longer document is a shard of its own."""
PAIRED_TERMS = 128
"""Commonest terms of a shard whose pairs are kept.  More change the speed only."""
BLOCK_TERMS = 200_000
"""Terms of the queries that are sent to the workers at a time."""
FIRST_SHARDS = 32
"""One shard in so many is searched first, for what a document must reach at least."""
DOCUMENTS = ""
"""In place of a term: the row that lists a shard's documents and their lengths."""


class SearchIndex(NamedTuple):
    """``lists``: the documents of each shard's terms.  ``pairs``: joint maxima by shard.
    ``documents`` that have terms, and all their ``terms`` with repeats."""

    lists: DataFrame
    pairs: DataFrame
    documents: int
    terms: int

    def weight(self, holding: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holding + 1)))

    def impacts(self, weight: int, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term of this weight adds to the score of documents that hold it ``times``."""
        return weight * (1_000_000_000 * times // (1000 * times + 20 * (50 + 50 * lengths * self.documents // self.terms)))


def _ragged(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))


def _index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lists of each shard.  Its documents are numbered by ascending identifier."""
    partition = TaskContext.get().partitionId()
    for k, batch in enumerate(slices(batches, most=SHARD_BYTES)):
        batch = batch.take(pc.sort_indices(batch.column("doc_id"), null_placement="at_start"))
        raw, bounds = text_buffer(batch.column("text"))
        texts = pa.Array.from_buffers(pa.large_string(), len(batch), [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(SPELLED[raw].tobytes())])
        found = pc.ascii_split_whitespace(texts)
        words = found.flatten()
        document = np.repeat(np.arange(len(batch)), np.diff(np.asarray(found.offsets)))
        named = np.asarray(pc.binary_length(words)) > 0
        words, document = words.filter(pa.array(named)).dictionary_encode(), document[named]
        entry, times = np.unique(np.asarray(words.indices, dtype=np.int64) * len(batch) + document, return_counts=True)
        term, document, lengths = entry // len(batch), entry % len(batch), np.bincount(document, minlength=len(batch))
        ends = np.searchsorted(term, np.arange(len(words.dictionary) + 1))
        common = np.zeros(len(ends), dtype=bool)
        common[np.r_[0, 1 + np.argsort(-np.diff(ends), kind="stable")[:PAIRED_TERMS]].astype(int)] = True
        ends = np.r_[0, len(batch) + ends]
        yield pa.RecordBatch.from_pydict(
            {
                "shard": pa.array(np.full(len(common), (partition << 32) + k)),
                "term": pa.concat_arrays([pa.array([DOCUMENTS], pa.large_string()), words.dictionary]).cast(pa.string()),
                "common": pa.array(common),
                "n": pa.array(np.r_[np.count_nonzero(lengths), np.diff(ends)[1:]]),
                "documents": _ragged(np.r_[np.arange(len(batch)), document], ends),
                "times": _ragged(np.r_[lengths, times], ends),
                "ids": pa.array([batch.column("doc_id").to_pylist()] + [None] * (len(common) - 1), pa.list_(batch.schema.field("doc_id").type)),
            }
        )


class _Shard:
    """The lists of one shard, ready to be searched."""

    def __init__(self, index: tuple[int, int], rows: pa.Table, weights: dict[str, int]):
        rows = rows.combine_chunks()
        terms = rows.column("term").to_pylist()
        documents, times = (rows.column(c).chunk(0) for c in ("documents", "times"))
        ends = np.asarray(documents.offsets)
        documents, times = (np.asarray(values.flatten(), dtype=np.int64) for values in (documents, times))
        ends = ends - ends[0]
        head = terms.index(DOCUMENTS)
        self.ids = rows.column("ids")[head].values
        lengths = times[ends[head] : ends[head + 1]]
        self.size, self.lists, self.highest = len(lengths), {}, {}
        numbers = SearchIndex(None, None, *index)
        for term, a, b in zip(terms, ends[:-1].tolist(), ends[1:].tolist()):
            if term != DOCUMENTS:
                held = documents[a:b]
                added = numbers.impacts(weights[term], times[a:b], lengths[held])
                self.lists[term], self.highest[term] = (held, added), int(added.max())


def _joint_maxima(shard: _Shard) -> tuple[list[str], np.ndarray]:
    """The shard's common terms, and for each two the most that they add to one
    document that holds both (0 if none does)."""
    terms = sorted(shard.lists)
    added = np.zeros((len(terms), shard.size), dtype=np.int64)
    for row, term in zip(added, terms):
        held, values = shard.lists[term]
        row[held] = values
    joint = np.zeros((len(terms), len(terms)), dtype=np.int64)
    for k, row in enumerate(added):
        held = np.flatnonzero(row)
        others = added[:, held]
        joint[k] = np.where(others > 0, others + row[held], 0).max(axis=1, initial=0)
    return terms, joint


class _Bounds:
    """Upper bounds for what several terms add to one document."""

    def __init__(self, highest: dict[str, int], terms: list[str], joint: np.ndarray):
        self.highest, self.place, self.joint = highest, {t: k for k, t in enumerate(terms)}, joint

    def of(self, order: list[str]) -> list[int]:
        """For each beginning of ``order``, the most that its terms add up to.  Each new
        term stands alone or with an earlier one that does, whichever adds least."""
        found, alone = [0], []
        for term in order:
            least, partner, at = self.highest[term], None, self.place.get(term)
            if at is not None:
                for other in alone:
                    together = max(int(self.joint[at, self.place[other]]), self.highest[other], self.highest[term]) - self.highest[other]
                    if together < least:
                        least, partner = together, other
                if partner is None:
                    alone.append(term)
                else:
                    alone.remove(partner)
            found.append(found[-1] + least)
        return found


def _best(shard: _Shard, bounds: _Bounds, terms: list[str], top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` documents by score, then number, among those that reach ``least``."""
    order = sorted((t for t in terms if t in shard.lists), key=shard.highest.get)
    rest, left = bounds.of(order), len(order)
    scores = np.zeros(shard.size, dtype=np.int64)
    while left and rest[left] >= least:
        left -= 1
        held, added = shard.lists[order[left]]
        scores[held] += added
        if shard.size >= top:
            least = max(least, int(np.partition(scores, -top)[-top]))
    found = np.flatnonzero((scores > 0) & (scores + rest[left] >= least))
    scores = scores[found]
    while left and len(found):
        left -= 1
        held, added = shard.lists[order[left]]
        place = np.minimum(np.searchsorted(held, found), len(held) - 1)
        scores = scores + np.where(held[place] == found, added[place], 0)
        near = scores + rest[left] >= least
        found, scores = found[near], scores[near]
    first = np.lexsort((found, -scores))[:top]
    return found[first], scores[first]


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> SearchIndex:
    """Index all of ``docs``; it can serve any number of searches.  Null texts and texts
    without terms are never found.  Rows with equal identifiers are each a document."""
    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    lists = stored(
        rows.mapInArrow(_index_shards, f"shard bigint, term string, common boolean, n bigint, documents array<int>, times array<int>, ids array<{kind}>"), "term-lists"
    )
    lengths = F.aggregate("times", F.lit(0).cast("bigint"), lambda a, n: a + n)
    documents, terms = (x or 0 for x in lists.where(F.col("term") == DOCUMENTS).agg(F.sum("n"), F.sum(lengths)).first())

    common = lists.where("common")
    holding = lists.join(common.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("holding"))

    def join_pairs(table: pa.Table) -> pa.Table:
        index = SearchIndex(None, None, documents, terms)
        weights = dict(zip(table.column("term").to_pylist(), map(index.weight, table.column("holding").to_pylist())))
        names, joint = _joint_maxima(_Shard((documents, terms), table, weights))
        return pa.table({"shard": table.column("shard")[:1], "terms": pa.array([names], pa.list_(pa.string())), "joint": pa.array([joint.ravel()], pa.list_(pa.int64()))})

    pairs = common.join(holding, "term").groupBy("shard").applyInArrow(join_pairs, "shard bigint, terms array<string>, joint array<bigint>")
    return SearchIndex(lists, stored(pairs, "term-pairs"), documents, terms)


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[object, list[str]]]]:
    """Queries and their terms, about ``BLOCK_TERMS`` at a time."""
    total = queries.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = -(-total // BLOCK_TERMS)
    for k in range(blocks):
        yield [tuple(row) for row in queries.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == k).collect()]


def _ranked(found: DataFrame, id_col: str, top: int) -> DataFrame:
    order = Window.partitionBy(id_col).orderBy(F.desc("score"), F.asc("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(index: SearchIndex, queries: list[tuple[object, list[str]]], top: int, kind) -> list[DataFrame]:
    """The best documents of each shard that may be among the best of all, as
    ``query``, ``doc_id`` and ``score``."""
    spark = index.lists.sparkSession
    numbers = (index.documents, index.terms)
    names = spark.createDataFrame([(t,) for t in {DOCUMENTS}.union(*(terms for _, terms in queries))], "term string")
    lists = index.lists.join(F.broadcast(names), "term", "left_semi")
    holding = lists.groupBy("term").agg(F.sum("n")).collect()
    sent = spark.sparkContext.broadcast((queries, {term: index.weight(n) for term, n in holding}))
    id_type = index.lists.schema["ids"].dataType.elementType

    def search(first: bool, least: dict[object, int]) -> DataFrame:
        def run(table: pa.Table, pairs: pa.Table) -> pa.Table:
            wanted, weights = sent.value
            shard = _Shard(numbers, table, weights)
            names = pairs.column("terms")[0].as_py()
            joint = np.asarray(pairs.column("joint")[0].values, dtype=np.int64).reshape(len(names), -1)
            bounds = _Bounds(shard.highest, names, joint)
            found = [_best(shard, bounds, terms, top, least.get(query, 1)) for query, terms in wanted]
            at = np.concatenate([documents for documents, _ in found])
            query = pa.array([query for query, _ in wanted], to_arrow_type(kind))
            return pa.table(
                {
                    "query": query.take(pa.array(np.repeat(np.arange(len(found)), [len(d) for d, _ in found]))),
                    "doc_id": shard.ids.take(pa.array(at)),
                    "score": np.concatenate([scores for _, scores in found]),
                }
            )

        part = (F.pmod(F.xxhash64("shard"), F.lit(FIRST_SHARDS)) == 0) == F.lit(first)
        both = lists.where(part).groupBy("shard").cogroup(index.pairs.where(part).groupBy("shard"))
        return both.applyInArrow(run, f"query {kind.simpleString()}, doc_id {id_type.simpleString()}, score bigint")

    # No document below the last place among some of the shards can have a place among all.
    some = stored(search(True, {}), "first-matches")
    last = _ranked(some, "query", top).where(F.col("rank") == top).select("query", "score").collect()
    return [some, search(False, {query: score for query, score in last})]


def search(index: SearchIndex, queries: DataFrame, top: int = 50, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``top`` documents for each query: the query's identifier, ``rank`` from 1,
    ``doc_id`` and ``score``, equal scores by ascending ``doc_id``.

    A document scores for each term of the query that it holds, more for rare terms, for
    repeats and for short documents.  Only scores above 0 count.  Queries without terms
    find nothing; rows of one query identifier make one query with the terms of all."""
    terms = F.regexp_extract_all(lower_ascii(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))), F.lit(TERM), F.lit(0))
    rows = queries.select(F.col(f"`{id_col}`").alias("query"), terms.alias("terms"))
    asked = stored(rows.groupBy("query").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0), "queries")
    kind = asked.schema["query"].dataType
    found = [part for block in _query_blocks(asked) for part in _search_block(index, block, top, kind)] if index.documents else []
    id_type = index.lists.schema["ids"].dataType.elementType.simpleString()
    every = queries.sparkSession.createDataFrame([], f"query {kind.simpleString()}, doc_id {id_type}, score bigint")
    for part in found:
        every = every.union(part)
    return _ranked(every, "query", top).select(F.col("query").alias(id_col), "rank", "doc_id", "score")
