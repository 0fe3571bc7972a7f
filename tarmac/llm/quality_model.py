"""A learned quality score: gradient-boosted trees over document statistics.

Trees are grown on histograms of binned statistics and kept as flat arrays, so a
batch of documents walks down each tree with a few numpy operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tarmac.llm.batches import id_and_text, slices, text_buffer
from tarmac.llm.hashing import span_hashes, spans, word_hashes

TRAINING_ROWS = 20_000
"""At most so many labelled documents are learnt from, chosen by a hash."""
TREES, DEPTH, BINS, RATE, LEAST_IN_LEAF = 80, 4, 64, 0.15, 8

BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".,;:'\"?-()",
    "cry": b"!",
    "bar": b"|",
    "symbol": b"#*$%&<>@_=+/\\~^[]{}",
    "blank": b" \t\r",
    "line": b"\n",
}
STATISTICS = ["log_bytes", "log_words", "word_bytes", "other", *BYTE_CLASSES, "distinct_words", "distinct_lines", "line_bytes"]


def _distinct(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Share of distinct values in each text's part of ``hashes``."""
    count = np.diff(first)
    owner = np.repeat(np.arange(len(count)), count)
    order = np.lexsort((hashes, owner))
    new = np.r_[True, (np.diff(owner[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])][: len(hashes)]
    return np.bincount(owner[order][new], minlength=len(count)) / np.maximum(count, 1)


def document_statistics(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` per text; all zero for an empty text."""
    size = np.diff(bounds).astype(float)
    words, first = word_hashes(raw, bounds)
    n_words = np.diff(first)
    starts, ends = spans(raw, bounds, np.arange(256) == ord("\n"))
    lines, first_line = span_hashes(raw, starts, ends), np.searchsorted(starts, bounds)
    shares = []
    for members in BYTE_CLASSES.values():
        hit = np.r_[0, np.cumsum(np.isin(np.arange(256), list(members))[raw])]
        shares.append((hit[bounds[1:]] - hit[bounds[:-1]]) / np.maximum(size, 1))
    other = np.where(size > 0, 1 - sum(shares), 0)
    return np.column_stack(
        [
            np.log1p(size),
            np.log1p(n_words),
            size / np.maximum(n_words, 1),
            other,
            *shares,
            _distinct(words, first),
            _distinct(lines, first_line),
            np.log1p(size / np.maximum(np.diff(first_line), 1)),
        ]
    )


@dataclass
class BoostedTrees:
    """Complete binary trees: node n of a tree has the children 2n + 1 and 2n + 2.
    ``column`` and ``limit`` hold the tests of inner nodes, ``value`` the leaves."""

    base: float
    column: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for column, limit, value in zip(self.column, self.limit, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, column[node]] > limit[node])
            total += value[node - len(column)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Logistic boosting; without labels every score is 0.5."""
    rate = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(rate / (1 - rate)))
    inner = 2**DEPTH - 1
    column, limit = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    value = np.zeros((TREES, inner + 1))
    if not len(y):
        return BoostedTrees(base, column, limit, value)
    edges = [np.unique(np.quantile(x[:, c], np.linspace(0, 1, BINS)[1:-1])) for c in range(x.shape[1])]
    binned = np.column_stack([np.searchsorted(e, x[:, c]) for c, e in enumerate(edges)])
    margin = np.full(len(y), base)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for depth in range(DEPTH):
            start, width = 2**depth - 1, 2**depth
            best = np.full(width, 1e-6)
            cut = np.full(len(y), BINS)
            chosen = np.zeros(len(y), np.int64)
            for c in range(x.shape[1]):
                cell = (node - start) * BINS + binned[:, c]
                g, h, n = (np.bincount(cell, w, width * BINS).reshape(width, BINS).cumsum(1) for w in (slope, curve, None))
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain[(n < LEAST_IN_LEAF) | (n[:, -1:] - n < LEAST_IN_LEAF)] = 0
                at = gain.argmax(1)
                for k in np.flatnonzero(gain[np.arange(width), at] > best):
                    best[k] = gain[k, at[k]]
                    column[tree, start + k], limit[tree, start + k] = c, edges[c][at[k]]
                    own = node == start + k
                    cut[own], chosen[own] = at[k], c
            node = 2 * node + 1 + (binned[np.arange(len(y)), chosen] > cut)
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
        value[tree] = RATE * g / (h + 1)
        margin += value[tree][leaf]
    return BoostedTrees(base, column, limit, value)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> BoostedTrees:
    """Learn from the documents of ``labels`` (``doc_id``, ``quality`` 0 or 1), of
    which at most ``TRAINING_ROWS`` are used.  Labels that are null or contradict each other are
    left out."""
    sure = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("y"), F.max("quality").alias("z")).where("y = z")
    sample = sure.select("doc_id", F.col("y").cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    rows = id_and_text(docs, "doc_id", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = document_statistics(*text_buffer(batch.column("text")))
            yield pa.RecordBatch.from_pydict({"label": batch.column("label"), "x": pa.array(list(x), pa.list_(pa.float64()))})

    got = rows.join(F.broadcast(sample), "doc_id").select("label", "text").mapInArrow(measure, "label double, x array<double>").toArrow()
    x = np.array(got.column("x").to_pylist(), dtype=float).reshape(-1, len(STATISTICS))
    order = np.lexsort(x.T)  # the same model whatever order the rows arrive in
    return fit_trees(x[order], np.asarray(got.column("label"), dtype=float)[order])


def score_quality(docs: DataFrame, model: BoostedTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` for each row of ``docs``, empty and null texts included."""
    rows = id_and_text(docs, id_col, text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = document_statistics(*text_buffer(batch.column("text")))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(model.score(x), pa.float64())})

    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def keep_quality(docs: DataFrame, model: BoostedTrees, least: float) -> DataFrame:
    """The rows of ``docs``, all columns included, whose ``text`` scores ``least`` or more."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = document_statistics(*text_buffer(batch.column("text").fill_null("")))
            yield batch.filter(pa.array(model.score(x) >= least))

    return docs.mapInArrow(keep, docs.schema)
