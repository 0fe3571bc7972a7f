"""Removal of long byte strings that occur earlier in the corpus.

Every string of ``LENGTH`` bytes (a window) holds a seed: the shorter string of least
hash inside it.  Windows in a row with the same seed travel as one run, and equal
windows always meet under the seed's hash.  A run that repeats another as a whole is
settled there, and a run alone with its seed has no repeats.  The others are cut anew
by a longer seed, in the end as long as the window.  Strings are told apart by 64-bit
hashes.

A line that the whole corpus shares makes a seed with a run for each place.  Those that a
piece of the corpus holds many times are settled there as far as it can tell, and only two
runs of different content stand for them where the seed's runs meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tarmac.llm.batches import id_and_text, slices, text_buffer
from tarmac.llm.hashing import mix, span_hashes
from tarmac.llm.stored import stored

LENGTH = 100
SEEDS = (32, 80, LENGTH)
BROADCAST_RUNS = 2_000_000
NO_ID = -(2**63)
FREQUENT = 16
"""Runs of one seed among a few megabytes of text from which they are settled there."""
OPEN, LEFT, REPEATED = range(3)
"""What is known of a run: nothing yet, that it has to be cut anew, that it is a repeat."""


def runs(raw: np.ndarray, bounds: np.ndarray, length: int, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window and number of windows of each run by seeds of ``length`` bytes,
    the seed's hash and the hash of all the run's bytes.  ``chosen`` marks the
    windows to look at (by their first byte)."""
    if len(raw) < LENGTH:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    at = np.arange(len(raw) - length + 1)
    seeds = span_hashes(raw, at, at + length)
    # Upper half of the hash, then the place: the minimum is the leftmost least seed.
    least = (seeds >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    width, reach = LENGTH - length + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    seed = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(len(seed), dtype=bool) if chosen is None else chosen[: len(seed)].copy()
    for bound in bounds[1:-1].tolist():  # windows end within their text
        inside[max(bound - LENGTH + 1, 0) : bound] = False
    new = np.r_[True, (seed[1:] != seed[:-1]) | ~inside[:-1]] & inside
    starts = np.flatnonzero(new)
    closes = np.flatnonzero(inside & np.r_[new[1:] | ~inside[1:], True]) + 1
    return starts, closes - starts, seeds[seed[starts]], span_hashes(raw, starts, closes + LENGTH - 1)


def settle_frequent(seed: np.ndarray, whole: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """What the runs of frequent seeds tell of each other.  Two different contents of
    each seed stay ``OPEN``, so that runs elsewhere learn that the seed has several."""
    state = np.full(len(seed), OPEN)
    order = np.argsort(seed)
    _, count = np.unique(seed[order], return_counts=True)
    often = order[np.repeat(count >= FREQUENT, count)]
    if len(often):
        often = often[np.lexsort((start[often], doc[often], whole[often], seed[often]))]
        s, w, d, p = (x[often] for x in (seed, whole, doc, start))
        new_seed = np.r_[True, s[1:] != s[:-1]]
        new = new_seed | np.r_[True, w[1:] != w[:-1]]
        first, first_of_seed = (np.maximum.accumulate(np.where(x, np.arange(len(s)), 0)) for x in (new, new_seed))
        repeated = (d != d[first]) | (p != p[first])
        content = np.cumsum(new)
        state[often] = np.where(repeated, REPEATED, np.where(content - content[first_of_seed] < 2, OPEN, LEFT))
    return state


def _find_runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs of every text, within the windows that ``docs`` lists as ``runs``, if
    it has that column."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw, bounds = text_buffer(batch.column("text"))
            chosen = None
            if "runs" in batch.schema.names:
                lists = batch.column("runs")
                first = np.repeat(bounds[:-1], np.asarray(lists.value_lengths(), dtype=np.int64))
                start, count = (np.asarray(lists.flatten().field(k), dtype=np.int64) for k in (0, 1))
                # Rows that share an identifier may be shorter than the row a run is from.
                steps = np.zeros(len(raw) + 1, dtype=np.int64)
                np.add.at(steps, np.minimum(first + start, len(raw)), 1)
                np.add.at(steps, np.minimum(first + start + count, len(raw)), -1)
                chosen = np.cumsum(steps)[:-1] > 0
            starts, count, seed, whole = runs(raw, bounds, length, chosen)
            owner = np.searchsorted(bounds, starts, side="right") - 1
            doc, start = np.asarray(batch.column("doc_id"))[owner], starts - bounds[owner]
            state = settle_frequent(seed, whole, doc, start)
            # Settled runs need no company, so they spread over all tasks.
            seed = np.where(state == OPEN, seed, mix(mix(doc.view(np.uint64)) + start.view(np.uint64)))
            for i in range(0, len(starts), 100_000):
                part = slice(i, i + 100_000)
                yield pa.RecordBatch.from_pydict(
                    {
                        "seed": seed[part].view(np.int64),
                        "whole": whole[part].view(np.int64),
                        "doc_id": doc[part],
                        "start": start[part],
                        "windows": count[part],
                        "state": state[part].astype(np.int8),
                    }
                )

    return docs.mapInArrow(find, "seed bigint, whole bigint, doc_id bigint, start bigint, windows bigint, state tinyint")


def _sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs ordered by seed, content and place: those that repeat an earlier one
    (``repeated``), and one of each content where a seed has several contents.

    Between batches only the first run of the current seed and content is kept,
    so a seed may have any number of runs."""
    seed = whole = doc = start = None
    waiting = None  # first run of the current seed, as long as all others equal it
    for batch in batches:
        s, w, d, p, n, state = (np.asarray(c, dtype=np.int64) for c in batch.columns)
        if not len(s):
            continue
        new_seed = np.r_[s[0] != seed, s[1:] != s[:-1]]
        new = new_seed | np.r_[w[0] != whole, w[1:] != w[:-1]]
        lead = np.maximum.accumulate(np.where(new, np.arange(len(s)), -1))
        first_d = np.where(lead < 0, d[0] if doc is None else doc, d[lead])
        first_p = np.where(lead < 0, p[0] if start is None else start, p[lead])
        repeated = (d != first_d) | (p != first_p) | (state == REPEATED)
        group = np.cumsum(new_seed)  # 0: the seed of the batch before
        several = np.bincount(group[new & ~new_seed], minlength=group[-1] + 1) > 0
        show = repeated | (state == LEFT) | (new & (~new_seed | several[group]))
        rows = [np.r_[x[show]] for x in (d, p, n, repeated)]
        if several[0] and waiting:
            rows = [np.r_[x, y] for x, y in zip(rows, (*waiting, False))]
        if several[-1]:
            waiting = None
        elif group[-1]:
            at = np.flatnonzero(new_seed)[-1]
            waiting = (d[at], p[at], n[at])
        seed, whole, doc, start = s[-1], w[-1], first_d[-1], first_p[-1]
        yield pa.RecordBatch.from_pydict(dict(zip(("doc_id", "start", "windows", "repeated"), (*rows[:3], rows[3].astype(bool)))))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, start, stop)``: byte ranges whose every byte lies in a window that
    also starts earlier; ranges may overlap."""
    source, found = docs, []
    for length in SEEDS:
        ordered = _find_runs(source, length).repartition("seed").sortWithinPartitions("seed", "whole", "doc_id", "start")
        settled = stored(ordered.mapInArrow(_sort_out, "doc_id bigint, start bigint, windows bigint, repeated boolean"), "runs")
        found.append(settled.where("repeated"))
        left = settled.where("not repeated")
        lists = left.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
        if left.count() <= BROADCAST_RUNS:
            lists = F.broadcast(lists)
        source = docs.join(lists, "doc_id").select("doc_id", "text", "runs")
    every = found[0].union(found[1]).union(found[2])
    return every.select("doc_id", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("stop"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` for each row of ``docs``: the removed
    byte ranges (structs of start and stop, apart from each other) and the
    remaining bytes.

    Removed is each byte covered by a string of 100 bytes that also starts
    earlier: in a document of smaller identifier or further up in the same one.
    Identifiers are integers; a missing one comes before all others.  Null texts
    count as empty.  Rows that repeat an identifier are versions of one document,
    and what is removed from one is removed at the same place of the others."""
    rows = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)))
    ranges = repeated_spans(rows).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            removed, kept = [], []
            for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans")):
                raw, merged = text.as_py(), []
                if spans.is_valid:
                    start, stop = (np.asarray(spans.values.field(k), dtype=np.int64) for k in (0, 1))
                    order = np.argsort(start, kind="stable")
                    start, reach = start[order], np.minimum(np.maximum.accumulate(stop[order]), len(raw))
                    new = np.r_[True, start[1:] > reach[:-1]]
                    merged = [(a, b) for a, b in zip(start[new].tolist(), reach[np.r_[new[1:], True]].tolist()) if a < b]
                edges = [0, *(e for span in merged for e in span), len(raw)]
                removed.append([{"start": a, "stop": b} for a, b in merged])
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text").cast(pa.binary()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array(kept, pa.binary())],
                ["doc_id", "text", "removed", "kept"],
            )

    done = rows.join(ranges, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(cut, "doc_id bigint, text binary, removed array<struct<start:bigint,stop:bigint>>, kept binary")
    return done.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), F.length("text").cast("bigint").alias("n_bytes"), "removed", "kept")
