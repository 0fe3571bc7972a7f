"""An interpolated modified Kneser-Ney model of a corpus, of order three.

Runs of up to three words are counted in Spark and written as sorted arrays of hashes
to the cluster's shared folder, which workers must see as a mounted file system.  They
map these files into memory and look hashes up by bisection, so a model may be larger
than a worker.  Every word of the corpus counts as itself; only words that the corpus
does not hold share one class.

A first pass counts the words and numbers them, frequent ones low.  A second pass sends
each run of three to the part of its first pair and to that of its last pair, as sorted
and compressed word numbers.  So one task has all that is known of a pair, and nearly
all of the model is written where it is counted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tarmac.llm.batches import id_and_text, slices, text_buffer
from tarmac.llm.hashing import mix, word_hashes
from tarmac.llm.stored import stored
from tarmac.workspace import new_run_dir, shared_work_dir

END = np.uint64(1)
"""Stands among the hashes of words for the end of a text."""
NONE, START = np.uint64(0), np.uint64(1)
"""Numbers of no word (or an unknown one) and of a text's start; words follow from 2."""
TASK_TOKENS = 1_500_000
"""Tokens whose runs a task adds up before it hands them on."""
PLACE_BITS = 21
"""Enough for the different words among ``TASK_TOKENS``."""
PART_TOKENS = 2_000_000
"""Tokens of the corpus for each part of the tables of pairs and triples."""
STRETCH = 16
OPEN_PARTS = 40


def tokens(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words followed by ``END``, and where each begins."""
    words, first = word_hashes(raw, bounds)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def before(values: np.ndarray, first: np.ndarray, at_start: np.ndarray) -> np.ndarray:
    """What stands one place earlier in the same text, ``at_start`` where a text
    begins.  ``values`` may have several rows."""
    moved = np.roll(values, 1, axis=-1)
    moved[..., first[:-1]] = at_start
    return moved


def pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def upper(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def by_part(parts: np.ndarray, bits: int) -> np.ndarray:
    return np.argsort(parts.astype(np.min_scalar_type(2**bits)), kind="stable")


def save_part(folder: str, hashes: np.ndarray, numbers: np.ndarray) -> str:
    """Write one part of a ``HashTable``: different ``hashes`` and a column of ``numbers``
    for each.  A repeated attempt writes files of its own, and only the attempt that
    counts is listed."""
    hashes = mix(hashes)
    order = np.argsort(hashes)
    hashes = hashes[order]
    bits = max(1, (len(hashes) // STRETCH).bit_length())
    starts = np.searchsorted(upper(hashes, bits), np.arange(2**bits + 1))
    kind = np.zeros(len(hashes), dtype=np.uint64)
    for column in numbers:
        kind = pair_hash(kind, column.astype(np.uint64))
    _, at, row = np.unique(kind[order], return_index=True, return_inverse=True)
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, uuid.uuid4().hex)
    np.save(f"{path}-starts.npy", starts.astype(np.min_scalar_type(len(hashes))))
    np.save(f"{path}-keys.npy", (hashes >> np.uint64(32 - bits)).astype(np.uint32))
    np.save(f"{path}-rows.npy", row.astype(np.min_scalar_type(len(at))))
    np.save(f"{path}-numbers.npy", numbers[:, order[at]].astype(np.int64))
    return path


class HashTable:
    """Columns of numbers by 64-bit hash, in files that are mapped into memory.

    A part's file keeps 32 bits of each hash, in order.  The bits above them tell which
    stretch of about ``STRETCH`` hashes to search, so a wrong match is as rare in a large
    table as in a small one.  Few rows of numbers differ, so each hash has the place of
    its row among the different ones."""

    def __init__(self, parts: dict[int, str], bits: int, width: int):
        self.parts, self.bits, self.width, self.open = parts, bits, width, {}

    def part(self, at: int) -> list[np.ndarray]:
        if at not in self.open:
            if len(self.open) >= OPEN_PARTS:
                self.open.pop(next(iter(self.open)))
            self.open[at] = [np.load(f"{self.parts[at]}-{name}.npy", mmap_mode="r").view(np.ndarray) for name in ("starts", "keys", "rows", "numbers")]
        return self.open[at]

    def __getstate__(self):
        return self.__dict__ | {"open": {}}

    def find(self, hashes: np.ndarray, where: np.ndarray | None = None) -> np.ndarray:
        """Columns of numbers for the given hashes, 0 where one is unknown.  The upper
        bits of ``where`` (by default of the hash itself) tell the part."""
        hashes, part = mix(hashes), upper(hashes if where is None else where, self.bits)
        order = np.argsort((part.astype(np.uint64) << np.uint64(64 - self.bits)) | (hashes >> np.uint64(self.bits)))
        hashes, part = hashes[order], part[order]
        new = np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)]
        wanted, part = hashes[new], part[new]
        different = np.zeros((self.width, len(wanted)), dtype=np.int64)
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for a, b in zip(edges, edges[1:]):
            if b > a and int(part[a]) in self.parts:
                different[:, a:b] = self._search(self.part(int(part[a])), wanted[a:b])
        found = np.empty((self.width, len(hashes)), dtype=np.int64)
        found[:, order] = different[:, np.cumsum(new) - 1]
        return found

    @staticmethod
    def _search(part: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
        starts, keys, rows, numbers = part
        bits = len(starts).bit_length() - 1
        key = (hashes >> np.uint64(32 - bits)).astype(np.uint32)
        low, end = (starts[upper(hashes, bits) + k].astype(np.int64) for k in (0, 1))
        high = end
        while (left := low < high).any():
            middle = (low + high) // 2
            less = keys[np.minimum(middle, len(keys) - 1)] < key
            low, high = np.where(left & less, middle + 1, low), np.where(left & ~less, middle, high)
        place = np.minimum(low, len(keys) - 1)
        return numbers[:, rows[place]] * ((low < end) & (keys[place] == key))


def pack(columns: np.ndarray) -> bytes:
    """Compress rows of numbers that are sorted by their columns in turn.  A number is
    kept as the step from the one above where all columns to its left are the same.  The
    first byte tells how many bytes a number takes before compression."""
    steps, same = columns.copy(), np.ones(columns.shape[1] - 1, dtype=bool)
    for values, step in zip(columns, steps):
        step[1:] -= np.where(same, values[:-1], NONE)
        same &= values[1:] == values[:-1]
    steps = steps.astype(np.min_scalar_type(steps.max()))
    planes = steps.view(np.uint8).reshape(*steps.shape, steps.itemsize).transpose(0, 2, 1)
    return bytes([steps.itemsize]) + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, width: int, size: int) -> np.ndarray:
    raw = np.frombuffer(pa.decompress(data[1:], width * size * data[0], codec="zstd"), dtype=np.uint8)
    columns = np.ascontiguousarray(raw.reshape(width, data[0], size).transpose(0, 2, 1)).view(f"u{data[0]}")[..., 0].astype(np.uint64)
    new = np.arange(size) == 0
    for values in columns:
        total = np.cumsum(values)
        values[:] = total - (total - values)[np.maximum.accumulate(np.where(new, np.arange(size), 0))]
        new[1:] |= values[1:] != values[:-1]
    return columns


class Discounts:
    """What one order takes off its counts of 1, 2, and 3 or more, from how many
    of its runs have the counts 1 to 4."""

    def __init__(self, of_counts: list[int]):
        n = [max(x, 1) for x in of_counts]
        y = n[0] / (n[0] + 2 * n[1])
        self.off = np.clip([0, *(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))], [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.85])

    def mixed(self, count: np.ndarray, context: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Probabilities by this order's counts and, for what they lose, by the
        ``lower`` order.  ``context`` has the sum of all counts after the same words
        and how many of them are 1, 2, and 3 or more."""
        total, *numbers = context
        rest = sum(d * x for d, x in zip(self.off[1:], numbers))
        return np.where(total > 0, (count - self.off[np.minimum(count, 3)] + rest * lower) / np.maximum(total, 1), lower)


class LanguageModel:
    """Counts of words, pairs and triples of a corpus, and the discounts by order.

    ``words``: number and occurrences, by hash.  ``ends``: different words before a
    word, and the context numbers of the pairs it begins, by number.  ``pairs``:
    different words before a pair (occurrences at the start of a text), and the context
    numbers of the triples it begins.  ``triples``: occurrences, in the part of their
    first pair."""

    def __init__(self, words: HashTable, ends: HashTable, pairs: HashTable, triples: HashTable, totals: dict[str, int], single: list[int], discounts: list[Discounts]):
        self.words, self.ends, self.pairs, self.triples, self.totals, self.single, self.discounts = words, ends, pairs, triples, totals, single, discounts

    def by_word(self, words: np.ndarray) -> np.ndarray:
        return self.ends.find(words, words << np.uint64(64 - self.ends.bits))

    def score(self, raw: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        found, first = tokens(raw, bounds)
        different, place = np.unique(found, return_inverse=True)
        number, count = self.words.find(different)
        by_word = self.by_word(number.view(np.uint64))[:, place]
        word, count = number.view(np.uint64)[place], count[place]
        pair = pair_hash(before(word, first, START), word)
        context = before(pair, first, NONE)
        by_pair = self.pairs.find(pair)
        (triple,) = self.triples.find(pair_hash(context, word), context)
        alone = (count + 1) / (self.totals["tokens"] + self.totals["words"] + 1)
        one, two, three = self.discounts
        # All unseen words together are one more word.
        p = one.mixed(by_word[0], np.array(self.single), 1 / (self.totals["words"] + 1))
        p = two.mixed(by_pair[0], before(by_word[1:], first, self.by_word(np.array([START]))[1:]), p)
        p = three.mixed(triple, before(by_pair[1:], first, 0), p)
        sums = lambda x: np.add.reduceat(x, first[:-1]) if len(x) else np.zeros(0)
        return {"n_tokens": np.diff(first), "n_known": sums((count > 0).astype(np.int64)), "base_score": sums(np.log10(alone)), "score": sums(np.log10(p))}


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, n = np.unique(tokens(*text_buffer(batch.column("text")))[0], return_counts=True)
        yield pa.RecordBatch.from_pydict({"hash": words.view(np.int64), "n": n})


def _sums(groups: np.ndarray, size: int, values: np.ndarray) -> np.ndarray:
    return np.bincount(groups, values, size).astype(np.int64)


def _context(groups: np.ndarray, size: int, n: np.ndarray) -> list[np.ndarray]:
    """The sum of the counts ``n`` of each group, and how many are 1, 2, and 3 or more."""
    return [_sums(groups, size, values) for values in (n, n == 1, n == 2, n > 2)]


def _write_words(counts: DataFrame, bits: int, folder: str) -> tuple[HashTable, int]:
    """Number the words and write number and count of each; also the sum of all counts.
    Frequent words get low numbers in each part, and the parts take turns."""

    def write(group, table: pa.Table) -> pa.Table:
        at = group[0].as_py()
        words, n = (np.asarray(table.column(c), dtype=np.int64) for c in ("hash", "n"))
        rank = np.empty(len(words), dtype=np.int64)
        rank[np.lexsort((words, -n))] = np.arange(len(words))
        path = save_part(folder, words.view(np.uint64), np.array([2 + at + (rank << bits), n]))
        return pa.table({"part": pa.array([at], pa.int64()), "path": [path], "total": pa.array([int(n.sum())], pa.int64())})

    part = F.shiftrightunsigned("hash", 64 - bits)
    found = counts.withColumn("part", part).groupBy("part").applyInArrow(lambda g, t: write(g, t), "part bigint, path string, total bigint").collect()
    return HashTable({r.part: r.path for r in found}, bits, 2), sum(r.total for r in found)


def _write_ends(packs: DataFrame, bits: int, folder: str) -> tuple[HashTable, np.ndarray]:
    """Add up what the pairs tell of each word and write it by word number.  Also how many
    words have 1, 2, 3 and 4 different words before them, more than 2, and any, and the
    sum of these numbers."""

    def write(group, table: pa.Table) -> pa.Table:
        at = group[0].as_py()
        sums = np.zeros((5, 0), dtype=np.int64)
        for size, data in zip(table.column("size").to_pylist(), table.column("runs")):
            word, *numbers = unpack(data.as_py(), 6, size)
            place = (word >> np.uint64(bits)).astype(np.int64)
            sums = np.pad(sums, ((0, 0), (0, max(0, int(place[-1]) + 1 - sums.shape[1]))))
            sums[:, place] += np.array(numbers).view(np.int64)
        place = np.flatnonzero(sums.any(axis=0))
        kinds = sums[0]
        counts = [int(x.sum()) for x in (*(kinds == k for k in (1, 2, 3, 4)), kinds > 2, kinds > 0, kinds)]
        path = save_part(folder, (place << bits | at).view(np.uint64), sums[:, place])
        return pa.table({"part": pa.array([at], pa.int64()), "path": [path], "counts": pa.array([counts], pa.list_(pa.int64()))})

    found = packs.groupBy("word_part").applyInArrow(lambda g, t: write(g, t), "part bigint, path string, counts array<bigint>").collect()
    return HashTable({r.part: r.path for r in found}, bits, 5), np.array([r.counts for r in found] or [[0] * 7]).sum(axis=0)


def _packs(rows: np.ndarray, part: np.ndarray, bits: int) -> Iterator[tuple[int, int, bytes]]:
    """Sorted ``rows`` packed by part: the part, the number of rows, and the pack."""
    order = by_part(part, bits)
    part, rows = part[order], rows[:, order]
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield int(part[a]), b - a, pack(rows[:, a:b])


def _runs_by_pair(words: HashTable, bits: int):
    """A task's triples in packs, one for each part and end: ``begins`` tells whether the
    part is that of the first pair or of the last.  A text's first word follows ``NONE``
    and ``START``; such a triple counts for its last pair only."""

    def packs(runs: np.ndarray) -> Iterator[pa.RecordBatch]:
        # By their places among the words at hand, three words fit into one number to sort by.
        # Only the last words are looked up, since a run's first two end the runs before it;
        # NONE and START come first of all.
        known, place = np.unique(np.r_[runs[2], runs[:2, 0], NONE, START], return_inverse=True)
        right, (left_0, middle_0) = place[: runs.shape[1]], place[runs.shape[1] : -2]
        middle = np.where(runs[1] == START, 1, np.r_[middle_0, right[:-1]])
        left = np.where(runs[0] <= START, runs[0].astype(np.int64), np.r_[left_0, middle[:-1]])
        joined = lambda a, b, c: (a << PLACE_BITS | b) << PLACE_BITS | c
        first, n = np.unique(joined(left, middle, right), return_counts=True)
        places = [first >> 2 * PLACE_BITS, first >> PLACE_BITS & 2**PLACE_BITS - 1, first & 2**PLACE_BITS - 1]
        runs = np.vstack([known[places], n.astype(np.uint64)])
        last = np.argsort(joined(*places[1:], places[0]))
        for begins, rows in ((True, runs[:, runs[0] != NONE]), (False, runs[[1, 2, 0, 3]][:, last])):
            for part, size, data in _packs(rows, upper(pair_hash(rows[0], rows[1]), bits), bits):
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "begins": [begins], "size": pa.array([size], pa.int64()), "runs": [data]})

    def all_packs(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        runs = np.concatenate(held, axis=1)
        held.clear()
        for at in range(0, runs.shape[1], TASK_TOKENS):
            yield from packs(runs[:, at : at + TASK_TOKENS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in slices(batches):
            found, first = tokens(*text_buffer(batch.column("text")))
            right = words.find(found)[0].view(np.uint64)
            middle = before(right, first, START)
            held.append(np.array([before(middle, first, NONE), middle, right]))
            if sum(x.shape[1] for x in held) >= TASK_TOKENS:
                yield from all_packs(held)
        if held:
            yield from all_packs(held)

    return run


def _write_pairs(folder: str, word_bits: int):
    """Write a part of the tables of pairs and triples.  Returns one row with the files
    and how many pairs and triples have the counts 1 to 4, and rows with packs of what
    the pairs add to the numbers of their words."""

    def merged(table: pa.Table, begins: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the different triples, their words, and their counts."""
        packs = [unpack(r["runs"], 4, r["size"]) for r in table.to_pylist() if r["begins"] == begins]
        rows = np.concatenate([np.zeros((4, 0), dtype=np.uint64), *packs], axis=1)
        hashes, at, group = np.unique(pair_hash(pair_hash(rows[0], rows[1]), rows[2]), return_index=True, return_inverse=True)
        return hashes, rows[:3, at], _sums(group, len(at), rows[3])

    def write(group, table: pa.Table) -> pa.Table:
        triples, (left, right, _), n = merged(table, True)
        contexts, of = np.unique(pair_hash(left, right), return_inverse=True)
        _, (left, right, earlier), times = merged(table, False)
        pairs, at, by = np.unique(pair_hash(left, right), return_index=True, return_inverse=True)
        kinds = _sums(by, len(pairs), np.where(earlier == NONE, times, 1))
        numbers = np.zeros((5, len(pairs)), dtype=np.int64)
        numbers[0] = kinds
        numbers[1:, np.searchsorted(pairs, contexts)] = _context(of, len(contexts), n)

        words, place = np.unique(np.concatenate([left[at], right[at]]), return_inverse=True)
        begin, end = np.split(place, 2)
        sums = [np.bincount(end, minlength=len(words)), *_context(begin, len(words), kinds)]
        counts = [int((x == k).sum()) for x in (kinds, n) for k in (1, 2, 3, 4)]
        rows = np.vstack([words, np.array(sums, dtype=np.int64).view(np.uint64)])
        word_part, size, packs = zip(*_packs(rows, (words & np.uint64(2**word_bits - 1)).astype(np.int64), word_bits))
        none = [None] * len(packs)
        return pa.table(
            {
                "part": pa.array([group[0].as_py(), *none], pa.int64()),
                "pairs": pa.array([save_part(folder, pairs, numbers), *none], pa.string()),
                "triples": pa.array([save_part(folder, triples, n[None]) if len(n) else None, *none], pa.string()),
                "counts": pa.array([counts, *none], pa.list_(pa.int64())),
                "word_part": pa.array([None, *word_part], pa.int64()),
                "size": pa.array([None, *size], pa.int64()),
                "runs": pa.array([None, *packs], pa.binary()),
            }
        )

    return lambda group, table: write(group, table)


def train_language_model(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count all of ``docs``; null texts count as empty (one end token)."""
    spark = docs.sparkSession
    folder = urlparse(new_run_dir(shared_work_dir(spark), "language-model")).path
    rows = docs.select(F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    bits = max(1, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    counted = rows.mapInArrow(_count_words, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
    words, n_tokens = _write_words(counted, bits, folder)

    pair_bits = max(1, (n_tokens // PART_TOKENS).bit_length())
    runs = rows.mapInArrow(_runs_by_pair(words, pair_bits), "part bigint, begins boolean, size bigint, runs binary")
    schema = "part bigint, pairs string, triples string, counts array<bigint>, word_part bigint, size bigint, runs binary"
    written = stored(runs.groupBy("part").applyInArrow(_write_pairs(folder, bits), schema), "word-contexts")

    files = written.where("part is not null").select("part", "pairs", "triples", "counts").collect()
    pairs, triples = np.array([r.counts for r in files] or [[0] * 8]).sum(axis=0).reshape(2, 4).tolist()
    ends, counts = _write_ends(written.where("part is null").select("word_part", "size", "runs"), bits, folder)
    *singles, more, n_words, n_pairs = counts.tolist()
    return LanguageModel(
        words,
        ends,
        HashTable({r.part: r.pairs for r in files}, pair_bits, 5),
        HashTable({r.part: r.triples for r in files if r.triples}, pair_bits, 1),
        {"tokens": n_tokens, "words": n_words},
        [n_pairs, singles[0], singles[1], more],
        [Discounts(singles), Discounts(pairs), Discounts(triples)],
    )


def score_documents(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` for each row of ``docs``:
    log10 probabilities of the whole text and its end, by single words and by the
    model.  A null text is scored as an empty one."""
    rows = id_and_text(docs, id_col, text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **{k: pa.array(v) for k, v in model.score(*text_buffer(batch.column("text"))).items()}})

    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, n_known bigint, base_score double, score double")
