"""Fill-in-the-middle training texts.

A document is held as pieces: stretches of a buffer that never changes, either the
document's text or the sentinels.  Cutting divides a piece, an arrangement orders the
pieces anew, and texts and digests are read off piece by piece.  The inverse
arrangement gives back the document from the finished text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.batches import id_and_text, slices, text_buffer

SENTINELS = b"<P><S><M>"
SENTINEL_BYTES = 3
# What a finished text consists of, by place in: prefix, middle, suffix, <P>, <S>, <M>.
ARRANGEMENTS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
PLAIN = "plain"
BLOCK = 1 << 16

_BYTES = np.arange(256)
LETTER = ((_BYTES | 0x20) >= ord("a")) & ((_BYTES | 0x20) <= ord("z"))
CHARACTER = (_BYTES & 0xC0) != 0x80


class Piece(NamedTuple):
    """The bytes from ``start`` to ``stop`` of a buffer."""

    buffer: memoryview
    start: int
    stop: int

    def cut(self, *places: int) -> list[Piece]:
        """The piece in parts that end ``places`` bytes from its start."""
        ends = [self.start, *(self.start + p for p in places), self.stop]
        return [Piece(self.buffer, a, b) for a, b in zip(ends[:-1], ends[1:])]

    def read(self) -> memoryview:
        return self.buffer[self.start : self.stop]


MARKS = Piece(memoryview(SENTINELS), 0, len(SENTINELS)).cut(SENTINEL_BYTES, 2 * SENTINEL_BYTES)


def digest(pieces: list[Piece]) -> str:
    found = sha256()
    for piece in pieces:
        found.update(piece.read())
    return found.hexdigest()


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix with sentinels between them, in the order of ``form``."""
    return [[*parts, *MARKS][place] for place in ARRANGEMENTS[form]]


def restore(text: bytes, form: str) -> list[Piece]:
    """Prefix, middle and suffix of a finished text.  No document with a sentinel of
    its own is ever rearranged, so each one is found where it was put."""
    if form == PLAIN:
        return [Piece(memoryview(text), 0, len(text))]
    order = ARRANGEMENTS[form]
    places = [text.index(MARKS[order[k] - 3].read()) for k in (0, 2, 4)]
    edges = [edge for place in places for edge in (place, place + SENTINEL_BYTES)]
    found = Piece(memoryview(text), 0, len(text)).cut(*edges[1:])
    return [found[order.index(part)] for part in range(3)]


def unit_starts(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which bytes begin a unit: a run of ASCII letters or any other character."""
    letter = LETTER[raw]
    inside = letter[1:] & letter[:-1]
    inside[bounds[(bounds > 0) & (bounds < len(raw))] - 1] = False
    starts = CHARACTER[raw]
    starts[1:] &= ~inside
    return starts


def start_of(starts: np.ndarray, unit: int) -> int:
    """The byte at which a unit begins; the text's end for the one after the last."""
    for at in range(0, len(starts), BLOCK):
        here = np.flatnonzero(starts[at : at + BLOCK])
        if unit < len(here):
            return at + int(here[unit])
        unit -= len(here)
    return len(starts)


def _draws(seed: int, doc_id: object) -> list[int]:
    text = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(text[k : k + 8], 16) for k in range(0, 32, 8)]


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    with_text: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_units`` (runs of ASCII letters and
    other characters), ``form``, ``prefix_chars``, ``middle_chars``, digests of the
    finished text and of the document restored from it and, if asked for, the finished
    text as ``output``.

    Two units drawn from the identifier and ``seed`` bound the middle.  ``psm`` puts the
    prefix first, ``spm`` the suffix, and the middle comes last.  So many percent of the
    texts stay ``plain``, and so do texts that are null (taken as empty), empty or hold a
    sentinel; these have no prefix or middle.  Equal identifiers are cut by equal draws,
    and rows without one share theirs."""

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw, bounds = text_buffer(batch.column("text"))
            all_starts, rows = unit_starts(raw, bounds), []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                text, starts = raw[a:b].tobytes(), all_starts[a:b]
                n = int(np.count_nonzero(starts))
                one, two, plain, order = _draws(seed, doc_id)
                whole = Piece(memoryview(text), 0, len(text))
                if not text or plain % 100 >= 100 - plain_percent or any(bytes(m.read()) in text for m in MARKS):
                    form, pieces, chars = PLAIN, [whole], (None, None)
                else:
                    form = "spm" if order % 100 < suffix_first_percent else "psm"
                    parts = whole.cut(*(start_of(starts, unit) for unit in sorted((one % (n + 1), two % (n + 1)))))
                    pieces = arrange(parts, form)
                    chars = tuple(int(np.count_nonzero(CHARACTER[raw[a + p.start : a + p.stop]])) for p in parts[:2])
                output = b"".join(p.read() for p in pieces)
                rows.append((n, form, *chars, digest(pieces), digest(restore(output, form)), output if with_text else None))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), KINDS)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns][: len(names)], names)

    rows = id_and_text(docs, id_col, text_col)
    more = ", output string" if with_text else ""
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output_sha256 string, restored_sha256 string{more}"
    names = [field.split()[0] for field in schema.split(", ")]
    return rows.mapInArrow(transform, schema)


KINDS = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
