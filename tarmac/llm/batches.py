"""Helpers for operators that read document texts as Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F

SLICE_BYTES = 2_000_000


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the identifier and the text (null as empty) under fixed names, so
    further columns of ``docs`` are neither read nor able to clash."""
    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``most`` bytes of ``column`` (always at
    least one row), so memory follows the longest row and not the row count."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(byte_lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def byte_lengths(values: pa.Array) -> np.ndarray:
    return np.asarray(pa.compute.binary_length(values).fill_null(0), dtype=np.int64)


def text_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an array as one byte vector and the offsets of each text."""
    data = pa.concat_arrays([values.cast(pa.large_binary())])
    offsets = np.frombuffer(data.buffers()[1], dtype=np.int64)[data.offset : data.offset + len(data) + 1]
    held = data.buffers()[2]
    raw = np.frombuffer(held, dtype=np.uint8) if held is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]
