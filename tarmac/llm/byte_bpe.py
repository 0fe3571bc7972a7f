"""Byte-level BPE encoding and decoding of document texts.

The vocabulary is a rank file (one base64 token and its rank a line).  A text
is cut into pieces by ``SPLIT_PATTERN``; each piece's UTF-8 bytes are written
as printable characters, one per byte, and merged by the BPE model of the
``tokenizers`` library.  Decoding looks up each identifier's bytes, so a
character whose bytes are spread over several tokens comes back whole.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import models

from tarmac.llm.batches import byte_lengths, id_and_text, slices, text_buffer

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 50_000
"""Pieces whose tokens a worker remembers (about 10 MB); it starts anew beyond that."""


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> bytes:
    """The rank file's content, read once on the driver and sent to the tasks
    (a vocabulary has a fixed size of one or two megabytes)."""
    with open(path, "rb") as f:
        return f.read()


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where Latin-1 prints it,
    else the next free one from U+0100 on."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    free = iter(range(256, 512))
    return [chr(b if b in shown else next(free)) for b in range(256)]


class _Pieces(dict):
    """The tokens of the pieces seen so far; encodes a piece when first asked for it."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        found = self.encode(piece)
        if len(piece) <= 64:
            self[piece] = found
        return found


class ByteBpe:
    """Encoder and decoder for one rank file, with a cache of seen pieces."""

    def __init__(self, content: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines() if content else [])}
        shown = byte_characters()
        self.to_shown = {b: c for b, c in enumerate(shown)}
        name = {token: token.decode("latin-1").translate(self.to_shown) for token in ranks}
        # Any two tokens that join to a token may merge, in the order of the joined token's rank.
        merges = [
            (name[token[:i]], name[token[i:]])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.model = models.BPE(vocab={name[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True)
        self.split = regex.compile(SPLIT_PATTERN).findall
        bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            bytes_of[rank] = token
        self.bytes_of = pa.array(bytes_of, pa.large_binary())
        self.length_of = byte_lengths(self.bytes_of)
        self.seen = _Pieces(self._encode_piece)

    def _encode_piece(self, piece: str) -> bytes:
        shown = piece.encode().decode("latin-1").translate(self.to_shown)
        return np.array([token.id for token in self.model.tokenize(shown)], dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The identifiers as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.seen.__getitem__, self.split(text)))

    def decode(self, lists: list[bytes]) -> pa.Array:
        """The bytes that each list of identifiers stands for."""
        ids = np.frombuffer(b"".join(lists), dtype="<u4")
        raw = text_buffer(self.bytes_of.take(pa.array(ids)))[0]
        ends = np.r_[0, np.cumsum(self.length_of[ids])]
        bounds = ends[np.cumsum([0, *(len(ids) // 4 for ids in lists)])]
        return pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(bounds), pa.py_buffer(raw)]).cast(pa.binary())

    def starts(self, text: str, ids: np.ndarray) -> np.ndarray:
        """For each token the character that its first byte belongs to."""
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        first = np.cumsum(self.length_of[ids]) - self.length_of[ids]
        return character[first].astype("<u4")


@lru_cache(maxsize=2)
def _codec(content: bytes) -> ByteBpe:
    return ByteBpe(content)


def encode_documents(
    docs: DataFrame, rank_file: str | None = None, id_col: str = "doc_id", text_col: str = "text", with_starts: bool = True
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``token_ids`` and,
    if asked for, ``token_starts``: little-endian unsigned 32-bit integers, the
    form training shards hold.  ``token_starts`` is the character offset at which each
    token begins.

    A null text counts as empty and gives no tokens.  Repeated rows are each
    encoded; a null identifier stays null; special tokens are ordinary text."""
    content = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file or default_rank_file()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content.value)
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            ids = [codec.encode(text) for text in texts]
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                "token_ids": pa.array(ids, pa.binary()),
            }
            if with_starts:
                columns["token_starts"] = pa.array([codec.starts(t, np.frombuffer(i, "<u4")).tobytes() for t, i in zip(texts, ids)], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    more = ", token_starts binary" if with_starts else ""
    return rows.mapInArrow(encode, f"doc_id {kind}, n_tokens bigint, token_ids binary{more}")


def decode_documents(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``encoded`` with its ``token_ids`` turned back into the text's bytes, as
    ``decoded``; null identifiers lists give empty bytes."""
    content = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file or default_rank_file()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content.value)
        for batch in slices(batches, "token_ids"):
            decoded = codec.decode([ids or b"" for ids in batch.column("token_ids").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(decode, f"{fields}, decoded binary")
