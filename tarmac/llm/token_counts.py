"""Token counts of documents under a word-end BPE vocabulary.

A text is normalised and cut into words as the vocabulary's file says.  The
distinct words of a batch are then merged together: their symbols lie in one
ragged array, and each step joins every word's lowest-ranked pair at once until
no pair is left.  A word's count is the number of symbols that survive.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, pre_tokenizers

from tarmac.llm.batches import byte_lengths, id_and_text, slices
from tarmac.llm.byte_bpe import byte_characters

CACHED_WORDS = 400_000
"""Words whose counts a worker remembers; it starts anew beyond that."""
NO_RANK = np.iinfo(np.int64).max


def default_vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordCounter:
    """Counts tokens of texts for one vocabulary file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        shown = byte_characters()
        self.inner = np.array([vocab[c] for c in shown], dtype=np.int64)
        self.last = np.array([vocab[c + end] for c in shown], dtype=np.int64)
        self.size = len(vocab)
        left, right, made = (np.array(x, dtype=np.int64) for x in zip(*((vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"])))
        key = left * self.size + right
        order = np.argsort(key)
        self.key, self.rank, self.made = key[order], order, made
        library = Tokenizer.from_str(content)
        self.normalise = library.normalizer.normalize_str
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern).findall
        self.library_split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special)))
        # Up to U+024F all libraries agree on letters, lower case and composed
        # form; other texts go through the vocabulary's own, slower steps.
        self.plain = regex.compile("[\x00-įı-ɏ]*+").fullmatch
        self.seen: dict[str, int] = {}

    def words(self, text: str) -> list[str]:
        if self.plain(text):
            return self.split(text.lower())
        return [word for word, _ in self.library_split(self.normalise(text))]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's string counts as one token."""
        found = []
        for text in texts:
            parts = self.special.split(text)
            words: Counter[str] = Counter()
            for part in parts:
                words.update(self.words(part))
            found.append((len(parts) - 1, words))
        if len(self.seen) >= CACHED_WORDS:
            self.seen.clear()
        new = list({w for _, words in found for w in words if w not in self.seen})
        self.seen.update(zip(new, self.merge([w.encode() for w in new]).tolist()))
        return [n + sum(k * self.seen[w] for w, k in words.items()) for n, words in found]

    def ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each place of ``at``."""
        rank = np.full(len(at), NO_RANK)
        inside = np.flatnonzero(at + 1 < len(symbols))
        inside = inside[word[at[inside]] == word[at[inside] + 1]]
        pair = symbols[at[inside]] * self.size + symbols[at[inside] + 1]
        place = np.minimum(np.searchsorted(self.key, pair), len(self.key) - 1)
        known = self.key[place] == pair
        rank[inside[known]] = self.rank[place[known]]
        return rank

    def merge(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each word (words are not empty)."""
        left = np.zeros(len(words), dtype=np.int64)
        if not words:
            return left
        lengths = np.array([len(w) for w in words])
        raw = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols, word = self.inner[raw], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[raw[ends]]
        rank = self.ranks(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.r_[starts, len(word)])
            done = lowest == NO_RANK
            if done.any():  # finished words leave the array
                left[word[starts[done]]] = sizes[done]
                stay = np.repeat(~done, sizes)
                symbols, word, rank = symbols[stay], word[stay], rank[stay]
                lowest, sizes = lowest[~done], sizes[~done]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # In a row of equal symbols the pairs overlap: every second one merges.
            run = np.flatnonzero(np.r_[True, np.diff(hit) != 1])
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(np.r_[run, len(hit)]))) % 2 == 0]
            symbols[hit] = self.made[rank[hit]]
            stay = np.ones(len(symbols), dtype=bool)
            stay[hit + 1] = False
            at = np.cumsum(stay)[hit] - 1
            symbols, word, rank = symbols[stay], word[stay], rank[stay]
            near = np.unique(np.r_[at[at > 0] - 1, at])
            rank[near] = self.ranks(symbols, word, near)
        return left


@lru_cache(maxsize=2)
def _counter(content: str) -> WordCounter:
    return WordCounter(content)


def count_tokens(docs: DataFrame, vocabulary_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes`` (of the UTF-8 text)
    and ``n_tokens``, without begin and end tokens.

    A null text counts as empty (0 and 0); repeated rows are each counted; a
    null identifier stays null.  Texts are never cut."""
    with open(vocabulary_file or default_vocabulary_file(), encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(content.value)
        for batch in slices(batches):
            texts = batch.column("text")
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_bytes": pa.array(byte_lengths(texts), pa.int64()),
                    "n_tokens": pa.array(counter.count(texts.to_pylist()), pa.int64()),
                }
            )

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")
