"""64-bit hashes of the words and shingles of many texts at once."""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_ROW = 4096


def _first_powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_ROWS = {sign: _first_powers(pow(_STEP, sign, 2**64), _ROW) for sign in (1, -1)}


def _power(size: int, sign: int) -> np.ndarray:
    """``_STEP`` to the powers 0 to ``size`` - 1 (or their inverses) modulo 2**64,
    made from one row of them so that workers keep no table as long as a text."""
    starts = _first_powers(pow(_STEP, sign * _ROW, 2**64), -(-size // _ROW))
    return np.multiply.outer(starts, _ROWS[sign]).ravel()[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (one to one)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def spans(raw: np.ndarray, bounds: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that ``gap`` (by byte value) is not
    set for; runs end where a text ends."""
    inside = ~gap[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[bounds] = True
    before = np.r_[False, inside[:-1]] if len(raw) else inside
    after = np.r_[inside[1:], False] if len(raw) else inside
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span, the same wherever the span stands."""
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[raw] * _power(len(raw), 1), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(len(raw) + 1, -1)[starts])


BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def word_hashes(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A to Z in lower case) in order, and for each text
    the place of its first word, with the number of words at the end."""
    starts, ends = spans(raw, bounds, BLANK)
    return span_hashes(LOWER[raw], starts, ends), np.searchsorted(starts, bounds)


def shingle_sets(words: np.ndarray, first: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted.  A text of fewer words has its
    whole sequence as one; a text without words has none."""
    odd = np.array([pow(_STEP, k + 2, 2**64) for k in range(size)], dtype=np.uint64)
    runs = max(len(words) - size + 1, 0)
    whole = np.zeros(runs, dtype=np.uint64)
    for k in range(size):
        whole += words[k : k + runs] * odd[k]
    whole = mix(whole)
    found = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            found.append(np.unique(whole[a : b - size + 1]))
        else:
            short = (words[a:b] * odd[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            found.append(mix(np.array([short] if b > a else [], dtype=np.uint64)))
    return found
