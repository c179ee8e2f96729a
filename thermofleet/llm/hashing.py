"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than space and the control characters 9 to 13.
Hashes depend on the word alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_CHAIN = np.uint64(0xD6E8FEB86659FD93)


_SPACES = b"\t\n\x0b\x0c\r "


@lru_cache
def _byte_values(fold_case: bool, separators: bytes) -> np.ndarray:
    """Value of each byte in a word hash: 0 for separators, else above 0."""
    values = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: hash, index of the text, and bytes ``[start, end)``."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # index of each text's first word, and the total at the end
    data: np.ndarray  # bytes of all texts, a space after each
    begins: np.ndarray  # where each text begins in ``data``, and its length at the end


def hash_words(texts: list[str], fold_case: bool, separators: bytes = _SPACES) -> Words:
    """Split and hash ``texts``; ``fold_case`` takes A-Z as a-z. Byte ranges count within
    each text. ``separators`` are ASCII characters, the space among them."""
    raw = [t.encode() for t in texts]
    begins = np.cumsum([0] + [len(r) + 1 for r in raw])
    data = np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)
    values = _byte_values(fold_case, separators)[data]
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[1:] = values > 0
    step = np.diff(inside)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    if not len(start):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, none,
                     np.zeros(len(texts) + 1, dtype=np.int64), data, begins)
    reach = np.diff(np.append(start, len(data)))
    offset = np.arange(start[0], len(data)) - np.repeat(start, reach)
    power = np.cumprod(np.full(int(reach.max()), _BASE, dtype=np.uint64))
    hashes = mix(np.add.reduceat(values[start[0]:] * power[offset], start - start[0]))
    first = np.searchsorted(start, begins)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(hashes, text, start - begins[text], end - begins[text], first, data, begins)


def chained(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` consecutive values (empty when there are fewer)."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for j in range(1, k):
        out *= _CHAIN
        out += hashes[j:n + j]
    return mix(out)


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as signed integers, the type Spark stores."""
    return hashes.view(np.int64)
