"""Benchmark items inside documents, found by shared q-grams and verified by alignment.

An item of m characters that occurs with at most k edits shares at least ``m - q + 1 - k q``
of its q-grams with the place, all within k diagonals of each other. So documents are scanned
for the items' q-grams, hits are counted per item in overlapping bands of diagonals, and only
bands that reach the count are aligned. Letters count without case, and everything between
letters and digits as one space.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.llm.work import slices

Q = 8
_TABLE_BITS = 22


def _plain_table() -> np.ndarray:
    """Each byte as itself if part of a letter or digit, else as a space."""
    keep = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
    return np.where(keep, np.arange(256), 32).astype(np.uint8)


_PLAIN = _plain_table()


def plain_bytes(text: str) -> np.ndarray:
    """Lower-case bytes of ``text`` with single spaces between words and none around."""
    data = _PLAIN[np.frombuffer(text.lower().encode(), dtype=np.uint8)]
    space = data == 32
    data = data[~(space & np.append(True, space[:-1]))]
    return data[:-1] if len(data) and data[-1] == 32 else data


def _grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    out = data.astype(np.uint64)
    for step in (1, 2, 4):
        if len(out) <= step:
            return out[:0]
        out = out[:-step] | (out[step:] << np.uint64(8 * step))
    return out


def least_edits(item: np.ndarray, place: np.ndarray, most: int) -> int:
    """Fewest edits that turn ``item`` into some part of ``place``, whose first ``item`` byte
    lies at most ``2 * most`` in; above ``most`` any larger number. Banded alignment."""
    width = len(place) - len(item) + 1 + most
    far = most + 1
    padded = np.concatenate((place, np.zeros(len(item) + width, dtype=np.uint8)))
    steps, row = np.arange(width), np.zeros(width, dtype=np.int64)
    real = len(place)
    for i, byte in enumerate(item):
        here = row + (padded[i:i + width] != byte)
        here[max(0, real - i):] = far + len(item)
        here[:-1] = np.minimum(here[:-1], row[1:] + 1)
        row = np.minimum.accumulate(here - steps) + steps
        if row.min() > most:
            return far
    return int(row.min())


class Items:
    """A block of benchmark items with an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        plain = [(i, plain_bytes(t)) for i, t in items]
        plain = [(i, p) for i, p in plain if len(p) >= Q]
        self.ids, self.texts = [i for i, _ in plain], [p for _, p in plain]
        size = np.array([len(p) for p in self.texts], dtype=np.int64)
        self.edits = np.minimum((size * edit_rate).astype(np.int64), (size - Q) // Q)
        self.least = size - Q + 1 - self.edits * Q
        grams = [_grams(p) for p in self.texts]
        flat = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams] or [order])[order]
        self.grams, self.first = np.unique(flat[order], return_index=True)
        self.count = np.diff(np.append(self.first, len(flat)))
        self.seen = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.seen[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)

    def find(self, texts: list[str]) -> list[tuple[int, int, int]]:
        """(index of the text, index of the item, edits) for each item within its budget."""
        if not self.ids:
            return []
        parts = [plain_bytes(t) for t in texts]
        gap = np.full(Q, 32, dtype=np.uint8)
        data = np.concatenate([x for p in parts for x in (p, gap)] or [gap])
        begins = np.cumsum([0] + [len(p) + Q for p in parts])
        grams = _grams(data)
        at = np.flatnonzero(self.seen[self._slot(grams)])
        near = np.searchsorted(self.grams, grams[at])
        known = self.grams[np.minimum(near, len(self.grams) - 1)] == grams[at]
        at, near = at[known], near[known]
        if not len(at):
            return []
        repeat = self.count[near]
        entry = (np.repeat(self.first[near] - np.cumsum(repeat) + repeat, repeat)
                 + np.arange(repeat.sum()))
        item = self.item[entry]
        diagonal = np.repeat(at, repeat) - self.place[entry] + len(data)
        band = diagonal // (self.edits[item] + 1)
        bands = 3 * len(data) + 2
        keys, counts = np.unique(np.concatenate((item * bands + band, item * bands + band + 1)),
                                 return_counts=True)
        item, band = np.divmod(keys, bands)
        enough = counts >= self.least[item]
        found: dict[tuple[int, int], int] = {}
        for i, b in zip(item[enough].tolist(), band[enough].tolist(), strict=True):
            most, text = int(self.edits[i]), self.texts[i]
            start = (b - 1) * (most + 1) - len(data)
            end = start + 2 * (most + 1) + len(text) + most
            middle = min(max(start + len(text) // 2, 0), len(data) - 1)
            doc = int(np.searchsorted(begins, middle, "right")) - 1
            lo, hi = max(start - most, int(begins[doc])), min(end, int(begins[doc + 1]) - Q)
            if found.get((doc, i), most + 1) == 0 or hi - lo < len(text) - most:
                continue
            place = data[lo:hi]
            edits = 0 if text.tobytes() in place.tobytes() else least_edits(text, place, most)
            if edits <= most:
                found[doc, i] = min(edits, found.get((doc, i), edits))
        return [(doc, i, edits) for (doc, i), edits in found.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1,
               block_chars: int = 4_000_000) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains: doc_id, item_id, edits.

    ``benchmark`` (item_id long, text) is taken in blocks of about ``block_chars`` characters,
    so any number of items works in bounded memory; ``edit_rate`` is the share of an item's
    characters that may differ. Items under eight characters or without text occur by chance
    and match nothing, as do null texts. Repeated rows are reported once.
    """
    items = benchmark.select("item_id", "text").dropna().distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_chars))
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = None
    for k in range(blocks):
        block = [(r["item_id"], r["text"]) for r in items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()]
        held = docs.sparkSession.sparkContext.broadcast(block)

        def scan(batches, held=held):
            index = Items(held.value, edit_rate)
            for batch in batches:
                texts = [t or "" for t in batch.column("text").to_pylist()]
                for a, b in slices(texts):
                    hits = index.find(texts[a:b])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array([a + h[0] for h in hits], pa.int64())),
                         pa.array([index.ids[h[1]] for h in hits], pa.int64()),
                         pa.array([h[2] for h in hits], pa.int32())], ["doc_id", "item_id", "edits"])

        part = docs.select("doc_id", "text").mapInArrow(
            scan, f"doc_id {kind}, item_id long, edits int")
        found = part if found is None else found.union(part)
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))
