"""Byte-level BPE over texts of any length by tree reduction.

A text is halved until its parts are short, the parts are encoded, and neighbours are
joined up the tree. The join re-encodes a window around the seam. Where a letter or digit
is followed by a space or line break, every split of the pattern has a boundary, whatever
stands around it, and merges never cross one; so tokens outside a window that ends at such
places are final. The window grows until both ends are such places or the parts' own ends.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Split pattern that belongs to the rank files.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: White space, as the pattern means it, too long for the pattern's matcher.
_ENDLESS = re.compile(r"[^\S\x1c-\x1f]{100000,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file on the driver's disk (one pair per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TreeCodec:
    """Encoder and decoder of one set of ranks; ``leaf`` is the longest part encoded alone."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = 16_384):
        self.leaf = leaf
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={})
        self.piece = tiktoken.Encoding("piece", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``."""
        return self._part(text, 0, len(text))

    def _short(self, text: str) -> np.ndarray:
        """Tokens of a text taken at once. A run of white space is one split, but for its last
        character if text follows."""
        run = _ENDLESS.search(text)
        if not run:
            return self.encoding.encode_to_numpy(text, disallowed_special=())
        end = run.end() - (run.end() < len(text))
        return np.concatenate((self._short(text[:run.start()]),
                               self.piece.encode_to_numpy(text[run.start():end], disallowed_special=()),
                               self._short(text[end:])))

    def _part(self, text: str, a: int, b: int) -> np.ndarray:
        if b - a <= self.leaf:
            return self._short(text[a:b])
        mid = (a + b) // 2
        return self._join(text, a, mid, b, self._part(text, a, mid), self._part(text, mid, b))

    def _join(self, text, a, mid, b, left, right) -> np.ndarray:
        lo, hi = mid, mid
        while lo > a and not self._boundary(text, lo):
            lo -= 1
        while hi < b and not self._boundary(text, hi):
            hi += 1
        if lo == hi:
            return np.concatenate((left, right))
        keep = len(left) - self._tokens(left[::-1], len(text[lo:mid].encode()))
        skip = self._tokens(right, len(text[mid:hi].encode()))
        return np.concatenate((left[:keep], self._short(text[lo:hi]), right[skip:]))

    @staticmethod
    def _boundary(text: str, i: int) -> bool:
        """Whether a split surely falls before character ``i``."""
        return text[i] in " \n" and text[i - 1].isalnum()

    def _tokens(self, ids: np.ndarray, n_bytes: int) -> int:
        """How many leading ``ids`` make up exactly ``n_bytes`` bytes."""
        return int(np.searchsorted(np.cumsum(self.lengths[ids[:n_bytes]]), n_bytes)
                   ) + 1 if n_bytes else 0

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of ``ids``, concatenated up a tree of parts."""
        if len(ids) <= self.leaf:
            return self.encoding.decode_bytes(ids.tolist())
        mid = len(ids) // 2
        return self.decode(ids[:mid]) + self.decode(ids[mid:])


def _shared(spark: SparkSession, ranks: dict[bytes, int]):
    """The ranks as a broadcast (their number is fixed by the tokenizer, not the data)."""
    return spark.sparkContext.broadcast(ranks)


def encode(docs: DataFrame, ranks: dict[bytes, int], leaf: int = 16_384) -> DataFrame:
    """``docs`` with column ``ids``: the token ids of the whole ``text``. A null text counts
    as empty, which has no tokens. An existing column ``ids`` is replaced."""
    kept, held = docs.drop("ids"), _shared(docs.sparkSession, ranks)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
                       + ["ids array<int>"])

    def work(batches):
        codec = TreeCodec(held.value, leaf)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [codec.encode(t or "") for t in part.column("text").to_pylist()]
                ends = np.cumsum([0] + [len(x) for x in ids]).astype(np.int32)
                flat = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                    [*part.schema.names, "ids"])

    return kept.mapInArrow(work, schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with column ``decoded``: the bytes that the array ``ids`` stands for. A
    null array gives null. An existing column ``decoded`` is replaced."""
    held = _shared(encoded.sparkSession, ranks)

    @F.pandas_udf("binary")
    def bytes_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = TreeCodec(held.value)
        for batch in batches:
            yield batch.map(lambda ids: None if ids is None else codec.decode(ids))

    return encoded.withColumn("decoded", bytes_of("ids"))
