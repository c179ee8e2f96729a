"""A word language model whose pair counts live in a log-frequency Bloom filter.

A pair of words seen c times in training is stored at the levels 1 to 1 + log2(c); asking level
after level until one is missing gives its count to a factor of two. The filter has one part for
each range of hashes, with room for every pair of that range, so it grows with the text. No task
needs the whole of it, nor the whole vocabulary: each block of documents sends its distinct words
and pairs to the tasks that count them, and gets exact totals of the words and the pairs' levels
back.

A word's probability mixes its share after the word before it, from the filter, with its share
of all words. Words never seen in training get together the share that words seen once have, at
most half of all. They are taken to be twice as many as the known ones, so that each is less likely
than any known word. Every document ends with one end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.llm.hashing import chained, hash_words, mix
from thermofleet.llm.work import slices, stored

_END = np.uint64(0x5851F42D4C957F2D)
_BLOCK_TOKENS = 2_000_000
_PROBES = 3
_BITS_PER_ENTRY = 8
_TOTALS = -1  # block number of the rows that hold a range's totals


@dataclass
class Block:
    """Consecutive documents of one partition: their rows and all their tokens."""

    number: int
    columns: list[pa.Array]
    lengths: np.ndarray
    tokens: np.ndarray


def _pairs(tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each token with the one before it in its document, and which tokens have one."""
    inner = np.ones(len(tokens), dtype=bool)
    inner[np.cumsum(lengths) - lengths] = False
    return chained(tokens, 2)[inner[1:]], inner


def _counted(values: np.ndarray, learnt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each is ``learnt``."""
    distinct, own = np.unique(values, return_inverse=True)
    return distinct, np.bincount(own[learnt], minlength=len(distinct))


def _blocks(batches) -> Iterator[Block]:
    """Blocks of about ``_BLOCK_TOKENS`` tokens; the same ones whenever a partition is read."""
    number = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
    rows, lengths, tokens, size = [], [], [], 0

    def block():
        columns = [pa.concat_arrays([r[i] for r in rows]) for i in range(len(rows[0]))]
        return Block(number, columns, np.concatenate(lengths), np.concatenate(tokens))

    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        for a, b in slices(texts):
            words = hash_words(texts[a:b], fold_case=True)
            rows.append([batch.column(c).slice(a, b - a) for c in ("doc_id", "held_out")])
            lengths.append(np.diff(words.first) + 1)
            tokens.append(np.insert(words.hashes, words.first[1:], _END))
            size += len(tokens[-1])
            if size >= _BLOCK_TOKENS:
                yield block()
                number, rows, lengths, tokens, size = number + 1, [], [], [], 0
    if rows:
        yield block()


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Which of ``ranges`` equal parts of all hashes each lies in."""
    return ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def _places(pairs: np.ndarray, level: int, bits: int) -> Iterator[np.ndarray]:
    """The bits that a pair has at a level, within the part of its range."""
    both = mix(pairs + np.uint64(level << 40))
    for i in range(_PROBES):
        yield ((both >> np.uint64(32)) + np.uint64(i) * (both & np.uint64(0xFFFFFFFF))) % np.uint64(bits)


def _ask(docs: DataFrame, ranges: int) -> DataFrame:
    """Per block and range: its distinct words and word pairs, with their training counts."""
    def work(batches):
        for block in _blocks(batches):
            learnt = ~block.columns[1].to_numpy(zero_copy_only=False).astype(bool)
            train = np.repeat(learnt, block.lengths)
            words, counts = _counted(block.tokens, train)
            pairs, inner = _pairs(block.tokens, block.lengths)
            pairs, times = _counted(pairs, train[inner])
            edges = np.arange(ranges + 1)
            w = np.searchsorted(_range_of(words, ranges), edges)
            p = np.searchsorted(_range_of(pairs, ranges), edges)
            low = pairs.astype(np.uint32)
            times = times.astype(np.uint32)

            def cut(values, at):
                return pa.array([values[at[r]:at[r + 1]].tobytes() for r in range(ranges)], pa.binary())

            yield pa.RecordBatch.from_arrays(
                [pa.array(edges[:-1].astype(np.int32)), pa.array(np.full(ranges, block.number)),
                 cut(words, w), cut(counts, w), cut(low, p), cut(times, p)],
                ["part", "block", "words", "counts", "pairs", "times"])

    return docs.mapInArrow(work, "part int, block long, words binary, counts binary, "
                                 "pairs binary, times binary")


_ANSWER = ("part int, block long, words binary, counts binary, levels binary, total long, "
           "known long, once long")


def _joined(table: pa.Table, column: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype=kind)


class PairFilter:
    """The pairs of one range of hashes, each at the levels up to its own."""

    def __init__(self, pairs: np.ndarray, level: np.ndarray):
        self.bits = max(64, _BITS_PER_ENTRY * int(level.sum()))
        self.table = np.zeros(self.bits, dtype=bool)
        for k in range(1, int(level.max(initial=0)) + 1):
            for place in _places(pairs[level >= k], k, self.bits):
                self.table[place] = True

    def levels(self, pairs: np.ndarray) -> np.ndarray:
        """How many levels in a row each pair is found at, from the first."""
        level = np.zeros(len(pairs), dtype=np.uint8)
        left, k = np.arange(len(pairs)), 1
        while len(left):
            hit = np.ones(len(left), dtype=bool)
            for place in _places(pairs[left], k, self.bits):
                hit &= self.table[place]
            left = left[hit]
            level[left] = k
            k += 1
        return level


def _answer(table: pa.Table) -> pa.Table:
    """Totals of a range's words and levels of its pairs, for every block that asked."""
    def split(values, column, width):
        sizes = [len(x) // width for x in table.column(column).to_pylist()]
        return [part.tobytes() for part in np.split(values, np.cumsum(sizes)[:-1])]

    words, own = np.unique(_joined(table, "words", np.uint64), return_inverse=True)
    totals = np.zeros(len(words), dtype=np.int64)
    np.add.at(totals, own, _joined(table, "counts", np.int64))
    counts = split(totals[own], "words", 8)

    pairs, own = np.unique(_joined(table, "pairs", np.uint32), return_inverse=True)
    times = np.bincount(own, weights=_joined(table, "times", np.uint32), minlength=len(pairs))
    pairs, level = pairs.astype(np.uint64), np.frexp(times)[1]  # 1 + log2, and 0 for none
    levels = split(PairFilter(pairs[level > 0], level[level > 0]).levels(pairs)[own], "pairs", 4)

    rows = table.num_rows
    return pa.table({
        "part": pa.array([table.column("part")[0].as_py()] * (rows + 1), pa.int32()),
        "block": pa.array([*table.column("block").to_pylist(), _TOTALS], pa.int64()),
        "words": pa.array([*table.column("words").to_pylist(), None], pa.binary()),
        "counts": pa.array([*counts, None], pa.binary()),
        "levels": pa.array([*levels, None], pa.binary()),
        "total": pa.array([None] * rows + [int(totals.sum())], pa.int64()),
        "known": pa.array([None] * rows + [int((totals > 0).sum())], pa.int64()),
        "once": pa.array([None] * rows + [int((totals == 1).sum())], pa.int64())})


def _coded(docs: DataFrame) -> DataFrame:
    """Per document: its tokens as places in its block's word list."""
    def work(batches):
        for block in _blocks(batches):
            _, places = np.unique(block.tokens, return_inverse=True)
            places = places.astype(np.int32)
            ends = np.cumsum(block.lengths).tolist()
            begins = [0, *ends[:-1]]
            for a in range(0, len(ends), 1000):
                cut = list(zip(begins[a:a + 1000], ends[a:a + 1000], strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(cut), block.number)),
                     *[c.slice(a, len(cut)) for c in block.columns],
                     pa.array([places[x:y].tobytes() for x, y in cut])],
                    ["block", "doc_id", "held_out", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(work, f"block long, doc_id {kind}, held_out boolean, places binary")


def score_texts(docs: DataFrame, pair_weight: float = 0.1) -> DataFrame:
    """``docs`` (doc_id, text, held_out) with model scores; rows held out teach nothing.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 of add-one smoothed single words) and score (log10 of the model). A null
    text is an empty one, whose only token is the end; a null ``held_out`` counts as false.
    The input must come in the same partitions whenever it is read, as files do.
    """
    rows = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    ranges = max(16, rows.rdd.getNumPartitions())
    answers = stored(_ask(rows, ranges).groupBy("part").applyInArrow(_answer, _ANSWER),
                     "language_model")
    model = answers.filter(F.col("block") == _TOTALS).agg(
        *[F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "known", "once")])
    total, known, once = model.first()
    unseen = min(max(once, 1) / max(total, 1), 0.5)

    def score(coded: pa.Table, answer: pa.Table) -> pa.Table:
        order = np.argsort(answer.column("part").to_numpy())

        def joined(column, kind):
            blobs = answer.column(column).to_pylist()
            return np.frombuffer(b"".join(blobs[i] for i in order), dtype=kind)

        words, counts = joined("words", np.uint64), joined("counts", np.int64)
        places = [np.frombuffer(x, dtype=np.int32) for x in coded.column("places").to_pylist()]
        lengths = np.array([len(p) for p in places])
        starts = np.cumsum(lengths) - lengths
        flat = np.concatenate(places)
        if flat.max() + 1 != len(counts):
            raise ValueError("the documents came in other partitions than before")
        pairs, inner = _pairs(words[flat], lengths)
        levels = np.zeros(len(flat), dtype=np.int64)
        levels[inner] = joined("levels", np.uint8)[np.unique(pairs, return_inverse=True)[1]]
        alone = np.where(counts > 0, (1 - unseen) * counts / max(total, 1), unseen / (2 * known + 1))[flat]
        base = np.log10((counts + 1) / (total + known + 1))[flat]
        own = counts[flat]
        before = np.append(1, own[:-1])
        together = np.where(levels > 0, 2.0 ** (levels - 1), 0)  # the least, so shares don't pass 1
        share = np.minimum(together / np.maximum(before, 1), 1)
        mixed = np.where(inner & (before > 0), pair_weight * share + (1 - pair_weight) * alone, alone)
        return pa.table({
            "doc_id": coded.column("doc_id"), "held_out": coded.column("held_out"),
            "n_tokens": lengths,
            "n_known": np.add.reduceat((own > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(places), total, dtype=np.int64),
            "base_score": np.add.reduceat(base, starts),
            "score": np.add.reduceat(np.log10(mixed), starts)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (_coded(rows).groupBy("block").cogroup(
        answers.filter(F.col("block") != _TOTALS)
        .select("block", "part", "words", "counts", "levels").groupBy("block"))
        .applyInArrow(score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, "
                             "train_tokens long, base_score double, score double"))
