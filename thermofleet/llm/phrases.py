"""Phrases whose words occur together more than by chance, from stripes of next words.

A stripe belongs to a word and counts which words follow it, and for each of those which follow
next. Blocks of text build their own stripes; those of one word are then merged element by
element. One merged stripe gives the counts of all pairs and triples that start with its word,
the pairs' totals, and for each pair its most frequent extension, which may make it redundant.

A word seen fewer than ``least`` times can't be part of a phrase, so it only ends a stripe's
entry. Which words those are is told by a bitmap of fixed size: it may take a rare word for a
frequent one, which costs some room, but never the reverse. A frequent word's stripe is split by
the words that follow it, into as many parts as its count asks for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.llm.hashing import hash_words, mix, signed
from thermofleet.llm.work import stored, text_parts

BREAKS = b".,;:!?\n\x0b\x0c\r"
_BITS = 25  # of a slot in the bitmap of frequent words
_SLOT_BITS = 16  # of a slot in the table of how often words occur
_BLOCK = 2_000_000  # entries that a block holds before it is sent
_PART = 2_000_000  # occurrences that one part of a stripe stands for
_NOTHING = np.uint64(0)


def _over_words(batches):
    """Slices of a batch: languages, words, and their hashes, which depend on the language."""
    for part in text_parts(batches):
        texts, langs = (part.column(c).to_pylist() for c in ("text", "lang"))
        names, own = np.unique(np.array(langs, dtype=object), return_inverse=True)
        salt = hash_words(["l" + n.replace(" ", "_") for n in names], False)
        salt = np.array([mix(salt.hashes[x:y]).sum(dtype=np.uint64) for x, y in
                         zip(salt.first[:-1], salt.first[1:], strict=True)], dtype=np.uint64)
        words = hash_words(texts, True, BREAKS + b" \t")
        yield names, own, words, mix(words.hashes ^ salt[own[words.text]]) | np.uint64(1)


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination starts in sorted keys."""
    new = np.zeros(len(keys[0]), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def count_words(docs: DataFrame) -> DataFrame:
    """Rows word, lang, text, n: how often each word (by hash) occurs in each language."""
    def count(batches):
        held = []

        def merged():
            hashes, n = (np.concatenate([h[k] for h in held]) for k in (0, 1))
            _, first, back = np.unique(hashes, return_index=True, return_inverse=True)
            total = np.bincount(back, weights=n).astype(np.int64)
            return [hashes[first], total, *[pa.concat_arrays([h[k] for h in held]).take(pa.array(first))
                                            for k in (2, 3)]]

        def batch_of(hashes, n, lang, text):
            return pa.RecordBatch.from_arrays(
                [pa.array(signed(hashes)), lang, text, pa.array(n)], ["word", "lang", "text", "n"])

        for names, own, words, hashes in _over_words(batches):
            found, first, n = np.unique(hashes, return_index=True, return_counts=True)
            begin = words.begins[words.text[first]]
            raw = words.data.tobytes()
            ends = zip((words.start[first] + begin).tolist(), (words.end[first] + begin).tolist(),
                       strict=True)
            held.append([found, n, pa.array(names[own[words.text[first]]], pa.string()),
                         pa.array([raw[a:b].lower() for a, b in ends], pa.binary()).cast(pa.string())])
            if len(held) == 16:
                held = [merged()]
                if len(held[0][0]) > _BLOCK:
                    yield batch_of(*held.pop())
        if held:
            yield batch_of(*merged())

    return (docs.mapInArrow(count, "word long, lang string, text string, n long")
            .groupBy("word", "lang", "text").agg(F.sum("n").alias("n")))


def _table_of(rows: DataFrame, size: int) -> np.ndarray:
    """Rows slot, value as an array of ``size`` numbers."""
    table = np.zeros(size, dtype=np.int64)
    found = rows.toArrow()
    table[found.column("slot").to_numpy()] = found.column("value").to_numpy()
    return table


def _stripes(docs: DataFrame, frequent: np.ndarray, often: np.ndarray, groups: int) -> DataFrame:
    """Each block's stripes: the word, its part's group, and sorted entries (second word, third
    word or 0, count) as packed numbers."""
    def known(hashes):
        slot = hashes >> np.uint64(64 - _BITS)
        return (frequent[(slot >> np.uint64(6)).astype(np.int64)].view(np.uint64)
                >> (slot & np.uint64(63))) & np.uint64(1) == 1

    def packed(held):
        one, two, three = (np.concatenate([h[k] for h in held]) for k in range(3))
        parts = often[(one >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)] // _PART + 1
        key = mix(one + two % parts.astype(np.uint64))
        order = np.lexsort((three, two, key))
        key, one, two, three = (x[order] for x in (key, one, two, three))
        at = _runs(key, two, three)
        n = np.diff(np.append(at, len(key)))
        key, one, two, three = (x[at] for x in (key, one, two, three))
        stripe = _runs(key)
        edges = np.append(stripe, len(key))

        def rows(values):
            offsets = pa.array((edges * values.itemsize).astype(np.int32)).buffers()[1]
            return pa.Array.from_buffers(pa.binary(), len(stripe), [None, offsets, pa.py_buffer(values)])

        yield pa.RecordBatch.from_arrays(
            [pa.array((key[stripe] % np.uint64(groups)).astype(np.int64)), pa.array(signed(one[stripe])),
             rows(two), rows(three), rows(n.astype(np.uint32))], ["part", "one", "two", "three", "n"])

    def build(batches):
        held, size = [], 0
        for _, _, words, hashes in _over_words(batches):
            breaks = np.cumsum(np.isin(words.data, np.frombuffer(BREAKS, dtype=np.uint8)))
            piece = breaks[words.start + words.begins[words.text]] if len(hashes) else hashes
            next_to = (words.text[1:] == words.text[:-1]) & (piece[1:] == piece[:-1])
            good = known(hashes)
            after = np.where(next_to & good[1:], hashes[1:], _NOTHING)
            pairs = np.flatnonzero(good[:-1] & (after != _NOTHING))
            third = np.append(after[1:], _NOTHING)[pairs]
            held.append((hashes[pairs], after[pairs], third))
            size += len(pairs)
            if size > _BLOCK:
                yield from packed(held)
                held, size = [], 0
        if size:
            yield from packed(held)

    return docs.mapInArrow(build, "part long, one long, two binary, three binary, n binary")


def _merge_stripes(least: int):
    """Merge the stripes of a group; rows for each pair and triple seen ``least`` times or more:
    its words, count, and for pairs the count of the most frequent extension."""
    def compact(held):
        one, two, three, n = (np.concatenate([h[k] for h in held]) for k in range(4))
        order = np.lexsort((three, two, one))
        one, two, three, n = (x[order] for x in (one, two, three, n))
        at = _runs(one, two, three)
        return one[at], two[at], three[at], np.add.reduceat(n, at)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, limit = [], 0, 2 * _BLOCK
        for batch in batches:
            two, three, n = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=kind)
                             for c, kind in (("two", np.uint64), ("three", np.uint64), ("n", np.uint32)))
            lengths = np.array([len(x) // 4 for x in batch.column("n").to_pylist()])
            held.append((np.repeat(batch.column("one").to_numpy(), lengths), two, three, n.astype(np.int64)))
            size += len(two)
            if size > limit:
                held = [compact(held)]
                size = len(held[0][0])
                limit = 2 * max(size, _BLOCK)
        one, two, three, n = compact(held)
        pair = _runs(one, two)
        total = np.add.reduceat(n, pair)
        most = np.maximum.reduceat(np.where(three != _NOTHING, n, 0), pair)
        pairs, triples = total >= least, (n >= least) & (three != _NOTHING)
        rest = pa.nulls(int(pairs.sum()), pa.int64())
        for columns in ((one[pair][pairs], signed(two[pair][pairs]), rest, total[pairs], most[pairs]),
                        (one[triples], signed(two[triples]), signed(three[triples]), n[triples],
                         np.zeros(int(triples.sum()), dtype=np.int64))):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                             ["one", "two", "three", "a", "most"])
    return merge


def _score(l: Column, r: Column) -> Column:
    """``floor(1000000 * a * a / (l * r))`` in whole numbers."""
    a, l, r = (c.cast("decimal(19,0)") for c in (F.col("a"), l, r))
    return F.call_function("div", a * a * F.lit(1_000_000), l * r)


def mine_phrases(docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two or three words from ``docs`` (text, lang).

    Columns lang, rank, phrase, a, l, r, n, score as the scores define them: a phrase occurs ``a``
    times, its two parts ``l`` and ``r`` times, and its language has ``n`` words. Of the two ways
    to cut a triple the lower-scoring one counts, of equal ones the first. Phrases never reach
    over punctuation or line ends. A pair is left out if a triple seen ``least`` times contains it
    in ``covered`` % of its occurrences or more. A null text is empty, a null language ``und``.
    Repeated rows count each; without phrases, the result is empty.
    """
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    words = stored(count_words(rows), "phrase_words")
    usual = words.filter(F.col("n") >= least)
    slot = F.shiftrightunsigned("word", 64 - _BITS)
    frequent = _table_of(usual.groupBy(F.shiftrightunsigned(slot, 6).alias("slot")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))).alias("value")),
        1 << _BITS - 6)
    often = _table_of(usual.groupBy(F.shiftrightunsigned("word", 64 - _SLOT_BITS).alias("slot")).agg(
        F.sum("n").alias("value")), 1 << _SLOT_BITS)
    groups = int(often.sum()) // _PART + 1
    found = stored(_stripes(rows, frequent, often, groups).repartition(groups, "part").groupBy("part").applyInArrow(
        _merge_stripes(least), "one long, two long, three long, a long, most long"), "phrase_counts")

    def times(position: str) -> DataFrame:
        return usual.select(F.col("word").alias(position), F.col("text").alias(f"{position}_text"),
                            F.col("n").alias(f"{position}_n"))

    pairs = found.filter("three is null").drop("three")
    triples = found.filter("three is not null").drop("most")
    before = triples.groupBy(F.col("two").alias("one"), F.col("three").alias("two")).agg(F.max("a").alias("before"))
    alone = (pairs.join(before, ["one", "two"], "left")
             .filter(100 * F.greatest(F.when(F.col("most") >= least, F.col("most")).otherwise(0),
                                      F.coalesce("before", F.lit(0))) < covered * F.col("a"))
             .join(times("one"), "one").join(times("two"), "two")
             .select("one", F.concat_ws(" ", "one_text", "two_text").alias("phrase"), "a",
                     F.col("one_n").alias("l"), F.col("two_n").alias("r")))
    ends = pairs.select(F.col("one").alias("two"), F.col("two").alias("three"), F.col("a").alias("last_n"))
    starts = pairs.select("one", "two", F.col("a").alias("first_n"))
    cut = (triples.join(ends, ["two", "three"]).join(starts, ["one", "two"])
           .join(times("one"), "one").join(times("two"), "two").join(times("three"), "three")
           .withColumns({"s1": _score(F.col("one_n"), F.col("last_n")),
                         "s2": _score(F.col("first_n"), F.col("three_n"))}))
    late = F.col("s2") < F.col("s1")
    long = cut.select("one", F.concat_ws(" ", "one_text", "two_text", "three_text").alias("phrase"), "a",
                      F.when(late, F.col("first_n")).otherwise(F.col("one_n")).alias("l"),
                      F.when(late, F.col("three_n")).otherwise(F.col("last_n")).alias("r"))
    langs = usual.select(F.col("word").alias("one"), "lang")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    scored = alone.union(long).join(langs, "one").withColumn("score", _score(F.col("l"), F.col("r")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (scored.withColumn("rank", rank).filter(F.col("rank") <= top)
            .join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
