"""Near-duplicate groups by Jaccard similarity of word shingles, with adaptive prefixes.

All shingles have one order: rare before frequent (by a fixed number of counters), then by
hash. Two sets that are similar enough share at least m of their first ``size - least overlap
+ m`` shingles, for every m. Each document picks the m whose longer prefix costs least by the
counters, and a pair is verified only if it shares that many prefix shingles.

Documents with equal sets are one class from the start. Then each class is compared with the
one most central document that shares its prefix, which joins large groups of near copies in
linear work; after that, only pairs that are still apart and not yet compared are. Each set has a
bitmap of the parities of its shingles by hash class; two bitmaps never differ in more bits than
the sets differ in shingles, which rules out pairs that are alike but not similar enough. Large
sets may differ in more shingles than that bitmap has bits, so they have a finer one besides.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.llm.components import components
from thermofleet.llm.hashing import chained, hash_words, mix, signed
from thermofleet.llm.work import stored, text_parts

_COUNTERS = 1 << 18
_COUNTER_GROUPS = 16
_MOST_MATCHES = 8
_VERIFY_COST = 10.0
_LONGS = 8  # of a parity bitmap
_FINE_LONGS = 32  # of the finer one
_LARGE = 1024  # shingles from which a set has the finer one


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``width``-word shingles of each text, A-Z as a-z. Fewer
    words make one shingle; no words make none."""
    words = hash_words(texts, fold_case=True)
    runs = chained(words.hashes, width)
    found = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= width:
            found.append(np.unique(runs[a:b - width + 1]))
        else:
            found.append(chained(words.hashes[a:b], b - a) if b > a else runs[:0])
    return found


def _over_texts(batches, columns, width):
    """Batches of ``columns`` cut to bounded slices, each with its texts' shingle sets."""
    for part in text_parts(batches):
        texts = [t or "" for t in part.column("text").to_pylist()]
        yield [part.column(c) for c in columns], shingle_sets(texts, width)


def count_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """How many sets hold a shingle of each hash class; a fixed number of counters.

    Each task's counters are added up in a few groups first, so the last sum is over few."""
    def packed(total):
        return pa.array([zlib.compress(total.tobytes(), 1)])

    def added(parts):
        return sum((np.frombuffer(zlib.decompress(p), dtype=np.int64) for p in parts),
                   np.zeros(_COUNTERS, dtype=np.int64))

    def count(batches):
        total = np.zeros(_COUNTERS, dtype=np.int64)
        for _, sets in _over_texts(batches, [], width):
            slots = np.concatenate(sets) % np.uint64(_COUNTERS)
            total += np.bincount(slots.astype(np.int64), minlength=_COUNTERS)
        yield pa.RecordBatch.from_arrays([packed(total)], ["n"])

    def add(group):
        return pa.Table.from_arrays([packed(added(p.as_py() for p in group.column("n")))], ["n"])

    parts = docs.select("text").mapInArrow(count, "n binary")
    groups = parts.groupBy(F.spark_partition_id() % _COUNTER_GROUPS).applyInArrow(add, "n binary")
    return added(row["n"] for row in groups.collect())


def adaptive_prefix(shingles: np.ndarray, counts: np.ndarray, usual: float,
                    percent: int) -> tuple[np.ndarray, int]:
    """The set's first shingles in the common order, and how many of them a partner shares."""
    n = len(shingles)
    least = -(-percent * n // 100)
    held = counts[(shingles % np.uint64(_COUNTERS)).astype(np.int64)]
    order = np.lexsort((shingles, np.log2(held + 1).astype(np.int64)))
    cost = np.cumsum(np.maximum(held[order] - usual, 1.0))
    matches = np.arange(1, min(_MOST_MATCHES, least) + 1)
    scanned = cost[n - least + matches - 1]
    best = int(np.argmin(scanned * (1 + _VERIFY_COST / matches))) + 1
    return shingles[order[:n - least + best]], best


def parity_bitmaps(flat: np.ndarray, sizes: np.ndarray, longs: int) -> np.ndarray:
    """One row of ``longs`` numbers per set: which hash classes hold an odd count of it."""
    classes = 64 * longs
    slot = (mix(flat ^ np.uint64(3)) % np.uint64(classes)).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    odd = np.bincount(owner * classes + slot, minlength=len(sizes) * classes) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).reshape(len(sizes), longs)


def _fine_bitmap(shingles: np.ndarray) -> np.ndarray | None:
    """The finer bitmap of a large set."""
    if len(shingles) < _LARGE:
        return None
    return parity_bitmaps(shingles, np.array([len(shingles)]), _FINE_LONGS)[0]


def _profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row: doc_id, size of its set, two sums that identify the set, prefix, matches, bitmaps."""
    counts = count_shingles(docs, width)
    held = docs.sparkSession.sparkContext.broadcast(counts)

    def work(batches):
        usual = 2.0 * float(held.value.mean())
        for columns, sets in _over_texts(batches, ["doc_id"], width):
            flat = np.concatenate(sets)
            at = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
            sums = [np.concatenate(([np.uint64(0)], np.cumsum(mix(flat ^ np.uint64(seed)))))
                    for seed in (1, 2)]
            heads = [adaptive_prefix(s, held.value, usual, percent) if len(s) else (s, 0)
                     for s in sets]
            ends = np.cumsum([0] + [len(h[0]) for h in heads]).astype(np.int32)
            prefix = signed(np.concatenate([h[0] for h in heads]))
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.diff(at)), *[pa.array(signed(s[at[1:]] - s[at[:-1]])) for s in sums],
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(prefix)),
                 pa.array([h[1] for h in heads], pa.int32()),
                 pa.array(list(parity_bitmaps(flat, np.diff(at), _LONGS)), pa.list_(pa.int64())),
                 pa.array([_fine_bitmap(s) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n", "sum1", "sum2", "prefix", "matches", "bitmap", "fine"])

    return docs.select("doc_id", "text").mapInArrow(
        work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, sum1 long, "
              "sum2 long, prefix array<long>, matches int, bitmap array<long>, fine array<long>")


def _possible(percent: int) -> Column:
    """Whether sets x and y that meet at these prefix places can overlap enough."""
    c = F.col
    most = (F.least("x.place", "y.place") + 1
            + F.least(c("x.n") - c("x.place") - 1, c("y.n") - c("y.place") - 1))
    return (100 + percent) * most >= percent * (c("x.n") + c("y.n"))


def _alike(percent: int) -> Column:
    """Whether the bitmaps of x and y leave room for enough overlap."""
    both = F.col("x.n") + F.col("y.n")

    def room(apart: Column) -> Column:
        return (100 + percent) * (both - apart) >= 2 * percent * both

    apart = sum((F.bit_count(F.col(f"x.b{i}").bitwiseXOR(F.col(f"y.b{i}"))) for i in range(_LONGS)),
                F.lit(0))
    fine = F.aggregate(F.zip_with("x.fine", "y.fine", lambda a, b: F.bit_count(a.bitwiseXOR(b))),
                       F.lit(0), lambda total, bits: total + bits)
    return room(apart) & F.coalesce(room(fine), F.lit(True))


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts' sets are similar enough."""
    def judge(batches):
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                left, right = (shingle_sets([t or "" for t in part.column(c).to_pylist()], width)
                               for c in ("text_a", "text_b"))
                both = [len(np.intersect1d(x, y, assume_unique=True))
                        for x, y in zip(left, right, strict=True)]
                keep = [100 * n >= percent * (len(x) + len(y) - n)
                        for n, x, y in zip(both, left, right, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("a"), part.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(texts.select(F.col("rep").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("rep").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(judge, "a long, b long"))


def _texts_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Texts of the documents in ``pairs``."""
    needed = stored(pairs.select("a").union(pairs.select("b")).distinct(), "jaccard_needed")
    return stored(docs.select(F.col("doc_id").alias("rep"), "text")
                  .join(needed.withColumnRenamed("a", "rep"), "rep"), "jaccard_texts")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (doc_id long, text) as doc_id, n_shingles, component_id.

    Two documents link when their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``percent`` / 100; a component is named by its smallest doc_id. A null text or
    one without words links with nothing. Rows that repeat a doc_id count as one document.
    """
    rows = stored(_profiles(docs, width, percent), "jaccard_profiles")
    same = ["n", "sum1", "sum2"]
    classes = rows.filter("n > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("rep"), F.first("prefix").alias("prefix"),
        F.first("matches").alias("matches"), F.first("bitmap").alias("bitmap"),
        F.first("fine").alias("fine"))
    postings = classes.select("rep", "n", "matches",
                              F.posexplode("prefix").alias("place", "token"))
    common = stored(postings.groupBy("token").agg(F.count("*").alias("df")).filter("df > 1")
                    .select("token"), "jaccard_tokens")  # stored, so the join can split a hot token
    postings = stored(postings.join(common, "token"), "jaccard_postings")

    centres = postings.groupBy("token").agg(
        F.min(F.struct("place", "rep", "n", "matches")).alias("c")).select("token", "c.*")
    stars = (postings.alias("x").join(
        centres.alias("y"), (F.col("x.token") == F.col("y.token")) & _possible(percent)
        & (F.col("x.rep") != F.col("y.rep")))
        .groupBy(F.col("x.rep").alias("a"), F.col("y.rep").alias("b"))
        .agg(F.count("*").alias("shared"))
        .groupBy("a").agg(F.max(F.struct("shared", "b")).alias("best")).select("a", "best.b"))
    stars = stored(stars, "jaccard_stars")
    links = stored(_verified(stars, _texts_of(docs, stars), width, percent), "jaccard_links")
    groups = components(links)

    labelled = (postings.join(groups.withColumnRenamed("node", "rep"), "rep", "left")
                .withColumn("component", F.coalesce("component", "rep")))
    apart = (labelled.groupBy("token").agg(F.min("component").alias("lo"),
                                           F.max("component").alias("hi"))
             .filter("lo != hi").select("token"))
    bitmaps = classes.select("rep", "fine",
                             *[F.get("bitmap", F.lit(i)).alias(f"b{i}") for i in range(_LONGS)])
    compared = stars.select(F.col("a").alias("rep"), F.col("b").alias("centre"))
    labelled = stored(labelled.join(apart, "token").join(bitmaps, "rep").join(compared, "rep", "left")
                      .withColumn("centre", F.coalesce("centre", "rep")), "jaccard_apart")
    pairs = stored(
        labelled.alias("x").join(
            labelled.alias("y"), (F.col("x.token") == F.col("y.token")) & _possible(percent)
            & (F.col("x.rep") < F.col("y.rep")) & (F.col("x.component") != F.col("y.component"))
            & (F.col("x.centre") != F.col("y.rep")) & (F.col("y.centre") != F.col("x.rep"))
            & _alike(percent))
        .groupBy(F.col("x.rep").alias("a"), F.col("y.rep").alias("b"))
        .agg(F.count("*").alias("shared"),
             F.first(F.least("x.matches", "y.matches")).alias("least"))
        .filter("shared >= least").select("a", "b"), "jaccard_pairs")
    links = links.union(_verified(pairs, _texts_of(docs, pairs), width, percent))
    groups = components(links)

    named = (classes.select(*same, "rep").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
             .select(*same, F.coalesce("component", "rep").alias("component_id")))
    return (rows.select("doc_id", *same).join(named, same, "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.coalesce("component_id", "doc_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))
