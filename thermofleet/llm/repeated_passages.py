"""Removal of passages that occur more than once, by a compacted De Bruijn graph of words.

Runs of ``length`` words are the graph's edges. Each document's walk is cut into paths: the
consecutive edges that share one anchor, the smallest hashed ``ANCHOR_WORDS``-word k-mer in
them. Equal passages get equal anchors wherever they stand, so:

* an anchor that occurs once belongs to no repeat, and its path is dropped;
* an anchor that always has the same path does not branch: the whole path is repeated;
* an anchor with several paths branches somewhere, and one copy of each distinct path is
  opened into its edges to find which of them are shared.

Joins carry the verdicts back to every path's source place, where overlapping edges merge
into the passages to cut. Paths and edges are told apart by two 64-bit hashes each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.llm.hashing import chained, hash_words, signed
from thermofleet.llm.work import free_name, slices, stored

ANCHOR_WORDS = 8
_MOST_EDGES = 60  # of a path, so that one long can flag them


def _first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the place of the first smallest one."""
    def better(a, b):
        return np.where(values[b] < values[a], b, a)

    place, size = np.arange(len(values)), 1
    while 2 * size <= width:
        place, size = better(place[:-size], place[size:]), 2 * size
    return better(place[:len(values) - width + 1], place[width - size:]) if size < width else place


def _paths(docs: DataFrame, length: int) -> DataFrame:
    """Per path: source row, first edge, number of edges, hash of the anchor and of the path."""
    width = length - ANCHOR_WORDS + 1

    def work(batches):
        for batch in batches:
            texts, rows = batch.column("text").to_pylist(), batch.column("row").to_numpy()
            for a, b in slices([t or "" for t in texts]):
                words = hash_words([t or "" for t in texts[a:b]], fold_case=False)
                if len(words.hashes) < length:
                    continue
                edges = chained(words.hashes, length)
                kmers = chained(words.hashes, ANCHOR_WORDS)
                anchor = _first_smallest(kmers, width)
                whole = words.text[:len(edges)] == words.text[length - 1:]
                new = np.append(True, (anchor[1:] != anchor[:-1]) | ~whole[:-1])
                first = np.flatnonzero(new & whole)
                if not len(first):
                    continue
                starts = np.flatnonzero(new | ~whole)
                last = np.append(starts, len(edges))[np.searchsorted(starts, first) + 1] - 1
                own = words.text[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[a:b][own]), pa.array((first - words.first[own]).astype(np.int32)),
                     pa.array((last - first + 1).astype(np.int32)),
                     pa.array(signed(kmers[anchor[first]])),
                     pa.array(signed(edges[first] * np.uint64(3) + edges[last]))],
                    ["row", "start", "n", "anchor", "path"])

    return docs.mapInArrow(work, "row long, start int, n int, anchor long, path long")


def _opened(docs: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """The single edges of the ``chosen`` paths, with their place in the path."""
    def work(batches):
        for batch in batches:
            texts, paths = (batch.column(c).to_pylist() for c in ("text", "paths"))
            for a, b in slices(texts):
                words = hash_words(texts[a:b], fold_case=False)
                edges = signed(chained(words.hashes, length))
                first = words.first.tolist()
                found = [(p, first[i] + p["start"]) for i, own in enumerate(paths[a:b]) for p in own]
                counts = np.array([p["n"] for p, _ in found])
                place = np.concatenate([np.arange(n) for n in counts])
                at = np.repeat(np.array([s for _, s in found]), counts) + place
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array(np.repeat(np.array([p[c] for p, _ in found], dtype=np.int64), counts))
                       for c in ("anchor", "path", "copies")],
                     pa.array(place.astype(np.int32)), pa.array(edges[at])],
                    ["anchor", "path", "copies", "place", "edge"])

    by_row = chosen.groupBy("row").agg(
        F.collect_set(F.struct("start", "n", "anchor", "path", "copies")).alias("paths"))
    return docs.join(by_row, "row").mapInArrow(
        work, "anchor long, path long, copies long, place int, edge long")


def _cut(batches, length: int, columns: list[str], found: str):
    """``columns`` of each batch with repeated passages cut from ``text``; column ``found`` marks them."""
    for batch in batches:
        texts, marks = batch.column("text").to_pylist(), batch.column(found).to_pylist()
        kept, totals, removed = list(texts), [0] * len(texts), [0] * len(texts)
        for a, b in slices([t or "" for t in texts]):
            words = hash_words([t or "" for t in texts[a:b]], fold_case=False)
            for i in range(a, b):
                lo, hi = words.first[i - a], words.first[i - a + 1]
                totals[i] = int(hi - lo)
                if not marks[i]:
                    continue
                begin = np.array([m["start"] for m in marks[i]])
                flags = np.array([m["edges"] for m in marks[i]], dtype=np.int64)
                path, place = np.nonzero((flags[:, None] >> np.arange(_MOST_EDGES)) & 1)
                at = begin[path] + place
                change = (np.bincount(at, minlength=totals[i] + 1)
                          - np.bincount(at + length, minlength=totals[i] + 1))
                gone = np.cumsum(change)[:totals[i]] > 0
                removed[i] = int(gone.sum())
                turn = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])).astype(np.int8)))
                raw = texts[i].encode()
                places = np.append(words.start[lo:hi], len(raw))[turn].tolist()
                head = raw[:words.start[lo]] if not gone[0] else b""
                kept[i] = (head + b"".join(raw[s:e] for s, e in
                                           zip(places[::2], places[1::2], strict=True))).decode()
        out = [pa.array(kept, pa.string()) if c == "text" else batch.column(c) for c in columns]
        yield pa.RecordBatch.from_arrays(
            [*out, pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
            [*columns, "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """``docs`` with every word cut from ``text`` that lies in a run of ``length`` words that
    also starts elsewhere, in the same document or another, plus ``n_words`` and ``n_removed``.

    Every copy is cut, so exact duplicates should be dropped before. What remains keeps its
    white space. A null text stays null and has no words; texts under ``length`` words stay
    as they are. Existing columns of the two names are replaced.
    """
    if not ANCHOR_WORDS < length < ANCHOR_WORDS + _MOST_EDGES:
        raise ValueError(f"length must be {ANCHOR_WORDS + 1} to {ANCHOR_WORDS + _MOST_EDGES - 1}")
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    key, found = free_name(docs, "row"), free_name(docs, "marks")
    whole = docs.select(*columns, F.xxhash64(F.col("doc_id").cast("string"), "text").alias(key))
    keyed = whole.select(F.col(key).alias("row"), "text")

    paths = stored(_paths(keyed, length), "repeats_paths")
    again = paths.groupBy("anchor").agg(F.count("*").alias("total")).filter("total > 1")
    paths = stored(paths.join(again.select("anchor"), "anchor"), "repeats_candidates")
    distinct = paths.groupBy("anchor", "path").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "start", "n")).alias("p"))
    variants = distinct.groupBy("anchor").agg(F.count("*").alias("variants"))
    distinct = stored(distinct.join(variants, "anchor")
                      .select("anchor", "path", "copies", "p.*", "variants"), "repeats_distinct")

    edges = _opened(keyed, distinct.filter("variants > 1"), length)
    shared = (edges.groupBy("anchor", "edge").agg(F.sum("copies").alias("total"))
              .filter("total > 1").select("anchor", "edge"))
    flags = (edges.join(shared, ["anchor", "edge"]).groupBy("anchor", "path")
             .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("edges"))
             .union(distinct.filter("variants = 1")
                    .select("anchor", "path", F.expr("shiftleft(1L, n) - 1"))))
    marks = (paths.join(flags, ["anchor", "path"]).groupBy("row")
             .agg(F.collect_set(F.struct("start", "edges")).alias(found)).withColumnRenamed("row", key))
    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns]
                       + ["n_words long", "n_removed long"])
    return whole.join(marks, key, "left").mapInArrow(
        lambda batches: _cut(batches, length, columns, found), schema)
