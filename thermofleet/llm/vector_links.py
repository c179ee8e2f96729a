"""Near-duplicate vectors by cosine similarity, through one graph index per shard.

Equal vectors are merged first. The others are dealt over shards of bounded size, each with
its own navigable graph; blocks of vectors then ask every shard. Tasks report how many
vectors each one links to, and for the components only a forest of the links they found, so
a group of many near copies costs no list of its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.llm import hnsw
from thermofleet.llm.components import components
from thermofleet.llm.work import stored

_BLOCK = 4096
_BLOB = "dim int, part int, ids binary, copies binary, vectors binary"


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _packed(table: pa.Table) -> tuple[list, np.ndarray]:
    """The rows of one part as blobs, in an order free of any pattern."""
    ids = table.column("id").to_numpy()
    order = np.random.default_rng(0).permutation(np.argsort(ids))
    values = table.column("vector").combine_chunks()
    vectors = _unit(values.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)[order])
    copies = table.column("copies").to_numpy()[order]
    return [pa.array([table.column("dim")[0].as_py()], pa.int32()),
            pa.array([table.column("part")[0].as_py()], pa.int32()),
            pa.array([ids[order].tobytes()]), pa.array([copies.tobytes()]),
            pa.array([vectors.tobytes()])], vectors


_NAMES = ["dim", "part", "ids", "copies", "vectors"]


def _pack(table: pa.Table) -> pa.Table:
    return pa.table(_packed(table)[0], names=_NAMES)


def _index(table: pa.Table, least: float, recall: float) -> pa.Table:
    columns, vectors = _packed(table)
    vectors = vectors.astype(np.float32)
    levels = hnsw.build(vectors)
    beam = pa.array([hnsw.least_beam(vectors, levels, least, recall)], pa.int32())
    links = pa.array([[level.astype(np.int32).tobytes() for level in levels]], pa.list_(pa.binary()))
    return pa.table([*columns, links, beam], names=[*_NAMES, "links", "beam"])


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the links a-b, and the smallest node they connect it to."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b, low = ends[:len(a)], ends[len(a):], np.arange(len(nodes))
    while True:
        least, before = np.minimum(low[a], low[b]), low.copy()
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
        low = low[low]
        if (low == before).all():
            return nodes, nodes[low]


def _links(blocks: DataFrame, shards: DataFrame, least: float, recall: float,
           tasks: int) -> DataFrame:
    """Rows a, b, n: a is connected to b; n is a part of the number of vectors a links to."""
    def ask(batches):
        held, key = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if key != (row["dim"], row["shard"]):
                    key = row["dim"], row["shard"]
                    exact = np.frombuffer(row["s_vectors"]).reshape(-1, row["dim"])
                    levels = [np.frombuffer(x, dtype=np.int32).reshape(-1, hnsw.LINKS).astype(np.int64)
                              for x in row["links"]]
                    held = (np.frombuffer(row["s_ids"], dtype=np.int64),
                            np.frombuffer(row["s_copies"], dtype=np.int64), exact,
                            exact.astype(np.float32), levels)
                ids, copies, exact, quick, levels = held
                own = np.frombuffer(row["ids"], dtype=np.int64)
                asked = np.frombuffer(row["vectors"]).reshape(-1, row["dim"])
                q, s = hnsw.within(quick, levels, asked.astype(np.float32), least - 1e-5, recall,
                                   row["beam"])
                same = np.concatenate([np.einsum("nd,nd->n", asked[q[i:i + 50_000]], exact[s[i:i + 50_000]])
                                       for i in range(0, len(q), 50_000)] or [np.zeros(0)]) >= least
                same &= own[q] != ids[s]
                q, s = q[same], s[same]
                n = np.bincount(q, weights=copies[s], minlength=len(own)).astype(np.int64)
                node, root = _forest(own[q], ids[s])
                some = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate((node, own[some]))), pa.array(np.concatenate((root, own[some]))),
                     pa.array(np.concatenate((np.zeros(len(node), np.int64), n[some])))], ["a", "b", "n"])

    index = shards.select("dim", F.col("part").alias("shard"), F.col("ids").alias("s_ids"),
                          F.col("copies").alias("s_copies"), F.col("vectors").alias("s_vectors"), "links", "beam")
    wanted = blocks.join(shards.groupBy("dim").agg(F.collect_set("part").alias("all")), "dim").select(
        "dim", F.explode("all").alias("shard"), "ids", "vectors")
    return (wanted.repartition(tasks, "dim", "shard")
            .join(index.repartition(tasks, "dim", "shard").hint("shuffle_hash"), ["dim", "shard"])
            .mapInArrow(ask, "a long, b long, n long"))


def link_vectors(vectors: DataFrame, least: float = 0.95, recall: float = 0.99,
                 shard_rows: int = 50_000, least_shards: int = 6) -> DataFrame:
    """``vectors`` (vec_id long, embedding) as vec_id, n_links, component_id, kept.

    Vectors link at a cosine of ``least`` or more in double precision. A vector that is null,
    empty, zero, or has a null or non-finite component links with nothing, and vectors of
    different length never link. ``recall`` is what the beams must reach in the audits, of which one
    looks for planted near copies in every graph.
    """
    sound = F.expr("size(v) > 0 and not exists(v, x -> x is null or isnan(x) or abs(x) = "
                   "double('infinity')) and exists(v, x -> x <> 0)")
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).select(
        "vec_id", F.when(sound, F.col("v")).alias("v"))
    keys = rows.select("vec_id", "v", F.xxhash64("v").alias("k1"), F.xxhash64(F.lit(1), "v").alias("k2"))
    distinct = stored(keys.filter("v is not null and vec_id is not null").groupBy("k1", "k2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("vector")),
        "vector_classes").withColumn("dim", F.size("vector"))
    count = distinct.count()
    shards = max(least_shards, math.ceil(count / shard_rows))
    blocks = max(1, math.ceil(count / _BLOCK))

    def dealt(parts: int, seed: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts)).cast("int")
        return (distinct.select("id", "copies", "vector", "dim", part.alias("part"))
                .repartition(4 * parts, "dim", "part").groupBy("dim", "part"))

    index = stored(dealt(shards, 1).applyInArrow(
        lambda table: _index(table, least, recall), _BLOB + ", links array<binary>, beam int"),
        "vector_index")
    packed = stored(dealt(blocks, 2).applyInArrow(_pack, _BLOB), "vector_blocks")
    links = stored(_links(packed, index, least, recall, 4 * shards), "vector_links")
    groups = components(links.select("a", "b")).withColumnRenamed("node", "id")
    counts = links.filter("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("linked"))
    named = (distinct.select("k1", "k2", "id", "copies").join(groups, "id", "left").join(counts, "id", "left")
             .select("k1", "k2", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    result = (keys.withColumn("k1", F.when(F.col("v").isNotNull(), F.col("k1"))).drop("v")
              .join(named, ["k1", "k2"], "left"))
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
