"""Clusters of integer vectors around centroids, assigned by a bisector tournament.

Between two centroids lies a plane; which side of it a vector is on says which centroid is nearer.
Normals and thresholds of all pairs are computed once a round. Each vector then takes one sign
test per further centroid, in which the winner so far meets the next one, and only the last
winner's distance is computed. All arithmetic is in whole numbers, so ties are exact; they go to
the smaller number.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.llm.work import stored

_SMALL = 1 << 27  # up to here, all sums over a few dozen components fit 64 bits
_LONGEST = 64


def whole_steps(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component; Python integers where 64 bits might not do."""
    if not vectors.size or np.abs(vectors).max() * scale < _SMALL and vectors.shape[1] <= _LONGEST:
        return np.floor(vectors * scale).astype(np.int64)
    whole = [int(x) * scale if abs(x) >= 2 ** 53 else int(np.floor(x * scale)) for x in vectors.flat]
    return np.array(whole, dtype=object).reshape(vectors.shape)


class Tournament:
    """Nearest centroid of integer vectors."""

    def __init__(self, centroids: list[list[int]]):
        self.exact = np.array(centroids, dtype=object)
        a, b = self.exact[:, None], self.exact[None]
        self.normals = 2 * (b - a)
        self.thresholds = (b * b).sum(axis=2) - (a * a).sum(axis=2)
        self.small = self.exact.shape[1] <= _LONGEST and max(abs(x) for x in self.exact.flat) < _SMALL

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid, and its squared distance."""
        kind = np.int64 if self.small and vectors.dtype != object else object
        vectors, normals = vectors.astype(kind), self.normals.astype(kind)
        thresholds, winner = self.thresholds.astype(kind), np.zeros(len(vectors), dtype=np.int64)
        for other in range(1, len(self.exact)):
            side = (vectors * normals[winner, other]).sum(axis=1) - thresholds[winner, other]
            winner[(side > 0).astype(bool)] = other
        apart = vectors - self.exact.astype(kind)[winner]
        return winner, (apart * apart).sum(axis=1)


def _matrices(batches, dims, scale):
    """Each batch with its vectors as whole numbers, in slices of a few megabytes."""
    for batch in batches:
        for i in range(0, len(batch), 4096):
            part = batch.slice(i, 4096)
            flat = part.column("embedding").flatten().to_numpy(zero_copy_only=False)
            yield part, whole_steps(flat.reshape(-1, dims), scale)


def _recentred(vectors: DataFrame, centroids: list[list[int]], scale: int) -> list[list[int]]:
    """Each centroid moved to the floor of its vectors' mean; one without vectors stays."""
    dims = len(centroids[0])

    def add_up(batches):
        model = Tournament(centroids)
        total = [[0] * (dims + 1) for _ in centroids]
        for _, own in _matrices(batches, dims, scale):
            winner, _ = model.nearest(own)
            for k in np.unique(winner).tolist():
                mine = own[winner == k]
                sums = [len(mine), *mine.sum(axis=0).tolist()]
                total[k] = [a + b for a, b in zip(total[k], sums, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([json.dumps(total)])], ["sums"])

    def merge(one, other):
        return [[a + b for a, b in zip(x, y, strict=True)] for x, y in zip(one, other, strict=True)]

    total = (vectors.mapInArrow(add_up, "sums string").rdd
             .map(lambda row: json.loads(row[0])).treeReduce(merge, 3))
    return [[s // n for s in sums] if n else old
            for (n, *sums), old in zip(total, centroids, strict=True)]


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64,
                    scale: int = 64, seed: str = "1") -> tuple[DataFrame, list[list[int]]]:
    """Rows vec_id, cluster, distance of ``vectors`` (vec_id, embedding), and the centroids.

    Components count in whole steps of 1/``scale``. Vectors that are null, of another length than
    ``dims``, or hold a null or non-finite component are left out. The first centroids are the
    vectors with the smallest SHA-256 of ``<seed>:<vec_id>``; with fewer vectors there are fewer,
    and with none the result is empty. Rows without an id are assigned but don't start a cluster;
    repeated rows count each. ``distance`` is squared, and null where it exceeds 64 bits.
    """
    sound = F.expr(f"size(v) = {dims} and not exists(v, x -> x is null or isnan(x) or "
                   "abs(x) = double('infinity'))")
    kept = stored(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
                  .filter(sound).withColumnRenamed("v", "embedding"), "whole_vectors")
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = (kept.filter("vec_id is not null").withColumn("lot", lot)
             .orderBy("lot", "embedding").limit(clusters).select("embedding").collect())
    if not first:
        return (kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
                .filter("false"), [])
    centroids = whole_steps(np.array([r[0] for r in first]), scale).tolist()
    for _ in range(rounds):
        centroids = _recentred(kept, centroids, scale)

    def assign(batches):
        model = Tournament(centroids)
        for part, own in _matrices(batches, dims, scale):
            winner, distance = model.nearest(own)
            fits = [d if d < 2 ** 63 else None for d in distance.tolist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(winner.astype(np.int32)), pa.array(fits, pa.int64())],
                ["vec_id", "cluster", "distance"])

    id_type = kept.schema["vec_id"].dataType.simpleString()
    return kept.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), centroids
