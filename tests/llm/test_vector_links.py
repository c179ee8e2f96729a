"""Linked vectors against brute force, with odd vectors among them."""

from __future__ import annotations

import numpy as np

from thermofleet.llm import hnsw
from thermofleet.llm.vector_links import link_vectors


def test_links_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(150, 16))
    near = centres[:20].repeat(8, axis=0) + draw.normal(size=(160, 16)) * 0.1
    vectors = np.concatenate((centres, near, centres[:30]))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(unit))
    for _ in unit:
        group = np.array([group[row].min() for row in linked])
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0, 2.0]]
    rows = [*vectors.tolist(), *odd]
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(
        list(enumerate(rows)), "vec_id long, embedding array<double>"), recall=1.0).collect()}
    assert len(got) == len(rows)
    for i in range(len(unit)):
        assert (got[i].n_links, got[i].component_id) == (linked[i].sum() - 1, group[i])
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(unit), len(rows)))


def test_rare_near_copies_in_a_full_shard():
    """50000 vectors without near copies among them, asked for by copies of a few."""
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(50_000, 64)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    asked = draw.normal(size=(1064, 64)).astype(np.float32)
    asked[64:] = vectors[:1000] + 0.038 * asked[64:]  # the first 64 are near none
    asked /= np.linalg.norm(asked, axis=1, keepdims=True)
    true = (asked @ vectors.T >= 0.95).sum()
    assert true > 500
    levels = hnsw.build(vectors)
    beam = hnsw.least_beam(vectors, levels, 0.95, 0.99)
    found, _ = hnsw.within(vectors, levels, asked, 0.95, 0.99, beam)
    assert len(found) >= 0.98 * true
