"""Stages of the corpus pipeline on rows whose ids are missing or clash."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from thermofleet.llm import jaccard_join


def invented(seed):
    """A text of made-up words, unlike that of any other seed."""
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(5000)], k=80))


def left(stage, spark, rows, location=""):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return sorted(stage(spark, docs, location).collect(), key=str)


def test_near_copies_with_missing_and_clashing_ids(spark):
    a, b, c, d, e = map(invented, range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (3, d + " more"), (9, e), (None, e)]
    expected = [(None, a), (None, b), (7, c), (3, d + " more"), (9, e)]
    assert left(corpus_pipeline.keep_one_of_near_copies, spark, rows) == sorted(
        spark.createDataFrame(expected, "doc_id long, text string").collect(), key=str)


def test_leaks_with_missing_and_clashing_ids(spark, scratch):
    item, a, b = map(invented, range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        scratch + "/benchmark.parquet")
    rows = [(None, a), (None, a + " " + item), (7, b), (7, item)]
    got = left(corpus_pipeline.drop_benchmark_leaks, spark, rows, scratch)
    assert {(r.doc_id, r.text) for r in got} == {(None, a), (7, b)}


def test_all_stages_in_a_row(spark, scratch):
    a, b, item, shared, c, d = map(invented, range(10, 16))
    rows = [(1, a, "en", "kept"), (2, a, "en", "copy"), (3, "123 456", None, "no letter"),
            (4, f"{b} {item}", None, "leak"), (5, f"{c} {shared}", "en", "part"),
            (6, f"{shared} {d}", "en", "part"), (None, None, None, None)]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, row_key string")
     .write.parquet(scratch + "/documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert {i: r.text.strip() for i, r in got.items()} == {1: a, 5: c, 6: d}
    assert {r.row_key for r in got.values()} == {"kept", "part"}
    assert all(r.intact and r.n_tokens == len(r.ids) > 0 for r in got.values())


def test_no_task_needs_two_python_workers(spark, monkeypatch):
    """Each worker keeps its memory, so a task that needs two doubles what an executor holds."""
    docs = spark.createDataFrame([(i, invented(i)) for i in range(4)], "doc_id long, text string").repartition(2)
    plan = corpus_pipeline.encode_tokens(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "MapInArrow" not in plan

    monkeypatch.setattr(type(docs), "rdd", property(lambda self: 1 / 0))
    counts = jaccard_join.count_shingles(docs, 3)
    assert counts.sum() == 4 * 78 and counts.dtype == np.int64
    assert jaccard_join.count_shingles(docs.limit(0), 3).sum() == 0
