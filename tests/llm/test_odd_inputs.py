"""Endless white space, clashing column names and untaught models, on invented rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from thermofleet.llm import bloom_lm, bpe, repeated_passages


def test_endless_white_space_is_encoded():
    codec = bpe.TreeCodec(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"],
                                                      "byte_bpe_multi_50k.tiktoken")))
    for text in ("a b" + " " * 1_500_000 + "end", "\n" * 1_200_000, "x" + " \t" * 60_000 + "\x1c1"):
        assert codec.decode(codec.encode(text)) == text.encode()
    # short enough for the library, long enough for the other way
    for text in ("ab" + " " * 150_000 + "cd", " " * 120_000, "1" + "\n" * 110_000 + " é" + " " * 130_000 + "!"):
        assert codec._short(text).tolist() == codec.encoding.encode_ordinary(text)


def test_columns_named_like_inner_ones_come_back(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"one {passage}", "r", 5), (2, f"{passage} two", None, 6)],
                                 "doc_id long, text string, row string, marks long")
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    assert [got[1].text.strip(), got[2].text.strip()] == ["one", "two"]
    assert (got[1].row, got[1].marks, got[2].row, got[2].marks) == ("r", 5, None, 6)


def test_invented_words_are_less_likely_than_rare_ones(spark):
    texts = ["a b c d", "a b e", "rare a", "zzz yyy", "c e", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    some = {r.doc_id: r.score for r in bloom_lm.score_texts(docs.withColumn("held_out", F.col("doc_id") > 2)).collect()}
    assert some[3] < some[4] < some[5] < 0
    none = [r.score for r in bloom_lm.score_texts(docs.withColumn("held_out", F.lit(True))).collect()]
    assert len(none) == 6 and all(np.isfinite(s) and s < 0 for s in none)
