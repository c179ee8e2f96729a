"""Tokens, languages, quality, leaks and URL rules on small invented rows."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermofleet.llm import (bloom_lm, bpe, decontaminate, kneser_ney, language_id,
                             queries, token_counts, url_filter)

ODD = [None, "", " ", "\n\n  \t", "I'll we've 123 abc", "a" * 3000, " " * 500 + "x", "世界 \U0001f600 é",
       "<|endoftext|> text", "don't stop \r\n now", "same", "same"]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)


def test_tree_encoding_equals_the_library_and_decodes(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pick = random.Random(1)
    texts = ODD + ["".join(pick.choices("ab \n'lre1,é", k=400)) for _ in range(30)]
    whole = bpe.TreeCodec(ranks).encoding
    got = bpe.decode(bpe.encode(table(spark, texts), ranks, leaf=7), ranks).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.ids == whole.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_cached_counts_equal_the_library(spark, scratch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    added = []

    def append(rows):
        added.append(rows.count())
        rows.write.mode("append").parquet(scratch + "/cache")
        stored = spark.read.parquet(scratch + "/cache")
        return stored.union(stored)

    cache = spark.createDataFrame([], token_counts.CACHE_SCHEMA)
    for misses in (len({t or "" for t in ODD}), 0):
        got = token_counts.count_tokens(table(spark, ODD), path, cache, append).collect()
        assert {r.doc_id: r.n_tokens for r in got} == {
            i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(ODD)}
        assert added[-1] == misses
        cache = spark.read.parquet(scratch + "/cache")
        cache = cache.union(cache)  # as if two jobs had stored the same counts


def test_languages_of_new_texts(spark):
    english, german = "the cat and the other thing were there", "der Hund und die Katze sind nicht hier"
    labelled = spark.createDataFrame([(english, "en"), (german, "de"), (None, "fr"), ("x", None)],
                                     "text string, lang string")
    profiles = language_id.learn_profiles(labelled)
    assert set(profiles) == {"en", "de"}
    texts = ["and the cat", "und der Hund", None, "", "12 %"]
    got = language_id.identify(table(spark, texts), profiles).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got)


def test_frequent_letters_keep_their_rank_in_long_texts(spark):
    text = "z z z a a "
    profiles = language_id.learn_profiles(
        spark.createDataFrame([(text * 100, "xx")], "text string, lang string"))
    model = language_id.RankOrder(profiles)
    assert model.predict(text * 100) == model.predict(text * 40_000) == ("xx", 1.0)


def test_leaks_within_the_edit_budget(spark):
    item = "The quick brown fox jumps over the lazy dog near the old river bank at dawn."
    texts = ["intro " + item.upper() + " outro", "so " + item.replace("fox", "cat") + " it was",
             "nothing of the kind stands here", None, "", item[:30]]
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "tiny"), (5, item)],
                                      "item_id long, text string")
    got = decontaminate.find_leaks(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in got} == {(0, 5, 0), (1, 5, 3)}


def test_noise_is_less_likely_than_trusted_text(spark):
    pick = random.Random(2)
    texts = [" ".join(pick.choices(["river", "bank", "over", "lazy", "dawn"], k=40)) for _ in range(30)]
    docs = table(spark, [*texts, "#%&/ $$ QQ!! " * 20, None, ""]).withColumn("lang", F.lit("en"))
    got = kneser_ney.judge_quality(docs, docs.filter("doc_id < 20").select("doc_id")).collect()
    assert {r.doc_id for r in got if r.keep} >= set(range(20))
    assert not {30, 31, 32} & {r.doc_id for r in got if r.keep}


def test_model_probabilities(spark):
    texts = ["a b a b", "A c", None, "a zzz"]
    docs = table(spark, texts).withColumn("held_out", F.col("doc_id") == 3)
    got = {r.doc_id: r for r in bloom_lm.score_texts(docs).collect()}
    assert [got[i].n_tokens for i in range(4)] == [5, 3, 1, 3]
    assert {r.train_tokens for r in got.values()} == {9} and got[3].n_known == 2
    expected = sum(math.log10((c + 1) / (9 + 4 + 1)) for c in (3, 0, 3))
    assert got[3].base_score == pytest.approx(expected)


def test_pairs_seen_once_count(spark):
    docs = table(spark, ["a b", "b c", "a b"]).withColumn("held_out", F.col("doc_id") == 2)
    got = {r.doc_id: r for r in bloom_lm.score_texts(docs).collect()}
    # of 6 tokens in training: a once, b twice, an end twice; "a b" once, "b" and an end once
    unseen = 2 / 6
    alone = {w: (1 - unseen) * n / 6 for w, n in {"a": 1, "b": 2, "end": 2}.items()}
    chances = [alone["a"], 0.1 * 1 + 0.9 * alone["b"], 0.1 * 1 / 2 + 0.9 * alone["end"]]
    assert got[2].score == pytest.approx(sum(map(math.log10, chances)))


def test_filter_has_room_for_every_pair():
    draw = np.random.default_rng(4)
    pairs = np.unique(draw.integers(0, 1 << 32, 600_000, dtype=np.uint64))
    levels = draw.geometric(0.7, len(pairs))
    known = np.arange(len(pairs)) % 2 == 0
    got = bloom_lm.PairFilter(pairs[known], levels[known]).levels(pairs)
    assert (got[known] >= levels[known]).all()
    assert (got[known] == levels[known]).mean() > 0.95 and (got[~known] == 0).mean() > 0.95


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("org/", "allow"), ("a.org/x/", "block"), (None, "block")],
                                  "key string, verdict string")
    urls = ["http://www.A.org/x/1?q", "https://a.org/y", "http://b.com/x/", "no url", None, "http://a.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    got = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.rule, r.verdict) for r in got] == [
        ("www.a.org", "a.org/x/", "block"), ("a.org", "org/", "allow"), ("b.com", None, "allow"),
        ("", None, "allow"), ("", None, "allow"), ("a.org", None, "allow")]


def test_pages_follow_the_listed_rules(spark, scratch):
    # Made-up addresses.
    urls = ["http://a.org/es/1", "http://www.example.org/es/1", "http://example.org/en/12", "http://example.org/en/2",
            "http://x.com/fr/", "http://x.com/de/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    got = queries.page_url_verdicts(spark, scratch).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [
        ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"),
        ("com/fr/", "allow"), ("com/de/", "block")]
