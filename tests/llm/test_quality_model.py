"""The quality model against a plain one that counts in dictionaries, on invented words."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from thermofleet.llm import kneser_ney


def plain_model(texts):
    """Probability of a run's last character after the others, by the textbook recursion."""
    lead = "\n" * 3
    counts = Counter((lead + t)[i:i + 4] for t in texts for i in range(len(t)))
    levels = []
    while True:
        of = Counter(counts.values())
        base = of[1] / (of[1] + 2 * of[2]) if of[1] and of[2] else 0.5
        less = [min(0.9 * k, max(0.1, k - (k + 1) * base * of[k + 1] / of[k])) if of[k] else base
                for k in (1, 2, 3)]
        total, free = defaultdict(int), defaultdict(float)
        for gram, n in counts.items():
            total[gram[:-1]] += n
            free[gram[:-1]] += less[min(n, 3) - 1]
        levels.append(({g: (n - less[min(n, 3) - 1]) / total[g[:-1]] for g, n in counts.items()},
                       {c: free[c] / total[c] for c in total}))
        if len(next(iter(counts))) == 1:
            break
        counts = Counter(g[1:] for g in counts)

    def chance(gram, level=0):
        if not gram:
            return 1 / 0x110000
        shares, backs = levels[level]
        return shares.get(gram, 0) + backs.get(gram[:-1], 1) * chance(gram[1:], level + 1)

    return chance


def test_perplexities_equal_a_plain_model(spark):
    pick = random.Random(5)
    trusted = ["".join(pick.choices("abcd é\n", k=60)) for _ in range(12)] + ["", None]
    texts = [*trusted, "世界 abc \U0001f600", "x", "aaaa" * 50, "   "]
    docs = (spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
            .withColumns({"lang": F.lit("en"), "block": F.lit("a clashing name")}))
    sample = spark.createDataFrame([(t,) for t in trusted], "text string")
    got = {r.doc_id: r for r in kneser_ney.perplexities(docs, sample).collect()}
    assert len(got) == len(texts)
    chance = plain_model([t for t in trusted if t])
    for i, text in enumerate(texts):
        if not text:
            assert got[i].perplexity is None and got[i].odd_words is None
            continue
        costs = [-math.log(chance(("\n\n\n" + text)[k:k + 4])) for k in range(len(text))]
        assert got[i].perplexity == pytest.approx(math.exp(sum(costs) / len(costs)), rel=1e-4)
        words, own = [], []
        for c, cost in zip([*text, " "], [*costs, 0], strict=True):
            if ord(c) > 32:
                own.append(cost)
            elif own:
                words.append(sum(own) / max(3, len(own)))
                own = []
        odd = sorted(words, reverse=True)[2 if len(words) > 2 else 0] if words else None
        assert got[i].odd_words == (None if odd is None else pytest.approx(math.exp(odd), rel=1e-4))


def test_nothing_trusted_keeps_nothing(spark):
    docs = spark.createDataFrame([(1, "en", "some text"), (2, None, None)], "doc_id long, lang string, text string")
    got = kneser_ney.judge_quality(docs, docs.filter("doc_id > 5").select("doc_id")).collect()
    assert {(r.doc_id, r.keep) for r in got} == {(1, False), (2, False)}
    assert kneser_ney.judge_quality(docs.limit(0), docs.select("doc_id")).collect() == []


def test_odd_words_in_sound_prose_count(spark):
    pick = random.Random(6)
    words = ["river", "bank", "over", "lazy", "dawn", "near", "hound"]
    texts = [" ".join(pick.choices(words, k=60)) for _ in range(60)]
    texts += [" ".join([*pick.choices(words, k=55), "zqx", "kwxj", "qqvz", *pick.choices(words, k=5)])]
    docs = (spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
            .withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en")))
    got = {r.doc_id: r.keep for r in kneser_ney.judge_quality(docs, docs.filter("doc_id < 40")).collect()}
    assert not got[60] and sum(got[i] for i in range(60)) >= 55


def test_every_trusted_document_is_learnt(spark):
    texts = [chr(0x4E00 + i) * 40 for i in range(20)]  # made up: no document shares a character
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("zh"))
    got = kneser_ney.judge_quality(docs, docs.select("doc_id")).collect()
    assert len(got) == 20 and max(r.perplexity for r in got) < 10
