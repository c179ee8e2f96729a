"""Packed sequences hold every token of every document once, with little padding."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermofleet.llm import packing


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


ODD = [None, "", " \n\t ", "I'll DON'T we've 12 a_b...", "<|endoftext|>x <|startoftext|>", "Ünïcode ÉÁ é",
       "世界 \U0001f600 Привет İx Σας", "a b c\u0085d", "x\0y", "naïvé ́", "ß ŉ ĸ Ĳ × ÷"]


def test_every_token_lies_in_one_piece(spark, tokenizer_path):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_path)
    pick = random.Random(2)
    texts = ODD + [" ".join(pick.choices(["the", "packing", "of", "Wörter,", "x.", "42"], k=pick.choice(
        [3, 40, 40, 300, 900]))) for _ in range(150)] + ["same text"] * 40
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0), (3, "an id again", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, steps int").repartition(3)
    size = 256
    got = packing.pack_documents(docs, tokenizer_path, size=size).collect()

    whole = {}
    for doc, text, _ in rows:
        whole.setdefault(doc, []).append(library.encode(text or "", add_special_tokens=False).ids + [1])
    pieces, sequences = {}, {}
    for r in got:
        assert len(r.ids) == r.length > 0 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, r.ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {k: [i for _, ids in sorted(own) for i in ids] for k, own in pieces.items()} == {
        (doc, len(ids)): ids for doc, own in whole.items() for ids in own}
    padding = total = 0
    for own in sequences.values():
        filled = 0
        for offset, length in sorted(own):
            assert offset == filled
            filled += length
        assert filled <= size
        total += filled
        padding += 0 if filled & (filled - 1) == 0 else size - filled
    assert padding < 0.01 * total
    assert packing.pack_documents(docs.filter(F.lit(False)), tokenizer_path).count() == 0


def test_plans_come_close_to_the_least_possible():
    lengths = np.array([20, 45, 51, 70])  # no pattern of these fills 100
    patterns, times = packing.cutting_plan(lengths, np.array([400, 100, 100, 100]), 100)
    assert (lengths @ patterns <= 100).all()
    # Whole patterns by hand: 70+20, 51+45, 5 x 20 take 100 + 100 + 60 sequences.
    assert 255 <= times.sum() <= 260


def test_knapsack_equals_trying_everything():
    lengths, prices = np.array([3, 5, 7]), np.array([0.3, 0.55, 0.74])
    best = max(a * 0.3 + b * 0.55 + c * 0.74 for a in range(8) for b in range(5) for c in range(4)
               if 3 * a + 5 * b + 7 * c <= 22)
    value, chosen = packing.best_pattern(lengths, prices, 22)
    assert value == pytest.approx(best) == chosen @ prices and chosen @ lengths <= 22


def test_quick_words_equal_the_library(tokenizer_path):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_path)
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = packing.ChunkEncoder(file.read())
    assert encoder.quick
    pick = random.Random(4)
    texts = ["".join(pick.choices("aeinrst'lvmdEIÀéßũž19._-!%<|> \n", k=80)) for _ in range(300)]
    ids, sizes = encoder.encode(texts, 1)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [
        library.encode(t, add_special_tokens=False).ids + [1] for t in texts]
