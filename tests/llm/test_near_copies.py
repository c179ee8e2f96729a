"""Near copies and repeated passages against brute force on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from thermofleet.llm import jaccard_join, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Invented words: exact copies, copies with edits, shared passages and odd rows."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    base = [pick.choices(words, k=pick.randint(40, 160)) for _ in range(25)]
    passage = pick.choices(words, k=60)
    found = [" ".join(b) for b in base]
    for b in base[:12]:
        for edits in (0, 1, 2, 6):
            copy = list(b)
            for _ in range(edits):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            found.append(" ".join(copy))
    found += ["\n".join([*b[:30], *passage, *b[30:]]) for b in base[20:]]
    return [*found, None, "", " \t ", "One", "one", "two words", "again " * 90, "a b " * 50,
            "été 世界 \u0001x", "x" * 100_000]


def documents(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3)


def near_copies_by_brute_force(texts):
    """Per text: size of its set of 3-word shingles, and the first text that links reach."""
    def shingles(text):
        w = WORD.findall((text or "").lower())
        return {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= 90 * len(a | b)]
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def near_copies(spark, texts):
    got = jaccard_join.near_duplicates(documents(spark, texts), width=3, percent=90).collect()
    assert len(got) == len(texts)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in got}


def test_near_duplicates_equal_brute_force(spark, texts):
    assert near_copies(spark, texts) == near_copies_by_brute_force(texts)


def test_long_near_copies_equal_brute_force(spark):
    """Long texts, on both sides of the size from which sets have a finer bitmap, with copies
    close to the least similarity."""
    pick = random.Random(8)
    words = [f"w{i}" for i in range(20_000)]
    texts = []
    for size in (1000, 1026, 1060, 3000):
        base = pick.choices(words, k=size)
        texts.append(" ".join(base))
        for share in (0.005, 0.015, 0.017, 0.018, 0.02, 0.03, 0.06):
            copy = list(base)
            for at in pick.sample(range(size), int(share * size)):
                copy[at] = pick.choice(words)
            texts.append(" ".join(copy[:size - pick.randrange(8)]))
    expected = near_copies_by_brute_force(texts)
    assert 4 < len({group for _, group in expected.values()}) < len(texts)
    assert near_copies(spark, texts) == expected


def test_removed_words_equal_brute_force(spark, texts):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    expected = {}
    for d, w in enumerate(words):
        gone = {i + k for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for k in range(35)}
        expected[d] = (len(w), len(gone), [x for i, x in enumerate(w) if i not in gone])
    got = repeated_passages.remove_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in got} == expected


def test_empty_tables(spark):
    none = documents(spark, [])
    assert jaccard_join.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
