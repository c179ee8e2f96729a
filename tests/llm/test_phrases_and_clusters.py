"""Phrases and clusters against plain row-by-row versions, on small invented rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

from thermofleet.llm import centroids, phrases


def counted_phrases(rows, least, covered, top):
    """The same phrases from plain counters."""
    seen, words = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            own = tuple(re.findall("[^ \t]+", piece))
            words[lang] += len(own)
            seen.update((lang, own[i:i + k]) for k in (1, 2, 3) for i in range(len(own) - k + 1))
    found = {}
    usual = {p: a for p, a in seen.items() if a >= least and len(p[1]) > 1}
    for (lang, phrase), a in usual.items():
        if len(phrase) == 2 and any(lang == g and phrase in (p[:2], p[1:]) and 100 * n >= covered * a
                                    for (g, p), n in usual.items() if len(p) == 3):
            continue
        cuts = [(seen[lang, phrase[:k]], seen[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, k = min((10 ** 6 * a * a // (l * r), k) for k, (l, r) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
    return {(lang, rank, p.decode(), -a, l, r, words[lang], -score) for lang, own in found.items()
            for rank, (score, a, p, l, r) in enumerate(sorted(own)[:top], 1)}


def test_phrases_equal_plain_counts(spark):
    pick = random.Random(5)
    words = ["New", "york", "der", "Über", "of", "the", "x1", " ", "city"]
    rows = [("".join(w + pick.choice([" ", " ", " ", "  \t", ", ", ".", "\n"])
                     for w in pick.choices(words, [9, 9, 5, 1, 4, 6, 1, 1, 2], k=60)),
             pick.choice(["en", "de", None, "und"])) for _ in range(60)]
    rows += [(None, "en"), ("", None), ("...", "de"), ("one two", "fr")] + rows[:2] * 3
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "text string, lang string, n int, one int")
    for least, covered, top in ((10, 50, 2000), (3, 40, 25)):
        got = phrases.mine_phrases(docs.repartition(3), least, covered, top).collect()
        assert {tuple(r) for r in got} == counted_phrases(rows, least, covered, top)
        assert len(got) == len({tuple(r) for r in got}) > 20
    assert phrases.mine_phrases(docs.filter("false")).count() == 0


def nearest(centers, vector):
    return min((sum((a - b) ** 2 for a, b in zip(c, vector)), k) for k, c in enumerate(centers))


def test_clusters_equal_plain_distances(spark):
    pick = random.Random(3)
    rows = [(i, [pick.choice([-1.5, -0.25, 0.0, 0.3, 1.0]) for _ in range(4)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, [1e12, -3e15, 0.1, 7.0]), (302, [1e12, 0.0, 0.0, 0.0])]
    odd = [(400, None), (401, []), (402, [1.0] * 3), (403, [1.0, None, 1.0, 1.0]),
           (404, [math.nan] * 4), (405, [math.inf, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd],
                                  "vec_id long, embedding array<double>, cluster int").repartition(3)
    assigned, got = centroids.cluster_vectors(table, clusters=7, dims=4)
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    lots = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centers = [whole[i] for i in lots[:7]]
    for _ in range(3):
        mine = {}
        for v in whole.values():
            mine.setdefault(nearest(centers, v)[1], []).append(v)
        centers = [[sum(x) // len(mine[k]) for x in zip(*mine[k])] if k in mine else c
                   for k, c in enumerate(centers)]
    assert got == centers
    found = {r.vec_id: (r.distance, r.cluster) for r in assigned.collect()}
    wanted = {i: nearest(centers, v) for i, v in whole.items()}
    assert found == {i: (d if d < 2 ** 63 else None, k) for i, (d, k) in wanted.items()}
    few, centers = centroids.cluster_vectors(table.filter("vec_id < 2"), dims=4)
    assert len(centers) == 2 and few.count() == 2
    none, centers = centroids.cluster_vectors(table.filter("vec_id >= 400"), dims=4)
    assert centers == [] and none.count() == 0
