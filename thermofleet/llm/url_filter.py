"""URL rules through a cascade of Bloom filters.

A rule is a host and the start of a path, like ``example.org/es/``; it fits the host and its
subdomains, and the longest rule that fits decides. A URL is asked for every host suffix
with every path start as long as some rule's. The cascade makes those questions exact
without a join: its first filter holds the listed keys, the second the corpus's unlisted
keys that pass the first, the third the listed keys that pass the second, and so on until
nothing passes wrongly. The first filter is sized so that about as many keys pass it wrongly
as are listed, so the whole cascade grows with the list and not with the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.llm.work import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Host of ``url`` with A-Z lower-cased; empty for a null or one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Path of ``url`` without query and fragment; empty for a null or no ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


@dataclass
class Bits:
    """A Bloom filter: words of 64 bits, number of hashes, and the seed of its hashes."""

    words: list[int]
    hashes: int
    seed: int

    def has(self, key: Column) -> Column:
        """Whether ``key`` passes."""
        table = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        found = F.lit(True)
        for j in range(self.hashes):
            at = F.pmod(F.xxhash64(key, F.lit(self.seed + j)), F.lit(64 * len(self.words)))
            word = F.get(table, F.shiftright(at, 6).cast("int"))
            found = found & (F.getbit(word, (at % 64).cast("int")) == 1)
        return found


def build_bits(keys: DataFrame, count: int, miss_rate: float, seed: int) -> Bits:
    """A filter of column ``key`` that other keys pass with probability ``miss_rate``."""
    hashes = max(1, round(-math.log2(miss_rate)))
    words = max(1, math.ceil(count * hashes / math.log(2) / 64))
    at = F.explode(F.array(*[F.pmod(F.xxhash64("key", F.lit(seed + j)), F.lit(64 * words))
                             for j in range(hashes)]))
    rows = (keys.select(at.alias("at"))
            .groupBy(F.shiftright("at", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits")).collect())
    filled = {r["word"]: r["bits"] for r in rows}
    return Bits([filled.get(i, 0) for i in range(words)], hashes, seed)


def build_cascade(listed: DataFrame, universe: DataFrame, seed: int) -> list[Bits]:
    """Filters that together tell for every key of ``universe`` whether it is in ``listed``
    (both: column ``key``). An empty list gives no filter."""
    listed = listed.select("key").dropna().distinct()
    count = listed.count()
    if not count:
        return []
    others = universe.agg(F.approx_count_distinct("key")).first()[0]
    levels = [build_bits(listed, count, min(0.5, count / max(others, 1)), seed)]
    inside, outside = listed, universe.select("key")
    wrong = stored(outside.filter(levels[0].has(F.col("key"))).distinct()
                   .join(listed, "key", "left_anti"), "url_cascade")
    while wrong_count := wrong.count():
        levels.append(build_bits(wrong, wrong_count, 0.5, seed + 100 * len(levels)))
        inside, wrong = wrong, inside.filter(levels[-1].has(F.col("key")))
    return levels


def is_listed(levels: list[Bits], key: Column) -> Column:
    """Exact answer of a cascade for a key of its universe."""
    if not levels:
        return F.lit(False)
    answer = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        answer = F.when(levels[i].has(key), answer).otherwise(F.lit(i % 2 == 1))
    return answer


def asked_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """All keys that a rule for this host and path could have."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n))
                                for n in path_lengths] or [F.lit(None).cast("string")]),
                      lambda p: p.isNotNull())
    return F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with columns host, path, rule and verdict.

    ``rules`` has ``key`` (host and path start) and ``verdict`` (``allow`` or ``block``); a key
    listed as both is blocked. ``rule`` is the longest rule that fits, and where none fits it
    is null and the verdict is ``default``. Existing columns of those names are replaced.
    """
    rules = rules.select("key", "verdict").dropna()
    lengths = [r[0] for r in rules.select(
        (F.length("key") - F.length(F.substring_index("key", "/", 1))).alias("n"))
        .distinct().orderBy("n").collect()]
    parts = (pages.drop("host", "path", "rule", "verdict")
             .withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}))
    asked = asked_keys(F.col("host"), F.col("path"), lengths)
    universe = parts.select(F.explode(asked).alias("key"))
    blocked = build_cascade(rules.filter("verdict = 'block'"), universe, seed=0)
    allowed = build_cascade(rules.filter("verdict = 'allow'"), universe, seed=10_000)
    fits = F.filter(
        F.transform(asked, lambda key: F.struct(
            F.length(key).alias("length"), key.alias("key"),
            F.when(is_listed(blocked, key), "block").when(is_listed(allowed, key), "allow")
            .alias("verdict"))),
        lambda x: x["verdict"].isNotNull())
    return (parts.withColumn("_fit", F.array_max(fits))
            .withColumns({"rule": F.col("_fit.key"),
                          "verdict": F.coalesce("_fit.verdict", F.lit(default))}).drop("_fit"))
