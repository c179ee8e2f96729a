"""Language identification by rank-order profiles.

A profile lists a language's most frequent character n-grams (1 to 3 letters, with word
boundaries) by rank. A text gets the language whose profile its own most frequent n-grams
are least out of place in; an n-gram missing from a profile counts as wholly out of place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.llm.work import text_parts

PROFILE_SIZE = 400
UNDETERMINED = "und"
_SPACE = 32
_letters = None


def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter (built once per process)."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters


def letter_grams(text: str) -> np.ndarray:
    """All n-grams of the lower-cased letters of ``text``, one 63-bit number each; other
    characters become one space. Empty when the text has no letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    codes[~_is_letter()[codes]] = _SPACE
    codes = np.concatenate(([_SPACE], codes, [_SPACE]))
    codes = codes[1:][(codes[1:] != _SPACE) | (codes[:-1] != _SPACE)]
    codes = np.concatenate(([_SPACE], codes))
    if len(codes) < 2:
        return np.zeros(0, dtype=np.int64)
    two = (codes[:-1] << 21) | codes[1:]
    three = (two[:-1] << 21) | codes[2:]
    return np.concatenate((codes[codes != _SPACE], two, three))


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Ranked n-grams per language from all rows of ``labelled`` (text, lang).

    Rows without text or language teach nothing. The result holds ``size`` numbers per
    language, whatever the input's size.
    """
    def count(batches):
        held: dict[str, list] = {}

        def merged(parts):
            grams = np.concatenate([p[0] for p in parts])
            order = np.argsort(grams, kind="stable")
            grams, counts = grams[order], np.concatenate([p[1] for p in parts])[order]
            at = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
            return grams[at], np.add.reduceat(counts, at)

        for part in text_parts(batches):
            by_lang: dict[str, list] = {}
            for text, lang in zip(*(part.column(c).to_pylist() for c in ("text", "lang")), strict=True):
                by_lang.setdefault(lang, []).append(text)
            for lang, own in by_lang.items():
                found = letter_grams("\n".join(own))
                if len(found):
                    held.setdefault(lang, []).append(np.unique(found, return_counts=True))
                    if len(held[lang]) >= 16:
                        held[lang] = [merged(held[lang])]
        for lang, parts in held.items():
            grams, counts = merged(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                 pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])

    counts = (labelled.select("text", "lang").dropna()
              .mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in (counts.withColumn("rank", rank).filter(F.col("rank") <= size)
                .orderBy("lang", "rank").collect()):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class RankOrder:
    """Out-of-place distances of texts to a set of profiles."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.size, self.langs = size, sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], dtype=np.int64))
        self.ranks = np.full((len(self.grams), len(self.langs)), -1, dtype=np.int64)
        for k, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), k] = range(len(profiles[lang]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and closeness (1: in place throughout, 0: wholly out of place)."""
        found = letter_grams(text) if text and self.langs else ()
        if not len(found):
            return UNDETERMINED, 0.0
        grams, counts = np.unique(found, return_counts=True)
        order = np.argsort(-counts, kind="stable")[:self.size]
        top = grams[order]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == top)[:, None], self.ranks[at], -1)
        apart = np.minimum(np.abs(ranks - np.arange(len(top))[:, None]), self.size)
        total = np.where(ranks >= 0, apart, self.size).sum(axis=0)
        best = int(total.argmin())
        return self.langs[best], 1.0 - float(total[best]) / (self.size * len(top))


def identify(docs: DataFrame, profiles: dict[str, list[int]],
             size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with columns ``lang_pred`` and ``score``, judged by ``text`` alone.

    A null text or one without a letter gives ``und`` and 0; equal distances go to the
    first language by name. Existing columns named ``lang_pred`` or ``score`` are replaced.
    """
    kept = docs.drop("lang_pred", "score")

    @F.arrow_udf("lang_pred string, score double")
    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = RankOrder(profiles, size)
        for own in texts:
            parts = text_parts([pa.RecordBatch.from_arrays([own], ["text"])])
            found = [model.predict(t) for part in parts for t in part.column("text").to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["lang_pred", "score"])

    # Called nondeterministic so that a filter on the result doesn't judge each text again.
    judged = judge.asNondeterministic()("text")
    return kept.select(F.struct("*").alias("row"), judged.alias("found")).select("row.*", "found.*")
