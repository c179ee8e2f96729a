"""Text quality as perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model of four characters, over whatever
characters occur. Its counts are Spark tables keyed by the run of characters. Documents are
dealt into blocks of bounded size; each block asks for its distinct runs once, joins with the
counts turn them into probabilities, and the block's texts are scored with the answers. So no
task holds the model, and what is shuffled besides the texts is a fraction of them.

Two figures are held against what is usual in a language's trusted text: the perplexity of the
whole document, which finds noise, and that of its third least likely word, which finds sound
prose with words that trusted text doesn't use, as insults are. One or two names or numbers
don't count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.llm.hashing import chained
from thermofleet.llm.work import stored, text_parts

ORDER = 4
_LEAD = "\n" * (ORDER - 1)  # stands before each text
_CHARACTERS = 0x110000
_BLOCK_BYTES = 16_000_000
_SHORT = 3  # a word of fewer characters is judged like one of so many


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


@dataclass
class Windows:
    """The run of ``ORDER`` characters that ends at each character of some texts."""

    codes: np.ndarray
    keys: np.ndarray
    start: np.ndarray  # where each run begins in ``codes``

    @classmethod
    def of(cls, texts: list[str]) -> Windows:
        codes = _codes("".join(_LEAD + t for t in texts))
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        start = np.arange(sizes.sum()) + np.repeat(np.arange(len(texts)) * len(_LEAD), sizes)
        return cls(codes, chained(codes.astype(np.uint64), ORDER)[start], start)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of the distinct runs in order, where each first begins, and how often it occurs."""
        keys, first, counts = np.unique(self.keys, return_index=True, return_counts=True)
        return keys, self.start[first], counts

    def strings(self, start: np.ndarray) -> list[str]:
        """The runs that begin at the places ``start``."""
        flat = self.codes[start[:, None] + np.arange(ORDER)].tobytes().decode("utf-32-le")
        return [flat[i:i + ORDER] for i in range(0, len(flat), ORDER)]


def _texts(part: pa.RecordBatch) -> list[str]:
    return [t or "" for t in part.column("text").to_pylist()]


def count_runs(texts: DataFrame) -> DataFrame:
    """Rows gram, n: how often each run of characters occurs in column ``text``."""
    def count(batches):
        for part in text_parts(batches):
            windows = Windows.of(_texts(part))
            _, start, counts = windows.distinct()
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows.strings(start), pa.string()), pa.array(counts)], ["gram", "n"])

    return (texts.select("text").mapInArrow(count, "gram string, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def _in_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``block`` number shared by neighbours of about ``_BLOCK_BYTES`` together."""
    def number(batches):
        done, first = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            ends = done + np.cumsum(sizes, dtype=np.int64)
            done = int(ends[-1]) if len(ends) else done
            yield batch.append_column("block", pa.array(first + ends // _BLOCK_BYTES))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(number, f"{schema}, block long")


def _runs_of_blocks(blocked: DataFrame) -> DataFrame:
    """Rows block, gram: the distinct runs of each block's texts, some of them repeated. They come
    in order, which makes them small once compressed."""
    def answer(number: int, seen: dict[int, str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([number] * len(seen), pa.int64()), pa.array(sorted(seen.values()), pa.string())],
            ["block", "gram"])

    def ask(batches):
        number, seen = None, {}
        for part in text_parts(batches):
            blocks = part.column("block").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if number != blocks[a]:
                    yield answer(number, seen)
                    number, seen = int(blocks[a]), {}
                windows = Windows.of(_texts(part.slice(a, b - a)))
                keys, start, _ = windows.distinct()
                new = np.array([k not in seen for k in keys.tolist()], dtype=bool)
                seen.update(zip(keys[new].tolist(), windows.strings(start[new]), strict=True))
        yield answer(number, seen)

    return blocked.select("block", "text").mapInArrow(ask, "block long, gram string")


def _discounted(counts: DataFrame, context: Column) -> tuple[DataFrame, DataFrame]:
    """Each gram's discounted share of its context, and the share each context sets free."""
    of = {r["n"]: r["grams"] for r in counts.filter("n <= 4").groupBy("n")
          .agg(F.count("*").alias("grams")).collect()}
    one, two = of.get(1, 0), of.get(2, 0)
    base = one / (one + 2 * two) if one and two else 0.5
    less = [min(0.9 * k, max(0.1, k - (k + 1) * base * of.get(k + 1, 0) / of[k]))
            if of.get(k) else base for k in (1, 2, 3)]
    discount = (F.when(F.col("n") == 1, less[0]).when(F.col("n") == 2, less[1])
                .otherwise(less[2]))
    rows = counts.select("gram", "n", context.alias("context"), discount.alias("less"))
    totals = rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum("less").alias("free"))
    shares = rows.join(totals, "context").select(
        "gram", ((F.col("n") - F.col("less")) / F.col("total")).alias("share"))
    return shares, totals.select("context", (F.col("free") / F.col("total")).alias("back"))


def chances(wanted: DataFrame, counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Per distinct ``gram`` of ``wanted``: the probability ``p`` of its last character after the
    others. ``counts`` (gram, n) has the trained runs of the same ``order``."""
    if order == 0:
        return wanted.select("gram", F.lit(1 / _CHARACTERS).cast("float").alias("p"))
    shorter, context = F.substring("gram", 2, order), F.substring("gram", 1, order - 1)
    shares, backs = _discounted(counts, context)
    lower = chances(
        wanted.select(shorter.alias("gram")).distinct(),
        stored(counts.groupBy(shorter.alias("gram")).agg(F.count("*").alias("n")), "continuations"),
        order - 1)
    return (wanted.select("gram", shorter.alias("shorter"), context.alias("context"))
            .join(shares, "gram", "left").join(backs, "context", "left")
            .join(lower.withColumnRenamed("gram", "shorter"), "shorter")
            .select("gram", (F.coalesce("share", F.lit(0.0))
                             + F.coalesce("back", F.lit(1.0)) * F.col("p")).cast("float").alias("p")))


def _judged(text: str, surprise: np.ndarray) -> tuple[float | None, float | None]:
    """Perplexity of a text and of its third least likely word, or of its least likely one if it
    has fewer; null without text and without words. ``surprise`` has one value per character."""
    if not text:
        return None, None
    blank = _codes(text) <= 32
    word = np.cumsum(blank)[~blank]
    sizes = np.bincount(word)
    means = np.bincount(word, weights=surprise[~blank])[sizes > 0] / np.maximum(sizes[sizes > 0], _SHORT)
    odd = None if not len(means) else means.max() if len(means) < 3 else np.partition(means, -3)[-3]
    return float(np.exp(surprise.mean())), None if odd is None else float(np.exp(odd))


def _score(docs: pa.Table, priced: pa.Table) -> pa.Table:
    """The documents of one block with their perplexities."""
    runs = _codes("".join(priced.column("gram").to_pylist())).astype(np.uint64)
    keys = chained(runs, ORDER)[::ORDER]
    order = np.argsort(keys)
    keys, costs = keys[order], -np.log(priced.column("p").to_numpy())[order]
    found = []
    for part in text_parts(docs.to_batches()):
        texts = _texts(part)
        windows = Windows.of(texts)
        at = np.searchsorted(keys, windows.keys)
        if len(at) and (at.max() == len(keys) or (keys[at] != windows.keys).any()):
            raise ValueError("the documents came in other partitions than before")
        cost = costs[at]
        ends = np.cumsum([len(t) for t in texts])
        found += [_judged(t, own) for t, own in zip(texts, np.split(cost, ends[:-1]), strict=True)]
    return pa.table({"doc_id": docs.column("doc_id"), "lang": docs.column("lang"),
                     "perplexity": pa.array([f[0] for f in found], pa.float64()),
                     "odd_words": pa.array([f[1] for f in found], pa.float64())})


def perplexities(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """``docs`` (doc_id, lang, text) as doc_id, lang, perplexity per character and that of the
    third least likely word (``odd_words``), under a model of column ``text`` of ``sample``.
    ``docs`` must come in the same partitions whenever it is read, as files do."""
    blocked = _in_blocks(docs.select("doc_id", "lang", "text"))
    asked = stored(_runs_of_blocks(blocked), "quality_runs")
    counts = stored(count_runs(sample), "trusted_runs")
    known = stored(chances(asked.select("gram").distinct(), counts), "run_chances")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (blocked.groupBy("block").cogroup(asked.join(known, "gram").groupBy("block"))
            .applyInArrow(_score, f"doc_id {kind}, lang string, perplexity double, odd_words double"))


def judge_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99) -> DataFrame:
    """``docs`` as doc_id, lang, perplexity, threshold, odd_words, odd_threshold, keep.

    ``trusted`` (doc_id) names documents of good quality. The model learns from all of them. A language's thresholds are the ``quantile`` of both
    figures over all its trusted documents; a language without any, or null, gets those of all
    trusted documents. A document is kept if neither figure is above its threshold; one without
    words isn't kept. With no trusted document nothing is kept.
    """
    known = stored(trusted.select("doc_id").dropna().distinct(), "trusted_ids")
    scored = stored(perplexities(docs, docs.join(known, "doc_id")), "perplexities")
    good = scored.join(known, "doc_id")
    limits = [F.percentile_approx(c, F.lit(quantile), F.lit(10_000)) for c in ("perplexity", "odd_words")]
    by_lang = stored(good.filter("lang is not null").groupBy("lang")
                     .agg(limits[0].alias("own"), limits[1].alias("own_odd")), "quality_limits")
    overall = [F.lit(x).cast("double") for x in good.agg(*limits).first()]
    sound = (F.col("perplexity") <= F.col("threshold")) & (F.col("odd_words") <= F.col("odd_threshold"))
    return (scored.join(by_lang, "lang", "left")
            .withColumn("threshold", F.coalesce("own", overall[0]))
            .withColumn("odd_threshold", F.coalesce("own_odd", overall[1]))
            .select("doc_id", "lang", "perplexity", "threshold", "odd_words", "odd_threshold",
                    F.coalesce(sound, F.lit(False)).alias("keep")))
