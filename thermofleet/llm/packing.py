"""Training sequences of fixed length from whole documents, as a cutting-stock problem.

Documents longer than a sequence are cut into full ones and a rest. How often each length occurs
makes a histogram of fixed size, and a linear program finds how many sequences to fill by which
pattern of lengths. It starts from patterns that use up one length after another; a knapsack over
the prices of the lengths then finds the pattern that saves most, until none saves anything worth
while. Rounded down, each pattern says how many sequences to fill; documents take their places by
their rank among those of their length. What rounding leaves over is at most one sequence for each pattern,
so it is joined up and cut where a sequence is full.
"""

from __future__ import annotations

import json
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.llm.token_counts import byte_of_char
from thermofleet.llm.work import stored, text_parts

_END = "</w>"
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")  # the same, on plain chunks
_PLAIN = re.compile("[!-~\u00c0-\u012f\u0132-\u017f]+")
_STEP = 2  # tokens; lengths are rounded up to whole steps in the histogram


def quick_encoding(spec: dict) -> tiktoken.Encoding | None:
    """A faster encoder with equal ids for plain words under a BPE with word ends, or None.

    Word ends are a zero byte here. The file's marked single bytes have the lowest ids of all
    merged tokens, so a word's last byte joins its end before anything else does.
    """
    model, split = spec["model"], json.dumps(spec.get("pre_tokenizer"))
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "", 1) for m in model.get("merges", [])]
    ids = [model["vocab"].get(m, -1) for m in merged] if merged else [-1]
    if model.get("end_of_word_suffix") != _END or json.dumps(_SPLIT) not in split or ids != sorted(ids) or \
            ids[0] != 512 or any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix")):
        return None
    byte_of = byte_of_char()
    special = {t["content"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in t.removesuffix(_END)) + b"\0" * t.endswith(_END): i
             for t, i in model["vocab"].items() if t not in special}
    return tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})


class ChunkEncoder:
    """Token ids of many texts under a tokenizer that never joins text across white space.

    Each chunk between white space is encoded once and remembered: by the tokenizers library, or
    where it has only common Latin characters, by a faster encoder with equal results.
    """

    def __init__(self, content: str, remembered: int = 500_000):
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        self.quick = quick_encoding(json.loads(content))
        self.known: dict[str, bytes] = {}
        self.remembered = remembered

    def _ids(self, chunk: str) -> bytes:
        ids = self.known.get(chunk)
        if ids is None:
            if self.quick and _PLAIN.fullmatch(chunk) and "<|" not in chunk:
                words = "\0".join(_WORD.findall(chunk.lower())) + "\0"
                found = self.quick.encode_ordinary(words)
            else:
                found = self.library.encode(chunk, add_special_tokens=False).ids
            ids = self.known[chunk] = np.array(found, np.int32).tobytes()
        return ids

    def encode(self, texts: list[str], end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, ``end`` after each, and the number of ids of each."""
        if len(self.known) > self.remembered:
            self.known.clear()
        chunks = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        coded = chunks.flatten().dictionary_encode()
        found = [self._ids(c) for c in coded.dictionary.to_numpy(zero_copy_only=False)]
        ends = np.append(0, np.cumsum([len(x) // 4 for x in found], dtype=np.int64))
        ids = np.frombuffer(b"".join(found), dtype=np.int32)
        at = coded.indices.to_numpy()
        sizes = np.diff(ends)[at]
        before = np.append(0, np.cumsum(sizes))
        flat = ids[np.repeat(ends[at] - before[:-1], sizes) + np.arange(before[-1])]
        stops = before[chunks.offsets.to_numpy()[1:] - chunks.offsets[0].as_py()]
        return np.insert(flat, stops, end), np.diff(np.append(0, stops)) + 1


def splits_at_spaces(tokenizer) -> bool:
    """Whether the tokenizer drops white space, so that chunks between it stand alone."""
    return all(tokenizer.encode(f"{a}{space}{b}", add_special_tokens=False).ids
               == tokenizer.encode(a, add_special_tokens=False).ids
               + tokenizer.encode(b, add_special_tokens=False).ids
               for a, b in (("a", "b"), ("1", "."), ("x", "́y"), ("'", "s"))
               for space in (" ", "  ", "\n", "\t \r\n"))


def checksums(ids: pa.Array) -> pa.Array:
    """CRC-32 of each row's ids as little-endian 32-bit numbers."""
    raw = ids.flatten().to_numpy().astype("<u4").tobytes()
    edges = (np.append(0, np.cumsum(ids.value_lengths().to_numpy())) * 4).tolist()
    return pa.array([zlib.crc32(raw[a:b]) for a, b in zip(edges, edges[1:])], pa.int64())


def _pieces(docs: DataFrame, tokenizer_path: str, end: int, size: int) -> DataFrame:
    """Documents cut to at most ``size`` ids; nth counts a task's pieces of equal rounded length."""
    from tokenizers import Tokenizer
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    if not splits_at_spaces(Tokenizer.from_str(content)):
        raise ValueError("the tokenizer encodes white space, so texts can't be cut there")
    sent = docs.sparkSession.sparkContext.broadcast(content)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        encoder = ChunkEncoder(sent.value)
        used = np.zeros(-(-size // _STEP) + 1, dtype=np.int64)
        block = TaskContext.get().partitionId()
        for part in text_parts(batches):
            flat, lengths = encoder.encode([t or "" for t in part.column("text").to_pylist()], end)
            count = -(-lengths // size)
            doc = np.repeat(np.arange(len(part)), count)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            length = np.minimum(lengths[doc] - nth * size, size)
            steps = -(-length // _STEP)
            order = np.argsort(steps, kind="stable")
            own = np.empty(len(doc), dtype=np.int64)
            own[order] = np.arange(len(doc)) - np.searchsorted(steps[order], steps[order])
            own += used[steps]
            used += np.bincount(steps, minlength=len(used))
            edges = pa.array(np.append(0, np.cumsum(length)).astype(np.int32))
            ids = pa.ListArray.from_arrays(edges, pa.array(flat))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(doc)), pa.array(nth * size), pa.array(length),
                 pa.array(lengths[doc]), ids, checksums(ids), pa.array(steps.astype(np.int32)),
                 pa.array(np.full(len(doc), block, dtype=np.int32)), pa.array(own)],
                ["doc_id", "start", "length", "doc_tokens", "ids", "ids_crc32", "steps", "block", "nth"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, start long, length long, doc_tokens long, ids array<int>, "
             "ids_crc32 long, steps int, block int, nth long")


def best_pattern(lengths: np.ndarray, prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable choice of ``lengths`` (ascending, repeats allowed) that fits ``room``."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    fits = np.searchsorted(lengths, np.arange(room + 1), side="right")
    for r in range(int(lengths[0]), room + 1):
        n = fits[r]
        options = value[r - lengths[:n]] + prices[:n]
        best = options.argmax()
        if options[best] > value[r - 1]:
            value[r], last[r] = options[best], best
        else:
            value[r] = value[r - 1]
    chosen, r = np.zeros(len(lengths)), room
    while r > 0:
        if last[r] < 0:
            r -= 1
        else:
            chosen[last[r]] += 1
            r -= lengths[last[r]]
    return float(value[room]), chosen


def first_plan(lengths: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """A pattern for each length and how often to follow it, which together use up ``demand``.

    Each pattern fills a sequence around the longest length left, with long ones rather than
    short ones, and is followed until one of its lengths is used up.
    """
    left, patterns = demand.astype(float), np.zeros((len(lengths), len(lengths)))
    amount, live = np.zeros(len(lengths)), np.ones(len(lengths), dtype=bool)
    while live.any():
        longest = np.flatnonzero(live)[-1]
        rest = int(room - lengths[longest])
        fits = np.flatnonzero(live & (lengths <= rest))
        pattern = np.zeros(len(lengths))
        if len(fits):
            own = lengths[fits]
            pattern[fits] = best_pattern(own, own * (1 + 0.01 * own / room), rest)[1]
        pattern[longest] += 1
        lasts = np.where(pattern > 0, left / np.maximum(pattern, 1), np.inf)
        over = lasts.argmin()
        patterns[:, over], amount[over], live[over] = pattern, lasts[over], False
        left = np.maximum(left - lasts[over] * pattern, 0)
    return patterns, amount


def cutting_plan(lengths: np.ndarray, demand: np.ndarray, room: int, gap: float = 2e-4
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (a column each, how many of each length) and how many sequences follow each.

    The linear program ends when the number of sequences is proven to be within ``gap`` of the
    least possible, or after ten exchanges of patterns for each length. ``lengths`` ascend and
    ``demand`` is above zero throughout.
    """
    patterns, amount = first_plan(lengths, demand, room)
    cost, inverse = np.ones(len(lengths)), np.linalg.inv(patterns)
    for turn in range(1, 10 * len(lengths)):
        if cost @ amount <= (1 + gap) * (lengths @ demand) / room:
            break
        prices, price = cost @ inverse, 1.0
        if prices.min() < -1e-9:  # more of a length than needed: leave places empty
            column, price = np.zeros(len(lengths)), 0.0
            column[prices.argmin()] = -1.0
        else:
            value, column = best_pattern(lengths, prices, room)
            if value <= 1 + gap:
                break
        move = inverse @ column
        ratio = np.where(move > 1e-9, amount / np.where(move > 1e-9, move, 1), np.inf)
        out = ratio.argmin()
        amount = np.maximum(amount - ratio[out] * move, 0)
        patterns[:, out], cost[out], amount[out] = column, price, ratio[out]
        if turn % 500:
            row = inverse[out] / move[out]
            inverse -= np.outer(move, row)
            inverse[out] = row
        else:
            inverse = np.linalg.inv(patterns)
    used = np.floor(amount + 1e-6) * (cost > 0)
    return patterns[:, used > 0].astype(np.int64), used[used > 0].astype(np.int64)


def _places(lengths: np.ndarray, patterns: np.ndarray, times: np.ndarray):
    """A function from rounded lengths and ranks to sequence numbers, -1 where none is left."""
    first = np.cumsum(times) - times
    table = {}
    for i, length in enumerate(lengths.tolist()):
        own = np.flatnonzero(patterns[i])
        each = patterns[i, own]
        table[length] = np.append(0, np.cumsum(each * times[own])), each, first[own]

    def place(steps: np.ndarray, rank: np.ndarray) -> np.ndarray:
        found = np.full(len(steps), -1, dtype=np.int64)
        for length in np.unique(steps).tolist():
            ends, each, begin = table[length]
            at = np.flatnonzero((steps == length) & (rank < ends[-1]))
            p = np.searchsorted(ends, rank[at], side="right") - 1
            found[at] = begin[p] + (rank[at] - ends[p]) // each[p]
        return found

    return place


def _cuts(total: int, size: int) -> list[int]:
    """Where to cut ``total`` joined ids: at full sequences, then at powers of two."""
    cuts = list(range(0, total + 1, size))
    rest = total % size
    for bit in reversed(range(rest.bit_length())):
        if rest >> bit & 1:
            cuts.append(cuts[-1] + (1 << bit))
    return cuts


def pack_documents(docs: DataFrame, tokenizer_path: str, end: int = 1, size: int = 2048) -> DataFrame:
    """``docs`` (doc_id, text) as pieces in sequences of at most ``size`` ids.

    Columns doc_id, start (the document's ids before the piece), length, doc_tokens, ids,
    ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id, and offset (the sequence's
    ids before the piece). Who doesn't select ids doesn't move them. Each document's ids are followed
    by ``end``, so a null or empty text has one id. Sequences that aren't full are to be padded;
    the last joined rests have the lengths of powers of two instead. Repeated rows and ids are
    packed each; an empty table gives no pieces.
    """
    pieces = stored(_pieces(docs, tokenizer_path, end, size), "pieces")
    per_block = pieces.groupBy("steps", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("steps").orderBy("block")) - F.col("n")
    ranked = (pieces.join(per_block.select("steps", "block", before.alias("before")), ["steps", "block"])
              .withColumn("rank", F.col("before") + F.col("nth")))
    histogram = sorted(map(tuple, pieces.groupBy("steps").count().collect()))
    lengths, demand = (np.array([h[k] for h in histogram], dtype=np.int64) for k in (0, 1))
    room = -(-size // _STEP)
    patterns, times = (cutting_plan(lengths, demand, room) if len(lengths)
                       else (np.zeros((0, 0), dtype=np.int64), np.zeros(0, dtype=np.int64)))
    place = _places(lengths, patterns, times)

    @F.arrow_udf("long")
    def sequence(steps: pa.Array, rank: pa.Array) -> pa.Array:
        return pa.array(place(steps.to_numpy(), rank.to_numpy()))

    placed = ranked.withColumn("sequence_id", sequence.asNondeterministic()("steps", "rank"))
    columns = ["doc_id", "start", "length", "doc_tokens", "ids", "ids_crc32", "sequence_id"]
    order = Window.partitionBy("sequence_id").orderBy(F.desc("steps"), "rank")
    planned = placed.filter("sequence_id >= 0").select(
        *columns, (F.sum("length").over(order) - F.col("length")).alias("offset"))

    # At most one sequence's worth for each pattern, and there are no more of those than lengths.
    left = placed.filter("sequence_id < 0").select("steps", "block", "nth", "rank")
    rest = stored(pieces.join(F.broadcast(left), ["steps", "block", "nth"]), "left_over")
    cuts = _cuts(rest.agg(F.sum("length")).first()[0] or 0, size)
    joined = Window.partitionBy().orderBy(F.desc("steps"), "rank")
    at = rest.withColumn("at", F.sum("length").over(joined) - F.col("length"))
    bounds = F.lit(cuts).cast("array<long>")
    inside = F.filter(F.transform("cuts", lambda c: c - F.col("at")),
                      lambda c: (c > 0) & (c < F.col("length")))
    split = (at.withColumn("cuts", bounds)
             .withColumn("edges", F.concat(F.array(F.lit(0).cast("long")), inside, F.array("length")))
             .withColumn("k", F.explode(F.sequence(F.lit(1), F.size("edges") - 1)))
             .withColumns({"from": F.element_at("edges", F.col("k")),
                           "to": F.element_at("edges", F.col("k") + 1)}))
    number = F.size(F.filter("cuts", lambda c: c <= F.col("at") + F.col("from")))
    length = F.col("to") - F.col("from")
    ids = F.slice("ids", (F.col("from") + 1).cast("int"), length.cast("int"))
    cut = split.select(
        "doc_id", (F.col("start") + F.col("from")).alias("start"), length.alias("length"), "doc_tokens",
        ids.alias("ids"), F.arrow_udf(checksums, "long")(ids).alias("ids_crc32"), (number - 1 + int(times.sum())).cast("long").alias("sequence_id"),
        (F.col("at") + F.col("from") - F.element_at("cuts", number)).alias("offset"))
    return planned.union(cut)
