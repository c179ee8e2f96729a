"""Token counts of documents through a digest cache.

A cache row says how many tokens a text (by digest) has under a tokenizer (by digest of its
file). Only texts that the cache lacks are encoded, once each however often they occur, and
their counts are appended to the cache.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
_GPT2_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_of_char() -> dict[str, int]:
    """The printable stand-in that byte-level vocabularies use for each byte, inverted."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def fast_encoding(spec: dict) -> tiktoken.Encoding | None:
    """A faster encoder with equal results for a plain byte-level BPE, or None.

    Plain means: no normaliser, the built-in split, and token ids in order of merging.
    """
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    special = spec.get("added_tokens", [])
    plain = (spec.get("normalizer") is None and split.get("type") == "ByteLevel"
             and split.get("use_regex", True) and not split.get("add_prefix_space")
             and model.get("type", "BPE") == "BPE" and not model.get("byte_fallback")
             and not model.get("ignore_merges") and not model.get("dropout")
             and not any(t[k] for t in special for k in ("lstrip", "rstrip", "single_word")))
    if not plain:
        return None
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "", 1)
              for m in model["merges"]]
    names = {t["content"]: t["id"] for t in special}
    vocab = {t: i for t, i in model["vocab"].items() if t not in names}
    if [vocab[m] for m in merged] != sorted(vocab[m] for m in merged) or \
            len(vocab) != 256 + len(merged):
        return None
    byte_of = byte_of_char()
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items()}
    return tiktoken.Encoding("plain", pat_str=_GPT2_SPLIT, mergeable_ranks=ranks,
                             special_tokens=names)


def token_counter(name: str, content: bytes):
    """A function from a list of texts to their token counts, as the library for the file
    type gives them (``.json``: tokenizers; ``.model``: sentencepiece)."""
    if name.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer
    library = Tokenizer.from_str(content.decode())
    library.no_truncation()
    library.no_padding()
    fast = fast_encoding(json.loads(content))
    longest = 500_000  # the fast splitter's backtracking is limited on endless white space

    def count(texts):
        if fast is None:
            return [len(x) for x in library.encode_batch(texts, add_special_tokens=False)]
        return [len(fast.encode_to_numpy(t, allowed_special="all")) if len(t) <= longest
                else len(library.encode(t, add_special_tokens=False)) for t in texts]

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: DataFrame,
                 append: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` (doc_id, text, ...) as doc_id, n_bytes, n_tokens, through ``cache``.

    ``cache`` has CACHE_SCHEMA; ``append`` takes the rows for texts that it lacks and returns
    the cache with them. A null text counts as empty; repeated rows are each counted.
    """
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    version = hashlib.sha256(content).hexdigest()
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"),
                        F.unhex(F.md5(text)).alias("digest"),
                        F.octet_length(text).cast("long").alias("n_bytes"))

    def counts_in(rows: DataFrame) -> DataFrame:
        """One count for each digest, also where two jobs stored it at once."""
        return rows.filter(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    row = F.xxhash64("doc_id", "digest")
    missing = (keyed.groupBy("digest").agg(F.min(row).alias("row"))
               .join(counts_in(cache), "digest", "left_anti"))
    held = docs.sparkSession.sparkContext.broadcast((tokenizer_path, content))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = token_counter(*held.value)
        for batch in batches:
            yield pd.Series(count(batch.tolist()), dtype="int64")

    texts = (keyed.select("text", "digest", row.alias("row"))
             .join(missing, ["row", "digest"]).dropDuplicates(["row", "digest"]))
    encoded = texts.select(F.lit(version).alias("tokenizer"), "digest",
                           counted("text").alias("n_tokens"))
    return keyed.drop("text").join(counts_in(append(encoded)), "digest").select("doc_id", "n_bytes", "n_tokens")
