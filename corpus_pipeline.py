"""From raw documents to training tokens, stage by stage.

Each stage takes the documents that the one before kept and returns them with their columns;
the last adds token ids. ``run`` writes every stage's result to the shared checkpoint folder,
so a stage that fails can be run again from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet.llm import (bpe, decontaminate, jaccard_join, language_id,
                             repeated_passages)
from thermofleet.llm.work import free_name, stored
from thermofleet.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents whose language can't be told; fill in ``lang`` where it is null."""
    judged = language_id.identify(docs, language_id.learn_profiles(docs))
    lang = F.coalesce("lang", "lang_pred").alias("lang")
    return (judged.filter(F.col("lang_pred") != language_id.UNDETERMINED)
            .select(*[lang if c == "lang" else c for c in docs.columns]))


def _with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number that names each row by id and text, for ids may be missing or clash;
    and the name of that column."""
    key = free_name(docs, "row_key")
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, one without an id
    only where none has one. Rows that repeat both id and text are one document."""
    keyed, key = _with_row_key(docs)
    groups = (jaccard_join.near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"))
              .select(F.col("doc_id").alias(key), "component_id").distinct())
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("row_key")))
    kept = (keyed.select(key, "doc_id").distinct().join(groups, key)
            .groupBy("component_id").agg(first.alias("first")).select(F.col("first.row_key").alias(key)))
    return keyed.join(kept, key).dropDuplicates([key]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Cut passages of 35 words and more that occur more than once."""
    left = repeated_passages.remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return left.select(*docs.columns)
    size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(
        docs.schema["n_chars"].dataType).alias("n_chars")
    return left.select(*[size if c == "n_chars" else c for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = spark.read.parquet(table_path(location, "benchmark"))
    keyed, key = _with_row_key(docs)
    leaks = (decontaminate.find_leaks(keyed.select(F.col(key).alias("doc_id"), "text"), items)
             .select(F.col("doc_id").alias(key)).distinct())
    return keyed.join(leaks, key, "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Add the token ids of each text, their number, and whether they decode to the text.

    The ids are stored before they are decoded: a task that did both would hold two Python
    workers, each with its own copy of the vocabulary."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"],
                                        "byte_bpe_multi_50k.tiktoken"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    encoded = stored(bpe.encode(docs, ranks), "corpus/encoded")
    return (bpe.decode(encoded, ranks)
            .withColumns({"n_tokens": F.size("ids").cast("long"), "intact": F.col("decoded") == text})
            .drop("decoded"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
