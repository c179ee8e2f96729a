"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermofleet.llm import (bloom_lm, bpe, centroids, decontaminate, jaccard_join, kneser_ney,
                              language_id, packing, phrases, repeated_passages, token_counts,
                              url_filter, vector_links)
from thermofleet.llm.work import stored
from thermofleet.session import work_dir
from thermofleet.sources.tables import table_path

#: Hosts and path starts, and what becomes of pages under them.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block")]


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(location, name))


def _fold(doc_id: str, folds: int):
    """Stable fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, location, "documents")
    profiles = language_id.learn_profiles(docs.filter(_fold("doc_id", 5) != 0))
    return (language_id.identify(docs.select("doc_id", "text"), profiles)
            .select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score"))


def page_url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Which URL rule decides each crawled page, and how."""
    rules = spark.createDataFrame(URL_RULES, "key string, verdict string")
    pages = _table(spark, location, "pages").select("page_id", "url")
    return (url_filter.judge_urls(pages, rules)
            .select("page_id", "host", "path", "rule", "verdict"))


def document_token_ids(spark: SparkSession, location: str) -> DataFrame:
    """Token ids of every document under the multilingual ranks, decoded again, as digests."""
    ranks = bpe.read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken"))
    docs = _table(spark, location, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs, ranks).drop("text"), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, location: str, limit: int = 512) -> DataFrame:
    """Token count of every document through a new digest cache, and whether it is over
    ``limit``."""
    docs = _table(spark, location, "documents")
    cache_dir = work_dir(spark, "token_count_cache")

    def append(rows: DataFrame) -> DataFrame:
        rows.write.mode("append").parquet(cache_dir)
        return spark.read.schema(token_counts.CACHE_SCHEMA).parquet(cache_dir)

    empty = spark.createDataFrame([], token_counts.CACHE_SCHEMA)
    return (token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.json"), empty, append)
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_near_copies(spark: SparkSession, location: str) -> DataFrame:
    """Near-copy group of every document: 3-word shingles, similarity of 0.9 or more."""
    return jaccard_join.near_duplicates(_table(spark, location, "documents"), width=3, percent=90)


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """Every document without its repeated 35-word passages, as counts and a digest of what is
    left, its words joined by single spaces."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    left = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return repeated_passages.remove_repeats(docs, length=35).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.trim(left), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Benchmark items that documents contain, with a tenth of their characters free to
    differ."""
    return decontaminate.find_leaks(_table(spark, location, "documents"),
                                    _table(spark, location, "benchmark"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Which documents read like the ones labelled good and not toxic."""
    labels = _table(spark, location, "labels")
    return kneser_ney.judge_quality(_table(spark, location, "documents"),
                                    labels.filter("quality = 1 and toxic = 0"))


def linked_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Near-copy group of every embedding, at a cosine of 0.95 or more."""
    return vector_links.link_vectors(_table(spark, location, "embeddings"), least=0.95)


def document_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Language-model score of every document, learnt from six sevenths of them."""
    docs = _table(spark, location, "documents")
    return bloom_lm.score_texts(docs.select("doc_id", "text",
                                            (_fold("doc_id", 7) == 2).alias("held_out")))


def clustered_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Every sound embedding of 64 components with its cluster, its distance from the centroid,
    and how far the vectors of its cluster and of all clusters lie from theirs."""
    assigned, centers = centroids.cluster_vectors(_table(spark, location, "embeddings"))
    assigned = stored(assigned, "clusters")
    names = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centers)]
    known = spark.createDataFrame(names, "cluster int, centroid_sha256 string")
    whole = F.sum(F.col("distance").cast("decimal(38,0)"))
    inertia = assigned.groupBy("cluster").agg(whole.try_cast("long").alias("cluster_inertia"))
    total = F.sum(F.col("cluster_inertia").cast("decimal(38,0)")).over(Window.partitionBy()).try_cast("long")
    per_cluster = inertia.withColumn("inertia", total).join(known, "cluster")
    return (assigned.join(F.broadcast(per_cluster), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def document_phrases(spark: SparkSession, location: str) -> DataFrame:
    """The 2000 most telling phrases of two and three words of each language."""
    return phrases.mine_phrases(_table(spark, location, "documents"))


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens, with digests of their ids."""
    pieces = packing.pack_documents(_table(spark, location, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.drop("ids")
