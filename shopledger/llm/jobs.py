"""Ready-made runs of the operators over whole tables.

Each takes (spark, folder), reads ``<folder>/<table>.parquet`` and returns one row
per document, page or query, with digests where texts would be long.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import archive, decontamination, languages, mixing, quality, ranked_search, substrings, subwords, vector_search
from shopledger.llm.licences import scan_licences
from shopledger.llm.near_duplicates import near_duplicate_groups
from shopledger.llm.private_data import KINDS, find_private_data, span_list
from shopledger.session import scratch_path
from shopledger.sources.tables import read_table


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archive back and report each record."""
    path = archive.write_archive(read_table(spark, folder, "pages"), scratch_path(spark, "archive"), "2025-01-01T00:00:00Z")
    return archive.archive_report(spark, path)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    count = F.coalesce(F.regexp_count("text", F.lit(mixing.WORD)), F.lit(0)).cast("long")
    docs = read_table(spark, folder, "documents").select("doc_id", "source", count.alias("size"))
    mixed = mixing.mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in each document: counts and a digest of the strict matches,
    and the places of all spans."""
    found = find_private_data(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    strict = F.filter("private", lambda p: p["strict"])
    kinds = F.transform(strict, lambda p: p["kind"])
    counts = [F.size(F.array_remove(kinds, i)) for i in range(len(KINDS))]
    counts = [(F.size(kinds) - other).cast("long").alias(f"n_{k}") for other, k in zip(counts, KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_list(strict), 256).alias("base_sha256"), span_list(F.col("private")).alias("spans"))


def declared_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences each document declares, and the licence sentences no rule explains."""
    found = scan_licences(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", F.array_join("licences", ",").alias("licences"), F.size("sentences").cast("long").alias("n_sentences"),
        F.array_join("loose_ends", ",").alias("loose_ends"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labels of four fifths of the ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model of words and word pieces, learned
    from six sevenths of the ids. TOKENIZER_DIR names the folder of the vocabulary."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = subwords.train_text_model(docs.where(~held_out), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return subwords.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages: (doc_id, item_id, share of the item)."""
    return decontamination.find_copies(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = vector_search.whole_vectors(read_table(spark, folder, "embeddings"))
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and the one to keep."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that earlier ones have."""
    return substrings.remove_repeats(read_table(spark, folder, "documents")).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of the ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = languages.train_languages(docs.where(~held_out))
    return languages.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return ranked_search.search(docs, ranked_search.build_index(docs), read_table(spark, folder, "benchmark"))
