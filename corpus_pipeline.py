"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, folder), where ``folder`` holds the labels and the
benchmark, and returns the documents it keeps. Every row is judged by itself, also where
ids are missing or repeated. ``run`` applies all stages to a folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.decontamination import find_copies
from shopledger.llm.mixing import mix_sources
from shopledger.llm.near_duplicates import near_duplicate_groups
from shopledger.llm.private_data import find_private_data, redact
from shopledger.llm.quality import score_quality, train_quality
from shopledger.session import scratch_path
from shopledger.sources.tables import read_table

LEAST_QUALITY = 0.3


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column already."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def drop_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose quality score is below ``LEAST_QUALITY``."""
    model = train_quality(docs, read_table(spark, folder, "labels"))
    score = _free_name(docs, "score")
    return score_quality(docs, model, score).where(F.col(score) >= LEAST_QUALITY).select(*docs.columns)


def _with_row_keys(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for each row, written so that it stays the same, and
    the name of its column."""
    path, key = scratch_path(spark, "keyed"), _free_name(docs, "row_key")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), key


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that with the smallest id."""
    rows, key = _with_row_keys(spark, docs)
    keyed = rows.select(F.col(key).alias("row_key"), "doc_id", "text")
    groups = near_duplicate_groups(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    later = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row_key"), "component_id").checkpoint()
    members = later.union(later.select("component_id", "component_id").distinct())
    members = members.join(keyed.select("row_key", "doc_id"), "row_key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = members.groupBy("component_id").agg(F.min_by("row_key", order).alias("row_key"))
    copies = members.select("row_key").join(kept, "row_key", "left_anti").withColumnRenamed("row_key", key)
    return rows.join(copies, key, "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold at least half of a benchmark item."""
    rows, key = _with_row_keys(spark, docs)
    texts = rows.select(F.col(key).alias("doc_id"), "text")
    leaks = find_copies(texts, read_table(spark, folder, "benchmark")).select(F.col("doc_id").alias(key)).distinct()
    return rows.join(leaks, key, "left_anti").select(*docs.columns)


def hide_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    # other columns wait in one of their own, out of the way of those that the search adds
    clean = redact(find_private_data(docs.select(F.struct("*").alias("row"), "text")))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the mix with their size, their source's size and target, and the number
    of copies each gets; these replace columns of the same names."""
    added = ["size", "source_size", "target", "copies"]
    mixed = mix_sources(docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")).where("copies > 0")
    return mixed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], *added)


STAGES = [
    ("quality", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("private_data", hide_private_data),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``, writing each one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
