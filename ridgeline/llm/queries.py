"""The operators applied to the tables of a folder, with production settings.

Each function takes a session and the folder that holds ``documents``, ``labels``,
``benchmark``, ``pages`` and ``embeddings`` as Parquet, and returns the operator's whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm import (decontamination, html_text, line_dedup, mixing, nearest_neighbours,
                           quality_rules, sharding, token_counts, token_store)
from ridgeline.llm.tokenizing import default_tokenizer
from ridgeline.sources.scratch import fresh_folder


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text counts and the verdict of the learned quality rules for every document."""
    return quality_rules.judge_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, default_tokenizer()).withColumn("over_limit", F.col("n_tokens") > 512)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near equal bytes that keep equal texts together."""
    placed = sharding.assign_shards(_table(spark, source_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def stored_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's ids stand in a newly written token store, with their checksum as read back."""
    path = fresh_folder(spark, "token-store")
    token_store.write_token_store(_table(spark, source_dir, "documents"), path, default_tokenizer())
    return token_store.read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that more than 2% of its source's documents carry."""
    return line_dedup.drop_boilerplate(_table(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands word for word in the benchmark's items."""
    return decontamination.find_contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_pages(_table(spark, source_dir, "pages"))


def mixing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document enters a mix of 98% clean, 1% low-quality and 1% toxic words."""
    return mixing.mix_to_weights(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"),
                                 {"clean": 0.98, "low": 0.01, "toxic": 0.01})


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100, exactly."""
    vectors = _table(spark, source_dir, "embeddings")
    return nearest_neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)
