"""From raw documents to stored token ids: filters, deduplication, mixing and encoding.

Each stage takes ``(spark, docs, source_dir)`` and works on all that the one before it
kept.  ``docs`` has the columns of the ``documents`` table, and so has what a stage
returns, except for the last one.  Between stages the documents are written as Parquet
and read again, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm import decontamination, jaccard_join, mixing, quality_rules, token_store
from ridgeline.llm.lookups import without_ids
from ridgeline.llm.tokenizing import default_tokenizer
from ridgeline.sources.scratch import fresh_folder


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good_documents(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the lowest id of every group of near copies."""
    return jaccard_join.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents as often as a mix without low-quality and toxic text asks for.

    The mix is to hold as many tokens as the corpus is expected to have of clean text.  Rates
    start from a document's chance to be clean and rise until that is reached; a document
    whose rate rounds to no copy goes.  NULL and empty texts count as the classifier sees
    them, without words; a document with a NULL id stays.
    """
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    left_out = mixing.mix_to_weights(docs, labels, {"clean": 1.0, "low": 0.0, "toxic": 0.0}).where(F.round("rate") < 1)
    return without_ids(docs, left_out, "doc_id")


def store_token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write the token store and return every document's place in it: doc_id, start, n_tokens, ids_crc32."""
    path = fresh_folder(spark, "token-store")
    token_store.write_token_store(docs, path, default_tokenizer())
    return token_store.read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("mixing to target weights", mix_to_targets),
    ("token ids", store_token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_folder(spark, "corpus-" + name.replace(" ", "-").lower())
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
