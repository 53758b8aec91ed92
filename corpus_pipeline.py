"""From raw documents to training tokens, in stages that each write a table.

Toxic documents are dropped, one document of each group of near duplicates is kept,
documents that repeat benchmark items are dropped, personal data is replaced by
surrogates, and the remaining texts are encoded.

Every stage takes a table with ``doc_id`` and ``text``; all but the last return its columns, further ones included. Null, empty
and blank texts are kept by all stages: they are not toxic, repeat nothing and have no tokens. Rows that repeat an
id are kept or dropped together. An empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm import bpe, decontamination, near_duplicates, surrogates, toxicity
from laborlens.sources.workspace import work_path

TOXIC_FROM = 0.3  # score


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold; learned from ``labels``."""
    labels = (spark.read.parquet(f"{sf_dir}/labels.parquet")
              .filter(~toxicity.in_held_out_fold(F.col("doc_id"))))
    scored = toxicity.score(docs, toxicity.train(docs, labels), "_toxicity")
    return scored.filter(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    copies = near_duplicates.near_duplicate_groups(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no window of a benchmark item occurs."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    dirty = decontamination.benchmark_hits(docs, benchmark).select("doc_id").distinct()
    return docs.join(dirty, "doc_id", "left_anti")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and ``n_chars`` counted again."""
    return (surrogates.replace_personal_data(docs, surrogates.session_key(spark), "_replaced").drop("_replaced")
            .withColumn("n_chars", F.length("text").cast("long")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, without its text."""
    return (bpe.encode_texts(docs).withColumn("n_tokens", F.size("token_ids").cast("long"))
            .select("doc_id", "lang", "source", "n_chars", "n_tokens", "token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's table is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
