"""Prepares a corpus for training: filters, deduplicates, cleans and mixes its documents.

Each stage takes (spark, docs, folder), where the folder holds the tables that
a stage needs besides the documents, and returns a DataFrame. Every stage but
the last returns the columns of the documents it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.llm.decontamination import drop_contaminated
from starload.llm.mixing import mix_sources
from starload.llm.near_dedup import drop_near_duplicates
from starload.llm.pii import redact
from starload.llm.toxicity import drop_toxic
from starload.session import new_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a classifier trained on the labelled ones calls toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold passages of benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by marks."""
    return redact(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw the documents by source weights; sort by ``place`` for the order of training."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("personal_data", redact_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{work}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
