"""Corpus jobs over the tables of one folder: ``(spark, folder) -> DataFrame``.

The folder holds ``documents.parquet`` and the other corpus tables. Each job
applies one operator to its whole table and returns a compact result, such as
digests of texts and spans, that two runs can be compared by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.decontamination import find_benchmark_items
from starload.llm.fill_in_middle import round_trip
from starload.llm.mixing import mix_sources
from starload.llm.near_dedup import near_duplicates
from starload.llm.packing import pack
from starload.llm.paragraph_dedup import shared_passages
from starload.llm.pii import KINDS, find_personal_data, learn_descriptions, of_kind
from starload.llm.source_audit import audit_sources
from starload.llm.token_counts import count_tokens, read_pieces
from starload.llm.topk import top_k
from starload.llm.toxicity import learn_toxicity, score_toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 80 % of their four-word shingles; the first of each group is kept."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=4)


def passages_in_several_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that two or more documents share, with the copy that can stay."""
    return shared_passages(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the documents is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = table(spark, folder, "documents").select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    weights = learn_toxicity(docs.where("not held_out"), table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, weights).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_tokens(table(spark, folder, "documents"), read_pieces())


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document belong to benchmark items, and to which."""
    found = find_benchmark_items(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.flatten("hits.items")))
    n_hit = F.aggregate("hits.n_words", F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, by inner product of rounded components."""
    def scaled(x: F.Column) -> F.Column:
        x = x.cast("double")
        return F.when(F.abs(x) < float("inf"), F.floor(256 * x))

    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.transform("embedding", scaled).alias("vector"))
    return top_k(vectors.where("id % 50 = 0"), vectors).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail addresses, IP addresses, card numbers and phone numbers."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, learn_descriptions(docs))

    def listed(spans: str) -> F.Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    counts = [F.size(of_kind("plain_spans", kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("plain_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the documents so that the sources' weights have nine tenths of the largest entropy."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", "copy", "weight", "place")


def middle_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite half of the documents for fill-in-the-middle training; digests prove that each text can be restored."""
    return round_trip(table(spark, folder, "documents"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each source."""
    return audit_sources(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of 1,024, similar documents side by side."""
    return pack(table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
