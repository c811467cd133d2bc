"""The corpus pipeline as a whole, on the smallest sample."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from starload.llm.decontamination import drop_contaminated
from starload.llm.toxicity import drop_toxic


def test_what_the_pipeline_returns_is_clean(spark):
    folder = data_dir("sf0.001")
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    found = corpus_pipeline.run(spark, folder)
    kept = found.select("doc_id").distinct()
    assert set(docs.columns) <= set(found.columns) and 0 < kept.count() < docs.count()
    assert kept.join(docs, "doc_id", "left_anti").isEmpty()
    assert found.where(F.col("text").rlike(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")).isEmpty()
    assert drop_contaminated(found.select(docs.columns), benchmark).count() == found.count()
    harmless = drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    assert kept.join(harmless, "doc_id", "left_anti").isEmpty()
