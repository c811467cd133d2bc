"""Large inputs are dealt out to more tasks, with the results of small ones."""

from __future__ import annotations

import os
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from starload import schemas as S, session
from starload.operators import cleaning, facts
from starload.plans import audits, etl, mending
from starload.sources import tables
from starload.streaming import feed_stream


@pytest.fixture
def large(monkeypatch):
    """Makes every input count as large from when it is called."""
    def start():
        monkeypatch.setattr(session, "SMALL_INPUT", 0)
        monkeypatch.setattr(session, "LINES_IN_TASK", 150)
    return start


def same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("by", [(), ("BatchID",)])
def test_only_repeated_lines_are_exchanged(spark, large, by):
    feed = tables.read_feed(spark, data_dir("sf0.001"))
    expected = cleaning.raw_to_typed_rows(feed, by=by).localCheckpoint()
    large()
    found = cleaning.raw_to_typed_rows(feed, by=by)
    assert same(found, expected)
    # one side ranks the lines that may have several versions, the other keeps its rows where they are
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan and "Join LeftAnti" in plan


def test_tasks_that_rank_lines_grow_with_the_input(spark, large):
    cleaned = cleaning.clean_feed(tables.read_feed(spark, data_dir("sf0.001")))
    large()
    lines = cleaned.count()
    assert lines > 8 * 150 and cleaning.dedup_latest(cleaned).rdd.getNumPartitions() == -(-lines // 150)


def test_a_large_load_equals_a_small_one(spark, large, monkeypatch, tmp_path):
    folder = data_dir("sf0.001")
    feed = tables.read_feed(spark, folder)
    small = etl.incremental_batch_load(etl.store_on_star_folder(spark, f"{tmp_path}/small", folder), feed)
    settings = [spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")]
    traced = audits.reconcile_load(small, feed)
    large()
    big = etl.incremental_batch_load(etl.store_on_star_folder(spark, f"{tmp_path}/big", folder), feed)
    for name, table in small.read().tables().items():
        assert same(big.read().tables()[name], table), name
    for table, schema in (("staging", S.TYPED_SCHEMA), ("errors", S.ERROR_SCHEMA), ("new_facts", S.FACT_SCHEMA)):
        assert same(big.of_all_batches(table, schema), small.of_all_batches(table, schema)), table
    assert same(big.read_staging(), small.read_staging())
    assert same(audits.reconcile_load(big, feed), traced)
    repaired = mending.repair_rejects(big, feed)
    monkeypatch.undo()
    assert repaired.count() > 0 and same(repaired, mending.repair_rejects(small, feed))
    assert settings == [spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")]


def test_only_lines_that_may_be_known_are_exchanged_to_find_new_ones(spark, large):
    # fact lines made up for the test: the first two are stored or come twice, the third is new
    def lines(*rows):
        return S.conform(spark.createDataFrame(rows, "BatchID int, OrderID string, ProductKey bigint, Quantity int").select(
            "*", *[F.lit(1).alias(c) for c in S.FACT_FIELDS if c not in ("OrderID", "ProductKey", "Quantity")]), S.with_batch(S.FACT_SCHEMA))
    stored = lines((0, "O-1", 1, 1), (0, "O-0", 1, 1)).drop("BatchID")
    resolved = lines((1, "O-1", 1, 5), (3, "O-2", 1, 6), (2, "O-2", 1, 7), (3, "O-3", 1, 8), (3, "O-3", 2, 9))
    large()
    new = facts.new_of_batches(stored, resolved, resolved, 5)
    assert sorted((r.BatchID, r.OrderID, r.ProductKey, r.Quantity) for r in new.collect()) == [(2, "O-2", 1, 7), (3, "O-3", 1, 8), (3, "O-3", 2, 9)]
    # one side looks for known lines, the other keeps its rows where they are
    kept, known = (part.toString() for part in (new._jdf.queryExecution().optimizedPlan().children().apply(i) for i in (0, 1)))
    assert "min_by" not in kept.split("Join LeftAnti")[0] and "Join LeftSemi" in known and "min_by" in known


def test_a_large_stream_equals_a_small_one(spark, large, tmp_path):
    folder = data_dir("sf0.001")
    jobs = (feed_stream.stream_ingest_typed, feed_stream.stream_quarantine, feed_stream.stream_fact_append)
    small = [job(spark, folder, f"{tmp_path}/small{i}") for i, job in enumerate(jobs)]
    large()
    for i, job in enumerate(jobs):
        assert same(job(spark, folder, f"{tmp_path}/big{i}"), small[i]), job.__name__


def test_rows_kept_for_reuse_are_small_and_read_by_column(spark):
    typed = cleaning.raw_to_typed_rows(tables.read_feed(spark, data_dir("sf0.01")))
    kept = etl.materialize(typed)
    assert same(kept, typed)
    files = [unquote(urlparse(name).path) for name in kept.inputFiles()]
    assert files and sum(os.path.getsize(name) for name in files) < 100 * kept.count()
    assert "ReadSchema: struct<City:string>" in kept.select("City")._jdf.queryExecution().executedPlan().toString()
