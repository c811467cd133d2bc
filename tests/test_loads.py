"""Loads replace, resume and check as they promise."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from starload import schemas as S
from starload.functions import numbers
from starload.operators.quality import CheckFailed
from starload.plans import etl, jobs
from starload.sources import tables
from starload.sources.store import StarStore, write_table
from starload.streaming.feed_stream import stream_fact_append


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_numbers_end_with_the_text(spark):
    texts = ["12", "12\n", "7\r", "-1,234.565", ".5", "1e2", "3.0", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select(numbers.to_money(F.col("t")), numbers.to_int(F.col("t"))).orderBy("i").collect()
    assert [r[0] for r in rows] == [Decimal("12.00"), None, None, Decimal("-1234.57"), Decimal("0.50"), None, Decimal("3.00"), None]
    assert [r[1] for r in rows] == [12, None, None, None, None, None, None, None]


def test_staging_and_error_log_are_replaced_together(spark, folder, tmp_path, monkeypatch):
    newest = tables.latest_loadable_batch(tables.read_feed(spark, folder))
    out = str(tmp_path)
    jobs.raw_to_typed(spark, folder, batch_id=newest - 1, out_dir=out)
    second = jobs.raw_to_typed(spark, folder, batch_id=newest, out_dir=out)
    alone = jobs.raw_to_typed(spark, folder, batch_id=newest)
    store = StarStore(spark, out)
    assert store.read_staging().exceptAll(alone).isEmpty() and alone.exceptAll(second).isEmpty()
    errors = store.read_errors().count()

    def fail(df, path):
        if path.endswith("error_rows"):
            raise OSError("disk full")
        write_table(df, path)

    monkeypatch.setattr("starload.sources.store.write_table", fail)
    with pytest.raises(OSError):
        jobs.raw_to_typed(spark, folder, batch_id=newest - 1, out_dir=out)
    assert store.read_staging().exceptAll(alone).isEmpty() and store.read_errors().count() == errors


def test_older_batches_load_after_a_newer_one_and_an_empty_log_file_blocks_nothing(spark, folder, tmp_path):
    store = etl.store_on_star_folder(spark, str(tmp_path), folder)
    feed = tables.read_feed(spark, folder)
    newest = tables.latest_loadable_batch(feed)
    etl.run_etl(store, tables.batch(feed, newest), newest)
    open(os.path.join(store.log_path, "000000003.json"), "w").close()
    few = feed.where(F.col("BatchID").between(newest - 1, newest))
    etl.incremental_batch_load(store, few)
    assert store.finished_batches() == {newest - 1, newest}
    assert [e.version for e in store.entries()] == [1, 2, 4]


def test_stream_adds_its_lines_to_a_store_with_batches(spark, folder, tmp_path):
    feed = tables.read_feed(spark, folder)
    newest = tables.latest_loadable_batch(feed)
    store = etl.store_on_star_folder(spark, f"{tmp_path}/star", folder)
    etl.run_etl(store, tables.batch(feed, newest), newest)
    before = store.read().facts.count()
    after = stream_fact_append(spark, folder, out_dir=str(tmp_path)).count()
    assert after > before
    assert stream_fact_append(spark, folder, out_dir=str(tmp_path)).count() == after


def test_unknown_fact_keys_stop_a_load(spark, folder):
    star = tables.read_star(spark, folder)
    dates = jobs.calendar_attributes(spark, folder)
    facts = star.facts.limit(5)
    etl.check_load(S.Star(star.customers, star.products, dates, facts), facts)
    with pytest.raises(CheckFailed, match="CustomerKey"):
        etl.check_load(S.Star(star.customers, star.products, dates, facts), facts.withColumn("CustomerKey", F.lit(-1).cast("long")))


def test_calendar_is_seeded_once(spark, folder, tmp_path):
    first = jobs.seed_calendar(spark, folder, out_dir=str(tmp_path)).collect()
    assert len(first) == 1457
    assert jobs.seed_calendar(spark, folder, out_dir=str(tmp_path)).collect() == first
