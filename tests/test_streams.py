"""Streams give the same result however the feed arrives."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from starload.operators import cleaning
from starload.sources import tables
from starload.streaming.feed_stream import quarantined_lines, run_ingest


def test_ingest_in_small_steps_with_a_restart_and_a_quarantined_row(spark, tmp_path):
    feed = tables.read_feed(spark, data_dir("sf0.001")).where("BatchID <= 8")
    # a line made up for the test: valid, but its customer has no name
    some = cleaning.raw_to_typed_rows(feed).select("OrderID", "ProductID").limit(1).first()
    nameless = (feed.where((F.trim("OrderID") == some.OrderID) & (F.trim("ProductID") == some.ProductID)).limit(1)
                .withColumn("OrderID", F.lit("MADE-UP-1")).withColumn("RawID", F.lit("999999999"))
                .withColumn("CustomerName", F.lit(None).cast("string")))
    source, root = f"{tmp_path}/feed", f"{tmp_path}/out"
    feed.where("BatchID % 2 = 0").unionByName(nameless).repartition(2).write.parquet(source)
    run_ingest(spark, source, root, max_files_per_trigger=1)
    feed.where("BatchID % 2 = 1").repartition(2).write.mode("append").parquet(source)
    found = run_ingest(spark, source, root, max_files_per_trigger=1)

    assert spark.read.parquet(f"{root}/versions").count() == feed.count() + nameless.count()
    whole = cleaning.raw_to_typed_rows(feed)
    passing = whole.where("ShipMode is not null and CustomerName is not null and ProductName is not null")
    assert found.count() > 0 and found.exceptAll(passing).isEmpty()
    assert found.where("OrderID = 'MADE-UP-1'").isEmpty()
    held = spark.read.parquet(f"{root}/quarantine")
    assert held.where("OrderID = 'MADE-UP-1'").count() == 1
    assert whole.exceptAll(found).join(held, ["OrderID", "ProductID"], "left_anti").isEmpty()

    assert [r.failed_columns for r in quarantined_lines(spark, root).where("OrderID = 'MADE-UP-1'").collect()] == [["CustomerName"]]
    # A later version of the line has a name, so the quarantine gives it back.
    nameless.withColumns({"CustomerName": F.lit("A. Buyer"), "RawID": F.lit("1")}).write.mode("append").parquet(source)
    found = run_ingest(spark, source, root)
    assert found.where("OrderID = 'MADE-UP-1'").count() == 1
    assert quarantined_lines(spark, root).where("OrderID = 'MADE-UP-1'").isEmpty()
