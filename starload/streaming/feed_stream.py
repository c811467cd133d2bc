"""Structured Streaming loads of the order feed.

The feed is read as a stream of Parquet files. The typed ingest keeps no state
between micro-batches: each writes its cleaned lines as they are. A reader takes
the best version of every order line (trimmed OrderID, ProductID) over all
micro-batches, ranked as in a batch load, so the result does not depend on how
arrivals are grouped, and late lines simply join the comparison.

Each epoch writes its own folder, overwritten if the epoch is replayed after a
failure; together with the query checkpoint this gives exactly-once results
across restarts. Running counts leave their aggregation in ``update`` mode in
the same way, and there a reader takes, per key, the row of the latest epoch.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload import schemas as S
from starload.operators import cleaning, quality
from starload.plans import etl
from starload.session import new_work_dir, sized_for
from starload.sources import tables
from starload.sources.store import StarStore, path_exists, read_small_files


def feed_source_path(folder: str) -> str:
    """A glob over the feed table that the file stream source can watch."""
    return f"{folder.rstrip('/')}/order_feed[.]parquet"


def read_feed_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream with its fixed schema."""
    reader = spark.readStream.schema(tables.FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def best_versions(spark: SparkSession, root: str, of: DataFrame | None = None) -> DataFrame:
    """Per trimmed (OrderID, ProductID), the best-ranked version that arrived; with ``of``, only for its lines."""
    stored = spark.read.parquet(f"{root}/versions")
    versions = stored.filter(cleaning.has_line_key())
    if of is not None:
        line = F.xxhash64(*S.LINE_KEY)
        versions = cleaning.with_marks(versions, line, cleaning.marks_of(of.select(line.alias("_line")))).join(of, S.LINE_KEY, "left_semi")
    return cleaning.dedup_latest(versions, ties=("BatchID",), lines=stored.count())


class ChangelogSink:
    """``foreachBatch`` target writing each epoch's rows to its own folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("_epoch", F.lit(epoch_id).cast("bigint")).write.mode(
            "overwrite").parquet(f"{self.root}/epoch={epoch_id:012d}")

    def latest(self, spark: SparkSession, keys: Sequence[str], schema) -> DataFrame:
        """Per key, the row written by the latest epoch (empty before the first)."""
        if not path_exists(spark, self.root):
            return spark.createDataFrame([], schema)
        log = spark.read.parquet(self.root)
        values = [c for c in log.columns if c not in (*keys, "_epoch", "epoch")]
        latest = log.groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col("_epoch")).alias("_row"))
        return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_ingest(raw_stream: DataFrame, root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the ingest of typed lines, the error log and the quarantine; returns the three queries.

    Rejected raw rows are appended to ``root/errors``, and valid rows that fail
    the NULL or width checks to ``root/quarantine``, each by a query with its own
    checkpoint (the file sink is exactly-once). With ``available_now=False`` the
    queries go on until they are stopped.
    """
    cleaned = cleaning.clean_feed(raw_stream, keep=("RawID", "BatchID"))
    sink = ChangelogSink(f"{root}/versions")
    failing = cleaned.filter(cleaning.valid_condition() & ~quality.passes_checks())
    writers = {
        "errors": quality.error_log(raw_stream).writeStream.format("parquet").option("path", f"{root}/errors"),
        "quarantine": failing.writeStream.format("parquet").option("path", f"{root}/quarantine"),
        "ingest": cleaned.writeStream.foreachBatch(sink),
    }
    queries = []
    for name, writer in writers.items():
        writer = writer.option("checkpointLocation", f"{root}/_checkpoints/{name}")
        queries.append((writer.trigger(availableNow=True) if available_now else writer).start())
    return queries


def ingest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current result of the ingest stream: valid winners that pass the checks."""
    if not path_exists(spark, f"{root}/versions"):
        return spark.createDataFrame([], S.TYPED_SCHEMA)
    return best_versions(spark, root).filter(cleaning.valid_condition() & quality.passes_checks()).select(*S.TYPED_FIELDS)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines that the ingest leaves out now: valid best versions that fail the checks.

    The quarantine table keeps every version that ever failed. Its lines are looked up
    among the best versions, so one that a better version has replaced is no longer listed.
    """
    held = spark.read.schema("OrderID string, ProductID string").parquet(f"{root}/quarantine")
    return best_versions(spark, root, of=held).filter(cleaning.valid_condition() & ~quality.passes_checks()).select(
        "RawID", "BatchID", *S.TYPED_FIELDS, quality.failing_columns().alias("failed_columns"))


def run_ingest(spark: SparkSession, source_path: str, root: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available at ``source_path`` and return the snapshot."""
    stream = read_feed_stream(spark, source_path, max_files_per_trigger)
    for query in start_ingest(stream, root):
        _run(query)
    return ingest_snapshot(spark, root)


def stream_ingest_typed(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed into deduplicated typed lines; returns the final result."""
    root = out_dir or new_work_dir(spark, "stream_ingest")
    return run_ingest(spark, feed_source_path(folder), root)


def stream_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed and list the valid lines left out for a missing name or an over-wide value."""
    root = out_dir or new_work_dir(spark, "stream_quarantine")
    run_ingest(spark, feed_source_path(folder), root)
    return quarantined_lines(spark, root)


def daily_sales(typed: DataFrame) -> DataFrame:
    """Line count, sales and profit per OrderDate."""
    return typed.groupBy("OrderDate").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("Sales").cast("decimal(20,2)").alias("total_sales"),
        F.sum("Profit").cast("decimal(20,2)").alias("total_profit"))


def stream_daily_sales(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Daily sales over the current deduplicated lines; corrections move their amounts."""
    root = out_dir or new_work_dir(spark, "stream_daily")
    return daily_sales(run_ingest(spark, feed_source_path(folder), root))


def reject_counts(raw_stream: DataFrame) -> DataFrame:
    """Running count of rejected rows per arrival day and reason."""
    classified = quality.classify_errors(raw_stream, keep=("ArrivedAt",))
    return (classified.filter(F.col("Reason").isNotNull())
            .groupBy(F.to_date("ArrivedAt").alias("arrival_date"), "Reason")
            .agg(F.count(F.lit(1)).alias("error_count")))


def stream_reject_counts(spark: SparkSession, folder: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream rejected-row counts per arrival day and reason; returns the final counts."""
    root = out_dir or new_work_dir(spark, "stream_rejects")
    stream = read_feed_stream(spark, feed_source_path(folder), max_files_per_trigger)
    sink = ChangelogSink(f"{root}/counts")
    query = (reject_counts(stream).writeStream.outputMode("update")
             .option("checkpointLocation", f"{root}/_checkpoints/counts")
             .foreachBatch(sink).trigger(availableNow=True).start())
    _run(query)
    return sink.latest(spark, ["arrival_date", "Reason"],
                       "arrival_date date, Reason string, error_count bigint").select(
        "arrival_date", "Reason", "error_count")


class StarAppender:
    """``foreachBatch`` target loading each micro-batch of raw lines onto a star store.

    Each epoch is one load. An epoch that this stream, told by the id in its
    checkpoint folder, already committed is skipped on replay; loads of batches
    and of other streams don't matter. Rows that would fail the NULL or width
    checks are left out instead of failing the stream.
    """

    def __init__(self, store: StarStore, checkpoint: str):
        self.store = store
        self.checkpoint = checkpoint

    def __call__(self, raw: DataFrame, epoch_id: int) -> None:
        stream = json.loads(read_small_files(raw.sparkSession, self.checkpoint, "metadata")[0])["id"]
        last = self.store.last_epoch(stream)
        if last is not None and epoch_id <= last:
            return
        lines = raw.count()
        with sized_for(lines, raw.sparkSession, self.store.spark):
            typed = etl.materialize(cleaning.raw_to_typed_rows(raw, lines=lines).filter(quality.passes_checks()))
            previous = self.store.current()
            result = etl.load_star(raw.sparkSession, typed, self.store.read(previous),
                                   materialized=True, check=False)
            self.store.commit_load(None, result.star, result.new_facts, previous, staging=typed,
                                   verify=etl.check_load, stream=stream, epoch=epoch_id,
                                   write_dates=previous is None or previous.dates is None)


def stream_fact_append(spark: SparkSession, folder: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw lines onto the stored star; returns the resulting fact table."""
    root = out_dir or new_work_dir(spark, "stream_append")
    store = etl.store_on_star_folder(spark, f"{root}/star", folder)
    stream = read_feed_stream(spark, feed_source_path(folder), max_files_per_trigger)
    checkpoint = f"{root}/_checkpoints/append"
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(StarAppender(store, checkpoint)).trigger(availableNow=True).start())
    _run(query)
    return store.read().facts
