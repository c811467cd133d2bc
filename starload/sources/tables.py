"""Reading the warehouse's Parquet tables and choosing delivery batches."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload import schemas as S
from starload.operators import cleaning, quality

FEED_SCHEMA = T.StructType(
    S.RAW_SCHEMA.fields
    + [T.StructField("BatchID", T.IntegerType()), T.StructField("ArrivedAt", T.TimestampNTZType())]
)
LINES_SCHEMA = T.StructType([
    T.StructField("FileName", T.StringType()),
    T.StructField("LineNo", T.LongType()),
    T.StructField("Line", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a warehouse folder."""
    return spark.read.parquet(table_path(folder, name))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order feed: 21 text fields plus BatchID and ArrivedAt."""
    return S.conform(read_table(spark, folder, "order_feed"), FEED_SCHEMA)


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """CSV export files as one row per text line."""
    return S.conform(read_table(spark, folder, "feed_lines"), LINES_SCHEMA)


def read_star(spark: SparkSession, folder: str) -> S.Star:
    """The star left by earlier loads. A folder without a date dimension gets an empty one."""
    customers = S.conform(read_table(spark, folder, "star_customers"), S.CUSTOMER_SCHEMA)
    products = S.conform(read_table(spark, folder, "star_products"), S.PRODUCT_SCHEMA)
    facts = S.conform(read_table(spark, folder, "star_facts"), S.FACT_SCHEMA)
    dates = spark.createDataFrame([], S.DATE_SCHEMA)
    return S.Star(customers, products, dates, facts)


def batch(feed: DataFrame, batch_id: int) -> DataFrame:
    """The rows of one delivery batch (the filter reaches the Parquet scan)."""
    return feed.filter(F.col("BatchID") == F.lit(batch_id))


def latest_batch(feed: DataFrame) -> int:
    """The most recent delivery batch."""
    return int(feed.agg(F.max("BatchID")).first()[0])


def batch_check_results(feed: DataFrame) -> DataFrame:
    """Per batch, the columns its typed rows would fail on (empty array: loadable).

    All batches are typed and checked in one pass: the dedup window is
    partitioned by BatchID and the checks are one grouped aggregation.
    """
    typed = cleaning.raw_to_typed_rows(feed, by=("BatchID",))
    checked = quality.load_violations(typed, by=("BatchID",))
    batches = feed.select("BatchID").distinct()
    return batches.join(checked, "BatchID", "left").select(
        "BatchID", F.coalesce("problems", F.array().cast("array<string>")).alias("problems"))


def newest_passing(rows: DataFrame, name: str, latest: Callable[[DataFrame], Any]) -> Any:
    """The last value of column ``name`` that ``latest`` accepts, or None.

    ``latest`` gets the rows of some values and returns the last good one or
    None. It is asked about the newest value first, then about twice as many
    older ones each time, so that usually few rows are read.
    """
    values = sorted((r[0] for r in rows.select(name).where(F.col(name).isNotNull()).distinct().collect()), reverse=True)
    start, count = 0, 1
    while start < len(values):
        found = latest(rows.filter(F.col(name).isin(*values[start:start + count])))
        if found is not None:
            return found
        start, count = start + count, 2 * count
    return None


def latest_loadable_batch(feed: DataFrame) -> int:
    """The most recent batch whose typed rows pass the NULL and width checks."""
    def latest(some: DataFrame) -> int | None:
        return batch_check_results(some).filter(F.size("problems") == 0).agg(F.max("BatchID")).first()[0]

    found = newest_passing(feed, "BatchID", latest)
    if found is None:
        raise quality.CheckFailed("no delivery batch passes the load checks")
    return found
