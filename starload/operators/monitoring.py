"""Feed monitoring: duplicates, late lines, rejects and row accounting per batch.

These jobs read the whole feed and summarise it per delivery batch or per
order line. Each is a small number of aggregations; where a count is needed
per batch and per reason it comes from one grouped aggregation that is then
unpivoted, not from one scan per reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload import schemas as S
from starload.functions import dates as date_fns
from starload.functions import text
from starload.operators import cleaning, quality

REASONS = [cleaning.REASON_MISSING_KEYS, cleaning.REASON_BAD_DATES, cleaning.REASON_BAD_NUMERICS]


def repeated_raw_rows(feed: DataFrame) -> DataFrame:
    """Row contents that occur more than once, all columns compared, NULL equal NULL.

    Rows are compared by a SHA-256 digest of all columns, so only digests are
    exchanged. Each value goes into it after its length, NULL as a dash.
    """
    texts = [F.col(c).cast("string") for c in feed.columns]
    content = F.concat(*[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])
    digests = feed.select("RawID", "BatchID", F.unhex(F.sha2(content, 256)).alias("_digest"))
    return (digests.repartition("_digest").groupBy("RawID", "BatchID", "_digest").count().filter(F.col("count") > 1)
            .select("RawID", "BatchID", F.col("count").alias("copies")))


def cross_batch_duplicates(feed: DataFrame) -> DataFrame:
    """Order lines (trimmed OrderID, ProductID) delivered in two or more batches.

    Rows are dealt out by line and counted per (line, batch, quantity text). Only
    lines of several batches go on to the distinct counts, which copy each row.
    """
    oid, pid = text.trim_spaces(F.col("OrderID")), text.trim_spaces(F.col("ProductID"))
    line = Window.partitionBy("OrderID", "ProductID")
    per = (feed.filter(oid.isNotNull() & pid.isNotNull())
           .select(oid.alias("OrderID"), pid.alias("ProductID"), "BatchID", text.trim_spaces(F.col("Quantity")).alias("Quantity"))
           .repartition("OrderID", "ProductID")
           .groupBy("OrderID", "ProductID", "BatchID", "Quantity").count())
    several = per.withColumn("_several", F.min("BatchID").over(line) < F.max("BatchID").over(line)).filter("_several")
    return (several.groupBy("OrderID", "ProductID").agg(
        F.count_distinct("BatchID").alias("batch_count"),
        F.min("BatchID").alias("first_batch"),
        F.max("BatchID").alias("last_batch"),
        F.sum("count").alias("row_count"),
        F.count_distinct("Quantity").alias("quantity_variants"))
        .filter(F.col("batch_count") >= 2))


def late_lines_by_batch(feed: DataFrame, lag_days: int = 30) -> DataFrame:
    """Per batch: rows, rows with a parseable OrderDate, late rows and the largest lag."""
    od = date_fns.parse_mixed_date(text.trim_spaces(F.col("OrderDate")))
    lag = F.datediff(F.to_date(F.col("ArrivedAt")), od)
    return feed.groupBy("BatchID").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(od).alias("dated_rows"),
        F.count_if(lag >= lag_days).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"))


def error_summary(feed: DataFrame) -> DataFrame:
    """Rejected rows per batch and reason, with the batch's row count and share."""
    classified = quality.classify_errors(feed, keep=("BatchID",))
    wide = classified.groupBy("BatchID").agg(
        F.count(F.lit(1)).alias("batch_rows"),
        *[F.count_if(F.col("Reason") == F.lit(r)).alias(r) for r in REASONS])
    long = wide.unpivot(["BatchID", "batch_rows"], [f"`{r}`" for r in REASONS],
                        "Reason", "error_count")
    return long.filter(F.col("error_count") > 0).select(
        "BatchID", "Reason", "error_count", "batch_rows",
        (F.col("error_count") / F.col("batch_rows")).cast("double").alias("error_share"))


def row_conservation(feed: DataFrame) -> DataFrame:
    """Per batch: raw rows = typed rows + rejected rows + valid rows lost to dedup.

    Valid losers are counted as valid rows minus typed rows: every typed row is
    the valid winner of its group, and every other valid row is lost.
    """
    classified = quality.classify_errors(feed, keep=("BatchID",))
    counts = classified.groupBy("BatchID").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count("Reason").alias("error_rows"),
        F.count_if(F.col("Reason").isNull()).alias("_valid"))
    typed = (cleaning.raw_to_typed_rows(feed, by=("BatchID",))
             .groupBy("BatchID").agg(F.count(F.lit(1)).alias("typed_rows")))
    return counts.join(typed, "BatchID", "left").select(
        "BatchID", "raw_rows", F.coalesce("typed_rows", F.lit(0)).alias("typed_rows"),
        "error_rows", (F.col("_valid") - F.coalesce("typed_rows", F.lit(0))).alias("valid_losers"))


def product_variants(feed: DataFrame) -> DataFrame:
    """ProductIDs seen under two or more cleaned attribute sets, valid or not."""
    cleaned = cleaning.clean_feed(feed, keep=())
    per = (cleaned.filter(F.col("ProductID").isNotNull())
           .groupBy("ProductID", *S.PRODUCT_ATTRS).count())
    return (per.groupBy("ProductID").agg(F.count(F.lit(1)).alias("variant_count"),
                                         F.sum("count").alias("line_count"))
            .filter(F.col("variant_count") >= 2))


def calendar_misses(typed: DataFrame, start: str = S.CALENDAR_START,
                    end: str = S.CALENDAR_END) -> DataFrame:
    """Typed lines whose OrderDate lies outside the calendar, so they miss the fact."""
    d0, d1 = F.lit(start).cast("date"), F.lit(end).cast("date")
    return typed.filter((F.col("OrderDate") < d0) | (F.col("OrderDate") > d1))


def misread_dates(feed: DataFrame) -> DataFrame:
    """Raw rows ordered after they were shipped, unless their order date is read day first.

    Such a date was probably written day first and read month first.
    """
    written = text.trim_spaces(F.col("OrderDate"))
    day_first = F.when(written.rlike(date_fns.DATE_LAYOUTS[2][0]), F.try_to_date(written, date_fns.DATE_LAYOUTS[2][1]))
    return feed.select(
        "RawID", "BatchID", date_fns.parse_mixed_date(written).alias("OrderDate"),
        date_fns.parse_mixed_date(text.trim_spaces(F.col("ShipDate"))).alias("ShipDate"), day_first.alias("day_first_date"),
    ).where("OrderDate > ShipDate and day_first_date <= ShipDate")
