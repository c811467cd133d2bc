"""Customer, product and date dimensions: selection, change detection, merges.

Dimensions are Type 1: a stored row whose attributes differ from the batch
takes all of the batch's attributes (NULLs included) and keeps its surrogate
key; new natural keys are appended with dense keys after the current maximum;
nothing is ever deleted. NULL and empty text count as equal when detecting a
change.

Merges are joins, not row-by-row updates: the stored dimension is left-joined
to the batch's rows on the natural key, and new rows are a left anti join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload import schemas as S
from starload.functions import dates as date_fns
from starload.functions import text
from starload.operators.quality import CheckFailed
from starload.session import ensure_checkpoint_dir

CHANGE_INSERTED = "inserted"
CHANGE_UPDATED = "updated"
CHANGE_UNCHANGED = "unchanged"
CHANGE_TARGET_ONLY = "target_only"


def first_by_attributes(df: DataFrame, key: str, attrs: Sequence[str],
                        by: Sequence[str] = ()) -> DataFrame:
    """One whole row per ``by`` and ``key``: the first when ordered by ``attrs``, NULLs last.

    Attributes always come from a single row. ``row_number() == 1`` plans as a
    WindowGroupLimit applied before and after the shuffle, so a customer with a
    large share of the lines is reduced map-side.
    """
    w = Window.partitionBy(*by, key).orderBy(*[F.col(a).asc_nulls_last() for a in attrs])
    return (df.select(*by, key, *attrs)
            .withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def one_per_customer(typed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One attribute set per CustomerID (exact, case-sensitive), for each ``by`` group."""
    return first_by_attributes(typed, "CustomerID", S.CUSTOMER_ATTRS, by)


def distinct_products(typed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (ProductID, Category, SubCategory, ProductName), NULL equal to NULL."""
    return typed.select(*by, "ProductID", *S.PRODUCT_ATTRS).distinct()


def first_variant_per_product(typed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per ProductID, the first distinct attribute set by Category, SubCategory, ProductName."""
    return first_by_attributes(distinct_products(typed, by), "ProductID", S.PRODUCT_ATTRS, by)


def _differs(attrs: Sequence[str], left: str = "_t_", right: str = "_s_") -> list[Column]:
    return [text.null_as_empty(F.col(left + a)) != text.null_as_empty(F.col(right + a))
            for a in attrs]


def detect_changes(target: DataFrame, source: DataFrame, natural_key: str,
                   surrogate_key: str, attrs: Sequence[str]) -> DataFrame:
    """Stored rows whose attributes differ from the matching source row.

    Output: the surrogate key, the natural key and ``changed_columns``, the
    differing attribute names in schema order. NULL equals empty text;
    comparison is otherwise exact.
    """
    t = target.select(surrogate_key, natural_key, *[F.col(a).alias("_t_" + a) for a in attrs])
    s = source.select(natural_key, *[F.col(a).alias("_s_" + a) for a in attrs])
    flags = _differs(attrs)
    changed = F.filter(
        F.array(*[F.when(d, F.lit(a)) for a, d in zip(attrs, flags)]), lambda x: x.isNotNull())
    return (t.join(s, natural_key, "inner")
            .select(surrogate_key, natural_key, changed.alias("changed_columns"))
            .filter(F.size("changed_columns") > 0))


def assign_surrogate_keys(new: DataFrame, key: str, order_by: Sequence[str],
                          start_after: int, partitions: int | None = None) -> DataFrame:
    """Number ``new`` rows ``start_after + 1, + 2, ...`` in ``order_by`` order.

    Keys are dense and stable without a global single-task sort: rows are
    range-partitioned on the order, numbered within each partition, and the
    partition's offset (rows in earlier partitions) is added. The range bounds
    are sampled, so the numbered frame is checkpointed before the offsets are
    computed, which makes both agree even if tasks are retried.
    """
    spark = new.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_last() for c in order_by]
    numbered = (
        new.repartitionByRange(n, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_part", "_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(key, (F.lit(start_after) + F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))


def max_key(df: DataFrame, key: str) -> int:
    """Largest surrogate key of ``df``, 0 when it is empty."""
    v = df.agg(F.max(key)).first()[0]
    return int(v) if v is not None else 0


def merge_changes(target: DataFrame, source: DataFrame, natural_key: str,
                  surrogate_key: str, attrs: Sequence[str], schema,
                  new_order: Sequence[str] | None = None) -> DataFrame:
    """Type 1 merge of a source with one row per natural key, tagged by outcome.

    Output has the dimension's columns plus ``_change``: inserted, updated,
    unchanged or target_only. Stored keys never change.
    """
    t = target.select(surrogate_key, natural_key, *[F.col(a).alias("_t_" + a) for a in attrs])
    s = source.select(natural_key, F.lit(True).alias("_matched"),
                      *[F.col(a).alias("_s_" + a) for a in attrs])
    joined = t.join(s, natural_key, "left")
    changed = F.lit(False)
    for d in _differs(attrs):
        changed = changed | d
    is_update = F.col("_matched").isNotNull() & changed
    existing = joined.select(
        surrogate_key, natural_key,
        *[F.when(is_update, F.col("_s_" + a)).otherwise(F.col("_t_" + a)).alias(a) for a in attrs],
        F.when(is_update, F.lit(CHANGE_UPDATED))
        .when(F.col("_matched").isNotNull(), F.lit(CHANGE_UNCHANGED))
        .otherwise(F.lit(CHANGE_TARGET_ONLY)).alias("_change"),
    )
    new_rows = source.select(natural_key, *attrs).join(
        target.select(natural_key), natural_key, "left_anti")
    keyed = assign_surrogate_keys(new_rows, surrogate_key, new_order or [natural_key],
                                  max_key(target, surrogate_key))
    inserted = keyed.select(surrogate_key, natural_key, *attrs,
                            F.lit(CHANGE_INSERTED).alias("_change"))
    fields = [f.name for f in schema.fields]
    return existing.select(*fields, "_change").unionByName(inserted.select(*fields, "_change"))


def merge_batches(target: DataFrame, source: DataFrame, natural_key: str, surrogate_key: str,
                  attrs: Sequence[str]) -> DataFrame:
    """The rows that merging many batches one after another inserts or overwrites, with BatchID.

    ``source`` has at most one row per BatchID and natural key. All batches are
    merged at once: new keys are numbered by the first batch that has them, and a
    stored row changes with each batch whose attributes differ from those of the
    batch before that had the same key. That batch left the row with its own
    attributes or with equal ones, so comparing with it is comparing with the row.
    """
    first = source.groupBy(natural_key).agg(F.min("BatchID").alias("_first"))
    new = first.join(target.select(natural_key), natural_key, "left_anti")
    keyed = assign_surrogate_keys(new, surrogate_key, ["_first", natural_key], max_key(target, surrogate_key))
    stored = target.join(source.select(natural_key), natural_key, "left_semi")
    keys = stored.select(surrogate_key, natural_key).unionByName(keyed.select(surrogate_key, natural_key))
    fields = [surrogate_key, natural_key, *attrs, "BatchID"]
    versions = source.join(keys, natural_key).select(fields).unionByName(
        stored.withColumn("BatchID", F.lit(None).cast("int")).select(fields))
    text_of = F.struct(*[text.null_as_empty(F.col(a)).alias(a) for a in attrs])
    before = F.lag(text_of).over(Window.partitionBy(surrogate_key).orderBy(F.col("BatchID").asc_nulls_first()))
    return (versions.withColumn("_same", before.eqNullSafe(text_of))
            .where(F.col("BatchID").isNotNull() & ~F.col("_same")).select(fields))


def with_changes(target: DataFrame, changes: DataFrame, surrogate_key: str) -> DataFrame:
    """``target`` after the changes of :func:`merge_batches`."""
    values = [c for c in target.columns if c != surrogate_key]
    latest = changes.groupBy(surrogate_key).agg(F.max_by(F.struct(*values), "BatchID").alias("_row")).select(
        surrogate_key, *[F.col(f"_row.{c}").alias(c) for c in values])
    return target.join(latest, surrogate_key, "left_anti").unionByName(latest)


def with_new_rows(target: DataFrame, source: DataFrame, natural_key: str, surrogate_key: str) -> DataFrame:
    """``target`` and the rows of ``source`` whose natural key it lacks; stored rows stay as they are."""
    new = source.join(target.select(natural_key), natural_key, "left_anti")
    keyed = assign_surrogate_keys(new, surrogate_key, [natural_key], max_key(target, surrogate_key))
    return target.unionByName(keyed.select(target.columns))


def merge_customers_changes(target: DataFrame, typed: DataFrame) -> DataFrame:
    """Customer merge fed by :func:`one_per_customer`, tagged by outcome."""
    return merge_changes(target, one_per_customer(typed), "CustomerID", "CustomerKey",
                         S.CUSTOMER_ATTRS, S.CUSTOMER_SCHEMA)


def merge_customers(target: DataFrame, typed: DataFrame) -> DataFrame:
    """New customer dimension after a batch (Type 1, nothing deleted)."""
    return merge_customers_changes(target, typed).drop("_change")


def merge_products_changes(target: DataFrame, typed: DataFrame) -> DataFrame:
    """Product merge with the first variant per ProductID, tagged by outcome.

    A ProductID stored under several rows updates each differing row.
    """
    return merge_changes(target, first_variant_per_product(typed), "ProductID", "ProductKey",
                         S.PRODUCT_ATTRS, S.PRODUCT_SCHEMA)


def merge_products(target: DataFrame, typed: DataFrame) -> DataFrame:
    """New product dimension after a batch, one variant per ProductID."""
    return merge_products_changes(target, typed).drop("_change")


def merge_products_all_variants(target: DataFrame, typed: DataFrame) -> DataFrame:
    """Product merge where every distinct attribute set is a source row.

    Source rows match on ProductID alone. A stored row that two or more
    differing source rows match makes the merge fail with :class:`CheckFailed`
    before anything is written. Unstored source rows are all inserted, keyed in
    (ProductID, Category, SubCategory, ProductName) order, NULLs last.
    """
    attrs = S.PRODUCT_ATTRS
    source = distinct_products(typed)
    t = target.select("ProductKey", "ProductID", *[F.col(a).alias("_t_" + a) for a in attrs])
    s = source.select("ProductID", *[F.col(a).alias("_s_" + a) for a in attrs])
    differs = F.lit(False)
    for d in _differs(attrs):
        differs = differs | d
    per_row = t.join(s.withColumn("_s_present", F.lit(True)), "ProductID", "left").withColumn(
        "_hit", F.when(F.col("_s_present").isNotNull() & differs, F.lit(1)).otherwise(F.lit(0)))
    agg = per_row.groupBy("ProductKey", "ProductID", *["_t_" + a for a in attrs]).agg(
        F.sum("_hit").alias("_hits"),
        F.max(F.when(F.col("_hit") == 1, F.struct(*[F.col("_s_" + a).alias(a) for a in attrs])))
        .alias("_src"),
    )
    conflicts = agg.filter(F.col("_hits") >= 2).select("ProductKey")
    first = [str(r[0]) for r in conflicts.orderBy("ProductKey").limit(20).collect()]
    if first:
        raise CheckFailed(f"{conflicts.count()} stored products match several changed source rows, the first: "
                          + ", ".join(first), first)
    existing = agg.select(
        "ProductKey", "ProductID",
        *[F.when(F.col("_hits") == 1, F.col("_src")[a]).otherwise(F.col("_t_" + a)).alias(a)
          for a in attrs])
    new_rows = source.join(target.select("ProductID"), "ProductID", "left_anti")
    keyed = assign_surrogate_keys(new_rows, "ProductKey", ["ProductID", *attrs],
                                  max_key(target, "ProductKey"))
    fields = [f.name for f in S.PRODUCT_SCHEMA.fields]
    return existing.select(*fields).unionByName(keyed.select(*fields))


def date_spine(spark: SparkSession, start: str = S.CALENDAR_START,
               end: str = S.CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty if start > end."""
    d0, d1 = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    days = max((d1 - d0).days + 1, 0)
    return spark.range(days).select(
        F.date_add(F.lit(d0), F.col("id").cast("int")).alias("FullDate"))


def calendar_attributes(df: DataFrame, col: str = "FullDate") -> DataFrame:
    """Date dimension rows: DateKEY yyyyMMdd, day, month, full month name, quarter, year."""
    d = F.col(col)
    return df.select(
        date_fns.date_key(d).alias("DateKEY"),
        d.alias("FullDate"),
        F.dayofmonth(d).alias("Day"),
        F.month(d).alias("Month"),
        F.date_format(d, "MMMM").alias("MonthName"),
        F.quarter(d).alias("Quarter"),
        F.year(d).alias("Year"),
    )


def calendar(spark: SparkSession, start: str = S.CALENDAR_START,
             end: str = S.CALENDAR_END) -> DataFrame:
    """The date dimension of a range."""
    return calendar_attributes(date_spine(spark, start, end))


def seed_calendar(spark: SparkSession, stored: DataFrame | None,
                  start: str = S.CALENDAR_START, end: str = S.CALENDAR_END) -> DataFrame:
    """Fill the date dimension only when it is empty; never extend it."""
    if stored is not None and not stored.isEmpty():
        return stored
    return calendar(spark, start, end)
