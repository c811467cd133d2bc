"""The order-line fact: key resolution, insert-only merge and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload import schemas as S
from starload.operators import cleaning
from starload.session import tasks_for

# Largest calendar (in rows) that is broadcast to the fact join. A day-grain
# calendar of this size covers more than 270 years.
CALENDAR_BROADCAST_ROWS = 100_000
# Largest batch (in lines) whose order numbers are broadcast to the stored fact.
BATCH_BROADCAST_ROWS = 1_000_000
# Largest stored dimension (in rows) whose keys are broadcast to the lines of many batches.
DIMENSION_BROADCAST_ROWS = 1_000_000


def calendar_for_join(dates: DataFrame) -> DataFrame:
    """The date dimension, broadcast when its row count is within the bound."""
    if dates.count() <= CALENDAR_BROADCAST_ROWS:
        return F.broadcast(dates)
    return dates


def dimension_for_join(stored: DataFrame) -> DataFrame:
    """A stored dimension, broadcast when its row count is within the bound, so that the lines stay where they are."""
    if stored.count() <= DIMENSION_BROADCAST_ROWS:
        return F.broadcast(stored)
    return stored


def resolve_keys(typed: DataFrame, customers: DataFrame, products: DataFrame,
                 dates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace natural keys and the order date by dimension keys; ``keep`` names columns to keep.

    Inner joins: lines with no customer, product or calendar row drop out. A
    ProductID with two stored rows yields two fact lines. The customer and
    product joins are left to adaptive execution (broadcast when the runtime
    size allows, skew splitting otherwise); the calendar is broadcast after a
    size check.
    """
    cust = customers.select("CustomerID", "CustomerKey")
    prod = products.select("ProductID", "ProductKey")
    cal = calendar_for_join(dates.select("FullDate", "DateKEY"))
    joined = (typed.join(prod, "ProductID")
              .join(cust, "CustomerID")
              .join(cal, typed["OrderDate"] == cal["FullDate"]))
    kept = [typed.schema[c] for c in keep]
    return S.conform(joined.withColumn("OrderDateKey", F.col("DateKEY")), T.StructType(kept + S.FACT_SCHEMA.fields))


def new_fact_rows(target: DataFrame, resolved: DataFrame) -> DataFrame:
    """Resolved lines whose (OrderID, ProductKey) is not yet in the fact."""
    return resolved.join(target.select(*S.FACT_KEY), S.FACT_KEY, "left_anti")


def first_of_batches(resolved: DataFrame) -> DataFrame:
    """Of the resolved lines of many batches, those that the first batch to have each brings."""
    values = [c for c in resolved.columns if c not in S.FACT_KEY]
    return resolved.groupBy(*S.FACT_KEY).agg(F.min_by(F.struct(*values), "BatchID").alias("_row")).select(
        *S.FACT_KEY, *[F.col(f"_row.{c}").alias(c) for c in values]).select(resolved.columns)


def new_of_batches(target: DataFrame, typed: DataFrame, resolved: DataFrame, lines: int) -> DataFrame:
    """Of the resolved lines of many batches, those that the fact lacks, each from the first batch to have it.

    ``resolved`` comes from ``typed``, which was read from ``lines`` raw lines. In a large
    input only lines that several batches or the fact may have are exchanged; hashes of
    the keys tell which. The others are new as they are.
    """
    tasks = tasks_for(typed.sparkSession, lines)
    if not tasks:
        return new_fact_rows(lines_of_orders(target, typed), first_of_batches(resolved))
    line = F.xxhash64(*S.FACT_KEY)
    marks = cleaning.marks_of_repeated(target.select(line.alias("_line")).unionByName(resolved.select(line.alias("_line"))), tasks)
    several = new_fact_rows(cleaning.with_marks(target.select(*S.FACT_KEY), line, marks),
                            first_of_batches(cleaning.with_marks(resolved, line, marks)))
    return cleaning.with_marks(resolved, line, marks, marked=False).unionByName(several)


def lines_of_orders(target: DataFrame, typed: DataFrame) -> DataFrame:
    """Keys of the stored lines that belong to the batch's orders.

    A batch of bounded size is sent to the stored fact, which is then filtered
    where it lies; a larger one leaves the fact as it is.
    """
    stored = target.select(*S.FACT_KEY)
    if typed.count() > BATCH_BROADCAST_ROWS:
        return stored
    return stored.join(F.broadcast(typed.select("OrderID")), "OrderID", "left_semi")


def merge_facts(target: DataFrame, resolved: DataFrame) -> DataFrame:
    """Insert-only merge: stored lines keep their first values, new lines are added."""
    return S.conform(target, S.FACT_SCHEMA).unionByName(new_fact_rows(target, resolved))


def ignored_corrections(target: DataFrame, resolved: DataFrame) -> DataFrame:
    """Resolved lines already in the fact with other measures, which the merge discards."""
    stored = target.select(*S.FACT_KEY, *[F.col(m).alias("stored_" + m) for m in S.FACT_MEASURES])
    incoming = resolved.select(*S.FACT_KEY,
                               *[F.col(m).alias("incoming_" + m) for m in S.FACT_MEASURES])
    differs = F.lit(False)
    for m in S.FACT_MEASURES:
        differs = differs | ~F.col("stored_" + m).eqNullSafe(F.col("incoming_" + m))
    cols = [c for m in S.FACT_MEASURES for c in ("stored_" + m, "incoming_" + m)]
    return stored.join(incoming, S.FACT_KEY, "inner").filter(differs).select(*S.FACT_KEY, *cols)


def fact_preview(facts: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` fact rows by (OrderID, ProductKey); a distributed top-k."""
    return facts.orderBy(F.col("OrderID").asc_nulls_last(),
                         F.col("ProductKey").asc_nulls_last()).limit(n)


def fact_slice(facts: DataFrame, customer_key: int, first_key: int, last_key: int) -> DataFrame:
    """One customer's fact lines with first_key <= OrderDateKey <= last_key.

    Both predicates reach the Parquet scan, where row-group statistics and
    bloom filters of a clustered fact skip unrelated data.
    """
    return facts.filter((F.col("CustomerKey") == F.lit(customer_key))
                        & (F.col("OrderDateKey") >= F.lit(first_key))
                        & (F.col("OrderDateKey") <= F.lit(last_key)))

