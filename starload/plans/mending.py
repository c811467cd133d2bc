"""Mending a loaded star: orders that its calendar or its parser kept out, and customers stored twice.

Each job commits a version of its own, which later loads build on, and commits
nothing if there is nothing to mend, so it can be run again at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import schemas as S
from starload.functions import text
from starload.operators import cleaning, dimensions, facts, quality
from starload.plans.audits import in_calendar
from starload.plans.etl import check_load, materialize
from starload.sources.store import STATUS_LOADED, StarStore, sized_by_fact

# The letters that are read alike in CustomerIDs.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def of_loaded_batches(store: StarStore, lines: DataFrame) -> DataFrame:
    """The lines of batches that the store has loaded."""
    loaded = [e.batch_id for e in store.entries() if e.status == STATUS_LOADED and e.batch_id is not None]
    return lines.where(F.col("BatchID").isin(loaded))


@sized_by_fact
def backfill_missed_orders(store: StarStore) -> DataFrame:
    """Add the typed lines of loaded batches that lie outside the default calendar; returns the new fact lines.

    The date dimension is extended without gaps to cover them. Lines that the fact
    has already keep their values; of several batches with one line, the first counts.
    """
    spark, star = store.spark, store.read()
    typed = of_loaded_batches(store, store.of_all_batches("staging", S.TYPED_SCHEMA))
    missed = materialize(typed.where(~in_calendar(F.col("OrderDate"))))
    first, last = missed.agg(F.min("OrderDate"), F.max("OrderDate")).first()
    if first is None:
        return spark.createDataFrame([], S.FACT_SCHEMA)
    every_date = dimensions.calendar(spark, min(str(first), S.CALENDAR_START), max(str(last), S.CALENDAR_END))
    resolved = facts.first_of_batches(facts.resolve_keys(missed, star.customers, star.products, every_date, ("BatchID",)))
    new = materialize(facts.new_fact_rows(facts.lines_of_orders(star.facts, missed), resolved).select(*S.FACT_FIELDS))
    if new.isEmpty():
        return new
    stored = dimensions.seed_calendar(spark, star.dates)
    ends = stored.select("DateKEY").union(new.select("OrderDateKey")).agg(F.min("DateKEY"), F.max("DateKEY")).first()
    added = every_date.where(F.col("DateKEY").between(*ends)).join(stored, "DateKEY", "left_anti")
    mended = S.Star(star.customers, star.products, stored.unionByName(added), new)
    check_load(mended, new)
    return store.extend(mended, new)


@sized_by_fact
def repair_rejects(store: StarStore, feed: DataFrame) -> DataFrame:
    """Add lines of loaded batches whose dates and numbers a more tolerant reading gives; returns these lines.

    Lines outside the default calendar or against the load checks are left out
    singly. Customers and products that the star lacks are added, stored ones stay
    as they are. Of several batches with one line, the first counts. Only lines whose
    keys the fact may lack are read again, with all their versions.
    """
    spark, star = store.spark, store.read()
    stored = star.facts.select(*S.FACT_KEY).join(star.products.select("ProductKey", "ProductID"), "ProductKey").select(*S.LINE_KEY)
    raw = of_loaded_batches(store, feed)
    keys = [text.trim_spaces(F.col(c)).alias(c) for c in S.LINE_KEY]
    lacking = raw.select(*keys).where(cleaning.has_line_key()).join(stored, S.LINE_KEY, "left_anti")
    lacking = cleaning.with_marks(raw, F.xxhash64(*keys), cleaning.marks_of(lacking.select(F.xxhash64(*S.LINE_KEY).alias("_line"))))
    typed = cleaning.raw_to_typed_rows(lacking, by=("BatchID",), tolerant=True, lines=raw.count())
    usable = typed.where(in_calendar(F.col("OrderDate")) & quality.passes_checks())
    values = [c for c in usable.columns if c not in S.LINE_KEY]
    lines = materialize(
        usable.join(stored, S.LINE_KEY, "left_anti").groupBy(*S.LINE_KEY)
        .agg(F.min_by(F.struct(*values), "BatchID").alias("_row")).select(*S.LINE_KEY, "_row.*"))
    if not lines.isEmpty():
        customers = dimensions.with_new_rows(star.customers, dimensions.one_per_customer(lines), "CustomerID", "CustomerKey")
        products = dimensions.with_new_rows(star.products, dimensions.first_variant_per_product(lines), "ProductID", "ProductKey")
        dates = dimensions.seed_calendar(spark, star.dates)
        new = materialize(facts.resolve_keys(lines, customers, products, dates))
        mended = S.Star(customers, products, dates, new)
        check_load(mended, new)
        store.extend(mended, new)
    return lines.select("BatchID", *S.LINE_KEY, "CustomerID", "OrderDate", "Sales", "Quantity", "Discount", "Profit")


@sized_by_fact
def unify_customers(store: StarStore) -> DataFrame:
    """Fold customers whose IDs differ only in the case of A to Z into the one with the smallest key.

    Returns the folded customers with the fact lines and sales that moved. The kept
    customer's attributes stay. A later batch may bring a folded ID again; then run
    this again.
    """
    star = store.read()
    customers = star.customers.select("CustomerKey", "CustomerID", F.translate("CustomerID", UPPER, LOWER).alias("_id"))
    kept = customers.groupBy("_id").agg(F.min("CustomerKey").alias("kept_CustomerKey"), F.min_by("CustomerID", "CustomerKey").alias("kept_CustomerID"))
    doubles = customers.join(kept, "_id").where(F.col("CustomerKey") != F.col("kept_CustomerKey")).drop("_id")
    bought = star.facts.groupBy("CustomerKey").agg(F.count("*").alias("_rows"), F.sum("Sales").alias("_sales"))
    folded = materialize(doubles.join(bought, "CustomerKey", "left").select(
        "CustomerKey", "CustomerID", "kept_CustomerKey", "kept_CustomerID", F.coalesce("_rows", F.lit(0)).alias("moved_rows"),
        F.coalesce("_sales", F.lit(0)).cast("decimal(20,2)").alias("moved_sales")))
    if not folded.isEmpty():
        store.fold_customers(folded)
    return folded
