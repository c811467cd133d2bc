"""Work on loaded batches: taking over late corrections, and tracing every line to the fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload import schemas as S
from starload.functions.dates import date_key
from starload.operators import cleaning, quality
from starload.plans.etl import materialize
from starload.sources.store import STATUS_BASE, STATUS_LOADED, STATUS_MENDED, STATUS_REJECTED, StarStore, sized_by_fact


def in_calendar(date: Column) -> Column:
    """Whether the default calendar has the date."""
    return date.between(F.lit(S.CALENDAR_START).cast("date"), F.lit(S.CALENDAR_END).cast("date"))


def latest_values(feed: DataFrame, products: DataFrame) -> DataFrame:
    """The measures that each order line has in the last batch that holds it, by FACT_KEY, with that BatchID.

    Batches that fail the load checks and lines outside the calendar don't count.
    """
    typed = materialize(cleaning.raw_to_typed_rows(feed, by=("BatchID",)))
    failing = quality.load_violations(typed, by=("BatchID",)).where(F.size("problems") > 0)
    lines = (typed.where(in_calendar(F.col("OrderDate"))).join(failing, "BatchID", "left_anti")
             .withColumn("OrderDateKey", date_key(F.col("OrderDate"))))
    latest = lines.groupBy(*S.LINE_KEY).agg(F.max_by(F.struct("BatchID", *S.FACT_MEASURES), "BatchID").alias("_row"))
    return latest.join(products.select("ProductID", "ProductKey").distinct(), "ProductID").select(*S.FACT_KEY, "_row.*")


@sized_by_fact
def restate_facts(store: StarStore, feed: DataFrame) -> DataFrame:
    """Bring the stored fact up to date with corrections that the insert-only load ignored; returns it."""
    store.restate(latest_values(feed, store.read().products))
    return store.read().facts


def dimension_changes(store: StarStore, name: str) -> DataFrame:
    """The rows that each version of ``customers`` or ``products`` added or changed, with BatchID, in order of ``_load`` and BatchID.

    Batches loaded together left the rows that they changed. A batch loaded alone left
    whole dimensions; its changes are the rows that the dimension before it doesn't have.
    So did jobs that mend the star, whose versions have no batch.
    """
    spark, schema, layers, together, before = store.spark, S.STAR_SCHEMAS[name], [], {}, None
    for e in store.entries():
        if e.status == STATUS_BASE:
            layers.append((0, getattr(store.read(e), name).withColumn("BatchID", F.lit(None).cast("int"))))
        elif e.status == STATUS_LOADED and e.part is not None:
            folder = e.staging.rsplit("/", 1)[0]
            together[folder] = together.get(folder, (e.version, 0))[0], e.part
        elif e.status in (STATUS_LOADED, STATUS_MENDED):
            changed = getattr(store.read(e), name)
            if before is not None:
                changed = changed.exceptAll(getattr(store.read(before), name))
            layers.append((e.version, changed.withColumn("BatchID", F.lit(e.batch_id).cast("int"))))
        before = e if e.status in (STATUS_BASE, STATUS_LOADED, STATUS_MENDED) else before
    layers += [(first, store.read_through(f"{folder}/{name[:-1]}_changes", schema, last)) for folder, (first, last) in together.items()]
    rows = spark.createDataFrame([], S.with_batch(schema)).withColumn("_load", F.lit(0))
    for version, changed in layers:
        rows = rows.unionByName(changed.withColumn("_load", F.lit(version)))
    return rows


def customer_history(store: StarStore) -> DataFrame:
    """Every version of each customer's attributes, with the batches that began and ended it."""
    in_order = Window.partitionBy("CustomerKey").orderBy("_load", F.col("BatchID").asc_nulls_first())
    return dimension_changes(store, "customers").select("CustomerKey", F.row_number().over(in_order).alias("version"), "CustomerID", *S.CUSTOMER_ATTRS,
                       F.col("BatchID").alias("from_batch"), F.lead("BatchID").over(in_order).alias("to_batch"))


@sized_by_fact
def reconcile_load(store: StarStore, feed: DataFrame) -> DataFrame:
    """Per loaded or rejected batch, what became of its typed lines, with the sales involved.

    Raises CheckFailed if the fact that the last load stored hasn't the rows and
    sales of the first one, all lines that the batches added, and those that were
    mended or restated in between.
    """
    spark, entries = store.spark, store.entries()
    known = spark.createDataFrame([(e.batch_id, e.status == STATUS_REJECTED) for e in entries if e.batch_id is not None], "BatchID int, rejected boolean")
    products = store.read().products.select("ProductID", "ProductKey").distinct()
    added = store.of_all_batches("new_facts", S.FACT_SCHEMA).join(products, "ProductKey").groupBy("BatchID", *S.LINE_KEY).agg(
        F.count("*").alias("_rows"), F.sum("Sales").alias("_sales"))
    lines = (cleaning.raw_to_typed_rows(feed, by=("BatchID",)).select("BatchID", *S.LINE_KEY, "OrderDate", "Sales")
             .join(known, "BatchID").join(added, ["BatchID", *S.LINE_KEY], "left"))
    outcome = (F.when(F.col("rejected"), "batch rejected").when(F.col("_rows").isNotNull(), "inserted")
               .when(~in_calendar(F.col("OrderDate")), "outside calendar").otherwise("already loaded"))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(20,2)")

    traced = materialize(lines.groupBy("BatchID", outcome.alias("outcome")).agg(
        F.count("*").alias("line_count"), total("Sales").alias("line_sales"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("fact_rows"), total("_sales").alias("fact_sales")))

    stars = [e for e in entries if e.status in (STATUS_BASE, STATUS_LOADED)]
    first = stars[:1] if stars and stars[0].status == STATUS_BASE else []
    start = (store.read(first[0]).facts if first else spark.createDataFrame([], S.FACT_SCHEMA)).agg(F.count("*"), total("Sales")).first()
    more = traced.agg(F.coalesce(F.sum("fact_rows"), F.lit(0)), total("fact_sales")).first()
    stored = store.read(stars[-1]).facts.agg(F.count("*"), total("Sales")).first() if stars else start
    mended = [e for e in entries if stars and e.version < stars[-1].version]
    late = [spark.read.schema(S.FACT_SCHEMA).parquet(e.new_facts).select("Sales", F.lit(1).alias("_rows"))
            for e in mended if e.status == STATUS_MENDED and e.new_facts]
    late += [spark.read.parquet(e.restated).select((F.col("new_Sales") - F.col("old_Sales")).alias("Sales"), F.lit(0).alias("_rows"))
             for e in mended if e.restated]
    others = reduce(DataFrame.unionByName, late).agg(F.sum("_rows"), total("Sales")).first() if late else (0, 0)
    for name, before, new, other, now in zip(("rows", "sales"), start, more, others, stored):
        if before + new + (other or 0) != now:
            raise quality.CheckFailed(f"the fact has {now} {name}, but {before} before the loads and {new} of the batches", [name])
    return traced
