"""The stored table behind the sales and profit dashboard, kept current after every batch load.

The table is stored as versions of its rows: a row's figures after each batch that
changed them. Batches that wait are taken over together, from their new fact lines
and from the lines of products that moved to another category; the rest of the fact
is read only for other lines of the same orders, so that orders are counted once.
"""

from __future__ import annotations

from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload import schemas as S
from starload.operators import dimensions, reports
from starload.operators.facts import calendar_for_join
from starload.plans.audits import dimension_changes
from starload.plans.etl import materialize
from starload.sources.store import STAR_STATUSES, STATUS_LOADED, Entry, StarStore, empty_star, sized_by_fact

ROW = ["Year", "Quarter", "Month", "MonthName", "Category"]
FIGURES = {"total_sales": "decimal(20,2)", "total_profit": "decimal(20,2)", "total_quantity": "bigint", "order_count": "bigint"}
STORED = [*ROW, *FIGURES, "version", "last_batch"]


def _latest(rows: DataFrame) -> DataFrame:
    """The latest version of each row; rows that have no orders left are gone."""
    values = [c for c in STORED if c not in ROW]
    return rows.groupBy(*ROW).agg(F.max_by(F.struct(*values), "version").alias("_row")).select(*ROW, "_row.*").where("order_count > 0")


def read_dashboard(store: StarStore, version: int | None = None) -> DataFrame | None:
    """The stored table, by default the newest, or as it was after a version of the star; None if there is none."""
    stored = [e for e in store.entries() if e.dashboard and (version is None or e.covers >= version)]
    if not stored:
        return None
    rows = store.spark.read.parquet(stored[-1 if version is None else 0].dashboard)
    table = _latest(rows if version is None else rows.where(F.col("version") <= version))
    margin = reports.margin(F.col("total_sales"), F.col("total_profit"))
    return table.select(*ROW, *FIGURES, margin.alias("profit_margin"), "last_batch")


@sized_by_fact
def refresh_dashboard(store: StarStore) -> DataFrame | None:
    """Bring the stored table up to date with all versions of the star since the last refresh; returns it.

    ``last_batch`` is the last batch that created a row or changed its figures. After
    versions that no batch made, such as corrections, the table is filled anew and
    rows keep their ``last_batch``.
    """
    entries = store.entries()
    covered = max((e.covers for e in entries if e.dashboard), default=0)
    stars = [e for e in entries if e.status in STAR_STATUSES]
    waiting = [e for e in stars if e.version > covered]
    for are_batches, group in groupby(waiting, lambda e: e.status == STATUS_LOADED and e.batch_id is not None):
        versions = list(group)
        if are_batches:
            before = [e for e in stars if e.version < versions[0].version]
            rows = _after_batches(store, before[-1] if before else None, versions)
        else:
            rows = _filled(store, versions[-1])
        store.commit_dashboard(rows, versions[-1].version)
    return read_dashboard(store)


def _stored_rows(store: StarStore) -> DataFrame | None:
    stored = [e for e in store.entries() if e.dashboard]
    return _latest(store.spark.read.parquet(stored[-1].dashboard)) if stored else None


def _filled(store: StarStore, entry: Entry) -> DataFrame:
    """All rows computed from one version of the star."""
    star, old = store.read(entry), _stored_rows(store)
    new = reports.sales_profit_analysis(star.facts, star.products, dimensions.seed_calendar(store.spark, star.dates))
    new = new.select(*ROW, *FIGURES, F.lit(entry.version).alias("version"))
    if old is None:
        return new.withColumn("last_batch", F.lit(None).cast("int"))
    same = reduce(Column.__and__, [new[c].eqNullSafe(old[c]) for c in ROW])
    return new.join(old, same, "left").select(*[new[c] for c in STORED[:-1]], old["last_batch"])


def _after_batches(store: StarStore, before: Entry | None, batches: list[Entry]) -> DataFrame:
    """The stored rows, and their versions after each of these batches that changed them."""
    spark = store.spark
    star = store.read(before) if before else empty_star(spark)
    numbers = [e.batch_id for e in batches]
    known = F.broadcast(spark.createDataFrame([(e.batch_id, e.version) for e in batches], "BatchID int, version int"))

    def brought(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("BatchID").isin(numbers)).join(known, "BatchID")

    # From when until when each product was in each category.
    in_order = Window.partitionBy("ProductKey").orderBy("version")
    category = F.struct("Category")
    categories = (
        star.products.select("ProductKey", "Category", F.lit(0).alias("version"))
        .unionByName(brought(dimension_changes(store, "products")).select("ProductKey", "Category", "version"))
        .withColumn("_same", F.lag(category).over(in_order).eqNullSafe(category)).where(~F.col("_same"))
        .select("ProductKey", "Category", F.col("version").alias("_from"), F.lead("version").over(in_order).alias("_until")))
    categories = materialize(categories)

    values = ["OrderID", "OrderDateKey", "ProductKey", "Sales", "Profit", "Quantity"]
    new = brought(store.of_all_batches("new_facts", S.FACT_SCHEMA)).select(*values, "version")
    moved = star.facts.join(categories.where("_until IS NOT NULL").select("ProductKey"), "ProductKey", "left_semi")
    orders = new.select("OrderID").union(moved.select("OrderID")).distinct()
    lines = new.unionByName(star.facts.join(orders, "OrderID", "left_semi").select(*values, F.lit(0).alias("version")))

    # Each line enters a row of the table with one version and leaves it with another, if its product moves.
    calendar = calendar_for_join(store.read(batches[-1]).dates.select(F.col("DateKEY").alias("OrderDateKey"), *ROW[:-1]))
    steps = F.array(F.struct(F.greatest("version", "_from").alias("at"), F.lit(1).alias("sign")),
                    F.struct(F.col("_until").alias("at"), F.lit(-1).alias("sign")))
    events = (lines.join(categories, "ProductKey").where("_until IS NULL OR _until > version").join(calendar, "OrderDateKey")
              .withColumn("_step", F.explode(steps)).where("_step.at IS NOT NULL"))
    sign = F.col("_step.sign")
    per_order = events.groupBy("OrderID", *ROW, F.col("_step.at").alias("version")).agg(
        F.sum(sign).alias("_lines"), *[F.sum(sign * F.col(c)).alias(t) for c, t in zip(values[3:], FIGURES)])
    so_far = F.sum("_lines").over(Window.partitionBy("OrderID", *ROW).orderBy("version"))
    counted = per_order.withColumn("order_count", (so_far > 0).cast("int") - (so_far - F.col("_lines") > 0).cast("int"))
    changes = (counted.where("version > 0").groupBy(*ROW, "version").agg(*[F.sum(c).cast(t).alias(c) for c, t in FIGURES.items()])
               .where(" OR ".join(f"{c} <> 0" for c in FIGURES))
               .join(known.withColumnRenamed("BatchID", "last_batch"), "version").select(STORED))

    old = _stored_rows(store)
    rows = changes if old is None else changes.unionByName(old)
    running = Window.partitionBy(*ROW).orderBy("version")
    return rows.withColumns({c: F.sum(c).over(running).cast(t) for c, t in FIGURES.items()}).select(STORED)
