"""Load pipelines: raw batch to typed staging and error log, then onto the star.

``raw_to_typed`` validates before anything is written and raises
:class:`~starload.operators.quality.CheckFailed` naming the offending columns.
``load_star`` composes the dimension merges, the calendar seed and the fact
merge as DataFrames; ``run_etl`` writes the outcome through a
:class:`~starload.sources.store.StarStore`, so a failed load leaves every
stored output as it was.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starload import schemas as S
from starload.operators import cleaning, dimensions, facts, quality
from starload.sources import tables
from starload.session import new_work_dir, sized_for, tasks_for
from starload.sources.store import (STATUS_LOADED, STATUS_REJECTED, Entry, StarStore, run_concurrently,
                                    write_clustered_fact, write_table)


@dataclass
class TypedBatch:
    """A validated batch: its typed rows and its error-log rows."""

    typed: DataFrame
    errors: DataFrame


@dataclass
class LoadResult:
    """A merged star plus what the merge did to each table."""

    star: S.Star
    new_facts: DataFrame
    customer_changes: DataFrame
    product_changes: DataFrame


def raw_to_typed(raw: DataFrame, run_ts: Column | None = None) -> TypedBatch:
    """Clean, type and deduplicate one batch; check it before anything is written.

    Raises CheckFailed when a typed row has a NULL ShipMode, CustomerName or
    ProductName or a value wider than its column.
    """
    typed = materialize(cleaning.raw_to_typed_rows(raw))
    quality.assert_loadable(typed)
    return TypedBatch(typed, quality.error_log(raw, run_ts))


def materialize(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and read them back, so later actions reuse them.

    A batch's typed rows feed the checks, staging, both dimension merges and
    the fact join; without this each of them would re-run the deduplication.
    Parquet takes a fraction of the space of a checkpoint, and each reader
    reads only the columns that it needs.
    """
    path = new_work_dir(df.sparkSession, "rows")
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_star(spark: SparkSession, typed: DataFrame, star: S.Star,
              start: str = S.CALENDAR_START, end: str = S.CALENDAR_END,
              materialized: bool = False, check: bool = True) -> LoadResult:
    """Merge one batch of typed lines onto ``star``: customers, products, calendar, facts.

    New dimension rows get their keys (materialised by a checkpoint) before the
    fact join. Dimension keys must stay unique and the new fact lines unique on
    (OrderID, ProductKey) with keys that match a dimension row, otherwise CheckFailed is raised.
    With ``check=False`` the caller checks instead, usually on the written
    tables through :func:`check_load` before committing them, which avoids
    computing the merge twice.
    """
    typed = typed.select(*S.TYPED_FIELDS)
    if not materialized:
        typed = materialize(typed)
    # The two dimension merges are independent and each runs a few small
    # eager jobs (next free key, key numbering); run them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        cust_future = pool.submit(dimensions.merge_customers_changes, star.customers, typed)
        prod_future = pool.submit(dimensions.merge_products_changes, star.products, typed)
        cust_changes, prod_changes = cust_future.result(), prod_future.result()
    customers = cust_changes.drop("_change")
    products = prod_changes.drop("_change")
    dates = dimensions.seed_calendar(spark, star.dates, start, end)
    resolved = facts.resolve_keys(typed, customers, products, dates)
    new_facts = facts.new_fact_rows(facts.lines_of_orders(star.facts, typed), resolved)
    merged = S.Star(customers, products, dates, star.facts.unionByName(new_facts))
    if check:
        check_load(merged, new_facts)
    return LoadResult(merged, new_facts, cust_changes, prod_changes)


def check_load(star: S.Star, new_facts: DataFrame) -> None:
    """Raise CheckFailed if a dimension key or a new fact key repeats, or a new fact key is unknown."""
    repeated = (quality.check_unique(star.customers, ["CustomerKey"], "customers")
                .unionByName(quality.check_unique(star.products, ["ProductKey"], "products"))
                .unionByName(quality.check_unique(new_facts, S.FACT_KEY, "facts"))
                .select(F.lit("repeated keys in ").alias("problem"), F.col("table_name").alias("name")))
    unknown = (quality.check_foreign_keys(new_facts, star.customers, star.products, star.dates)
               .select(F.lit("new fact rows match no dimension row by ").alias("problem"), F.col("key_name").alias("name")))
    found = repeated.union(unknown).distinct().orderBy("problem", "name").collect()
    if found:
        raise quality.CheckFailed("; ".join(r.problem + r.name for r in found), [r.name for r in found])


def stage_and_load(store: StarStore, raw: DataFrame, batch_id: int | None,
                   run_ts: Column | None = None,
                   start: str = S.CALENDAR_START, end: str = S.CALENDAR_END,
                   typed: DataFrame | None = None, source: str | None = None,
                   figures: dict[str, int] | None = None) -> Entry:
    """The whole load of one batch onto the store's current star; returns its entry.

    ``typed`` holds the batch's typed rows if they are already written and checked.
    """
    spark = store.spark
    staged = raw_to_typed(raw, run_ts) if typed is None else TypedBatch(typed, quality.error_log(raw, run_ts))
    previous = store.current()
    result = load_star(spark, staged.typed, store.read(previous), start, end, materialized=True,
                       check=False)
    return store.commit_load(batch_id, result.star, result.new_facts, previous,
                             staging=staged.typed, errors=staged.errors,
                             write_dates=previous is None or previous.dates is None,
                             verify=check_load, source=source, figures=figures)


def store_on_star_folder(spark: SparkSession, root: str, star_folder: str) -> StarStore:
    """A store whose base version is an existing star's Parquet tables (left untouched)."""
    store = StarStore(spark, root)
    if store.current() is None:
        store.register_base(tables.table_path(star_folder, "star_customers"),
                            tables.table_path(star_folder, "star_products"),
                            tables.table_path(star_folder, "star_facts"))
    return store


def run_etl(store: StarStore, raw: DataFrame, batch_id: int | None = None,
            run_ts: Column | None = None) -> DataFrame:
    """Load one batch and return the audit counts of the resulting star."""
    entry = stage_and_load(store, raw, batch_id, run_ts)
    return quality.load_audit(store.read(entry))


def batch_run_time(raw: DataFrame) -> Column:
    """A reproducible run time for replays: the batch's last arrival time."""
    return run_time_of(raw.agg(F.max("ArrivedAt")).first()[0])


def run_time_of(last_arrival) -> Column:
    return F.lit(last_arrival).cast("timestamp_ntz")


# Raw lines of one batch whose typed rows are written as one file.
LINES_IN_FILE = 200_000


def _write_by_batch(df: DataFrame, path: str) -> None:
    df.hint("rebalance", F.col("BatchID")).write.partitionBy("BatchID").parquet(path)


def incremental_batch_load(store: StarStore, feed: DataFrame) -> StarStore:
    """Load every batch that the store has neither loaded nor rejected, in BatchID order.

    A batch that fails the checks is recorded as rejected with its failing columns
    and changes nothing. Each loaded batch commits its own star version, so a stop
    at any point resumes with the batches that are left.
    """
    done = store.finished_batches()
    return load_waiting(store, feed.filter(~F.col("BatchID").isin(*done)) if done else feed)


def load_waiting(store: StarStore, raw: DataFrame, files: dict[int, str] | None = None) -> StarStore:
    """Load waiting batches, which arrive as one feed, in BatchID order with one pass over all.

    The result is that of loading them one after another: each has its own version,
    error log and new fact lines. But the work is that of one load, however many
    batches wait. Should the checks of the written tables find anything, the
    batches are loaded one by one, so that only those at fault are rejected.
    With ``files``, each batch is an export file, logged by its name; files without
    records count as loaded.
    """
    batches = quality.classify_errors(raw, keep=("BatchID", "ArrivedAt")).groupBy("BatchID").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count("Reason").alias("error_rows"), F.max("ArrivedAt").alias("arrived_at")).collect()
    with sized_for(sum(b.raw_rows for b in batches), store.spark):
        return _load_counted(store, raw, batches, files or {})


def _write_typed(raw: DataFrame, batches: list[Row], path: str) -> None:
    """Write the typed rows of all batches from the tasks that clean or rank them, without another exchange.

    Usually each batch has a folder. In a large input most rows stay in the task that
    read them, often with rows of many batches, so there BatchID is a plain column.
    """
    lines = sum(b.raw_rows for b in batches)
    if tasks_for(raw.sparkSession, lines):
        cleaning.raw_to_typed_rows(raw, by=("BatchID",), lines=lines).write.parquet(path)
    else:
        parts = -(-max((b.raw_rows for b in batches), default=1) // LINES_IN_FILE)
        cleaning.raw_to_typed_rows(raw, by=("BatchID",), parts=parts, lines=lines).write.partitionBy("BatchID").parquet(path)


def _load_counted(store: StarStore, raw: DataFrame, batches: list[Row], files: dict[int, str]) -> StarStore:
    """:func:`load_waiting` once the rows of each batch are counted."""
    spark, folder = store.spark, store.new_folder()
    _write_typed(raw, batches, f"{folder}/orders_typed")
    typed = spark.read.schema(S.with_batch(S.TYPED_SCHEMA)).parquet(f"{folder}/orders_typed")
    checked = {c.BatchID: c for c in quality.load_violations(typed, by=("BatchID",)).collect()}

    entries, failing = {}, set()
    for b in batches:
        check = checked.get(b.BatchID)
        entries[b.BatchID] = Entry(0, b.BatchID, STATUS_LOADED, figures={
            "raw_rows": b.raw_rows, "error_rows": b.error_rows, "typed_rows": check.typed_rows if check else 0})
        if check and check.problems:
            failing.add(b.BatchID)
            entries[b.BatchID].status, entries[b.BatchID].reason = STATUS_REJECTED, "failed checks: " + ", ".join(check.problems)
            entries[b.BatchID].failed = [f.asDict() for f in check.failed]
    for number, name in files.items():
        entry = entries.setdefault(number, Entry(0, None, STATUS_LOADED, figures={"raw_rows": 0, "error_rows": 0, "typed_rows": 0}))
        entry.batch_id, entry.source = None, name

    loading = [(b.BatchID, b.arrived_at) for b in batches if b.BatchID not in failing]
    if any(entry.status == STATUS_LOADED for entry in entries.values()):
        passed = F.broadcast(spark.createDataFrame(loading, "BatchID int, _loaded_at timestamp_ntz"))
        try:
            _load_together(store, raw.join(passed, "BatchID"), typed.join(F.broadcast(passed.select("BatchID")), "BatchID"), folder, entries)
        except quality.CheckFailed:
            return _load_one_by_one(store, raw, typed, dict(loading), entries)
    store.append_all([entries[number] for number in sorted(entries)])
    return store


def _load_together(store: StarStore, raw: DataFrame, typed: DataFrame, folder: str, entries: dict[int, Entry]) -> None:
    """Write the tables of all passed batches to ``folder`` and complete their entries."""
    spark, previous = store.spark, store.current()
    star = store.read(previous)
    repeated = quality.check_unique(star.customers, ["CustomerID"], "customers")
    if not repeated.isEmpty():
        raise quality.CheckFailed("repeated CustomerID in customers", ["customers"])
    by = ("BatchID",)

    def merge_dimension(name: str, target: DataFrame, rows: DataFrame, attrs: list[str]) -> None:
        """The merge reads the batches' rows several times, so they are written first."""
        write_table(rows, f"{folder}/{name}_rows")
        source = spark.read.schema(rows.schema).parquet(f"{folder}/{name}_rows")
        write_table(dimensions.merge_batches(target, source, f"{name.title()}ID", f"{name.title()}Key", attrs), f"{folder}/{name}_changes")

    with ThreadPoolExecutor(max_workers=3) as pool:
        jobs = [
            pool.submit(merge_dimension, "customer", star.customers, dimensions.one_per_customer(typed, by), S.CUSTOMER_ATTRS),
            pool.submit(merge_dimension, "product", star.products, dimensions.first_variant_per_product(typed, by), S.PRODUCT_ATTRS),
            pool.submit(lambda: _write_by_batch(quality.error_log(raw, F.col("_loaded_at"), by), f"{folder}/error_rows")),
        ]
        for job in jobs:
            job.result()

    last = max(entries)
    changed = store.read(Entry(0, None, STATUS_LOADED, customers=previous and previous.customers, products=previous and previous.products,
                               changes=[*(previous.changes if previous else []), (folder, last)]))
    dates_path = previous and previous.dates
    writes = [(write_table, changed.customers, f"{folder}/customers"), (write_table, changed.products, f"{folder}/products")]
    if not dates_path:
        dates_path = f"{folder}/dates"
        writes.append((write_table, S.conform(dimensions.seed_calendar(spark, star.dates), S.DATE_SCHEMA), dates_path))
    run_concurrently(writes)
    merged = store.read(Entry(0, None, STATUS_LOADED, customers=f"{folder}/customers", products=f"{folder}/products", dates=dates_path))

    resolved = facts.resolve_keys(typed, facts.dimension_for_join(merged.customers), facts.dimension_for_join(merged.products), merged.dates, by)
    new = facts.new_of_batches(star.facts, typed, resolved, sum(entry.figures["raw_rows"] for entry in entries.values()))
    write_clustered_fact(new, f"{folder}/facts_new", by)
    written = store.read_through(f"{folder}/facts_new", S.FACT_SCHEMA, last)
    check_load(S.Star(merged.customers, merged.products, merged.dates, written), written)
    added = {r.BatchID: r["count"] for r in written.groupBy("BatchID").count().collect()}

    segments = list(previous.facts) if previous else []
    loaded = [number for number in sorted(entries) if entries[number].status == STATUS_LOADED]
    for number in loaded:
        entry = entries[number]
        if number in added:
            segments = [*segments, f"{folder}/facts_new/BatchID={number}"]
        entry.facts, entry.part, entry.dates = segments, number, dates_path
        entry.figures["new_facts"] = added.get(number, 0)
        entry.staging, entry.errors, entry.new_facts = f"{folder}/orders_typed", f"{folder}/error_rows", f"{folder}/facts_new"
        if number == loaded[-1]:
            entry.customers, entry.products = f"{folder}/customers", f"{folder}/products"
        else:
            entry.customers, entry.products = previous and previous.customers, previous and previous.products
            entry.changes = [*(previous.changes if previous else []), (folder, number)]


def _load_one_by_one(store: StarStore, raw: DataFrame, typed: DataFrame, loading: dict, entries: dict[int, Entry]) -> StarStore:
    """Load the passed batches singly and reject those whose written tables fail the checks."""
    for number in sorted(entries):
        planned = entries[number]
        if planned.status == STATUS_LOADED:
            try:
                stage_and_load(store, tables.batch(raw, number), planned.batch_id, run_time_of(loading.get(number)),
                               typed=tables.batch(typed, number).select(*S.TYPED_FIELDS), source=planned.source, figures=planned.figures)
                continue
            except quality.CheckFailed as exc:
                planned.status, planned.reason = STATUS_REJECTED, str(exc)
        store.append_all([planned])
    return store
