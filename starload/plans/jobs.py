"""Runnable jobs over a warehouse folder: ``job(spark, folder) -> DataFrame``.

A warehouse folder holds the Parquet tables ``order_feed`` (raw order lines
with BatchID and ArrivedAt), ``feed_lines`` (CSV export files, one row per
line) and the star left by earlier loads (``star_customers``,
``star_products``, ``star_facts``). Every job reads whole tables.

Jobs that act on one delivery batch take ``batch_id``; by default they use
the most recent batch, and jobs that load a batch use the most recent batch
that passes the load checks. Jobs that write put their outputs in a fresh
folder under the session's shared checkpoint location, unless ``out_dir``
is given; stored inputs are never modified.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas as S
from starload.functions.dates import date_key
from starload.operators import cleaning, dimensions, facts, monitoring, quality, reports
from starload.plans import audits, dashboard, etl, mending
from starload.session import new_work_dir
from starload.sources import csv_lines, store as store_mod, tables

# Customer and order-date range looked up by the fact slice job.
SLICE_CUSTOMER_KEY = 1
SLICE_FIRST_DATE_KEY = 20150101
SLICE_LAST_DATE_KEY = 20161231


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_feed(spark, folder)


def _star(spark: SparkSession, folder: str) -> S.Star:
    star = tables.read_star(spark, folder)
    return S.Star(star.customers, star.products,
                  dimensions.seed_calendar(spark, star.dates), star.facts)


def _latest(feed: DataFrame, batch_id: int | None) -> int:
    return tables.latest_batch(feed) if batch_id is None else batch_id


def _loadable(feed: DataFrame, batch_id: int | None) -> int:
    return tables.latest_loadable_batch(feed) if batch_id is None else batch_id


def _typed_batch(spark: SparkSession, folder: str, batch_id: int | None) -> DataFrame:
    """Validated typed rows of a loadable batch."""
    feed = _feed(spark, folder)
    raw = tables.batch(feed, _loadable(feed, batch_id))
    return etl.raw_to_typed(raw).typed


# ---------------------------------------------------------------- cleaning rules

def trim_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with its sixteen text and date fields trimmed."""
    return cleaning.trim_columns(_feed(spark, folder)).select("RawID", *S.TRIMMED_FIELDS)


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with empty optional attributes turned into NULL."""
    return cleaning.blank_to_null(_feed(spark, folder)).select("RawID", *S.BLANKABLE_FIELDS)


def truncate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with names cut to their declared widths."""
    return cleaning.truncate_columns(_feed(spark, folder)).select(
        "RawID", "CustomerName", "ProductName")


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with its order and ship dates typed."""
    return cleaning.normalize_dates(_feed(spark, folder)).select("RawID", "OrderDate", "ShipDate")


def type_money(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with Sales and Profit as two-decimal amounts."""
    return cleaning.type_money(_feed(spark, folder)).select("RawID", "Sales", "Profit")


def type_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with Quantity as INT and Discount as DECIMAL(5,2)."""
    return cleaning.type_numbers(_feed(spark, folder)).select("RawID", "Quantity", "Discount")


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with a missing country defaulted."""
    return cleaning.fill_defaults(_feed(spark, folder)).select("RawID", "Country")


def normalize_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with percentage discounts rescaled."""
    typed = cleaning.type_numbers(_feed(spark, folder))
    return cleaning.normalize_discount(typed).select("RawID", "Discount")


def require_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned feed rows whose keys, dates and measures are all present."""
    cleaned = cleaning.clean_feed(_feed(spark, folder))
    return cleaning.require_fields(cleaned)


def classify_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with its first rejection reason, or NULL."""
    return quality.classify_errors(_feed(spark, folder))


def serialize_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row packed into the error log's pipe-separated text."""
    return _feed(spark, folder).select("RawID", quality.serialize_raw().alias("RAWROW"))


# ---------------------------------------------------------------- one batch

def dedup_latest(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """The winning version of each order line of a batch, before validation."""
    feed = _feed(spark, folder)
    cleaned = cleaning.clean_feed(tables.batch(feed, _latest(feed, batch_id)))
    return cleaning.dedup_latest(cleaned)


def dedup_losers(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Valid rows of a batch that the deduplication drops."""
    feed = _feed(spark, folder)
    return quality.dedup_losers(tables.batch(feed, _latest(feed, batch_id)))


def check_not_null(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """NULL counts of the NOT NULL columns in a batch's typed rows."""
    feed = _feed(spark, folder)
    typed = cleaning.raw_to_typed_rows(tables.batch(feed, _latest(feed, batch_id)))
    return quality.check_not_null(typed)


def check_lengths(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Over-wide value counts of a batch's typed rows, per width-limited column."""
    feed = _feed(spark, folder)
    typed = cleaning.raw_to_typed_rows(tables.batch(feed, _latest(feed, batch_id)))
    return quality.check_lengths(typed)


def raw_to_typed(spark: SparkSession, folder: str, batch_id: int | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Load a batch into typed staging and its error log; returns staging as stored."""
    feed = _feed(spark, folder)
    raw = tables.batch(feed, _loadable(feed, batch_id))
    staged = etl.raw_to_typed(raw, etl.batch_run_time(raw))
    store = store_mod.StarStore(spark, out_dir or new_work_dir(spark, "raw_to_typed"))
    store.commit_staging(batch_id, staged.typed, staged.errors)
    return store.read_staging()


def error_log(spark: SparkSession, folder: str, batch_id: int | None = None,
              out_dir: str | None = None) -> DataFrame:
    """Write a loadable batch's error log (stamped with its last arrival) and read it back."""
    feed = _feed(spark, folder)
    raw = tables.batch(feed, _loadable(feed, batch_id))
    staged = etl.raw_to_typed(raw, etl.batch_run_time(raw))
    store = store_mod.StarStore(spark, out_dir or new_work_dir(spark, "error_log"))
    store.commit_staging(batch_id, errors=staged.errors)
    return store.read_errors()


def staging_refresh(spark: SparkSession, folder: str, batch_id: int | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Replace the staging table with a batch's typed rows and read it back."""
    typed = _typed_batch(spark, folder, batch_id)
    return store_mod.staging_refresh(spark, typed, out_dir or new_work_dir(spark, "staging"))


def _stored(spark: SparkSession, df: DataFrame, schema, name: str, out_dir: str | None) -> DataFrame:
    """Write a merged table to a fresh folder and read it back."""
    path = f"{out_dir or new_work_dir(spark, 'merge')}/{name}-{uuid.uuid4().hex[:8]}"
    store_mod.write_table(S.conform(df, schema), path)
    return spark.read.schema(schema).parquet(path)


def one_per_customer(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """One attribute set per customer of a batch."""
    return dimensions.one_per_customer(_typed_batch(spark, folder, batch_id))


def distinct_products(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Distinct product attribute sets of a batch."""
    return dimensions.distinct_products(_typed_batch(spark, folder, batch_id))


def detect_changes(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Stored customers whose attributes differ in a batch."""
    typed = _typed_batch(spark, folder, batch_id)
    star = _star(spark, folder)
    return dimensions.detect_changes(star.customers, dimensions.one_per_customer(typed),
                                     "CustomerID", "CustomerKey", S.CUSTOMER_ATTRS)


def detect_product_changes(spark: SparkSession, folder: str,
                           batch_id: int | None = None) -> DataFrame:
    """Stored product rows that differ from a batch's first variant of the product."""
    typed = _typed_batch(spark, folder, batch_id)
    star = _star(spark, folder)
    return dimensions.detect_changes(star.products, dimensions.first_variant_per_product(typed),
                                     "ProductID", "ProductKey", S.PRODUCT_ATTRS)


def assign_surrogate_keys(spark: SparkSession, folder: str,
                          batch_id: int | None = None) -> DataFrame:
    """Keys for a batch's new customers, after the largest stored key."""
    typed = _typed_batch(spark, folder, batch_id)
    star = _star(spark, folder)
    new = dimensions.one_per_customer(typed).select("CustomerID").join(
        star.customers.select("CustomerID"), "CustomerID", "left_anti")
    keyed = dimensions.assign_surrogate_keys(new, "CustomerKey", ["CustomerID"],
                                             dimensions.max_key(star.customers, "CustomerKey"))
    return keyed.select("CustomerID", "CustomerKey")


def merge_customers(spark: SparkSession, folder: str, batch_id: int | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Merge a batch into the customer dimension; returns the new dimension as stored."""
    typed = _typed_batch(spark, folder, batch_id)
    merged = dimensions.merge_customers(_star(spark, folder).customers, typed)
    return _stored(spark, merged, S.CUSTOMER_SCHEMA, "customers", out_dir)


def merge_products(spark: SparkSession, folder: str, batch_id: int | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Merge a batch, one variant per product, into the product dimension; returns it as stored."""
    typed = _typed_batch(spark, folder, batch_id)
    merged = dimensions.merge_products(_star(spark, folder).products, typed)
    return _stored(spark, merged, S.PRODUCT_SCHEMA, "products", out_dir)


def merge_products_all_variants(spark: SparkSession, folder: str,
                                batch_id: int | None = None) -> DataFrame:
    """The product dimension after merging every attribute set of a batch."""
    typed = _typed_batch(spark, folder, batch_id)
    return dimensions.merge_products_all_variants(_star(spark, folder).products, typed)


def _merged(spark: SparkSession, folder: str, batch_id: int | None) -> tuple[DataFrame, S.Star,
                                                                              etl.LoadResult]:
    typed = _typed_batch(spark, folder, batch_id)
    star = _star(spark, folder)
    return typed, star, etl.load_star(spark, typed, star, materialized=True)


def resolve_keys(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """A batch's lines with dimension keys, against the stored dimensions."""
    typed = _typed_batch(spark, folder, batch_id)
    star = _star(spark, folder)
    return facts.resolve_keys(typed, star.customers, star.products, star.dates)


def merge_facts(spark: SparkSession, folder: str, batch_id: int | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Append a batch's new lines to the fact table; returns the table with the lines as stored."""
    _, star, result = _merged(spark, folder, batch_id)
    new = _stored(spark, result.new_facts, S.FACT_SCHEMA, "facts_new", out_dir)
    return star.facts.unionByName(new)


def ignored_corrections(spark: SparkSession, folder: str,
                        batch_id: int | None = None) -> DataFrame:
    """A batch's lines already in the fact with other values."""
    typed, star, result = _merged(spark, folder, batch_id)
    resolved = facts.resolve_keys(typed, result.star.customers, result.star.products,
                                  result.star.dates)
    return facts.ignored_corrections(star.facts, resolved)


def load_star(spark: SparkSession, folder: str, batch_id: int | None = None,
              out_dir: str | None = None) -> DataFrame:
    """Merge a batch onto the stored star, write the result and report its counts."""
    typed = _typed_batch(spark, folder, batch_id)
    store = etl.store_on_star_folder(spark, out_dir or new_work_dir(spark, "load_star"), folder)
    previous = store.current()
    result = etl.load_star(spark, typed, store.read(previous), materialized=True, check=False)
    entry = store.commit_load(batch_id, result.star, result.new_facts, previous,
                              write_dates=True, verify=etl.check_load)
    return quality.load_audit(store.read(entry))


def run_etl(spark: SparkSession, folder: str, batch_id: int | None = None,
            out_dir: str | None = None) -> DataFrame:
    """Whole load of a batch onto the stored star; returns the audit counts."""
    feed = _feed(spark, folder)
    b = _loadable(feed, batch_id)
    raw = tables.batch(feed, b)
    store = etl.store_on_star_folder(spark, out_dir or new_work_dir(spark, "run_etl"), folder)
    return etl.run_etl(store, raw, b, etl.batch_run_time(raw))


def merge_change_counts(spark: SparkSession, folder: str,
                        batch_id: int | None = None) -> DataFrame:
    """What a batch load does to each star table: inserted, updated, unchanged, untouched."""
    typed, star, result = _merged(spark, folder, batch_id)
    rows = []
    for name, tagged in (("DimCustomers", result.customer_changes),
                         ("DimProducts", result.product_changes)):
        rows.append(tagged.agg(
            *[F.count_if(F.col("_change") == F.lit(c)).alias(c) for c in (
                dimensions.CHANGE_INSERTED, dimensions.CHANGE_UPDATED,
                dimensions.CHANGE_UNCHANGED, dimensions.CHANGE_TARGET_ONLY)],
            F.count(F.lit(1)).alias("final_rows")).select(F.lit(name).alias("TableName"), "*"))
    resolved = facts.resolve_keys(typed, result.star.customers, result.star.products,
                                  result.star.dates)
    stored = star.facts.select(*S.FACT_KEY)
    matched = stored.join(resolved.select(*S.FACT_KEY), S.FACT_KEY, "left_semi")
    fact_counts = (stored.agg(F.count(F.lit(1)).alias("_stored"))
                   .crossJoin(matched.agg(F.count(F.lit(1)).alias("unchanged")))
                   .crossJoin(result.new_facts.agg(F.count(F.lit(1)).alias("inserted"))))
    rows.append(fact_counts.select(
        F.lit("FactOrders").alias("TableName"), "inserted", F.lit(0).cast("bigint").alias("updated"),
        "unchanged", (F.col("_stored") - F.col("unchanged")).alias("target_only"),
        (F.col("_stored") + F.col("inserted")).alias("final_rows")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# ---------------------------------------------------------------- calendar and star

def _covering(spark: SparkSession, folder: str, dates: DataFrame) -> DataFrame:
    """``dates``; raises CheckFailed if an order date of the fact is not among them."""
    star = tables.read_star(spark, folder)
    missing = (star.facts.select("OrderDateKey").distinct()
               .join(dates.select(F.col("DateKEY").alias("OrderDateKey")), "OrderDateKey", "left_anti")
               .agg(F.count("*"), F.min("OrderDateKey")).first())
    if missing[0]:
        raise quality.CheckFailed(f"{missing[0]} order dates lie outside the calendar, the first {missing[1]}")
    return dates


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every day of the default calendar range, which must hold all order dates of the fact."""
    return _covering(spark, folder, dimensions.calendar(spark)).select("FullDate")


def calendar_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """The date dimension rows of the default calendar range, which must hold all order dates of the fact."""
    return _covering(spark, folder, dimensions.calendar(spark))


def seed_calendar(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fill the date dimension under ``out_dir`` if it is absent or empty, and return it as stored."""
    path = f"{out_dir or new_work_dir(spark, 'seed_calendar')}/dates"
    stored = spark.read.schema(S.DATE_SCHEMA).parquet(path) if store_mod.path_exists(spark, path) else None
    if stored is None or stored.isEmpty():
        S.conform(dimensions.calendar(spark), S.DATE_SCHEMA).write.mode("append").parquet(path)
    return _covering(spark, folder, spark.read.schema(S.DATE_SCHEMA).parquet(path))


def fact_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten fact rows in key order."""
    return facts.fact_preview(_star(spark, folder).facts)


def table_count(spark: SparkSession, folder: str) -> DataFrame:
    """The fact's row count as a labelled row."""
    return quality.table_count(_star(spark, folder).facts, S.AUDIT_NAMES["facts"])


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the four star tables."""
    return quality.load_audit(_star(spark, folder))


def star_persist(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the star to a new location and read the fact back."""
    root = out_dir or new_work_dir(spark, "star_persist")
    return store_mod.star_persist(spark, _star(spark, folder), root).facts


def fact_layout(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store the fact clustered for date, customer and product filters; read it back."""
    path = f"{out_dir or new_work_dir(spark, 'fact_layout')}/facts"
    store_mod.write_clustered_fact(_star(spark, folder).facts, path)
    return S.conform(spark.read.parquet(path), S.FACT_SCHEMA)


def fact_slice(spark: SparkSession, folder: str, customer_key: int = SLICE_CUSTOMER_KEY,
               first_key: int = SLICE_FIRST_DATE_KEY,
               last_key: int = SLICE_LAST_DATE_KEY) -> DataFrame:
    """One customer's fact lines within an order-date range."""
    return facts.fact_slice(_star(spark, folder).facts, customer_key, first_key, last_key)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys of the stored star tables."""
    return quality.check_star_unique(tables.read_star(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys with no dimension or calendar row."""
    star = _star(spark, folder)
    return quality.check_foreign_keys(star.facts, star.customers, star.products, star.dates)


# ---------------------------------------------------------------- reports

def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the stored star."""
    return reports.kpi_summary(_star(spark, folder).facts)


def sales_profit_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and profit by year, quarter, month and category."""
    star = _star(spark, folder)
    return reports.sales_profit_analysis(star.facts, star.products, star.dates)


def customer_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and profit per customer, ranked within segment."""
    star = _star(spark, folder)
    return reports.customer_analysis(star.facts, star.customers)


def product_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and profit per product, ranked within category."""
    star = _star(spark, folder)
    return reports.product_analysis(star.facts, star.products)


def geographic_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and profit by customer location with subtotals."""
    star = _star(spark, folder)
    return reports.geographic_distribution(star.facts, star.customers)


def sales_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales per category with growth."""
    star = _star(spark, folder)
    return reports.sales_year_over_year(star.facts, star.products, star.dates)


def cumulative_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales with the year-to-date running total."""
    star = _star(spark, folder)
    return reports.cumulative_monthly_sales(star.facts, star.dates)


def segment_category_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by segment with one column per category."""
    star = _star(spark, folder)
    return reports.segment_category_pivot(star.facts, star.customers, star.products)


def top_n_customers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The customers with the largest sales, ties at the cut included."""
    star = _star(spark, folder)
    return reports.top_n_customers(star.facts, star.customers, n)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-order line counts and totals."""
    return reports.order_totals(_star(spark, folder).facts)


def new_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by the month of their first order."""
    return reports.new_customers_by_month(_star(spark, folder).facts)


def approx_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buying customers per month."""
    star = _star(spark, folder)
    return reports.approx_customers_by_month(star.facts, star.dates)


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of line sales per category."""
    star = _star(spark, folder)
    return reports.approx_sales_quantiles(star.facts, star.products)


def discount_profit_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fit of margin on discount per category."""
    star = _star(spark, folder)
    return reports.discount_profit_regression(star.facts, star.products)


def delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long the feed's lines take to ship, per order month and ship mode."""
    return reports.delivery_times(cleaning.raw_to_typed_rows(_feed(spark, folder)).filter(quality.passes_checks()))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first-order month buy again in later months."""
    return reports.customer_retention(_star(spark, folder).facts)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer scored by how recently, how often and how much they buy."""
    return reports.customer_rfm(_star(spark, folder).facts)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in one order, and how much more often than chance they meet."""
    star = _star(spark, folder)
    return reports.products_bought_together(star.facts, star.products)


# ---------------------------------------------------------------- feed monitoring

def repeated_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows delivered more than once, identical in every column."""
    return monitoring.repeated_raw_rows(_feed(spark, folder))


def cross_batch_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines delivered in more than one batch."""
    return monitoring.cross_batch_duplicates(_feed(spark, folder))


def late_lines_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, lines arriving 30 days or more after their order date."""
    return monitoring.late_lines_by_batch(_feed(spark, folder))


def error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per batch and reason."""
    return monitoring.error_summary(_feed(spark, folder))


def row_conservation(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: raw rows as typed, rejected and lost-to-dedup rows."""
    return monitoring.row_conservation(_feed(spark, folder))


def product_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Product IDs that arrive under several attribute sets."""
    return monitoring.product_variants(_feed(spark, folder))


def misread_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose order date was probably read with day and month swapped."""
    return monitoring.misread_dates(_feed(spark, folder))


def calendar_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines (each batch its own load) dated outside the calendar."""
    typed = cleaning.raw_to_typed_rows(_feed(spark, folder), by=("BatchID",))
    return monitoring.calendar_misses(typed).select("BatchID", "OrderID", "ProductID",
                                                    "OrderDate")


# ---------------------------------------------------------------- CSV exports

def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines parsed into raw rows, honouring double quotes."""
    return csv_lines.csv_ingest(tables.read_feed_lines(spark, folder), quoted=True)


def csv_ingest_unquoted(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines parsed into raw rows, every comma splitting."""
    return csv_lines.csv_ingest(tables.read_feed_lines(spark, folder), quoted=False)


def csv_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export record lines that do not split into 21 fields."""
    return csv_lines.csv_malformed_lines(tables.read_feed_lines(spark, folder))


def csv_stray_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Export fields with a double quote that doesn't enclose them, as in 24" wide."""
    return csv_lines.csv_stray_quotes(tables.read_feed_lines(spark, folder))


def latest_loadable_file(lines: DataFrame) -> str:
    """The last export file (by name) whose records pass the load checks."""
    def latest(some: DataFrame) -> str | None:
        raw = csv_lines.csv_ingest(some)
        typed = cleaning.raw_to_typed_rows(raw, by=("FileName",))
        checks = quality.load_violations(typed, by=("FileName",))
        files = raw.select("FileName").distinct().join(checks, "FileName", "left")
        ok = files.filter(F.col("problems").isNull() | (F.size("problems") == 0))
        return ok.agg(F.max("FileName")).first()[0]

    name = tables.newest_passing(lines, "FileName", latest)
    if name is None:
        raise quality.CheckFailed("no export file passes the load checks")
    return name


def csv_file_load(spark: SparkSession, folder: str, file_name: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Whole load of one export file onto the stored star; returns the audit."""
    lines = tables.read_feed_lines(spark, folder)
    name = file_name or latest_loadable_file(lines)
    raw = csv_lines.csv_ingest(lines.filter(F.col("FileName") == F.lit(name)))
    store = etl.store_on_star_folder(spark, out_dir or new_work_dir(spark, "csv_file_load"),
                                     folder)
    return etl.run_etl(store, raw.select(*S.RAW_FIELDS), None)


# ---------------------------------------------------------------- whole-feed loads

def monthly_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: the whole feed as one first load, reported by month and category.

    The feed is cleaned, ranked and filtered as one batch, without the NULL and
    width checks. In an empty star every ProductID has one row, its first
    variant, so the lines are reported by ProductID and no keys are numbered.
    """
    typed = cleaning.raw_to_typed_rows(_feed(spark, folder))
    lines = typed.withColumn("ProductKey", F.col("ProductID")).withColumn("OrderDateKey", date_key(F.col("OrderDate")))
    products = dimensions.first_variant_per_product(typed).withColumnRenamed("ProductID", "ProductKey")
    return reports.sales_profit_analysis(lines, products, dimensions.calendar(spark))


def _all_batches_loaded(spark: SparkSession, folder: str, out_dir: str | None) -> store_mod.StarStore:
    store = etl.store_on_star_folder(spark, out_dir or new_work_dir(spark, "incremental"), folder)
    return etl.incremental_batch_load(store, _feed(spark, folder))


def incremental_batch_load(spark: SparkSession, folder: str,
                           out_dir: str | None = None) -> DataFrame:
    """Every batch in order onto the stored star; returns the final fact."""
    return _all_batches_loaded(spark, folder, out_dir).read().facts


def load_reconciliation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load every batch and account for each typed line: rejected, outside the calendar, inserted or already there."""
    return audits.reconcile_load(_all_batches_loaded(spark, folder, out_dir), _feed(spark, folder))


def error_log_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load every batch and return the error logs of all that were loaded."""
    store = _all_batches_loaded(spark, folder, out_dir)
    return store.of_all_batches("errors", S.ERROR_SCHEMA).select("BatchID", *S.ERROR_SCHEMA.names)


def customer_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load every batch and return every version of each customer's attributes."""
    return audits.customer_history(_all_batches_loaded(spark, folder, out_dir))


def rejected_batches(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load every batch and return the columns that made batches fail, with their counts."""
    return _all_batches_loaded(spark, folder, out_dir).failed_checks()


def dashboard_refresh(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load every batch and keep the stored sales and profit table current; returns it with each row's last batch."""
    return dashboard.refresh_dashboard(_all_batches_loaded(spark, folder, out_dir))


def backfill_missed_orders(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load every batch, then the orders that the calendar kept out; returns the fact lines that this adds."""
    return mending.backfill_missed_orders(_all_batches_loaded(spark, folder, out_dir))


def repair_rejects(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load every batch, then rejected lines that are still readable; returns these lines."""
    return mending.repair_rejects(_all_batches_loaded(spark, folder, out_dir), _feed(spark, folder))


def unify_customers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load every batch, then fold customers whose IDs differ only in case; returns those that were folded."""
    return mending.unify_customers(_all_batches_loaded(spark, folder, out_dir))


def restate_facts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Bring the stored fact up to date with the feed's latest values of its lines; returns it."""
    store = etl.store_on_star_folder(spark, out_dir or new_work_dir(spark, "restate"), folder)
    return audits.restate_facts(store, _feed(spark, folder))


def rebuild_star_from_feed(spark: SparkSession, folder: str,
                           out_dir: str | None = None) -> DataFrame:
    """Rebuild the star from the feed alone, batch by batch; returns the customers."""
    store = store_mod.StarStore(spark, out_dir or new_work_dir(spark, "rebuild"))
    etl.incremental_batch_load(store, _feed(spark, folder))
    return store.read().customers
