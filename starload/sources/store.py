"""Persisting the star between loads, all or nothing.

Parquet has no transactions, MERGE or UPDATE, so each load writes its results
to a fresh folder and then appends one entry to a commit log. Readers only see
what a committed entry points to, so a load that fails part-way leaves the
previous star, staging table and error log exactly as they were.

Layout under ``root``::

    _log/                 one JSON file per committed load or rejected batch
    v000001-<token>/      one load: customers, products, [dates], facts_new,
                          orders_typed, error_rows
    v000002-<token>/      many waiting batches loaded together: the same tables, with
                          BatchID, and customer_changes, product_changes, made from
                          customer_rows, product_rows

A single load writes its dimensions whole (they are dimension-sized). Batches that
are loaded together have a version each; the last one has the whole dimensions, the
others the rows that changed up to them. The fact is append-only: each load writes
only its new lines, clustered by order date, and the fact of version ``v`` is the base
fact plus the segments of loads <= v. Restating lines replaces the segments that hold them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from functools import reduce, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload import schemas as S
from starload.operators import dimensions
from starload.operators.quality import CheckFailed
from starload.session import sized_for

STATUS_BASE = "base"
STATUS_LOADED = "loaded"
STATUS_REJECTED = "rejected"
STATUS_STAGED = "staged"
STATUS_RESTATED = "restated"
STATUS_MENDED = "mended"
STATUS_REPORTED = "reported"
# Entries that hold a star.
STAR_STATUSES = (STATUS_BASE, STATUS_LOADED, STATUS_RESTATED, STATUS_MENDED)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_new_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file; fails if it already exists.

    The text is written under another name first, so a writer that dies leaves
    no half-written file under ``path``.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    draft = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(draft, p):
        fs.delete(draft, False)
        raise FileExistsError(path)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files directly in ``folder``; none if it does not exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()] if fs.exists(p) else []


def read_small_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """The text of every file in ``folder`` whose name ends in ``suffix``, by name.

    Meant for metadata such as a commit log, never for table data.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    paths = sorted((s.getPath() for s in fs.listStatus(p)
                    if s.isFile() and s.getPath().getName().endswith(suffix)),
                   key=lambda q: q.getName())
    texts = []
    for q in paths:
        stream = fs.open(q)
        try:
            texts.append(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
    return texts


def write_clustered_fact(facts: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write fact rows range-clustered and sorted by date, customer and product, in a folder for each ``by`` value.

    A busy day is spread over several files, and a small batch makes few.

    Row-group min/max statistics then let an OrderDateKey range skip files and
    row groups, and Parquet bloom filters on CustomerKey and ProductKey let a
    point lookup skip row groups that do not hold the key.
    """
    keys = [*by, "OrderDateKey", "CustomerKey", "ProductKey"]
    (facts.repartitionByRange(*keys)
     .sortWithinPartitions(*keys)
     .write.mode("errorifexists").partitionBy(*by)
     .option("parquet.bloom.filter.enabled#CustomerKey", "true")
     .option("parquet.bloom.filter.enabled#ProductKey", "true")
     .parquet(path))


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def run_concurrently(writes: list[tuple[Callable[[DataFrame, str], None], DataFrame, str]]
                     ) -> None:
    """Run independent table writes as concurrent Spark jobs; re-raise the first error.

    Each write is its own job over its own input, so the scheduler can run
    their tasks side by side instead of leaving executors idle between jobs.
    """
    with ThreadPoolExecutor(max_workers=len(writes) or 1) as pool:
        futures = [pool.submit(write, df, path) for write, df, path in writes]
        for future in futures:
            future.result()


@dataclass
class Entry:
    """One commit-log entry: where a version's tables live."""

    version: int
    batch_id: int | None
    status: str
    reason: str | None = None
    customers: str | None = None
    products: str | None = None
    dates: str | None = None
    facts: list[str] = field(default_factory=list)
    staging: str | None = None
    errors: str | None = None
    stream: str | None = None
    epoch: int | None = None
    # The new fact lines of this load alone.
    new_facts: str | None = None
    # The load's BatchID in tables that hold several batches.
    part: int | None = None
    # Folders with dimension changes to apply in this order, each up to a BatchID.
    changes: list[tuple[str, int]] = field(default_factory=list)
    # The export file that was loaded, row counts of the load, and failed checks by column.
    source: str | None = None
    figures: dict[str, int] | None = None
    failed: list[dict] = field(default_factory=list)
    # Old and new values of restated fact lines.
    restated: str | None = None
    # The rows of the dashboard table, and the last version of the star that they cover.
    dashboard: str | None = None
    covers: int | None = None


class StarStore:
    """A versioned star under ``root`` with an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def entries(self) -> list[Entry]:
        """All committed entries, oldest first (bounded by the number of loads).

        The log holds one small file per entry, read through the Hadoop file
        system directly: a Spark job per look-up would cost more than the read.
        """
        fields = {f for f in Entry.__dataclass_fields__}
        out = []
        for text in read_small_files(self.spark, self.log_path, ".json"):
            for line in text.splitlines():
                if line.strip():
                    record = {k: v for k, v in json.loads(line).items() if k in fields}
                    record["facts"] = list(record.get("facts") or [])
                    out.append(Entry(**record))
        return sorted(out, key=lambda e: (e.version, e.status != STATUS_REJECTED))

    def current(self) -> Entry | None:
        """The latest entry that holds a star."""
        stars = [e for e in self.entries() if e.status in STAR_STATUSES]
        return stars[-1] if stars else None

    def finished_batches(self) -> set[int]:
        """The batches that were loaded or rejected, for resuming after a stop."""
        return {e.batch_id for e in self.entries() if e.batch_id is not None}

    def last_epoch(self, stream: str) -> int | None:
        """The last epoch that this stream committed; other streams and batches don't count."""
        return max((e.epoch for e in self.entries() if e.stream == stream), default=None)

    def rejections(self) -> DataFrame:
        """Rejected batches with their reasons."""
        rows = [(e.batch_id, e.reason) for e in self.entries() if e.status == STATUS_REJECTED]
        return self.spark.createDataFrame(rows, "batch_id int, reason string")

    def _append(self, entry: Entry) -> None:
        """Write the entry as its own small file through the Hadoop file system.

        The file is created without overwrite, so two writers cannot both take
        one version; no Spark job is needed for a single line.
        """
        record = asdict(entry)
        record["committed_at"] = dt.datetime.now().isoformat(timespec="milliseconds")
        write_new_file(self.spark, f"{self.log_path}/{entry.version:09d}.json",
                       json.dumps(record) + "\n")

    def _next_version(self) -> int:
        taken = [int(n[:-5]) for n in file_names(self.spark, self.log_path) if n[:-5].isdigit() and n.endswith(".json")]
        return max(taken, default=0) + 1

    def read(self, entry: Entry | None = None) -> S.Star:
        """The star of ``entry`` (default: current); empty tables with schemas if none."""
        entry = entry or self.current()
        spark = self.spark

        def read_paths(paths: list[str], schema: T.StructType) -> DataFrame:
            # Files this store wrote carry exactly ``schema``, so giving it skips
            # the footer reads of schema inference; tables from elsewhere are
            # inferred and cast.
            own = [p for p in paths if p.startswith(self.root + "/")]
            other = [p for p in paths if not p.startswith(self.root + "/")]
            parts = ([spark.read.schema(schema).parquet(*own)] if own else [])
            parts += ([S.conform(spark.read.parquet(*other), schema)] if other else [])
            if not parts:
                return spark.createDataFrame([], schema)
            out = parts[0]
            for part in parts[1:]:
                out = out.unionByName(part)
            return S.conform(out, schema)

        def load(path: str | None, schema: T.StructType) -> DataFrame:
            return read_paths([path] if path else [], schema)

        if entry is None:
            return S.Star(*[spark.createDataFrame([], S.STAR_SCHEMAS[k])
                            for k in ("customers", "products", "dates", "facts")])
        facts = read_paths(list(entry.facts), S.FACT_SCHEMA)
        customers, products = load(entry.customers, S.CUSTOMER_SCHEMA), load(entry.products, S.PRODUCT_SCHEMA)
        for folder, last in entry.changes:
            customers = dimensions.with_changes(
                customers, self.read_through(f"{folder}/customer_changes", S.CUSTOMER_SCHEMA, last), "CustomerKey")
            products = dimensions.with_changes(
                products, self.read_through(f"{folder}/product_changes", S.PRODUCT_SCHEMA, last), "ProductKey")
        return S.Star(customers, products, load(entry.dates, S.DATE_SCHEMA), facts)

    def read_through(self, path: str, schema: T.StructType, last: int) -> DataFrame:
        """The rows of batches up to ``last`` in a table that holds several, with their BatchID."""
        return self.spark.read.schema(S.with_batch(schema)).parquet(path).where(F.col("BatchID") <= last)

    def _of_load(self, path: str, entry: Entry, schema: T.StructType) -> DataFrame:
        """One load's rows of a table that it wrote alone or together with other batches."""
        if entry.part is None:
            return self.spark.read.schema(schema).parquet(path)
        return self.read_through(path, schema, entry.part).where(F.col("BatchID") == entry.part).drop("BatchID")

    def of_all_batches(self, table: str, schema: T.StructType) -> DataFrame:
        """What every committed delivery batch wrote to its ``errors``, ``new_facts`` or ``staging``, with BatchID.

        Batches that were loaded together are read together. A stopped run leaves
        rows of batches that it didn't commit; those come after the last committed one.
        """
        alone, together = [], {}
        for e in self.entries():
            path = getattr(e, table)
            if e.batch_id is not None and path:
                if e.part is None:
                    alone.append((path, e.batch_id))
                else:
                    together[path] = max(e.part, together.get(path, e.part))
        found = self.spark.createDataFrame([], S.with_batch(schema))
        for path, batch_id in alone:
            found = found.unionByName(self.spark.read.schema(schema).parquet(path).withColumn("BatchID", F.lit(batch_id)))
        for path, last in together.items():
            found = found.unionByName(self.read_through(path, schema, last))
        return found

    def read_staging(self) -> DataFrame | None:
        """The typed staging table of the latest load, or None before the first."""
        staged = [e for e in self.entries() if e.staging]
        return self._of_load(staged[-1].staging, staged[-1], S.TYPED_SCHEMA) if staged else None

    def read_errors(self) -> DataFrame | None:
        """The error log of the latest load, or None before the first."""
        logged = [e for e in self.entries() if e.errors]
        return self._of_load(logged[-1].errors, logged[-1], S.ERROR_SCHEMA) if logged else None

    def new_folder(self) -> str:
        """A fresh folder for the tables of the next version."""
        return f"{self.root}/v{self._next_version():06d}-{uuid.uuid4().hex[:8]}"

    def append_all(self, entries: list[Entry]) -> None:
        """Commit entries in their order, each a version of its own."""
        version = self._next_version()
        for i, entry in enumerate(entries):
            entry.version = version + i
            self._append(entry)

    def commit_staging(self, batch_id: int | None = None, staging: DataFrame | None = None,
                       errors: DataFrame | None = None) -> Entry:
        """Replace the staging table, the error log or both; the star stays as it is.

        Neither changes unless all writes succeed.
        """
        version = self._next_version()
        folder = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        entry = Entry(version, None, STATUS_STAGED, reason=None if batch_id is None else f"batch {batch_id}")
        writes = []
        if staging is not None:
            entry.staging = f"{folder}/orders_typed"
            writes.append((write_table, S.conform(staging, S.TYPED_SCHEMA), entry.staging))
        if errors is not None:
            entry.errors = f"{folder}/error_rows"
            writes.append((write_table, S.conform(errors, S.ERROR_SCHEMA), entry.errors))
        run_concurrently(writes)
        self._append(entry)
        return entry

    def register_base(self, customers: str, products: str, facts: str,
                      dates: str | None = None) -> Entry:
        """Start the store from an existing star's tables, which stay untouched."""
        entry = Entry(self._next_version(), None, STATUS_BASE, None, customers, products, dates,
                      [facts])
        self._append(entry)
        return entry

    def commit_load(self, batch_id: int | None, star: S.Star, new_facts: DataFrame,
                    previous: Entry | None, staging: DataFrame | None = None,
                    errors: DataFrame | None = None, write_dates: bool = False,
                    verify: Callable[[S.Star, DataFrame], None] | None = None,
                    stream: str | None = None, epoch: int | None = None,
                    source: str | None = None, figures: dict[str, int] | None = None) -> Entry:
        """Write one load to a fresh folder, then append its commit entry.

        Only after every table is written does the entry appear; until then the
        previous version stays current. ``verify`` runs on the written tables
        (the star of the new version and its new fact lines) before the entry
        is appended; if it raises, nothing is committed.
        """
        version = self._next_version()
        folder = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        writes = [
            (write_table, S.conform(star.customers, S.CUSTOMER_SCHEMA), f"{folder}/customers"),
            (write_table, S.conform(star.products, S.PRODUCT_SCHEMA), f"{folder}/products"),
            (write_clustered_fact, S.conform(new_facts, S.FACT_SCHEMA), f"{folder}/facts_new"),
        ]
        dates_path = previous.dates if previous else None
        if write_dates or dates_path is None:
            dates_path = f"{folder}/dates"
            writes.append((write_table, S.conform(star.dates, S.DATE_SCHEMA), dates_path))
        staging_path = errors_path = None
        if staging is not None:
            staging_path = f"{folder}/orders_typed"
            writes.append((write_table, S.conform(staging, S.TYPED_SCHEMA), staging_path))
        if errors is not None:
            errors_path = f"{folder}/error_rows"
            writes.append((write_table, S.conform(errors, S.ERROR_SCHEMA), errors_path))
        run_concurrently(writes)
        facts = (list(previous.facts) if previous else []) + [f"{folder}/facts_new"]
        entry = Entry(version, batch_id, STATUS_LOADED, None, f"{folder}/customers",
                      f"{folder}/products", dates_path, facts, staging_path, errors_path,
                      stream, epoch, f"{folder}/facts_new", source=source)
        if verify is not None:
            new_facts_written = self.spark.read.schema(S.FACT_SCHEMA).parquet(
                f"{folder}/facts_new")
            verify(self.read(entry), new_facts_written)
        if figures is not None:
            written = self.spark.read.schema(S.FACT_SCHEMA).parquet(f"{folder}/facts_new")
            entry.figures = figures | {"new_facts": written.count()}
        self._append(entry)
        return entry

    def fact_lines(self, segments: list[str]) -> DataFrame:
        """The fact lines of some segments, with the file that holds each as ``_file``."""
        parts = [self.spark.createDataFrame([], S.FACT_SCHEMA).withColumn("_file", F.lit(None).cast("string"))]
        for own in (True, False):
            paths = [p for p in segments if p.startswith(self.root + "/") == own]
            if paths:
                reader = self.spark.read.schema(S.FACT_SCHEMA) if own else self.spark.read
                parts.append(reader.parquet(*paths).select(
                    *[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.FACT_SCHEMA], F.col("_metadata.file_path").alias("_file")))
        return reduce(DataFrame.unionByName, parts)

    def _segments_of(self, files: list[str], entry: Entry) -> list[str]:
        """The fact segments of a version that hold these files; all segments from elsewhere count as one."""
        own = {s: s[len(self.root):] + "/" for s in entry.facts if s.startswith(self.root + "/")}
        elsewhere = any(not any(part in file for part in own.values()) for file in files)
        return [s for s in entry.facts if (any(own[s] in file for file in files) if s in own else elsewhere)]

    def _commit_mended(self, star: S.Star, facts: list[str], folder: str, new_facts: str | None = None) -> Entry:
        """Write the dimensions of ``star`` and commit them with fact segments that are written already."""
        star = replace(star, dates=dimensions.seed_calendar(self.spark, star.dates))
        run_concurrently([(write_table, S.conform(df, S.STAR_SCHEMAS[name]), f"{folder}/{name}")
                          for name, df in star.tables().items() if name != "facts"])
        entry = Entry(self._next_version(), None, STATUS_MENDED, None, f"{folder}/customers", f"{folder}/products",
                      f"{folder}/dates", facts, new_facts=new_facts)
        self._append(entry)
        return entry

    def extend(self, star: S.Star, new_facts: DataFrame) -> DataFrame:
        """Add lines that no batch load brought, with the dimensions of ``star``; returns the stored lines."""
        current, folder = self.current(), self.new_folder()
        write_clustered_fact(S.conform(new_facts, S.FACT_SCHEMA), f"{folder}/facts_new")
        self._commit_mended(star, [*(current.facts if current else []), f"{folder}/facts_new"], folder, f"{folder}/facts_new")
        return self.spark.read.schema(S.FACT_SCHEMA).parquet(f"{folder}/facts_new")

    def fold_customers(self, folded: DataFrame) -> None:
        """Remove customers and give their fact lines to others: ``folded`` has CustomerKey and kept_CustomerKey.

        Only the fact segments that hold such lines are written anew, and the old
        version stays current until all is written. Raises CheckFailed if lines or
        sales got lost.
        """
        current, folder = self.current(), self.new_folder()
        star, moves = self.read(current), folded.select("CustomerKey", "kept_CustomerKey")
        files = [r[0] for r in self.fact_lines(current.facts).join(moves, "CustomerKey", "left_semi").select("_file").distinct().collect()]
        touched = self._segments_of(files, current)
        facts = [s for s in current.facts if s not in touched]
        if touched:
            lines = self.fact_lines(touched).drop("_file")
            moved = lines.join(moves, "CustomerKey", "left").withColumn("CustomerKey", F.coalesce("kept_CustomerKey", "CustomerKey"))
            write_clustered_fact(S.conform(moved, S.FACT_SCHEMA), f"{folder}/facts")
            written = self.spark.read.schema(S.FACT_SCHEMA).parquet(f"{folder}/facts")
            before, after = (df.agg(F.count("*"), F.sum("Sales")).first() for df in (lines, written))
            if before != after:
                raise CheckFailed(f"folding customers changed the fact's lines and sales from {tuple(before)} to {tuple(after)}")
            facts.append(f"{folder}/facts")
        self._commit_mended(replace(star, customers=star.customers.join(moves, "CustomerKey", "left_anti")), facts, folder)

    def restate(self, corrections: DataFrame) -> Entry | None:
        """Give stored fact lines the values of ``corrections``, which has FACT_KEY, the measures and BatchID.

        First the old and new values of all lines that change are written, with the
        BatchID that corrects them. Then only the segments that hold such lines are
        written anew, and the new version points to them; until then the old one stays
        current. Without a change nothing is committed.
        """
        current = self.current()
        folder = self.new_folder()
        new = corrections.select(*S.FACT_KEY, "BatchID", *[F.col(m).alias("new_" + m) for m in S.FACT_MEASURES])
        differs = reduce(Column.__or__, [~F.col(m).eqNullSafe(F.col("new_" + m)) for m in S.FACT_MEASURES])
        changes = self.fact_lines(current.facts).join(new, S.FACT_KEY).where(differs).select(
            *S.FACT_KEY, "BatchID", *[F.col(m).alias("old_" + m) for m in S.FACT_MEASURES], *["new_" + m for m in S.FACT_MEASURES], "_file")
        write_table(changes, f"{folder}/restated")
        changes = self.spark.read.schema(changes.schema).parquet(f"{folder}/restated")
        files = [r[0] for r in changes.select("_file").distinct().collect()]
        if not files:
            return None

        touched = self._segments_of(files, current)
        lines = self.fact_lines(touched).drop("_file")
        values = changes.select(*S.FACT_KEY, F.lit(True).alias("_changed"), *["new_" + m for m in S.FACT_MEASURES]).distinct()
        restated = lines.join(values, S.FACT_KEY, "left").withColumns(
            {m: F.when(F.col("_changed"), F.col("new_" + m)).otherwise(F.col(m)) for m in S.FACT_MEASURES})
        write_clustered_fact(S.conform(restated, S.FACT_SCHEMA), f"{folder}/facts")
        before, after = lines.count(), self.spark.read.schema(S.FACT_SCHEMA).parquet(f"{folder}/facts").count()
        if before != after:
            raise CheckFailed(f"{before} fact lines became {after}: a line has several corrections")
        entry = replace(current, version=self._next_version(), status=STATUS_RESTATED, batch_id=None, source=None, figures=None, staging=None,
                        errors=None, new_facts=None, stream=None, epoch=None, restated=f"{folder}/restated",
                        facts=[s for s in current.facts if s not in touched] + [f"{folder}/facts"])
        self._append(entry)
        return entry

    def restated_lines(self) -> DataFrame | None:
        """Old and new values of every fact line that was restated, or None if none was."""
        paths = [e.restated for e in self.entries() if e.restated]
        return self.spark.read.parquet(*paths).drop("_file") if paths else None

    def commit_dashboard(self, rows: DataFrame, covers: int) -> Entry:
        """Store the rows of the dashboard table up to a version of the star."""
        path = f"{self.new_folder()}/dashboard"
        write_table(rows, path)
        entry = Entry(self._next_version(), None, STATUS_REPORTED, dashboard=path, covers=covers)
        self._append(entry)
        return entry

    def failed_checks(self) -> DataFrame:
        """The columns that made each rejected delivery batch fail, from the commit log."""
        rows = [(e.batch_id, f["column_name"], f["null_count"], f["too_long"]) for e in self.entries() if e.batch_id is not None for f in e.failed]
        return self.spark.createDataFrame(rows, "BatchID int, column_name string, null_count bigint, too_long bigint")

    def export_files(self) -> DataFrame:
        """What became of each export file, from the commit log."""
        rows = [(e.source, e.status == STATUS_LOADED, *(e.figures.get(n, 0) for n in ("raw_rows", "error_rows", "typed_rows", "new_facts")), e.reason)
                for e in self.entries() if e.source is not None]
        return self.spark.createDataFrame(
            rows, "FileName string, loaded boolean, raw_rows bigint, error_rows bigint, typed_rows bigint, new_facts bigint, reason string")


def staging_refresh(spark: SparkSession, typed: DataFrame, path: str) -> DataFrame:
    """Replace the staging table of the store at ``path`` with ``typed`` and read it back.

    A failed write leaves the previous table; readers use ``StarStore.read_staging``.
    """
    store = StarStore(spark, path)
    store.commit_staging(staging=typed)
    return store.read_staging()


def star_persist(spark: SparkSession, star: S.Star, root: str) -> S.Star:
    """Write all four star tables under ``root`` and read them back."""
    store = StarStore(spark, root)
    entry = store.commit_load(None, star, star.facts, None, write_dates=True)
    return store.read(entry)


def empty_star(spark: SparkSession) -> S.Star:
    """A star with no rows and the declared schemas, as on a first run."""
    return S.Star(*[spark.createDataFrame([], S.STAR_SCHEMAS[k])
                    for k in ("customers", "products", "dates", "facts")])


def sized_by_fact(job: Callable) -> Callable:
    """Run a job, whose first argument is a store, with as many tasks as the store's fact lines need."""
    @wraps(job)
    def sized(store: StarStore, *args, **options):
        with sized_for(store.read().facts.count(), store.spark):
            return job(store, *args, **options)
    return sized
