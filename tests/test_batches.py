"""Batches loaded together, and the work on them afterwards. All order lines here are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from starload import schemas as S
from starload.operators import reports
from starload.operators.quality import CheckFailed
from starload.plans import audits, etl, jobs
from starload.sources import tables
from starload.sources.store import STATUS_LOADED, StarStore

ARRIVAL = dt.datetime(2017, 1, 1)


def line(number, order, product, batch=1, **changes):
    values = dict(RawID=str(number), OrderID=order, OrderDate="2016-03-04", ShipDate="2016-03-08", ShipMode="First Class", CustomerID="C1",
                  CustomerName="A. Buyer", Segment="Consumer", Country="France", City="Paris", StateName=None, PostalCode="75001", Region="Central",
                  ProductID=product, Category="Furniture", SubCategory="Chairs", ProductName=f"Chair {product}", Sales="10.00", Quantity="1",
                  Discount="0", Profit="2.00", BatchID=batch, ArrivedAt=ARRIVAL + dt.timedelta(days=batch))
    return tuple((values | changes)[f.name] for f in tables.FEED_SCHEMA)


def feed_of(spark, lines):
    return spark.createDataFrame(lines, tables.FEED_SCHEMA)


FEED = [
    line(1, "O1", "P1"), line(2, "O1", "P2"), line(3, "O9", "P1", OrderDate="2019-01-01", ShipDate="2019-01-02"), line(4, "O2", "P1", Sales="much"),
    line(5, "O1", "P1", 2, Sales="12.50"), line(6, "O3", "P3", 2, CustomerID="C2", City="Lyon"),
    line(7, "O4", "P1", 3, ShipMode=None), line(8, "O4", "P2", 3, ProductID="P" * 30),
    line(9, "O1", "P2", 4, OrderDate="2016-03-05", Profit="-1.00", City="Nice"), line(10, "O5", "P1", 4, OrderID=None),
    line(11, "O6", "P1", 5, City="Lille"),
]


def star_rows(store):
    star = store.read()
    return [sorted(map(tuple, df.collect()), key=str) for df in (star.customers, star.products, star.facts)]


def test_loading_together_equals_loading_singly(spark, tmp_path):
    feed = feed_of(spark, FEED)
    together = etl.incremental_batch_load(StarStore(spark, f"{tmp_path}/a"), feed)
    singly = StarStore(spark, f"{tmp_path}/b")
    for batch in (1, 2, 4, 5):
        etl.run_etl(singly, tables.batch(feed, batch), batch)
    assert star_rows(together) == star_rows(singly)
    versions, same = ({tuple(r) for r in audits.customer_history(store).collect()} for store in (together, singly))
    assert versions == same
    assert {(r[2], r[1], r[6], r[10], r[11]) for r in versions} == {
        ("C1", 1, "Paris", 1, 4), ("C1", 2, "Nice", 4, 5), ("C1", 3, "Lille", 5, None), ("C2", 1, "Lyon", 2, None)}
    assert together.read_staging().collect() == singly.read_staging().collect()
    assert {tuple(r) for r in together.failed_checks().collect()} == {(3, "ShipMode", 1, 0), (3, "ProductID", 0, 1)}


def test_a_stopped_load_goes_on_with_the_batches_that_are_left(spark, tmp_path, monkeypatch):
    feed, store = feed_of(spark, FEED), StarStore(spark, f"{tmp_path}/a")
    whole = etl.incremental_batch_load(StarStore(spark, f"{tmp_path}/b"), feed)
    commit = StarStore.append_all

    def stop_after_two(self, entries):
        commit(self, entries[:2])
        raise OSError("stopped")

    monkeypatch.setattr(StarStore, "append_all", stop_after_two)
    with pytest.raises(OSError):
        etl.incremental_batch_load(store, feed)
    assert store.finished_batches() == {1, 2}
    assert {r.City for r in store.read().customers.collect()} == {"Paris", "Lyon"}
    assert store.read_errors().count() == 0 and store.of_all_batches("errors", S.ERROR_SCHEMA).count() == 1
    with pytest.raises(OSError):
        etl.incremental_batch_load(store, feed)
    assert {r.City for r in store.read().customers.collect()} == {"Nice", "Lyon"}
    monkeypatch.undo()
    etl.incremental_batch_load(store, feed)
    assert star_rows(store) == star_rows(whole)
    for table, schema in (("errors", S.ERROR_SCHEMA), ("new_facts", S.FACT_SCHEMA)):
        one, other = store.of_all_batches(table, schema), whole.of_all_batches(table, schema)
        assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()
    assert sorted(r.BatchID for r in store.failed_checks().collect()) == [3, 3]
    audits.reconcile_load(store, feed)


def test_a_repeated_customer_makes_only_its_own_batch_fail(spark, tmp_path):
    store = StarStore(spark, str(tmp_path))
    customer = ("C2", "B. Buyer", None, None, None, None, None, None)
    star = S.Star(spark.createDataFrame([(1, *customer), (2, *customer)], S.CUSTOMER_SCHEMA), spark.createDataFrame([], S.PRODUCT_SCHEMA),
                  jobs.dimensions.calendar(spark), spark.createDataFrame([], S.FACT_SCHEMA))
    store.commit_load(None, star, star.facts, None, write_dates=True)
    etl.incremental_batch_load(store, feed_of(spark, FEED))
    assert {e.batch_id for e in store.entries() if e.status == STATUS_LOADED} == {None, 1, 4, 5}
    assert store.read().facts.count() == 3


def test_corrections_reach_the_fact_once_and_are_logged(spark, tmp_path):
    feed = feed_of(spark, FEED)
    store = etl.incremental_batch_load(StarStore(spark, str(tmp_path)), feed.where("BatchID <= 2"))
    etl.incremental_batch_load(store, feed)
    segments = store.current().facts
    found = {(r.OrderID, r.OrderDateKey, r.Sales, r.Profit) for r in audits.restate_facts(store, feed).collect()}
    assert found == {("O1", 20160304, Decimal("12.50"), Decimal("2.00")), ("O1", 20160305, Decimal("10.00"), Decimal("-1.00")),
                     ("O3", 20160304, Decimal("10.00"), Decimal("2.00")), ("O6", 20160304, Decimal("10.00"), Decimal("2.00"))}
    log = {(r.BatchID, r.old_Sales, r.new_Sales, r.old_Profit, r.new_Profit) for r in store.restated_lines().collect()}
    assert log == {(2, Decimal("10.00"), Decimal("12.50"), Decimal("2.00"), Decimal("2.00")),
                   (4, Decimal("10.00"), Decimal("10.00"), Decimal("2.00"), Decimal("-1.00"))}
    # Only the first batch's segment held corrected lines.
    version = store.current()
    assert len(segments) == 3 and set(segments[1:]) < set(version.facts) and segments[0] not in version.facts
    audits.restate_facts(store, feed)
    assert store.current() == version
    more = feed.unionByName(feed_of(spark, [line(12, "O7", "P1", 6)]))
    assert etl.incremental_batch_load(store, more).read().facts.count() == 5


def test_every_line_is_traced_and_a_difference_is_named(spark, tmp_path):
    feed = feed_of(spark, FEED)
    store = etl.incremental_batch_load(StarStore(spark, str(tmp_path)), feed)
    found = {(r.BatchID, r.outcome): (r.line_count, r.line_sales, r.fact_rows, r.fact_sales) for r in audits.reconcile_load(store, feed).collect()}
    ten, nothing = Decimal("10.00"), Decimal("0.00")
    assert found == {
        (1, "inserted"): (2, 2 * ten, 2, 2 * ten), (1, "outside calendar"): (1, ten, 0, nothing),
        (2, "already loaded"): (1, Decimal("12.50"), 0, nothing), (2, "inserted"): (1, ten, 1, ten),
        (3, "batch rejected"): (2, 2 * ten, 0, nothing), (4, "already loaded"): (1, ten, 0, nothing), (5, "inserted"): (1, ten, 1, ten)}
    last = store.current()
    last.facts = last.facts[:-1]
    store.append_all([last])
    with pytest.raises(CheckFailed, match="rows"):
        audits.reconcile_load(store, feed)


def test_a_large_export_file_has_one_header(spark, tmp_path):
    rows = [",".join(S.RAW_FIELDS)] + [",".join(str(v or "") for v in line(i, f"O{i}", "P1")[: len(S.RAW_FIELDS)]) for i in range(3000)]
    (tmp_path / "large.csv").write_text("\n".join(rows))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        lines = jobs.csv_lines.read_export_files(spark, str(tmp_path), ["large.csv"])
        assert lines.rdd.getNumPartitions() > 3
        assert [tuple(r) for r in lines.where("LineNo = 1").collect()] == [("large.csv", 1, rows[0])] and lines.count() == 3001
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_an_empty_stored_calendar_is_filled(spark, tmp_path):
    spark.createDataFrame([], S.DATE_SCHEMA).write.parquet(f"{tmp_path}/dates")
    assert jobs.seed_calendar(spark, data_dir("sf0.001"), out_dir=str(tmp_path)).count() == 1457


def test_pairs_of_a_large_order_are_made_in_blocks(spark):
    orders = {"O1": range(40), "o1": range(3), "O2": [1, 2, 2], "O3": [5]}
    facts = spark.createDataFrame([(o, p) for o, ps in orders.items() for p in ps], "OrderID string, ProductKey int")
    products = spark.createDataFrame([(p, f"P{p % 39}") for p in range(40)], "ProductKey int, ProductID string")
    found = reports.products_bought_together(facts, products, block=4).collect()
    baskets = [{f"P{p % 39}" for p in ps} for ps in orders.values()]
    names = sorted(set().union(*baskets))
    expected = {(a, b): sum({a, b} <= x for x in baskets) for a in names for b in names if a < b and any({a, b} <= x for x in baskets)}
    assert len(found) == len(expected) and {(r.product_a, r.product_b): r.orders_together for r in found} == expected
    pair = next(r for r in found if (r.product_a, r.product_b) == ("P1", "P2"))
    assert (pair.orders_a, pair.orders_b, pair.lift) == (3, 3, 3 * 4 / 9)


def test_quotes_in_export_fields(spark):
    lines = [('a,24" wide,b', ["a", '24" wide', "b"], [2]), ('"x,y",z', ["x,y", "z"], []), ('"say ""hi""",z', ['say "hi"', "z"], []),
             ('"x,y" z,w', ['"x,y" z', "w"], [1]), ('a,"open,b', ["a", '"open,b'], [2]), (' "x,y"', [' "x', 'y"'], [1, 2]), ('"",""""', ["", '"'], []),
             ('"a"b"c,d"', ['"a"b"c', 'd"'], [1, 2])]
    df = spark.createDataFrame([("f", i, text) for i, (text, _, _) in enumerate(lines, 2)], tables.LINES_SCHEMA)
    fields = {r.LineNo: r.t for r in df.select("LineNo", jobs.csv_lines.split_fields(F.col("Line")).alias("t")).collect()}
    stray = {(r.LineNo, r.position) for r in jobs.csv_lines.csv_stray_quotes(df).collect()}
    assert fields == {i: expected for i, (_, expected, _) in enumerate(lines, 2)}
    assert stray == {(i, p) for i, (_, _, positions) in enumerate(lines, 2) for p in positions}
