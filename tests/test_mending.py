"""Mending a loaded star. All order lines here are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starload.operators import cleaning
from starload.plans import audits, etl, mending
from starload.sources.store import StarStore
from test_batches import feed_of, line


def load(spark, path, lines):
    return etl.incremental_batch_load(StarStore(spark, str(path)), feed_of(spark, lines))


def test_missed_orders_extend_the_calendar_once(spark, tmp_path):
    early, late = dict(OrderDate="2013-12-30", ShipDate="2014-01-02"), dict(OrderDate="2018-01-02", ShipDate="2018-01-03")
    lines = [line(1, "O1", "P1"), line(2, "O2", "P1", **early), line(3, "O1", "P1", 2, **late), line(4, "O2", "P1", 2, Sales="9", **late),
             line(5, "O3", "P1", 3, ShipMode=None, **late), line(6, "O4", "P1", 4, **late)]
    store = load(spark, tmp_path, lines)
    added = {(r.OrderID, r.OrderDateKey, r.Sales) for r in mending.backfill_missed_orders(store).collect()}
    assert added == {("O2", 20131230, Decimal("10.00")), ("O4", 20180102, Decimal("10.00"))}
    star = store.read()
    days = sorted(r.FullDate for r in star.dates.collect())
    assert days == [dt.date(2013, 12, 30) + dt.timedelta(i) for i in range(len(days))] and days[-1] == dt.date(2018, 1, 2)
    assert star.facts.count() == 3
    versions = len(store.entries())
    assert mending.backfill_missed_orders(store).isEmpty() and len(store.entries()) == versions

    more = feed_of(spark, [*lines, line(7, "O5", "P9", 5, **late)])
    assert etl.incremental_batch_load(store, more).read().facts.count() == 4
    found = {(r.BatchID, r.outcome): r.fact_rows for r in audits.reconcile_load(store, more).collect()}
    assert found[5, "inserted"] == 1 and found[1, "outside calendar"] == 0


def test_readable_rejects_reach_the_star_once(spark, tmp_path):
    lines = [line(1, "O1", "P1"), line(2, "O2", "P2", OrderDate="3/4/16", CustomerID="C2", City="Lyon"),
             line(3, "O3", "P1", Sales="$1,200.50", Quantity="1,000.0", Discount="1%", City="Nice"), line(4, "O4", "P1", Sales="much"),
             line(5, "O5", "P1", Sales="$5", ShipMode=None), line(6, "O6", "P1", OrderDate="1/2/19"),
             line(7, "O2", "P2", 2, Sales="$7"), line(8, "O1", "P1", 2, Sales="$8")]
    store = load(spark, tmp_path, lines)
    assert store.read().facts.count() == 1
    feed = feed_of(spark, lines)
    found = {tuple(r) for r in mending.repair_rejects(store, feed).collect()}
    day, two, none = dt.date(2016, 3, 4), Decimal("2.00"), Decimal("0.00")
    assert found == {(1, "O2", "P2", "C2", day, Decimal("10.00"), 1, none, two),
                     (1, "O3", "P1", "C1", day, Decimal("1200.50"), 1000, Decimal("0.01"), two)}
    star = store.read()
    assert star.facts.count() == 3 and {(r.CustomerID, r.City) for r in star.customers.collect()} == {("C1", "Paris"), ("C2", "Lyon")}
    assert mending.repair_rejects(store, feed).isEmpty() and store.read().facts.count() == 3
    assert {r.version for r in audits.customer_history(store).where("CustomerID = 'C2'").collect()} == {1}


@pytest.mark.parametrize("column, text, value", [
    ("OrderDate", " 11/8/16", dt.date(2016, 11, 8)), ("OrderDate", "13/8/16", dt.date(2016, 8, 13)), ("OrderDate", "31/02/16", None),
    ("OrderDate", "2016/11/08", None), ("OrderDate", "1/2/3", None), ("OrderDate", "2016-11-08", dt.date(2016, 11, 8)),
    ("Sales", " $1,000.5 ", Decimal("1000.50")), ("Sales", "$$5", None), ("Sales", "5$", None), ("Profit", "$-5", Decimal("-5.00")),
    ("Quantity", "3.0", 3), ("Quantity", "3.5", None), ("Quantity", "3.", None), ("Quantity", "1,000", 1000), ("Quantity", ".0", None),
    ("Discount", "20%", Decimal("0.20")), ("Discount", "1%", Decimal("0.01")), ("Discount", "150%", Decimal("1.50")), ("Discount", "15.5%", Decimal("0.16")),
    ("Discount", "20", Decimal("0.20")), ("Discount", "1", Decimal("1.00")), ("Discount", "%", None), ("Discount", "5%%", None), ("Discount", None, None),
])
def test_tolerant_reading(spark, column, text, value):
    assert cleaning.clean_feed(feed_of(spark, [line(1, "O1", "P1", **{column: text})]), tolerant=True).first()[column] == value


def test_customers_that_differ_in_case_become_one(spark, tmp_path):
    lines = [line(1, "O1", "P1", CustomerID="AB-1"), line(2, "O2", "P1", 2, CustomerID="ab-1", City="Nice"), line(3, "O3", "P1", 2, CustomerID="aB-1", Sales="5"),
             line(4, "O4", "P1", 3, CustomerID="ÄB-1"), line(5, "O5", "P1", 3, CustomerID="äb-1"),
             line(6, "O9", "P1", 3, CustomerID="Ab-1", OrderDate="2019-01-01")]
    store = load(spark, tmp_path, lines)
    segments = store.current().facts
    found = {(r.CustomerID, r.kept_CustomerID, r.kept_CustomerKey, r.moved_rows, r.moved_sales) for r in mending.unify_customers(store).collect()}
    assert found == {("ab-1", "AB-1", 1, 1, Decimal("10.00")), ("aB-1", "AB-1", 1, 1, Decimal("5.00")), ("Ab-1", "AB-1", 1, 0, Decimal("0.00"))}
    star = store.read()
    assert {(r.CustomerID, r.City) for r in star.customers.collect()} == {("AB-1", "Paris"), ("ÄB-1", "Paris"), ("äb-1", "Paris")}
    assert tuple(star.facts.agg(F.count("*"), F.sum("Sales")).first()) == (5, Decimal("45.00")) and star.facts.where("CustomerKey = 1").count() == 3
    # Only the second batch's segment held lines that moved.
    assert [s in store.current().facts for s in segments] == [True, False, True]
    assert mending.unify_customers(store).isEmpty()
    etl.check_load(star, star.facts)
