"""Jobs over the whole feed deal their rows out before they sort or count them."""

from __future__ import annotations

import datetime as dt

import pytest

from starload import schemas as S
from starload.operators import cleaning, monitoring
from starload.sources import tables

# order lines made up for the test
LINE = {"OrderID": "O-1", "ProductID": "P-1", "CustomerID": "C-1", "OrderDate": "2016-01-02", "ShipDate": "2016-01-05",
        "Sales": "10", "Quantity": "1", "Discount": "0", "Profit": "2", "BatchID": 1, "ArrivedAt": dt.datetime(2016, 2, 1)}


@pytest.fixture
def feed(spark):
    lines = [LINE | {"RawID": "1"}, LINE | {"RawID": "1"}, LINE | {"RawID": "2", "BatchID": 2, "Quantity": "3"},
             LINE | {"RawID": "3", "OrderID": None}, LINE | {"RawID": "4", "OrderID": "O-2", "City": "x"},
             LINE | {"RawID": "4", "OrderID": "O-2", "StateName": "x"}]
    return spark.createDataFrame([tuple(line.get(c) for c in tables.FEED_SCHEMA.names) for line in lines], tables.FEED_SCHEMA)


def before_exchange(df) -> str:
    """The steps of the plan that run before rows are first exchanged."""
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")[-1]


def test_lines_are_ranked_after_the_exchange(feed):
    typed = cleaning.raw_to_typed_rows(feed, by=("BatchID",))
    assert "Sort" not in before_exchange(typed) and "WindowGroupLimit" not in before_exchange(typed)
    assert sorted((r.BatchID, r.OrderID, r.Quantity) for r in typed.collect()) == [(1, "O-1", 1), (1, "O-2", 1), (2, "O-1", 3)]
    in_parts = cleaning.raw_to_typed_rows(feed, by=("BatchID",), parts=3)
    assert in_parts.columns == ["BatchID", *S.TYPED_FIELDS] and in_parts.exceptAll(typed).isEmpty() and typed.exceptAll(in_parts).isEmpty()


def test_repeated_rows_are_counted_after_the_exchange(feed):
    found = monitoring.repeated_raw_rows(feed)
    assert "Aggregate" not in before_exchange(found)
    assert [tuple(r) for r in found.collect()] == [("1", 1, 2)]


def test_lines_of_several_batches_are_counted_after_the_exchange(feed):
    found = monitoring.cross_batch_duplicates(feed)
    assert "Aggregate" not in before_exchange(found)
    assert [tuple(r) for r in found.collect()] == [("O-1", "P-1", 2, 1, 2, 3, 2)]
