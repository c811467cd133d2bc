"""Reports on small tables with known answers."""

from __future__ import annotations

from starload.operators import reports


def test_rank_within_groups_that_are_spread_over_tasks(spark):
    rows = [(i, "hot", i // 3) for i in range(300)] + [(300, None, 5), (301, None, 7), (302, None, None), (303, "one", None)]
    df = spark.createDataFrame(rows, "i int, g string, v int").repartition(5)
    found = {r.i: r.place for r in reports.rank_within(df, "g", "v", "place").collect()}
    expected = {
        i: 1 + sum(h == g and w is not None and (v is None or w > v) for _, h, w in rows)
        for i, g, v in rows
    }
    assert found == expected


def test_rank_within_an_empty_table(spark):
    df = spark.createDataFrame([], "i int, g string, v int")
    assert reports.rank_within(df, "g", "v", "place").collect() == []
