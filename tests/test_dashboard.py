"""The stored dashboard table follows every version of the star. All order lines here are made up."""

from __future__ import annotations

import random

from starload import schemas as S
from starload.operators import reports
from starload.plans import audits, dashboard, etl
from starload.sources import tables
from starload.sources.store import StarStore
from test_batches import feed_of, line


def random_lines(batches):
    """Products that change category, late lines of old orders, and rows that vanish and come back."""
    rng, lines, kinds = random.Random(7), [], ["Furniture", "Technology", None, "Furniture", "Technology", None]
    for batch in batches:
        kinds[rng.randrange(6)] = rng.choice(["Furniture", "Technology", None])
        for _ in range(5):
            p, order = rng.randrange(6), rng.randrange(12)
            lines.append(line(len(lines), f"O{order}", f"P{p}", batch, Category=kinds[p], OrderDate=f"2016-{1 + order % 3:02d}-05", Sales=str(rng.randrange(3))))
    return lines


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_the_table_is_right_after_every_batch_and_stop(spark, tmp_path):
    feed = feed_of(spark, [*random_lines(range(1, 8)), line(999, "O1", "P1", 8, ShipMode=None)])
    whole = etl.incremental_batch_load(StarStore(spark, f"{tmp_path}/a"), feed)
    final = rows_of(dashboard.refresh_dashboard(whole))
    before, last = {}, {}
    for e in whole.entries():
        if e.status != "loaded":
            continue
        star = whole.read(e)
        expected = rows_of(reports.sales_profit_analysis(star.facts, star.products, star.dates))
        last = {r[:5]: last[r[:5]] if before.get(r[:5]) == r else e.batch_id for r in expected}
        before = {r[:5]: r for r in expected}
        assert rows_of(dashboard.read_dashboard(whole, e.version)) == sorted([(*r, last[r[:5]]) for r in expected], key=str)
    assert len(set(last.values())) > 1

    parts = StarStore(spark, f"{tmp_path}/b")
    etl.incremental_batch_load(parts, feed.where("BatchID <= 3"))
    dashboard.refresh_dashboard(parts)
    etl.run_etl(parts, tables.batch(feed, 4), 4)
    etl.incremental_batch_load(parts, feed)
    assert rows_of(dashboard.refresh_dashboard(parts)) == final
    versions = len(parts.entries())
    assert rows_of(dashboard.refresh_dashboard(parts)) == final and len(parts.entries()) == versions

    facts = audits.restate_facts(parts, feed)
    star = parts.read()
    table = dashboard.refresh_dashboard(parts)
    assert rows_of(table.drop("last_batch")) == rows_of(reports.sales_profit_analysis(facts, star.products, star.dates))
    assert {r.last_batch for r in table.collect()} <= {None, *range(1, 8)}


def test_no_star_gives_no_table(spark, tmp_path):
    assert dashboard.refresh_dashboard(StarStore(spark, str(tmp_path))) is None
    store = StarStore(spark, f"{tmp_path}/empty")
    etl.incremental_batch_load(store, spark.createDataFrame([], tables.FEED_SCHEMA))
    assert dashboard.refresh_dashboard(store) is None and store.read().facts.schema == S.FACT_SCHEMA
