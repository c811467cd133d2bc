"""Every job with reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest import data_dir, duck_views
from starload.plans import jobs
from starload.operators.quality import CheckFailed
from starload.plans.reference_sql import LOADABLE_BATCH_SQL, REFERENCE_SQL
from starload.streaming import feed_stream

FOLDERS = ["sf0.001", "odd"]


def job_for(name):
    return getattr(jobs, name, None) or getattr(feed_stream, name)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_views(folder)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, folder, duck, name):
    try:
        df = job_for(name)(spark, folder)
    except CheckFailed:
        # A load job refuses to run when no delivery batch passes the checks.
        assert duck.execute(LOADABLE_BATCH_SQL).fetchone()[0] is None
        return
    rows = df.collect()
    cur = duck.execute(REFERENCE_SQL[name])
    expected = cur.fetchall()
    cols = [d[0] for d in cur.description]
    assert_same_rows(rows, df.columns, expected, cols, rel=1e-6, abs_tol=1e-9)
