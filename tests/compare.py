"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", round(float(v), 4))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("0", "")
    if isinstance(v, (dt.datetime, dt.date)):
        return ("d", v.isoformat())
    return ("s", str(v))


def _key(row):
    return tuple(("f", 0.0) if x[0] == "f" else x for x in row)


def assert_same_rows(spark_rows, spark_cols, duck_rows, duck_cols, rel=1e-9, abs_tol=1e-9):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for a, b in zip(left, right):
        for x, y, name in zip(a, b, spark_cols):
            if x[0] == "f" and y[0] == "f":
                both_nan = math.isnan(x[1]) and math.isnan(y[1])
                assert both_nan or math.isclose(x[1], y[1], rel_tol=rel, abs_tol=abs_tol), (
                    name, a, b)
            elif x[0] == "f" or y[0] == "f":
                assert x[0] == "f" and y[0] == "n" or x[0] == "n" and y[0] == "f", (name, a, b)
                assert math.isclose(x[1], y[1], rel_tol=rel, abs_tol=abs_tol), (name, a, b)
            else:
                assert x == y, (name, a, b)
