"""Order-insensitive comparison of a Spark result with reference SQL results."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _key(r):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in r)


def rows_of(pdf: pd.DataFrame, digits: int):
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and not hasattr(v, "tolist")
                                        and pd.isna(v)) else v, digits) for v in rec))
    return sorted(out, key=_key)


def assert_same(spark_df, duck_con, sql: str, digits: int = 6, rel: float = 1e-9):
    """Same columns (by name and order), same multiset of rows within a tolerance."""
    left = spark_df.toPandas()
    right = duck_con.execute(sql).fetchdf()
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    lr, rr = rows_of(left, digits), rows_of(right, digits)
    bad = [(a, b) for a, b in zip(lr, rr) if not _close(a, b, rel)]
    assert not bad, bad[:3]


def _close(a, b, rel):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y and not (x is None and y is None):
                return False
            continue
        if isinstance(x, float) or isinstance(y, float):
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6):
                return False
        elif isinstance(x, tuple):
            if not _close(x, y, rel):
                return False
        elif x != y:
            return False
    return True
