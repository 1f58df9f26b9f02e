"""Order-insensitive comparison of a Spark result with a DuckDB result.

Rows are compared as multisets. Doubles are compared with a small relative
tolerance, because sums and means may add the same values in another order.
"""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.4f}")
        return (2, repr(v))

    return tuple(k(v) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def diff(left, right, limit=5):
    """Rows that differ after sorting both sides, a few of each side."""
    a, b = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    if len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)):
        return [], []
    bad = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    if len(a) != len(b):
        sa, sb = set(a), set(b)
        return [x for x in a if x not in sb][:limit], [y for y in b if y not in sa][:limit]
    return [x for x, _ in bad][:limit], [y for _, y in bad][:limit]
