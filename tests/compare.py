"""Order-free comparison of query results.

Rows are grouped by their exact (non-floating-point) values; within a group the
floating-point parts are sorted and compared with a relative tolerance, since
sums of doubles depend on the order of addition.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter, defaultdict

REL_TOL = 1e-9
ABS_TOL = 1e-6


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return round(float(value), 2)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _split(row):
    exact = tuple(v if not isinstance(v, float) else "<f>" for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _rows(rows, columns):
    out = []
    for r in rows:
        get = r.asDict() if hasattr(r, "asDict") else r
        out.append(tuple(_norm(get[c]) for c in columns))
    return out


def multiset(rows, columns) -> Counter:
    """Exact multiset of normalised rows (doubles rounded to 8 significant digits)."""
    return Counter(
        tuple(float(f"{v:.8g}") if isinstance(v, float) else v for v in row) for row in _rows(rows, columns)
    )


def _close(a, b) -> bool:
    return all(math.isclose(x, y, rel_tol=REL_TOL, abs_tol=ABS_TOL) for x, y in zip(a, b))


def diff(spark_rows, expected_rows, columns, limit: int = 5) -> str:
    """Empty when both row sets agree; otherwise a description of the difference."""
    got = defaultdict(list)
    want = defaultdict(list)
    for row in _rows(spark_rows, columns):
        exact, floats = _split(row)
        got[exact].append(floats)
    for row in _rows(expected_rows, columns):
        exact, floats = _split(row)
        want[exact].append(floats)
    problems = []
    for key in set(got) | set(want):
        a, b = sorted(got.get(key, [])), sorted(want.get(key, []))
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append((key, a[:3], b[:3]))
    if not problems:
        return ""
    return f"{len(problems)} differing groups, e.g. " + "; ".join(
        f"{k}: spark {a} reference {b}" for k, a, b in problems[:limit]
    )


def duck_rows(con, sql: str):
    """Rows of a DuckDB query as dicts by column name."""
    rel = con.sql(sql)
    names = rel.columns
    return [dict(zip(names, row)) for row in rel.fetchall()]
