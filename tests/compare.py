"""Row comparison of a Spark result with a reference result."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal

REL = 1e-9


def norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def same_value(a, b) -> bool:
    a, b = norm(a), norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, Decimal) and isinstance(b, Decimal):
        return a == b
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        fa, fb = float(a), float(b)
        return abs(fa - fb) <= REL * max(1.0, abs(fa), abs(fb))
    return a == b


def sort_key(row, idx):
    out = []
    for i in idx:
        v = norm(row[i])
        out.append((v is None, str(type(v)), v if v is not None else 0))
    return tuple(out)


def assert_same_rows(got_cols, got_rows, exp_cols, exp_rows, key=None, ordered=False, label=""):
    assert list(got_cols) == list(exp_cols), f"{label}: columns {got_cols} != {exp_cols}"
    assert len(got_rows) == len(exp_rows), f"{label}: {len(got_rows)} rows, expected {len(exp_rows)}"
    if not ordered:
        idx = [got_cols.index(k) for k in key] if key else list(range(len(got_cols)))
        got_rows = sorted(got_rows, key=lambda r: sort_key(r, idx))
        exp_rows = sorted(exp_rows, key=lambda r: sort_key(r, idx))
    bad = []
    for g, e in zip(got_rows, exp_rows):
        for c, a, b in zip(got_cols, g, e):
            if not same_value(a, b):
                bad.append((c, a, b, tuple(g)))
                break
        if len(bad) > 3:
            break
    assert not bad, f"{label}: differing rows {bad}"


def spark_rows(df):
    return list(df.columns), [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]
