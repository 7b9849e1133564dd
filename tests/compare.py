"""Row-set comparison of a Spark result with a reference result."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else round(v, 6)))
        else:
            out.append((1, v))
    return tuple(str(x) for x in out)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, key_cols: int | None = None, rel=1e-9, abs_=1e-12):
    """Equal multisets of rows; floats compared with a tolerance."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    k = key_cols
    g = sorted(got, key=lambda r: _sort_key(r[:k] if k else r))
    w = sorted(want, key=lambda r: _sort_key(r[:k] if k else r))
    for a, b in zip(g, w):
        assert len(a) == len(b), f"width {len(a)} != {len(b)}"
        assert all(_close(x, y, rel, abs_) for x, y in zip(a, b)), f"\n got  {a}\n want {b}"
