"""Order-free comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_rows(a_rows, b_rows) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v) for v in r) for r in a_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in b_rows), key=_key)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    return False, f"{len(a)} vs {len(b)} rows; only left {list(sa - sb)[:2]}; only right {list(sb - sa)[:2]}"
