"""Test data folders, and rows in a form that can be compared."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return v
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalize_rows(rows, columns):
    """Rows as a sorted list of tuples with floats rounded, for multiset equality."""
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df):
    return normalize_rows([r.asDict(recursive=True) for r in df.collect()], df.columns)
