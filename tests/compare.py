"""Comparing Spark results with expected rows, order-insensitively."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timezone


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}")
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, str) and v.startswith("{"):
        try:
            return ("json", _norm(json.loads(v)))
        except ValueError:
            return v
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def assert_same(spark_result, duck_result, name: str = "") -> None:
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, f"{name}: columns {s_cols} != {d_cols}"
    a, b = normalise(s_rows), normalise(d_rows)
    if a != b:
        extra = [r for r in a if r not in b][:3]
        missing = [r for r in b if r not in a][:3]
        raise AssertionError(
            f"{name}: {len(a)} vs {len(b)} rows; only in Spark {extra}; only in SQL {missing}"
        )
