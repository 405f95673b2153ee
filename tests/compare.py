"""Bag comparison of Spark results with reference SQL results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("seq", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    return (type(v).__name__, v)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_bag(got, want, label=""):
    cg, cw = Counter(got), Counter(want)
    if cg == cw:
        return
    only_got = list((cg - cw).elements())[:10]
    only_want = list((cw - cg).elements())[:10]
    raise AssertionError(
        f"{label}: {len(got)} rows vs {len(want)} expected\n"
        f"  unexpected: {only_got}\n  missing: {only_want}"
    )
