"""Order-free comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, duck_rows, digits: int = 9) -> None:
    got = normalise(spark_df.collect(), digits)
    want = normalise(duck_rows, digits)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
