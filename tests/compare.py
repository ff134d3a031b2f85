"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Row


def normalize(value, digits: int = 9):
    if isinstance(value, Row):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, float):
        if math.isnan(value) or value == 0.0:
            return 0.0 if value == 0.0 else value
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((normalize(r) for r in df.collect()), key=repr)


def same_rows(spark_rows: list[tuple], duck_rows: list[tuple]) -> tuple[bool, str]:
    left = sorted((normalize(r) for r in spark_rows), key=repr)
    right = sorted((normalize(r) for r in duck_rows), key=repr)
    if left == right:
        return True, ""
    only_left = [r for r in left if r not in right][:3]
    only_right = [r for r in right if r not in left][:3]
    return False, f"{len(left)} vs {len(right)} rows; spark only {only_left!r}; duckdb only {only_right!r}"
