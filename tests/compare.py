"""Compare a Spark DataFrame with rows from another engine, as multisets.

Values are normalised before comparison: timestamps to epoch microseconds
(naive values are read as UTC), doubles rounded to 9 decimals, arrays to tuples.
"""

from __future__ import annotations

import calendar
import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            return calendar.timegm(v.timetuple()) * 1_000_000 + v.microsecond
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, Decimal):
        return _norm(float(v)) if v != int(v) else int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, 9)
        return int(r) if r == int(r) else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        cols.append(F.unix_micros(c).alias(f.name) if isinstance(f.dataType, T.TimestampType) else c)
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def other_rows(rows: list[tuple]) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str | None:
    """None when equal as multisets, else a short report."""
    a, b = Counter(left), Counter(right)
    if a == b:
        return None
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    return (
        f"rows {len(left)} vs {len(right)}; only left {len(only_a)}: {sorted(only_a, key=repr)[:limit]}; "
        f"only right {len(only_b)}: {sorted(only_b, key=repr)[:limit]}"
    )


def duck_for(folder: str):
    """A DuckDB connection with a view for each Parquet table of a folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con
