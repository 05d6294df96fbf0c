"""Compare a Spark result with equivalent SQL run by DuckDB over the same input tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

INPUT_TABLES = (
    "arrival_records",
    "city_temperatures",
    "country_temperatures",
    "country_codes",
    "port_codes",
    "airport_list",
    "city_demographics",
)


def duckdb_connection(folder: str):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, places: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def normalize(rows, places: int = 9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def compare(spark_rows, sql_rows, places: int = 9) -> tuple[bool, str]:
    """Multiset equality of two row lists, numbers compared after rounding to ``places``."""
    a, b = normalize(spark_rows, places), normalize(sql_rows, places)
    if a == b:
        return True, f"{sum(a.values())} rows match"
    only_a = list((a - b).items())[:5]
    only_b = list((b - a).items())[:5]
    return False, f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; only spark {only_a}; only sql {only_b}"
