"""Helpers to compare a job's DataFrame with a SQL statement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable

TABLES = [
    "flights",
    "flights_update",
    "airlines",
    "airports",
    "collecting_date",
    "agg_airports",
    "agg_airlines",
    "agg_destinations",
    "agg_carriers",
    "agg_weekdays",
    "agg_delays",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over views named after the Parquet tables of ``folder``."""
    import duckdb

    con = duckdb.connect()
    try:
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, [tuple(r) for r in cur.fetchall()]
    finally:
        con.close()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v
    return v


def normalized(rows: Iterable[tuple]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def multiset_diff(left: Iterable[tuple], right: Iterable[tuple]) -> tuple[Counter, Counter]:
    """Rows only in ``left`` and rows only in ``right``, copies counted."""
    a, b = Counter(normalized(left)), Counter(normalized(right))
    return a - b, b - a
