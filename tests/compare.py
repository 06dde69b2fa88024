"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

LANDED = ("rating_lines", "movie_lines", "user_lines", "stored_averages", "genre_labels")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def compare(spark_df, duck_cols, duck_rows) -> list[str]:
    """Differences between the two results, as readable lines (empty when equal)."""
    problems = []
    if sorted(spark_df.columns) != sorted(duck_cols):
        problems.append(f"columns differ: {spark_df.columns} vs {duck_cols}")
        return problems
    cols = sorted(duck_cols)
    got = normalized([r.asDict() for r in spark_df.collect()], cols)
    want = normalized([dict(zip(duck_cols, r)) for r in duck_rows], cols)
    missing = want - got
    extra = got - want
    if missing or extra:
        problems.append(f"{sum(missing.values())} rows missing, {sum(extra.values())} extra")
        problems += [f"missing {r}" for r in list(missing)[:5]]
        problems += [f"extra {r}" for r in list(extra)[:5]]
    return problems
