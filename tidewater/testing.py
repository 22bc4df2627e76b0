"""Compare a Spark job's result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

from pyspark.sql import DataFrame


def _norm(v, digits: int):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows, digits: int = 6) -> list:
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=_key)


def duckdb_rows(sql: str, folder: str) -> tuple[list, list]:
    """Run ``sql`` with every ``<folder>/<name>.parquet`` registered as view ``name``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df: DataFrame, sql: str, folder: str, digits: int = 6) -> tuple[bool, str]:
    """True when the job and the statement return the same multiset of rows."""
    cols, expected = duckdb_rows(sql, folder)
    got = df.collect()
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns differ: {df.columns} vs {cols}"
    a, b = normalise(got, digits), normalise(expected, digits)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return False, f"{len(a)} vs {len(b)} rows; only in job: {only_a}; only in reference: {only_b}"
