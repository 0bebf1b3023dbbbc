"""Compare a Spark DataFrame with the rows of DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, table_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(table_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return decimal.Decimal(repr(v)).quantize(decimal.Decimal("0.000001"))
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return decimal.Decimal(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def compare(df, sql: str, table_dir: str, columns=None):
    """Assert that ``df`` and the SQL result hold the same multiset of rows
    over the SQL's columns (or ``columns``). Returns the row count."""
    cols, expected = duckdb_rows(sql, table_dir)
    use = list(columns or cols)
    idx = [cols.index(c) for c in use]
    exp = sorted((tuple(_norm(r[i]) for i in idx) for r in expected), key=_key)
    got = sorted((tuple(_norm(r[c]) for c in use) for r in df.select(*use).collect()), key=_key)
    if exp != got:
        missing = [r for r in exp if r not in set(got)][:5]
        extra = [r for r in got if r not in set(exp)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected over {use}\n"
            f"expected but missing: {missing}\nunexpected: {extra}")
    return len(got)
