"""Shared test helpers: normalising rows and running reference SQL in DuckDB."""

import collections
import datetime
import decimal
import os

import duckdb


def norm(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    return str(v)


def bag(rows):
    """Rows as a multiset of normalised tuples."""
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def duck(folder: str, sql: str):
    """Run SQL in DuckDB with every Parquet table of the folder as a view; (columns, rows)."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-len('.parquet')]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, cur.fetchall()
