"""Compare a DataFrame with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["patients", "people", "record_lines", "outline_lines", "map_lines", "cond_rules",
          "script_lines", "schema_lines"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def assert_same(df, tables_dir: str, sql: str):
    names, want = duck_rows(tables_dir, sql)
    assert [n.lower() for n in names] == [c.lower() for c in df.columns]
    got = rows_of(df)
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    assert got == want, f"extra {extra} missing {missing}"
