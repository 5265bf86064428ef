"""Run a DuckDB statement over a tables folder and compare rows with a DataFrame."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def normalize(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    return [d[0] for d in res.description], [tuple(normalize(v) for v in r) for r in res.fetchall()]


def frame_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(normalize(v) for v in r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str, ordered: bool = False) -> int:
    cols, rows = frame_rows(df)
    want_cols, want = duckdb_rows(tables_dir, sql)
    assert cols == want_cols
    if ordered:
        assert rows == want
    else:
        assert sorted(rows, key=sort_key) == sorted(want, key=sort_key)
    return len(rows)
