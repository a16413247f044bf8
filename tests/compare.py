"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else repr(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def canonical(rows) -> Counter:
    return Counter(tuple(_canon(v) for v in r) for r in rows)


def assert_close_to_sql(df: DataFrame, sql: str, folder: str) -> int:
    """As :func:`assert_matches_sql`, for rows with a key beside their floats, which may differ in the last digits."""
    names, expected = duckdb_rows(sql, folder)
    assert df.columns == names
    split = lambda rows: {tuple(_canon(v) for v in r if not isinstance(v, float)): [v for v in r if isinstance(v, float)] for r in rows}
    got = df.collect()
    a, b = split(got), split(expected)
    assert a.keys() == b.keys() and len(a) == len(got) == len(expected)
    same = lambda x, y: math.isclose(x, y, rel_tol=1e-9) or math.isnan(x) and math.isnan(y)
    wrong = [k for k in a if not all(map(same, a[k], b[k]))]
    assert not wrong, wrong[:5]
    return len(got)


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> int:
    """Same column names, same multiset of rows; returns the row count."""
    names, expected = duckdb_rows(sql, folder)
    got = df.collect()
    assert [n.lower() for n in df.columns] == [n.lower() for n in names]
    a, b = canonical(got), canonical(expected)
    if a != b:
        missing = list((b - a).items())[:5]
        extra = list((a - b).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)}; missing {missing}; unexpected {extra}")
    return len(got)
