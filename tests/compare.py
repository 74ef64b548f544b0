"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

PROJECT_TABLES = ["playlists", "playlist_messages", "slice_docs", "api_payloads", "artist_meta", "track_meta", "seen_ids"]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value, places: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, decimal.Decimal):
        return round(float(value), places)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v, places) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v, places) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def multiset(rows, places: int = 6) -> Counter:
    return Counter(tuple(norm(v, places) for v in row) for row in rows)


def assert_same(spark_df, sql: str, tables_dir: str, places: int = 6):
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    left, right = multiset(s_rows, places), multiset(d_rows, places)
    only_spark = left - right
    only_duck = right - left
    assert not only_spark and not only_duck, (
        f"{len(s_rows)} vs {len(d_rows)} rows; only in Spark: {list(only_spark.items())[:5]}; "
        f"only in DuckDB: {list(only_duck.items())[:5]}"
    )
