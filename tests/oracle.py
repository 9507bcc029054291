"""Compare a Spark result with result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import duckdb

TABLES = ["sensor_lines", "events", "payments", "login_attempts", "user_activity", "word_lines",
          "topic_messages", "student_changes", "doc_snapshots", "graph_vertices", "graph_edges",
          "catalog_products", "product_categories"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def assert_matches(df, folder: str, sql: str):
    cols, expected = duck(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of(df)
    exp = sorted((tuple(_norm(x) for x in r) for r in expected), key=repr)
    if got != exp:
        missing = [r for r in exp if r not in set(got)][:5]
        extra = [r for r in got if r not in set(exp)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; "
                             f"missing {missing}; extra {extra}")
