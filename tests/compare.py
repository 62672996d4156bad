"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "bronze_affiliation",
    "bronze_behaviour",
    "bronze_customers",
    "affiliation_txt_lines",
    "behaviour_csv_lines",
    "customers_sql_lines",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, folder: str, sql: str, drop=()):
    cols, expected = duckdb_rows(folder, sql)
    keep = [c for c in spark_df.columns if c not in drop]
    assert keep == [c for c in cols if c not in drop], (keep, cols)
    idx = [cols.index(c) for c in keep]
    got = normalized([tuple(r[c] for c in keep) for r in spark_df.collect()])
    want = normalized([tuple(r[i] for i in idx) for r in expected])
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
