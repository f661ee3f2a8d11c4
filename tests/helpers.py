"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ["log_lines", "log_files", "text_lines", "documents"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def duckdb_on_lines(values: list[str], sql: str, table: str = "log_lines"):
    """Run a reference query over a made-up line table held in DuckDB."""
    con = duckdb.connect()
    rows = [("f", i + 1, v) for i, v in enumerate(values)]
    con.sql(f"CREATE TABLE {table} (file_name VARCHAR, line_no BIGINT, value VARCHAR)")
    if rows:
        con.executemany(f"INSERT INTO {table} VALUES (?, ?, ?)", rows)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()
