"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("accounts", "statement_uploads", "statement_lines", "expense_entries", "holdings")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), places) if places < 9 else v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize_rows(rows, places: int = 9):
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, con, sql: str, places: int = 9, columns=None):
    """Spark result and DuckDB result hold the same multiset of rows (columns in order)."""
    cols = columns or spark_df.columns
    got = normalize_rows([tuple(r) for r in spark_df.select(*cols).collect()], places)
    rel = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})")
    want = normalize_rows(rel.fetchall(), places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
