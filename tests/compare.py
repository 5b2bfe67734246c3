"""Helpers to compare a Spark result with a DuckDB result of the same statement."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


def _cell(v):
    if v is None:
        return "NULL"
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_cell(x) for x in v) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(f"{_cell(k)}:{_cell(x)}" for k, x in sorted(v.items())) + "}"
    try:
        if pd.isna(v):
            return "NULL"
    except (TypeError, ValueError):
        return str(v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        if math.isinf(v):
            return str(v)
        return str(int(v)) if v.is_integer() else f"{round(v, 6):.6f}"
    if isinstance(v, int):
        return str(v)
    text = str(v)
    if len(text) >= 10 and text[10:] in ("", " 00:00:00"):
        return text[:10]
    return text


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy().astype(object)
    for c in df.columns:
        df[c] = df[c].map(_cell)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns[: len(spark_pdf.columns)]), (
        list(spark_pdf.columns), list(duck_pdf.columns))
    a = normalized(spark_pdf)
    b = normalized(duck_pdf[list(spark_pdf.columns)])
    if not a.equals(b):
        merged = a.merge(b, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; differing rows:\n{diff.head(10).T}")
