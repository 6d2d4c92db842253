"""Compare a Spark result with a DuckDB statement over the same input tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["service_requests", "request_csv_lines", "request_updates", "agencies", "building_requests"]


def duckdb_rows(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, sql: str, tables_dir: str, ordered_by: str | None = None) -> int:
    """Rows equal as multisets (columns by position); optionally also the order of one column."""
    got = spark_df.toPandas()
    want = duckdb_rows(sql, tables_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _rows(got), _rows(want)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
    if ordered_by:
        col = [_norm(v) for v in got[ordered_by]]
        assert col == sorted(col), "rows are not in order"
    return len(g)
