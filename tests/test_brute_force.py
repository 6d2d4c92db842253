"""Queries without a SQL statement, checked against brute-force versions in pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd

from citylayers.plans import reports


def _pivot_by_hand(series: pd.DataFrame, column: str) -> pd.DataFrame:
    months = sorted(series["year_month"].unique())
    cats = sorted(series[column].dropna().unique(), key=lambda s: s.encode())
    table = {m: {c: 0 for c in cats} for m in months}
    for r in series.itertuples(index=False):
        value = getattr(r, column)
        if value is not None and not (isinstance(value, float) and np.isnan(value)):
            table[r.year_month][value] += r.count
    return pd.DataFrame([{"year_month": m, **table[m]} for m in months], columns=["year_month", *cats])


def test_type_matrix_is_the_pivoted_report(spark, odd_dir):
    series = reports.top_types_by_month(spark, odd_dir).toPandas()
    got = reports.type_month_matrix(spark, odd_dir).toPandas()
    want = _pivot_by_hand(series, "complaint_type")
    assert list(got.columns) == list(want.columns)
    assert got.astype(object).values.tolist() == want.astype(object).values.tolist()
    assert int(got.drop(columns="year_month").to_numpy().sum()) == int(series["count"].sum())


def test_borough_matrix_is_the_pivoted_report(spark, odd_dir):
    series = reports.top_boroughs_by_month(spark, odd_dir).toPandas()
    got = reports.borough_month_matrix(spark, odd_dir).toPandas()
    want = _pivot_by_hand(series, "borough")
    assert list(got.columns) == list(want.columns)
    assert got.astype(object).values.tolist() == want.astype(object).values.tolist()
