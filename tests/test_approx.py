"""Approximate queries within their stated allowances, and the repeatable sample."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from citylayers.operators.analytics import resolution_hours
from citylayers.plans import analytics, service
from citylayers.plans.inputs import silver_requests


def test_distinct_addresses_within_allowance(spark, odd_dir):
    silver = silver_requests(spark, odd_dir).filter(F.col("year").isNotNull())
    exact = {
        (r.borough, r.year, r.month): r.n
        for r in silver.groupBy("borough", "year", "month").agg(F.count_distinct("incident_address").alias("n")).collect()
    }
    got = analytics.approx_distinct_addresses(spark, odd_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        true = exact[(r.borough, r.year, r.month)]
        assert abs(r.approx_addresses - true) <= 0.05 * true + 2


def _exact_percentile(values: np.ndarray, p: float) -> float:
    p = min(max(p, 0.0), 1.0)
    rank = max(1, math.ceil(p * len(values)))
    return float(np.sort(values)[rank - 1])


def test_resolution_percentiles_within_rank_allowance(spark, odd_dir):
    hours = resolution_hours(silver_requests(spark, odd_dir)).toPandas()
    groups = {k: g["hours"].to_numpy() for k, g in hours.groupby(["complaint_type", "year"])}
    got = analytics.approx_resolution_percentiles(spark, odd_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        v = groups[(r.complaint_type, r.year)]
        assert r.n == len(v)
        for est, p in ((r.approx_median_hours, 0.5), (r.approx_p90_hours, 0.9)):
            assert _exact_percentile(v, p - 0.01) <= est <= _exact_percentile(v, p + 0.01)


def test_rolling_year_within_allowances(spark, odd_dir):
    silver = silver_requests(spark, odd_dir).where("year is not null").toPandas()
    silver["at"] = silver.year * 12 + silver.month
    hours = (silver.closed_date - silver.created_date).dt.total_seconds() / 3600
    silver["hours"] = hours.where(hours >= 0)
    silver["borough"] = silver.borough.fillna("none")
    got = service.rolling_year_summary(spark, odd_dir).collect()
    assert len(got) == len(silver[["borough", "at"]].drop_duplicates())
    for r in got:
        at = r.year * 12 + r.month
        rows = silver[(silver.borough == (r.borough or "none")) & (silver["at"] <= at) & (silver["at"] > at - 12)]
        assert r.n_requests == len(rows)
        true = rows.incident_address.nunique()
        assert abs(r.approx_addresses - true) <= 0.05 * true + 2
        v = rows.hours.dropna().to_numpy()
        for est, p in ((r.approx_median_hours, 0.5), (r.approx_p90_hours, 0.9)):
            assert est is None if not len(v) else _exact_percentile(v, p - 0.01) <= est <= _exact_percentile(v, p + 0.01)


def test_top_addresses_are_the_exact_leaders(spark, odd_dir):
    silver = silver_requests(spark, odd_dir).filter("year IS NOT NULL AND incident_address IS NOT NULL")
    counts = silver.groupBy("year", "incident_address").count().toPandas()
    got = analytics.approx_top_addresses(spark, odd_dir).toPandas()
    for year, g in counts.groupby("year"):
        ranked = g.sort_values(["count", "incident_address"], ascending=[False, True]).head(20)
        mine = got[got.year == year].sort_values("rank")
        assert list(mine.incident_address) == list(ranked.incident_address)
        assert list(mine.approx_count) == list(ranked["count"])
        assert list(mine["rank"]) == list(range(1, len(ranked) + 1))


def test_stratified_sample_sizes_and_repeatability(spark, odd_dir):
    silver = silver_requests(spark, odd_dir)
    sizes = {r.complaint_type: r["count"] for r in silver.groupBy("complaint_type").count().collect()}
    first = analytics.stratified_sample_by_type(spark, odd_dir)
    got = {r.complaint_type: r["count"] for r in first.groupBy("complaint_type").count().collect()}
    for t, n in sizes.items():
        s = got.get(t, 0)
        assert abs(s - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
        if n >= 100:
            assert s >= 1
    keys = sorted(r.unique_key for r in first.select("unique_key").collect())
    again = sorted(r.unique_key for r in analytics.stratified_sample_by_type(spark, odd_dir).select("unique_key").collect())
    assert keys == again and len(keys) == len(set(keys))
    assert first.exceptAll(silver).count() == 0
