"""Jobs on outcomes, nearest ZIP codes and delivered changes against SQL or a plain count."""

from __future__ import annotations

import pytest

from citylayers.operators import changes, nearest
from citylayers.plans import outcomes
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["open_time_curves", "resolution_outcomes_by_agency", "zip_from_nearest_request"])
def test_job_matches_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    found = getattr(outcomes, name)(spark, tables)
    assert assert_same_rows(found, getattr(outcomes, name.upper() + "_SQL"), tables) > 0


def test_last_delivered_record_counts(spark):
    """Records made up for the test."""
    rows = [("1", "old", "a", 9), ("1", "new", "b", 2), ("1", None, "b", 7), (None, "x", "c", 1)]
    records = spark.createDataFrame(rows, "id string, v string, file string, line int")
    last = changes.last_delivered(records, "id", ["file", "line"])
    assert [tuple(r) for r in last.collect()] == [("1", None)]


def test_far_and_missing_points(spark):
    """Points made up for the test: a dense town, a place far outside it, and two equally near values."""
    points = [(k / 1000, k / 1000, "20000") for k in range(50)] + [(80.0, 100.0, "3"), (80.0, 102.0, "2")]
    points = spark.createDataFrame(points, "latitude double, longitude double, zip string")
    places = spark.createDataFrame([(80.0, 101.0), (-89.0, -179.0), (0.0, 0.0)], "latitude double, longitude double")
    found = {r["latitude"]: (r["zip"], r["distance"]) for r in nearest.nearest_value(places, points, "zip").collect()}
    assert found[80.0] == ("2", 0.75) and found[0.0] == ("20000", 0.0) and found[-89.0][0] == "20000"
    none = nearest.nearest_value(places, points.limit(0), "zip").collect()
    assert len(none) == 3 and all(r["zip"] is None and r["distance"] is None for r in none)
