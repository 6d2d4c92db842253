"""Jobs on service levels, places and layer states against the SQL stating their results."""

from __future__ import annotations

import pytest

from citylayers.plans import service
from tests.oracle import assert_same_rows

NAMES = [
    "borough_variant_counts",
    "resolution_breach_by_type",
    "repeat_address_requests",
    "types_sharing_addresses",
    "request_status_history",
    "dashboard_chart_data",
    "layer_reconciliation",
    "status_at_due_date",
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    found = getattr(service, name)(spark, tables)
    assert assert_same_rows(found, getattr(service, name.upper() + "_SQL"), tables) > 0


def test_charts_are_empty_without_gold_tables(spark, scratch_dir):
    paths = {"complaint_type": f"{scratch_dir}/none", "borough": f"{scratch_dir}/nothing"}
    assert service.chart_data(spark, paths).isEmpty()


def test_reconciliation_shows_a_stale_count(spark):
    """Rows made up for the test: one silver row, which the borough table counts twice."""
    bronze = spark.sql("select '1' unique_key, timestamp_ntz'2021-02-03 00:00:00' created_date, 'Noise' complaint_type")
    month = spark.sql("select 2021 year, 2 month, 1L count")
    row = service.reconcile_layers(bronze, month, month, month.union(month)).first()
    assert (row["type_count"], row["borough_count"], row["balanced"]) == (1, 2, False)
