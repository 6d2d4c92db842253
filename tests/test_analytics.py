"""Analytic and update-feed queries against the SQL stating their results on the odd tables."""

from __future__ import annotations

import pytest

from citylayers.plans import analytics, feed
from tests.oracle import assert_same_rows

NAMES = [
    (analytics, "top_types_per_borough_year"),
    (analytics, "type_borough_year_rollup"),
    (analytics, "type_share_within_borough"),
    (analytics, "yoy_type_change"),
    (analytics, "daily_counts_rolling_7d"),
    (analytics, "daily_volume_anomalies"),
    (analytics, "open_backlog_month_end"),
    (analytics, "resolution_hours_by_type"),
    (analytics, "due_date_compliance_by_agency"),
    (analytics, "closed_before_created_audit"),
    (analytics, "geo_grid_monthly_density"),
    (analytics, "channel_mix_by_year"),
    (analytics, "agency_code_validation"),
    (analytics, "agency_group_monthly_counts"),
    (analytics, "borough_fill_from_zip"),
    (analytics, "data_quality_profile"),
    (analytics, "duplicate_key_report"),
    (feed, "update_feed_dedup"),
    (feed, "request_state_as_of"),
    (feed, "status_transition_counts"),
    (feed, "first_update_delay_by_agency"),
    (feed, "request_current_state_upsert"),
]


@pytest.mark.parametrize("module,name", NAMES, ids=[n for _, n in NAMES])
def test_query_matches_sql(spark, odd_dir, module, name):
    job = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    assert assert_same_rows(job(spark, odd_dir), sql, odd_dir) > 0
