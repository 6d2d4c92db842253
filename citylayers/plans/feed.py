"""Queries over the status-update feed, with the SQL that states each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citylayers.operators import updates as ops
from citylayers.plans.incremental import upsert_latest_updates
from citylayers.plans.inputs import request_updates, silver_requests
from citylayers.plans.sql import with_silver
from citylayers.schemas import SILVER_SCHEMA
from citylayers.session import new_work_dir
from citylayers.sources.tables import table_overwrite, table_overwrite_partitioned, table_scan

AS_OF = "2023-01-01 00:00:00"


def update_feed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feed with each update kept exactly once; return that table."""
    path = new_work_dir(spark, "feed") + "/request_updates"
    table_overwrite(ops.dedup_feed(request_updates(spark, tables_dir)), path)
    return table_scan(spark, path)


def request_state_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's status as known at the start of 2023."""
    return ops.state_as_of(request_updates(spark, tables_dir), AS_OF)


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How requests move between statuses, per month."""
    return ops.status_transitions(request_updates(spark, tables_dir))


def first_update_delay_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from creation to the first status change, per agency and year."""
    return ops.first_update_delay(silver_requests(spark, tables_dir), request_updates(spark, tables_dir))


def request_current_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver, merge each request's latest update into it, and return the table."""
    path = new_work_dir(spark, "upsert") + "/silver"
    table_overwrite_partitioned(silver_requests(spark, tables_dir), path)
    upsert_latest_updates(spark, path, request_updates(spark, tables_dir))
    return table_scan(spark, path, schema=SILVER_SCHEMA)


UPDATE_FEED_DEDUP_SQL = "SELECT DISTINCT * FROM request_updates"
_LATEST = "row_number() OVER (PARTITION BY unique_key ORDER BY updated_at DESC, update_id DESC)"
REQUEST_STATE_AS_OF_SQL = (
    f"SELECT unique_key, status, updated_at, update_id, closed_date FROM (SELECT *, {_LATEST} AS rn FROM "
    "(SELECT DISTINCT * FROM request_updates) WHERE status IS NOT NULL "
    f"AND updated_at < TIMESTAMP '{AS_OF}' AND received_at < TIMESTAMP '{AS_OF}') WHERE rn = 1"
)
STATUS_TRANSITION_COUNTS_SQL = (
    "SELECT from_status, to_status, year_month, CAST(count(*) AS BIGINT) AS count FROM (SELECT "
    "coalesce(lag(status) OVER (PARTITION BY unique_key ORDER BY updated_at, update_id), 'NEW') AS from_status, "
    "status AS to_status, strftime(updated_at, '%Y-%m') AS year_month "
    "FROM (SELECT DISTINCT * FROM request_updates) WHERE status IS NOT NULL) GROUP BY 1, 2, 3"
)
FIRST_UPDATE_DELAY_BY_AGENCY_SQL = with_silver(
    ", f AS (SELECT s.agency, s.year, date_diff('second', s.created_date, min(u.updated_at)) / 3600.0 AS d "
    "FROM silver s JOIN (SELECT DISTINCT * FROM request_updates) u ON s.unique_key = u.unique_key "
    "AND u.updated_at >= s.created_date WHERE s.created_date IS NOT NULL "
    "GROUP BY s.unique_key, s.agency, s.year, s.created_date), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY agency, year ORDER BY d) AS rn, "
    "count(*) OVER (PARTITION BY agency, year) AS n FROM f) "
    "SELECT agency, year, CAST(n AS BIGINT) AS n, avg(d) AS mean_delay_hours, "
    "min(d) FILTER (WHERE rn >= ceil(0.5 * n)) AS median_delay_hours FROM r GROUP BY agency, year, n"
)
_SILVER_COLS_UPSERT = (
    "s.unique_key, s.created_date, CASE WHEN ap THEN u.closed_date ELSE s.closed_date END AS closed_date, "
    "s.agency, s.agency_name, s.complaint_type, s.descriptor, s.location_type, s.incident_zip, s.incident_address, "
    "s.street_name, s.cross_street_1, s.cross_street_2, s.intersection_street_1, s.intersection_street_2, "
    "s.address_type, s.city, s.landmark, s.facility_type, CASE WHEN ap THEN u.status ELSE s.status END AS status, "
    "s.due_date, CASE WHEN ap AND u.resolution_description IS NOT NULL THEN u.resolution_description "
    "ELSE s.resolution_description END AS resolution_description, "
    "CASE WHEN ap THEN u.updated_at ELSE s.resolution_action_updated_date END AS resolution_action_updated_date, "
    "s.community_board, s.bbl, s.borough, s.x_coordinate_state_plane, s.y_coordinate_state_plane, "
    "s.open_data_channel_type, s.park_facility_name, s.park_borough, s.vehicle_type, s.taxi_company_borough, "
    "s.taxi_pick_up_location, s.bridge_highway_name, s.bridge_highway_direction, s.road_ramp, "
    "s.bridge_highway_segment, s.latitude, s.longitude, s.location_city, s.location, s.location_address, "
    "s.location_zip, s.location_state, s.month, s.year"
)
REQUEST_CURRENT_STATE_UPSERT_SQL = with_silver(
    f", u AS (SELECT * FROM (SELECT *, {_LATEST} AS rn FROM (SELECT DISTINCT * FROM request_updates) "
    "WHERE status IS NOT NULL) WHERE rn = 1), "
    "j AS (SELECT s.*, u.unique_key AS _k, (u.unique_key IS NOT NULL AND (s.resolution_action_updated_date IS NULL "
    "OR s.resolution_action_updated_date <= u.updated_at)) AS ap FROM silver s LEFT JOIN u ON s.unique_key = u.unique_key) "
    f"SELECT {_SILVER_COLS_UPSERT} FROM j s LEFT JOIN u ON s._k = u.unique_key"
)
