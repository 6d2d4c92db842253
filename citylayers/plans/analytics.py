"""Analytic queries over silver requests, each with the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citylayers.operators import analytics as ops
from citylayers.operators import lookups, profiling
from citylayers.operators.sampling import stratified_sample
from citylayers.plans.inputs import agencies, raw_requests, silver_requests
from citylayers.plans.sql import with_silver
from citylayers.schemas import REQUEST_FIELDS
from citylayers.session import new_work_dir
from citylayers.sources.tables import table_overwrite, table_scan

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def top_types_per_borough_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each borough's three leading complaint types in each year."""
    return ops.top_types_per_borough_year(silver_requests(spark, tables_dir))


def type_borough_year_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by type, borough and year with subtotals at every level."""
    return ops.type_borough_year_rollup(silver_requests(spark, tables_dir))


def type_share_within_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each complaint type within each borough and year."""
    return ops.type_share_within_borough(silver_requests(spark, tables_dir))


def yoy_type_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change in request volume per complaint type."""
    return ops.yoy_type_change(silver_requests(spark, tables_dir))


def daily_counts_rolling_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts per type with a trailing seven-calendar-day average."""
    return ops.daily_counts_rolling_7d(silver_requests(spark, tables_dir))


def daily_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a type's count jumps more than three deviations above its last 28 days."""
    return ops.daily_volume_anomalies(silver_requests(spark, tables_dir))


def open_backlog_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests still open at each month end, per agency."""
    return ops.open_backlog_month_end(silver_requests(spark, tables_dir))


def resolution_hours_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count, mean, median and 90th percentile of resolution hours per type and year."""
    return ops.resolution_hours_by_type(silver_requests(spark, tables_dir))


def approx_resolution_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based median and 90th percentile of resolution hours per type and year."""
    return ops.approx_resolution_percentiles(silver_requests(spark, tables_dir))


def due_date_compliance_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of requests with a due date that closed by it, per agency and year."""
    return ops.due_date_compliance_by_agency(silver_requests(spark, tables_dir))


def closed_before_created_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver rows with impossible or placeholder dates to a quarantine table."""
    path = new_work_dir(spark, "date-audit") + "/quarantine"
    table_overwrite(ops.closed_before_created_audit(silver_requests(spark, tables_dir)), path)
    return table_scan(spark, path)


def geo_grid_monthly_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts on 0.01-degree cells."""
    return ops.geo_grid_monthly_density(silver_requests(spark, tables_dir))


def channel_mix_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and shares of each intake channel per year."""
    return ops.channel_mix_by_year(silver_requests(spark, tables_dir))


def approx_distinct_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct incident addresses per borough and month."""
    return ops.approx_distinct_addresses(silver_requests(spark, tables_dir))


def approx_top_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 addresses with the most requests in each year."""
    return ops.top_addresses_by_year(silver_requests(spark, tables_dir), 20)


def agency_code_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agency codes checked against the lookup: unknown codes and mismatched names."""
    return lookups.agency_code_validation(silver_requests(spark, tables_dir), agencies(spark, tables_dir))


def agency_group_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts per agency service group."""
    return lookups.agency_group_monthly_counts(silver_requests(spark, tables_dir), agencies(spark, tables_dir))


def borough_fill_from_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing or unspecified boroughs filled from the ZIP code's most reported borough."""
    return lookups.borough_fill_from_zip(silver_requests(spark, tables_dir))


def data_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, blanks and distinct values of every landed column."""
    return profiling.data_quality_profile(raw_requests(spark, tables_dir))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request keys landed more than once, with copies, versions and date spread."""
    return profiling.duplicate_key_report(raw_requests(spark, tables_dir))


def stratified_sample_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable one-per-cent sample of silver rows within every complaint type."""
    return stratified_sample(silver_requests(spark, tables_dir), "complaint_type", SAMPLE_FRACTION, SAMPLE_SEED)


def _ceil_rank(p: float) -> str:
    return f"rn >= ceil({p} * n)"


TOP_TYPES_PER_BOROUGH_YEAR_SQL = with_silver(
    "SELECT borough, year, complaint_type, count, rank FROM (SELECT borough, year, complaint_type, "
    "CAST(count(*) AS BIGINT) AS count, CAST(row_number() OVER (PARTITION BY borough, year "
    "ORDER BY count(*) DESC, complaint_type ASC NULLS LAST) AS INTEGER) AS rank FROM silver "
    "WHERE year IS NOT NULL AND borough IS NOT NULL GROUP BY borough, year, complaint_type) WHERE rank <= 3"
)
TYPE_BOROUGH_YEAR_ROLLUP_SQL = with_silver(
    "SELECT CASE grouping(complaint_type, borough, year) WHEN 0 THEN 'type_borough_year' WHEN 2 THEN 'type_year' "
    "WHEN 6 THEN 'year' ELSE 'total' END AS level, complaint_type, borough, year, CAST(count(*) AS BIGINT) AS count "
    "FROM silver GROUP BY GROUPING SETS ((complaint_type, borough, year), (complaint_type, year), (year), ())"
)
TYPE_SHARE_WITHIN_BOROUGH_SQL = with_silver(
    "SELECT borough, year, complaint_type, CAST(count(*) AS BIGINT) AS count, "
    "count(*) / sum(count(*)) OVER (PARTITION BY borough, year) AS share "
    "FROM silver WHERE year IS NOT NULL GROUP BY borough, year, complaint_type"
)
CHANNEL_MIX_BY_YEAR_SQL = with_silver(
    "SELECT year, open_data_channel_type, CAST(count(*) AS BIGINT) AS count, "
    "count(*) / sum(count(*)) OVER (PARTITION BY year) AS share "
    "FROM silver WHERE year IS NOT NULL GROUP BY year, open_data_channel_type"
)
YOY_TYPE_CHANGE_SQL = with_silver(
    ", t AS (SELECT complaint_type, year, count(*) AS total FROM silver WHERE year IS NOT NULL GROUP BY 1, 2) "
    "SELECT a.complaint_type, a.year, CAST(a.total AS BIGINT) AS total, CAST(coalesce(b.total, 0) AS BIGINT) AS prev_total, "
    "CAST(a.total - coalesce(b.total, 0) AS BIGINT) AS change, "
    "CASE WHEN coalesce(b.total, 0) <> 0 THEN (a.total - b.total) / b.total END AS pct_change "
    "FROM t a LEFT JOIN t b ON a.complaint_type = b.complaint_type AND b.year = a.year - 1"
)
DAILY_COUNTS_ROLLING_7D_SQL = with_silver(
    ", d AS (SELECT complaint_type, CAST(created_date AS DATE) AS day, count(*) AS count FROM silver "
    "WHERE created_date IS NOT NULL GROUP BY 1, 2) "
    "SELECT complaint_type, day, CAST(count AS BIGINT) AS count, sum(count) OVER (PARTITION BY complaint_type "
    "ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d FROM d"
)
DAILY_VOLUME_ANOMALIES_SQL = with_silver(
    ", d AS (SELECT complaint_type, CAST(created_date AS DATE) AS day, count(*) AS c FROM silver "
    "WHERE created_date IS NOT NULL GROUP BY 1, 2), "
    "sp AS (SELECT complaint_type, min(day) AS f, max(day) AS l FROM d GROUP BY 1), "
    "g AS (SELECT complaint_type, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM sp), "
    "s AS (SELECT g.complaint_type, g.day, coalesce(d.c, 0) AS count FROM g LEFT JOIN d "
    "ON g.complaint_type = d.complaint_type AND g.day = d.day), "
    "w AS (SELECT *, count(*) OVER w28 AS n, avg(count) OVER w28 AS baseline_mean, "
    "stddev_samp(count) OVER w28 AS baseline_sd FROM s "
    "WINDOW w28 AS (PARTITION BY complaint_type ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)) "
    "SELECT complaint_type, CAST(day AS DATE) AS day, CAST(count AS BIGINT) AS count, baseline_mean, baseline_sd, "
    "(count - baseline_mean) / baseline_sd AS z FROM w "
    "WHERE n = 28 AND baseline_sd > 0 AND (count - baseline_mean) / baseline_sd > 3"
)
OPEN_BACKLOG_MONTH_END_SQL = with_silver(
    ", m AS (SELECT range AS k FROM range(2019 * 12, 2024 * 12 + 12)), "
    "e AS (SELECT k, make_timestamp(CAST((k + 1) // 12 AS BIGINT), CAST((k + 1) % 12 + 1 AS BIGINT), 1, 0, 0, 0) AS month_end FROM m) "
    "SELECT s.agency, printf('%04d-%02d', k // 12, k % 12 + 1) AS year_month, CAST(count(*) AS BIGINT) AS open_count "
    "FROM silver s JOIN e ON s.created_date < e.month_end AND (s.closed_date IS NULL OR s.closed_date >= e.month_end) "
    "WHERE s.created_date >= TIMESTAMP '2019-01-01 00:00:00' GROUP BY s.agency, k"
)
_HOURS = "date_diff('second', created_date, closed_date) / 3600.0"
RESOLUTION_HOURS_BY_TYPE_SQL = with_silver(
    f", h AS (SELECT complaint_type, year, {_HOURS} AS hours FROM silver "
    "WHERE year IS NOT NULL AND closed_date IS NOT NULL AND closed_date >= created_date), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY complaint_type, year ORDER BY hours) AS rn, "
    "count(*) OVER (PARTITION BY complaint_type, year) AS n FROM h) "
    "SELECT complaint_type, year, CAST(n AS BIGINT) AS n, avg(hours) AS mean_hours, "
    f"min(hours) FILTER (WHERE {_ceil_rank(0.5)}) AS median_hours, min(hours) FILTER (WHERE {_ceil_rank(0.9)}) AS p90_hours "
    "FROM r GROUP BY complaint_type, year, n"
)
DUE_DATE_COMPLIANCE_BY_AGENCY_SQL = with_silver(
    "SELECT agency, year, CAST(count(*) AS BIGINT) AS with_due, "
    "CAST(count(*) FILTER (WHERE closed_date IS NOT NULL AND closed_date <= due_date) AS BIGINT) AS met, "
    "count(*) FILTER (WHERE closed_date IS NOT NULL AND closed_date <= due_date) / count(*) AS met_share "
    "FROM silver WHERE due_date IS NOT NULL AND year IS NOT NULL GROUP BY agency, year"
)
CLOSED_BEFORE_CREATED_AUDIT_SQL = with_silver(
    "SELECT unique_key, reason, created_date, closed_date FROM (SELECT unique_key, created_date, closed_date, "
    "CASE WHEN created_date IS NULL THEN 'created_missing' "
    "WHEN created_date < TIMESTAMP '2000-01-01 00:00:00' THEN 'created_placeholder' "
    "WHEN closed_date < TIMESTAMP '2000-01-01 00:00:00' THEN 'closed_placeholder' "
    "WHEN closed_date < created_date THEN 'closed_before_created' END AS reason FROM silver) WHERE reason IS NOT NULL"
)
GEO_GRID_MONTHLY_DENSITY_SQL = with_silver(
    "SELECT CAST(floor(latitude * 100) AS BIGINT) AS lat_cell, CAST(floor(longitude * 100) AS BIGINT) AS lon_cell, "
    "year, month, CAST(count(*) AS BIGINT) AS count FROM silver "
    "WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3, 4"
)
AGENCY_CODE_VALIDATION_SQL = with_silver(
    ", j AS (SELECT s.agency, s.agency_name, a.agency_name AS lname FROM silver s LEFT JOIN agencies a ON s.agency = a.agency) "
    "SELECT j.agency, bool_or(lname IS NOT NULL) AS known, CAST(count(*) AS BIGINT) AS n_rows, "
    "CAST(count(*) FILTER (WHERE lname IS NOT NULL AND (j.agency_name IS NULL OR j.agency_name <> lname)) AS BIGINT) "
    "AS n_name_mismatch, max(a2.agency) AS suggested "
    "FROM j LEFT JOIN agencies a2 ON upper(trim(j.agency)) = a2.agency GROUP BY j.agency"
)
AGENCY_GROUP_MONTHLY_COUNTS_SQL = with_silver(
    "SELECT coalesce(a.agency_group, 'Unknown') AS agency_group, year, month, CAST(count(*) AS BIGINT) AS count "
    "FROM silver s LEFT JOIN agencies a ON s.agency = a.agency GROUP BY 1, 2, 3"
)
_KNOWN = (
    "coalesce(borough IS NOT NULL AND NOT regexp_matches(borough, '^\\s*$') "
    "AND upper(trim(borough)) <> 'UNSPECIFIED', false)"
)
BOROUGH_FILL_FROM_ZIP_SQL = with_silver(
    f", k AS (SELECT incident_zip, borough, count(*) AS n FROM silver WHERE {_KNOWN} AND incident_zip IS NOT NULL "
    "GROUP BY 1, 2), z AS (SELECT incident_zip, borough AS zb FROM (SELECT *, row_number() OVER "
    "(PARTITION BY incident_zip ORDER BY n DESC, borough ASC) AS rn FROM k) WHERE rn = 1) "
    f"SELECT s.unique_key, s.borough AS borough_before, CASE WHEN {_KNOWN} THEN s.borough ELSE z.zb END AS borough_after, "
    f"(NOT {_KNOWN} AND z.zb IS NOT NULL) AS filled FROM silver s LEFT JOIN z ON s.incident_zip = z.incident_zip"
)


def _profile_select(name: str, type_name: str) -> str:
    blank = f"count(*) FILTER (WHERE regexp_matches({name}, '^\\s*$'))" if type_name == "string" else "0"
    return (
        f"SELECT '{name}' AS column_name, '{type_name}' AS column_type, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count(*) - count({name}) AS BIGINT) AS null_count, CAST({blank} AS BIGINT) AS blank_count, "
        f"CAST(count(DISTINCT {name}) AS BIGINT) AS distinct_count FROM service_requests"
    )


APPROX_TOP_ADDRESSES_SQL = with_silver(
    "SELECT year, CAST(rnk AS INTEGER) AS rank, incident_address, CAST(c AS BIGINT) AS approx_count FROM ("
    "SELECT year, incident_address, count(*) AS c, row_number() OVER (PARTITION BY year "
    "ORDER BY count(*) DESC, incident_address ASC) AS rnk FROM silver "
    "WHERE year IS NOT NULL AND incident_address IS NOT NULL GROUP BY year, incident_address) WHERE rnk <= 20"
)
DATA_QUALITY_PROFILE_SQL = " UNION ALL ".join(_profile_select(n, t.simpleString()) for n, t in REQUEST_FIELDS)
DUPLICATE_KEY_REPORT_SQL = (
    "WITH v AS (SELECT DISTINCT * FROM service_requests WHERE unique_key IS NOT NULL), "
    "c AS (SELECT unique_key, count(*) AS n_rows FROM service_requests WHERE unique_key IS NOT NULL "
    "GROUP BY unique_key HAVING count(*) > 1) "
    "SELECT c.unique_key, CAST(c.n_rows AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions, "
    "min(v.created_date) AS first_created, max(v.created_date) AS last_created, "
    "CAST(count(DISTINCT v.complaint_type) AS BIGINT) AS n_types FROM c JOIN v ON c.unique_key = v.unique_key "
    "GROUP BY c.unique_key, c.n_rows"
)
