"""Jobs on how requests end and what deliveries change, with the SQL that states each result."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylayers.operators import changes, nearest, outcomes
from citylayers.operators.cleaning import clean_requests
from citylayers.plans.inputs import export_lines, raw_requests, silver_requests
from citylayers.plans.sql import with_silver
from citylayers.schemas import REQUEST_COLUMNS
from citylayers.session import cut_lineage
from citylayers.sources.csv_exports import data_records, typed_request_columns

#: The end of the period that the request tables cover.
AS_OF = datetime.datetime(2025, 1, 1)


def open_time_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per complaint type, the share of requests still open after each number of days."""
    return outcomes.open_time_curves(silver_requests(spark, tables_dir), AS_OF)


def resolution_outcomes_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard sentences of resolutions and how often each agency uses them."""
    return outcomes.resolution_outcomes(silver_requests(spark, tables_dir))


def zip_from_nearest_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For requests without a usable ZIP code, that of the nearest request which has one."""
    return nearest.fill_from_nearest(silver_requests(spark, tables_dir))


def export_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many values of known requests the delivered exports fill, clear or change, per column.

    Only known requests that were delivered again are deduplicated and compared.
    """
    records = data_records(export_lines(spark, tables_dir))
    records = records.select(*typed_request_columns(F.col("texts")), "file_name", "record_line")
    delivered = cut_lineage(changes.last_delivered(records, "unique_key", ["file_name", "record_line"]))
    again = raw_requests(spark, tables_dir).join(delivered.select("unique_key"), "unique_key", "left_semi")
    return changes.column_changes(clean_requests(again).select(REQUEST_COLUMNS), delivered, "unique_key")


OPEN_TIME_CURVES_SQL = with_silver(
    ", a AS (SELECT complaint_type, coalesce(closed_date < TIMESTAMP '2025-01-01', false) AS ended, CAST(floor(date_diff('second', "
    "created_date, CASE WHEN closed_date < TIMESTAMP '2025-01-01' THEN closed_date ELSE TIMESTAMP '2025-01-01' END) / 86400) AS INTEGER) AS day "
    "FROM silver WHERE created_date < TIMESTAMP '2025-01-01' AND created_date <> TIMESTAMP '1900-01-01' "
    "AND (closed_date IS NULL OR closed_date >= created_date)), "
    "c AS (SELECT complaint_type, day, count(*) AS closed FROM a WHERE ended GROUP BY 1, 2), "
    "r AS (SELECT c.complaint_type, c.day, count(*) AS at_risk, any_value(closed) AS closed FROM c "
    "JOIN a ON a.complaint_type = c.complaint_type AND a.day >= c.day GROUP BY 1, 2) "
    "SELECT complaint_type, day, at_risk, closed, "
    "product(1 - closed / at_risk) OVER (PARTITION BY complaint_type ORDER BY day) AS share_open FROM r"
)
RESOLUTION_OUTCOMES_BY_AGENCY_SQL = with_silver(
    ", t AS (SELECT row_number() OVER () AS id, agency, regexp_replace(regexp_replace(resolution_description, '[0-9]+', '#', 'g'), "
    r"'[ \t\r\n]+', ' ', 'g') AS text FROM silver WHERE resolution_description IS NOT NULL), "
    r"s AS (SELECT DISTINCT id, agency, trim(unnest(string_split(regexp_replace(text, '([.!?]) ', '\1' || chr(1), 'g'), chr(1)))) AS sentence FROM t), "
    "n AS (SELECT agency, count(*) AS n FROM t GROUP BY agency) "
    "SELECT s.agency, sentence, count(*) AS n_requests, count(*) / any_value(n.n) AS share FROM s "
    "JOIN n ON s.agency IS NOT DISTINCT FROM n.agency WHERE sentence <> '' GROUP BY 1, 2"
)
ZIP_FROM_NEAREST_REQUEST_SQL = with_silver(
    ", p AS (SELECT unique_key, incident_zip, latitude AS y, longitude AS x, CASE WHEN regexp_full_match(incident_zip, '[0-9]{5}(-[0-9]{4})?') "
    "AND left(incident_zip, 5) <> '00000' THEN left(incident_zip, 5) END AS zip FROM silver WHERE isfinite(latitude) AND isfinite(longitude)), "
    "q AS (SELECT DISTINCT y, x FROM p WHERE zip IS NULL), z AS (SELECT y, x, min(zip) AS zip FROM p WHERE zip IS NOT NULL GROUP BY 1, 2), "
    "d AS (SELECT q.y, q.x, zip, sqrt((q.y - z.y) * (q.y - z.y) + (0.75 * (q.x - z.x)) * (0.75 * (q.x - z.x))) AS distance FROM q, z), "
    "b AS (SELECT y, x, min({'distance': distance, 'zip': zip}) AS best FROM d GROUP BY 1, 2) "
    "SELECT unique_key, incident_zip, best.zip AS nearest_zip, best.distance AS distance FROM p LEFT JOIN b USING (y, x) WHERE p.zip IS NULL"
)
