"""Checks on delivered export files before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citylayers.plans.inputs import export_lines
from citylayers.schemas import REQUEST_COLUMNS
from citylayers.sources.csv_exports import validate_headers


def csv_header_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export file's header against the 45 landing columns, position by position."""
    return validate_headers(export_lines(spark, tables_dir))


_EXPECTED = "[" + ", ".join(f"'{c}'" for c in REQUEST_COLUMNS) + "]"
CSV_HEADER_VALIDATION_SQL = (
    "WITH h AS (SELECT file_name, list_transform(string_split(line, ','), "
    "lambda x: regexp_replace(lower(trim(x)), ' +', '_', 'g')) AS names FROM request_csv_lines WHERE line_no = 1), "
    f"c AS (SELECT file_name, names, len(names) AS n, {_EXPECTED} AS expected FROM h), "
    "d AS (SELECT file_name, n, list_filter(range(1, least(n, 45) + 1), lambda i: names[i] <> expected[i]) AS diffs FROM c) "
    "SELECT file_name, CAST(n AS INTEGER) AS n_fields, "
    "(len(diffs) = 0 AND n = 45) AS header_ok, "
    "CAST(CASE WHEN len(diffs) > 0 THEN diffs[1] WHEN n <> 45 THEN least(n, 45) + 1 END AS INTEGER) AS first_mismatch FROM d"
)
