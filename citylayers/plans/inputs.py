"""Loading the input tables of a deployment folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylayers.operators.cleaning import clean_requests
from citylayers.schemas import AGENCY_SCHEMA, BUILDING_REQUEST_SCHEMA, CSV_LINES_SCHEMA, REQUEST_SCHEMA, UPDATE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _load(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def raw_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed request rows (the bronze table of a deployment)."""
    return _load(spark, tables_dir, "service_requests", REQUEST_SCHEMA)


def silver_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows derived from the landed requests."""
    return clean_requests(raw_requests(spark, tables_dir))


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines of the delivered CSV export files."""
    return _load(spark, tables_dir, "request_csv_lines", CSV_LINES_SCHEMA)


def request_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status-update feed, in arrival order."""
    return _load(spark, tables_dir, "request_updates", UPDATE_SCHEMA)


def agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agency lookup."""
    return _load(spark, tables_dir, "agencies", AGENCY_SCHEMA)


def building_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests from large buildings, taken by a desk of their own."""
    return _load(spark, tables_dir, "building_requests", BUILDING_REQUEST_SCHEMA)
