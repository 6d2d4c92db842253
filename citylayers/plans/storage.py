"""Looking at stored layers: previews, month slices and development samples."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylayers.config import LayerConfig
from citylayers.plans.inputs import raw_requests, silver_requests, table_path
from citylayers.plans.layers import silver_stage
from citylayers.plans.sql import with_silver
from citylayers.schemas import REQUEST_COLUMNS, REQUEST_SCHEMA, SILVER_SCHEMA
from citylayers.session import new_work_dir
from citylayers.sources.tables import csv_sample_export as write_csv_sample
from citylayers.sources.tables import ordered_all_columns, preview_rows, read_csv_sample, table_scan

PREVIEW_ROWS = 10
SAMPLE_ROWS = 1000
SLICE_YEAR, SLICE_MONTH = 2022, 7


def layer_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten silver rows by request key, all 47 columns unchanged."""
    silver = silver_requests(spark, tables_dir)
    return preview_rows(silver, PREVIEW_ROWS, [F.col("unique_key").asc_nulls_last()])


def read_month(spark: SparkSession, silver_path: str, year: int, month: int, fmt: str = "parquet") -> DataFrame:
    """One calendar month of a stored silver table; the filter prunes to that partition."""
    silver = table_scan(spark, silver_path, fmt, SILVER_SCHEMA)
    return silver.filter((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))


def silver_month_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver partitioned by year and month, then read back July 2022 alone."""
    cfg = replace(LayerConfig.under(new_work_dir(spark, "slice")), bronze=table_path(tables_dir, "service_requests"))
    silver_stage(spark, cfg)
    return read_month(spark, cfg.silver, SLICE_YEAR, SLICE_MONTH, cfg.table_format)


def csv_sample_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the first 1,000 landed rows in key order as one CSV file; read it back."""
    bronze = raw_requests(spark, tables_dir)
    path = new_work_dir(spark, "sample") + "/service_requests_sample"
    write_csv_sample(bronze, path, SAMPLE_ROWS, ordered_all_columns(bronze, ["unique_key"]))
    return read_csv_sample(spark, path, REQUEST_SCHEMA)


LAYER_PREVIEW_SQL = with_silver(f"SELECT * FROM silver ORDER BY unique_key ASC NULLS LAST LIMIT {PREVIEW_ROWS}")
SILVER_MONTH_SLICE_SQL = with_silver(f"SELECT * FROM silver WHERE year = {SLICE_YEAR} AND month = {SLICE_MONTH}")
CSV_SAMPLE_EXPORT_SQL = (
    "SELECT * FROM service_requests ORDER BY "
    + ", ".join(f"{c} ASC NULLS LAST" for c in REQUEST_COLUMNS)
    + f" LIMIT {SAMPLE_ROWS}"
)
