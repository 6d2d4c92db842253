"""The three layer stages and the full run.

bronze: export lines -> typed raw table, every record kept (or, with quarantine, only
        well-formed records, the rest written to a quarantine table).
silver: bronze -> untyped rows dropped, one row per key, month and year added,
        partitioned by year then month.
gold:   silver -> two monthly count tables, top_complaints and by_borough.

Each stage reads only the stored output of the stage before it, so it also runs alone.  A
stage whose input is missing is skipped and reported; its old outputs stay untouched and
later stages run on whatever tables exist.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylayers.config import LayerConfig
from citylayers.operators.aggregates import monthly_counts, sort_by_count
from citylayers.operators.cleaning import clean_requests
from citylayers.plans.inputs import table_path
from citylayers.plans.sql import SILVER_ROWS_SQL, monthly_counts_sql, with_silver
from citylayers.schemas import (
    CSV_LINES_SCHEMA,
    REQUEST_SCHEMA,
    SILVER_SCHEMA,
    monthly_counts_schema,
)
from citylayers.session import new_work_dir
from citylayers.sources.csv_exports import loadable_rows, parse_export_lines, quarantined_records, screen_records
from citylayers.sources.csv_files import export_file_lines
from citylayers.sources.tables import (
    EMPTY,
    MISSING,
    input_status,
    is_finished,
    table_overwrite,
    table_overwrite_partitioned,
    table_scan,
)

WRITTEN, SKIPPED = "written", "skipped"

STAGE_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ]
)


@dataclass(frozen=True)
class StageResult:
    stage: str
    status: str
    rows_written: int | None
    outputs: tuple[str, ...] = ()


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with a row counter that fills in while the write runs: no second job."""
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _rows(obs: Observation) -> int:
    return int(obs.get["rows"])


def _raw_lines(spark: SparkSession, cfg: LayerConfig) -> DataFrame | None:
    """Export lines from the configured raw layout, or None when the input is missing."""
    if cfg.raw_layout == "csv":
        try:
            return export_file_lines(spark, f"{cfg.raw_exports.rstrip('/')}/{cfg.raw_glob}", cfg.raw_exports)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise
    if input_status(spark, cfg.raw_exports, "parquet", CSV_LINES_SCHEMA) == MISSING:
        return None
    return table_scan(spark, cfg.raw_exports, "parquet", CSV_LINES_SCHEMA)


def bronze_stage(spark: SparkSession, cfg: LayerConfig, quarantine: bool = False) -> StageResult:
    """Land the raw exports at ``cfg.raw_exports`` as the bronze table."""
    lines = _raw_lines(spark, cfg)
    if lines is None:
        return StageResult("bronze", SKIPPED, None)
    outputs = [cfg.bronze]
    if quarantine:
        # Parsed once and written; both outputs are split from that copy.
        parsed = new_work_dir(spark, "screened-records")
        table_overwrite(screen_records(lines).drop("fields"), parsed)
        screened = table_scan(spark, parsed)
        table_overwrite(quarantined_records(screened), cfg.quarantine, cfg.table_format)
        rows, obs = _counted(loadable_rows(screened))
        outputs.append(cfg.quarantine)
    else:
        rows, obs = _counted(parse_export_lines(lines))
    table_overwrite(rows, cfg.bronze, cfg.table_format)
    return StageResult("bronze", WRITTEN, _rows(obs), tuple(outputs))


def silver_stage(spark: SparkSession, cfg: LayerConfig) -> StageResult:
    """Clean bronze into the silver table, replacing it whole.

    A bronze table left without rows by a write that stopped midway counts as missing.
    """
    status = input_status(spark, cfg.bronze, cfg.table_format, REQUEST_SCHEMA)
    if status == MISSING or (status == EMPTY and not is_finished(spark, cfg.bronze, cfg.table_format)):
        return StageResult("silver", SKIPPED, None)
    bronze = table_scan(spark, cfg.bronze, cfg.table_format, REQUEST_SCHEMA)
    rows, obs = _counted(clean_requests(bronze))
    table_overwrite_partitioned(rows, cfg.silver, cfg.table_format, ("year", "month"))
    return StageResult("silver", WRITTEN, _rows(obs), (cfg.silver,))


def gold_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """The two monthly count tables of the gold layer."""
    return {
        "top_complaints": monthly_counts(silver, "complaint_type"),
        "by_borough": monthly_counts(silver, "borough"),
    }


def gold_stage(spark: SparkSession, cfg: LayerConfig) -> StageResult:
    """Rewrite both monthly count tables from silver in one stage run, partitioned by month.

    A silver table whose last write stopped midway counts as missing, so the counts stay as they
    are until silver has been written again.
    """
    status = input_status(spark, cfg.silver, cfg.table_format, SILVER_SCHEMA)
    if status == MISSING or not is_finished(spark, cfg.silver, cfg.table_format):
        return StageResult("gold", SKIPPED, None)
    silver = table_scan(spark, cfg.silver, cfg.table_format, SILVER_SCHEMA)
    tables = gold_tables(silver)
    types, types_obs = _counted(tables["top_complaints"])
    boroughs, boroughs_obs = _counted(tables["by_borough"])
    table_overwrite_partitioned(types, cfg.top_complaints, cfg.table_format)
    table_overwrite_partitioned(boroughs, cfg.by_borough, cfg.table_format)
    return StageResult("gold", WRITTEN, _rows(types_obs) + _rows(boroughs_obs), (cfg.top_complaints, cfg.by_borough))


STAGES = {"bronze": bronze_stage, "silver": silver_stage, "gold": gold_stage}


def run_layers(spark: SparkSession, cfg: LayerConfig, quarantine: bool = False) -> list[StageResult]:
    """Bronze, silver and gold in order, with one configuration."""
    return [bronze_stage(spark, cfg, quarantine), silver_stage(spark, cfg), gold_stage(spark, cfg)]


INPUT_STATUS_SCHEMA = T.StructType([T.StructField("input_name", T.StringType()), T.StructField("status", T.StringType())])


def input_report(spark: SparkSession, cfg: LayerConfig) -> DataFrame:
    """Whether each stage and report input is ready, missing or empty."""
    inputs = [
        ("raw_exports", cfg.raw_exports, "parquet", CSV_LINES_SCHEMA),
        ("bronze", cfg.bronze, cfg.table_format, REQUEST_SCHEMA),
        ("silver", cfg.silver, cfg.table_format, SILVER_SCHEMA),
        ("top_complaints", cfg.top_complaints, cfg.table_format, monthly_counts_schema("complaint_type")),
        ("by_borough", cfg.by_borough, cfg.table_format, monthly_counts_schema("borough")),
    ]
    rows = [(name, input_status(spark, path, fmt, schema)) for name, path, fmt, schema in inputs]
    return spark.createDataFrame(rows, INPUT_STATUS_SCHEMA)


def stage_report(spark: SparkSession, results: list[StageResult]) -> DataFrame:
    return spark.createDataFrame([(r.stage, r.status, r.rows_written) for r in results], STAGE_RESULT_SCHEMA)


# ----------------------------------------------------------------------------------------
# Jobs over a folder of input tables.


def _config_over(spark: SparkSession, tables_dir: str, purpose: str) -> LayerConfig:
    """Outputs in a fresh work folder; the landed requests stand in as bronze."""
    cfg = LayerConfig.under(new_work_dir(spark, purpose))
    return replace(
        cfg,
        raw_exports=table_path(tables_dir, "request_csv_lines"),
        bronze=table_path(tables_dir, "service_requests"),
    )


def _config_from_exports(spark: SparkSession, tables_dir: str, purpose: str) -> LayerConfig:
    """Outputs in a fresh work folder; bronze is landed from the export lines."""
    cfg = LayerConfig.under(new_work_dir(spark, purpose))
    return replace(cfg, raw_exports=table_path(tables_dir, "request_csv_lines"))


def bronze_ingest_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every record of the delivered export files as the typed bronze table."""
    cfg = _config_from_exports(spark, tables_dir, "bronze")
    bronze_stage(spark, cfg)
    return table_scan(spark, cfg.bronze, cfg.table_format, REQUEST_SCHEMA)


def csv_reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land only well-formed records into bronze; return the quarantined ones with a reason."""
    cfg = _config_from_exports(spark, tables_dir, "quarantine")
    bronze_stage(spark, cfg, quarantine=True)
    return table_scan(spark, cfg.quarantine, cfg.table_format)


def silver_clean_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the silver table from the landed requests and return its rows."""
    cfg = _config_over(spark, tables_dir, "silver")
    silver_stage(spark, cfg)
    return table_scan(spark, cfg.silver, cfg.table_format, SILVER_SCHEMA)


def stored_layers(spark: SparkSession, tables_dir: str, purpose: str) -> LayerConfig:
    """Write silver and both gold tables from the landed requests; return where they are."""
    cfg = _config_over(spark, tables_dir, purpose)
    silver_stage(spark, cfg)
    gold_stage(spark, cfg)
    return cfg


def gold_type_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top_complaints table: silver rows per complaint type and month, largest first."""
    cfg = stored_layers(spark, tables_dir, "gold-types")
    return sort_by_count(table_scan(spark, cfg.top_complaints, cfg.table_format, monthly_counts_schema("complaint_type")))


def gold_borough_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The by_borough table: silver rows per borough and month."""
    cfg = stored_layers(spark, tables_dir, "gold-boroughs")
    return table_scan(spark, cfg.by_borough, cfg.table_format, monthly_counts_schema("borough"))


def gold_rows(spark: SparkSession, cfg: LayerConfig) -> DataFrame:
    """Both gold tables as one frame of (dimension, value, year, month, count)."""
    types = table_scan(spark, cfg.top_complaints, cfg.table_format, monthly_counts_schema("complaint_type"))
    boroughs = table_scan(spark, cfg.by_borough, cfg.table_format, monthly_counts_schema("borough"))
    return types.select(
        F.lit("complaint_type").alias("dimension"), F.col("complaint_type").alias("value"), "year", "month", "count"
    ).unionByName(
        boroughs.select(F.lit("borough").alias("dimension"), F.col("borough").alias("value"), "year", "month", "count")
    )


def gold_layer_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the gold stage over silver and return both written tables' rows."""
    return gold_rows(spark, stored_layers(spark, tables_dir, "gold"))


def full_layer_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run bronze, silver and gold from the export files with one configuration."""
    cfg = _config_from_exports(spark, tables_dir, "layers")
    return stage_report(spark, run_layers(spark, cfg))


SILVER_CLEAN_DEDUP_SQL = SILVER_ROWS_SQL
GOLD_TYPE_MONTHLY_COUNTS_SQL = with_silver(monthly_counts_sql("complaint_type") + " ORDER BY count DESC")
GOLD_BOROUGH_MONTHLY_COUNTS_SQL = with_silver(monthly_counts_sql("borough"))
GOLD_LAYER_REFRESH_SQL = with_silver(
    "SELECT 'complaint_type' AS dimension, complaint_type AS value, year, month, CAST(count(*) AS BIGINT) AS count "
    "FROM silver GROUP BY complaint_type, year, month UNION ALL "
    "SELECT 'borough' AS dimension, borough AS value, year, month, CAST(count(*) AS BIGINT) AS count "
    "FROM silver GROUP BY borough, year, month"
)
