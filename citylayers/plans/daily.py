"""The daily run: new export files go through all layers, and only what they touch is rewritten.

A new record matters to silver only if its row comes before the one kept for its key.  For such keys
the old row is taken out of its month and the new one put into its own, and the gold counts of both
months change by -1 and +1.  All months to be rewritten are first written aside.  Only when they are
complete do they replace the partitions of the tables, which a run that stopped in between can do
again from the start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylayers.config import LayerConfig
from citylayers.operators.cleaning import clean_requests, keep_first_per_key, silver_order
from citylayers.plans.inputs import export_lines, raw_requests
from citylayers.plans.layers import gold_rows, gold_stage, silver_stage
from citylayers.schemas import BRONZE_WITH_SOURCE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA, monthly_counts_schema
from citylayers.session import cut_lineage, new_work_dir
from citylayers.sources.ledger import append_new_exports, loaded_files, write_by_source_file
from citylayers.sources.tables import READY, input_status, replace_partitions, table_scan

GOLD_DIMENSIONS = {"top_complaints": "complaint_type", "by_borough": "borough"}

#: What runs have done: a run's files are 'staged' once its months lie aside, and 'merged' at the end.
STEPS_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ("run", "step", "file_name")])


def first_load(spark: SparkSession, requests: DataFrame, cfg: LayerConfig) -> None:
    """Fill bronze with ``requests`` and write the other tables from it, ready for daily runs."""
    write_by_source_file(requests.withColumn("source_file", F.lit("first load")), cfg.bronze, cfg.table_format)
    silver_stage(spark, cfg)
    gold_stage(spark, cfg)


def _steps(spark: SparkSession, cfg: LayerConfig) -> DataFrame:
    path = f"{cfg.daily_runs}/steps"
    if input_status(spark, path, schema=STEPS_SCHEMA) != READY:
        return spark.createDataFrame([], STEPS_SCHEMA)
    return table_scan(spark, path, schema=STEPS_SCHEMA)


def _record(spark: SparkSession, cfg: LayerConfig, run: str, step: str, files: list[str]) -> None:
    rows = spark.createDataFrame([(run, step, name) for name in files], STEPS_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(f"{cfg.daily_runs}/steps")


def _same_key(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on the request key, null being a key like any other."""
    keys = keys.select(F.col("unique_key").alias("_key"))
    return rows.join(keys, rows["unique_key"].eqNullSafe(keys["_key"]), how)


def _in_months(rows: DataFrame, months: DataFrame) -> DataFrame:
    """Rows of the listed months.  The list is short, so it becomes a filter that skips partitions."""
    listed = [(r["year"], r["month"]) for r in months.select("year", "month").distinct().collect()]
    dated = {f"{y}-{m}" for y, m in listed if y is not None}
    wanted = F.concat_ws("-", "year", "month").isin(*dated) & F.col("year").isNotNull()
    return rows.where(wanted | F.col("year").isNull() if len(dated) < len(listed) else wanted)


def changed_requests(silver: DataFrame, arrived: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new silver rows, old silver rows they replace) after ``arrived`` bronze rows came in."""
    arrived = cut_lineage(clean_requests(arrived))
    # Keys are looked up in narrow rows; only months that hold one of them are read in full.
    held = _same_key(silver.select("unique_key", "year", "month"), arrived, "left_semi")
    known = _same_key(_in_months(silver, held), arrived, "left_semi")
    both = known.withColumn("_arrived", F.lit(0)).unionByName(arrived.withColumn("_arrived", F.lit(1)))
    # Of equal rows the known one stays, so that nothing changes.
    first = keep_first_per_key(both, ["unique_key"], [*silver_order(), "month", "year", "_arrived"])
    added = cut_lineage(first.where("_arrived = 1").select(*SILVER_COLUMNS))
    return added, cut_lineage(_same_key(known, added, "left_semi").select(*SILVER_COLUMNS))


def changed_counts(gold: DataFrame, added: DataFrame, removed: DataFrame, dimension: str) -> tuple[DataFrame, DataFrame]:
    """(gold rows of the months whose counts change, those months): old counts plus signed changes."""
    group = [dimension, "year", "month"]
    signed = added.select(*group, F.lit(1).alias("count")).unionByName(removed.select(*group, F.lit(-1).alias("count")))
    changes = cut_lineage(signed.groupBy(*group).agg(F.sum("count").alias("count")).where("count <> 0"))
    months = changes.select("year", "month").distinct()
    counts = _in_months(gold, months).unionByName(changes).groupBy(*group).agg(F.sum("count").alias("count"))
    return counts.where("count > 0"), months


def _stage_changes(spark: SparkSession, cfg: LayerConfig, files: list[str]) -> None:
    """Write aside every month of silver and gold that the files' records change."""
    run = uuid.uuid4().hex
    aside = f"{cfg.daily_runs}/{run}"
    bronze = table_scan(spark, cfg.bronze, cfg.table_format, BRONZE_WITH_SOURCE_SCHEMA)
    silver = table_scan(spark, cfg.silver, cfg.table_format, SILVER_SCHEMA)
    added, removed = changed_requests(silver, bronze.where(F.col("source_file").isin(files)).drop("source_file"))
    months = added.select("year", "month").unionByName(removed.select("year", "month")).distinct()
    tables = {"silver": (_same_key(_in_months(silver, months), added, "left_anti").unionByName(added), months)}
    for name, dimension in GOLD_DIMENSIONS.items():
        gold = table_scan(spark, getattr(cfg, name), cfg.table_format, monthly_counts_schema(dimension))
        tables[name] = changed_counts(gold, added, removed, dimension)
    for name, (rows, touched) in tables.items():
        rows.write.parquet(f"{aside}/{name}")
        touched.coalesce(1).write.parquet(f"{aside}/{name}_months")
    _record(spark, cfg, run, "staged", files)


def _merge_staged(spark: SparkSession, cfg: LayerConfig) -> list[str]:
    """Put months that lie aside complete into their tables; the files that are merged by that."""
    steps = _steps(spark, cfg)
    open_runs = steps.where("step = 'staged'").join(steps.where("step = 'merged'"), "run", "left_anti")
    merged = []
    for row in open_runs.groupBy("run").agg(F.sort_array(F.collect_list("file_name")).alias("files")).collect():
        schemas = {"silver": SILVER_SCHEMA} | {name: monthly_counts_schema(d) for name, d in GOLD_DIMENSIONS.items()}
        for name, schema in schemas.items():
            aside = f"{cfg.daily_runs}/{row['run']}/{name}"
            months = [tuple(m) for m in spark.read.parquet(f"{aside}_months").select("year", "month").collect()]
            replace_partitions(table_scan(spark, aside, schema=schema), getattr(cfg, name), months, cfg.table_format)
        _record(spark, cfg, row["run"], "merged", row["files"])
        merged += row["files"]
    return merged


def daily_run(spark: SparkSession, lines: DataFrame, cfg: LayerConfig) -> list[str]:
    """Take the export files among ``lines`` that are new through all layers; return their names.

    Afterwards silver and gold equal a full recount over bronze, and months without changed rows
    keep their files.  Files loaded before are passed over.  A run that stopped anywhere is made up
    for by the next one.
    """
    merged = _merge_staged(spark, cfg)
    append_new_exports(spark, lines, cfg.bronze, cfg.export_ledger, cfg.table_format)
    done = _steps(spark, cfg).where("step = 'merged'").select("file_name")
    files = sorted(r[0] for r in loaded_files(spark, cfg.export_ledger).join(done, "file_name", "left_anti").select("file_name").distinct().collect())
    if files:
        _stage_changes(spark, cfg, files)
        merged += _merge_staged(spark, cfg)
    return merged


def daily_incremental_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both gold tables after the export files came in on two days, on top of the landed requests."""
    cfg = LayerConfig.under(new_work_dir(spark, "daily"))
    first_load(spark, raw_requests(spark, tables_dir), cfg)
    lines = export_lines(spark, tables_dir)
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    daily_run(spark, lines.where(F.col("file_name").isin(names[: len(names) // 2])), cfg)
    daily_run(spark, lines, cfg)
    return gold_rows(spark, cfg)
