"""Layer stages and the stored-layer queries against the SQL stating their results."""

from __future__ import annotations

from dataclasses import replace

import pytest

from citylayers.config import LayerConfig
from citylayers.plans import exports, layers, storage
from citylayers.plans.feed import REQUEST_CURRENT_STATE_UPSERT_SQL
from citylayers.plans.inputs import silver_requests, table_path
from citylayers.schemas import SILVER_COLUMNS
from citylayers.sources.tables import table_overwrite_partitioned, table_scan
from tests.oracle import assert_same_rows

CASES = [
    (layers.silver_clean_dedup, layers.SILVER_CLEAN_DEDUP_SQL, None),
    (layers.gold_type_monthly_counts, layers.GOLD_TYPE_MONTHLY_COUNTS_SQL, None),
    (layers.gold_borough_monthly_counts, layers.GOLD_BOROUGH_MONTHLY_COUNTS_SQL, None),
    (layers.gold_layer_refresh, layers.GOLD_LAYER_REFRESH_SQL, None),
    (storage.layer_preview, storage.LAYER_PREVIEW_SQL, None),
    (storage.silver_month_slice, storage.SILVER_MONTH_SLICE_SQL, None),
    (storage.csv_sample_export, storage.CSV_SAMPLE_EXPORT_SQL, None),
    (exports.csv_header_validation, exports.CSV_HEADER_VALIDATION_SQL, None),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_layer_query_matches_sql(spark, odd_dir, job, sql, ordered):
    assert assert_same_rows(job(spark, odd_dir), sql, odd_dir, ordered) > 0


def test_silver_columns_and_unique_keys(spark, small_dir):
    silver = layers.silver_clean_dedup(spark, small_dir)
    assert silver.columns == SILVER_COLUMNS
    assert dict(silver.dtypes)["year"] == "int" and dict(silver.dtypes)["created_date"] == "timestamp_ntz"
    assert silver.count() == silver.select("unique_key").distinct().count()


def test_gold_counts_sum_to_silver_and_sorted(spark, small_dir):
    gold = layers.gold_type_monthly_counts(spark, small_dir)
    counts = [r["count"] for r in gold.collect()]
    assert counts == sorted(counts, reverse=True)
    assert sum(counts) == layers.silver_clean_dedup(spark, small_dir).count()


def test_full_run_writes_every_stage_and_rerun_is_stable(spark, small_dir, scratch_dir):
    cfg = replace(LayerConfig.under(scratch_dir), raw_exports=table_path(small_dir, "request_csv_lines"))
    first = layers.run_layers(spark, cfg)
    assert [r.status for r in first] == ["written"] * 3
    second = layers.run_layers(spark, cfg)
    assert [r.rows_written for r in first] == [r.rows_written for r in second]


def test_missing_input_skips_stage_and_keeps_old_output(spark, small_dir, scratch_dir):
    cfg = replace(LayerConfig.under(scratch_dir), raw_exports=table_path(small_dir, "request_csv_lines"))
    layers.run_layers(spark, cfg)
    before = spark.read.parquet(cfg.bronze).count()
    gone = replace(cfg, raw_exports=scratch_dir + "/no-such-exports")
    results = layers.run_layers(spark, gone)
    assert results[0].status == "skipped" and results[0].rows_written is None
    assert [r.status for r in results[1:]] == ["written", "written"]
    assert spark.read.parquet(cfg.bronze).count() == before


def test_gold_keeps_its_counts_when_a_silver_write_stops_midway(spark, small_dir, scratch_dir):
    cfg = replace(LayerConfig.under(scratch_dir), bronze=table_path(small_dir, "service_requests"))
    layers.silver_stage(spark, cfg)
    layers.gold_stage(spark, cfg)
    before = spark.read.parquet(cfg.top_complaints).count()
    # what a write leaves that dies when some months have their files
    half = silver_requests(spark, small_dir).where("month <= 6").write.mode("overwrite").partitionBy("year", "month")
    half.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(cfg.silver)
    assert layers.gold_stage(spark, cfg).status == "skipped"
    assert spark.read.parquet(cfg.top_complaints).count() == before > 0


def test_quarantine_and_loadable_records_cover_all_records(spark, odd_dir, scratch_dir):
    cfg = replace(LayerConfig.under(scratch_dir), raw_exports=table_path(odd_dir, "request_csv_lines"))
    everything = layers.bronze_stage(spark, cfg).rows_written
    split = layers.bronze_stage(spark, cfg, quarantine=True).rows_written
    rejected = spark.read.parquet(cfg.quarantine)
    assert split + rejected.count() == everything
    assert set(r[0] for r in rejected.select("reason").distinct().collect()) <= {
        "bad_header",
        "field_count",
        "bad_timestamp",
        "bad_number",
    }


def test_bronze_from_csv_files_equals_bronze_from_lines(spark, odd_dir, scratch_dir):
    import os

    lines = spark.read.parquet(f"{odd_dir}/request_csv_lines.parquet").toPandas()
    landing = f"{scratch_dir}/landing"
    for name, group in lines.sort_values(["file_name", "line_no"]).groupby("file_name"):
        path = os.path.join(landing, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(group["line"]))
    from_files = replace(LayerConfig.under(scratch_dir + "/a"), raw_exports=landing, raw_layout="csv", raw_glob="exports/*/*.csv")
    from_lines = replace(LayerConfig.under(scratch_dir + "/b"), raw_exports=table_path(odd_dir, "request_csv_lines"))
    a = layers.bronze_stage(spark, from_files)
    b = layers.bronze_stage(spark, from_lines)
    assert a.status == b.status == "written" and a.rows_written == b.rows_written
    fa, fb = spark.read.parquet(from_files.bronze), spark.read.parquet(from_lines.bronze)
    assert fa.exceptAll(fb).count() == 0 and fb.exceptAll(fa).count() == 0
    missing = replace(from_files, raw_exports=scratch_dir + "/nothing-here")
    assert layers.bronze_stage(spark, missing).status == "skipped"
