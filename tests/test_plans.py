"""Physical plans: pushdown, pruning, top-k limits and map-side partial aggregation."""

from __future__ import annotations

from dataclasses import replace

from citylayers.config import LayerConfig
from citylayers.operators.aggregates import monthly_counts
from citylayers.operators.cleaning import clean_requests
from citylayers.operators.ranking import top_k_per_year
from citylayers.plans.inputs import raw_requests, table_path
from citylayers.plans.layers import silver_stage
from citylayers.plans.storage import read_month
from citylayers.schemas import SILVER_SCHEMA
from citylayers.sources.tables import table_scan


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_untyped_filter_reaches_the_scan_and_dedup_is_partial(spark, small_dir, capsys):
    text = plan_text(clean_requests(raw_requests(spark, small_dir)), capsys)
    assert "PushedFilters: [IsNotNull(complaint_type)]" in text
    assert "partial_min" in text


def test_counts_of_cleaned_requests_shuffle_no_whole_rows(spark, small_dir, capsys):
    """Only rows of repeated keys are compared whole; the others are read in the columns that count."""
    text = plan_text(monthly_counts(clean_requests(raw_requests(spark, small_dir)), "complaint_type"), capsys)
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert "ReadSchema: struct<unique_key:string,created_date:timestamp_ntz,complaint_type:string>" in schemas


def test_gold_over_stored_silver_reads_three_columns_and_prunes_months(spark, small_dir, scratch_dir, capsys):
    cfg = replace(LayerConfig.under(scratch_dir), bronze=table_path(small_dir, "service_requests"))
    silver_stage(spark, cfg)
    silver = table_scan(spark, cfg.silver, "parquet", SILVER_SCHEMA)
    text = plan_text(monthly_counts(silver, "complaint_type"), capsys)
    assert "ReadSchema: struct<complaint_type:string>" in text
    sliced = plan_text(read_month(spark, cfg.silver, 2022, 7), capsys)
    assert "PartitionFilters: [isnotnull(year" in sliced and "(year#" in sliced and "= 2022)" in sliced


def test_top_k_is_limited_before_the_shuffle(spark, small_dir, capsys):
    monthly = monthly_counts(clean_requests(raw_requests(spark, small_dir)), "complaint_type")
    from citylayers.operators.aggregates import yearly_totals

    text = plan_text(top_k_per_year(yearly_totals(monthly, "complaint_type"), "complaint_type", 3), capsys)
    assert text.count("WindowGroupLimit") >= 2
