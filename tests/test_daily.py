"""The daily run against full recounts, its untouched files, and runs that stop in between."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from citylayers.config import LayerConfig
from citylayers.operators.cleaning import clean_requests
from citylayers.plans import daily
from citylayers.plans.inputs import export_lines, raw_requests
from citylayers.plans.layers import gold_rows, gold_tables
from citylayers.schemas import SILVER_SCHEMA
from citylayers.sources.tables import table_scan


def files_of(path: str) -> dict[str, set[str]]:
    """Data files by partition folder."""
    found: dict[str, set[str]] = {}
    for file in Path(path).rglob("*.parquet"):
        found.setdefault(str(file.parent.relative_to(path)), set()).add(file.name)
    return found


def assert_equal(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def assert_up_to_date(spark, cfg):
    silver = clean_requests(table_scan(spark, cfg.bronze))
    assert_equal(table_scan(spark, cfg.silver, schema=SILVER_SCHEMA), silver)
    for name, rows in gold_tables(silver).items():
        assert_equal(table_scan(spark, getattr(cfg, name)).select(rows.columns), rows)


def test_daily_runs_equal_a_full_recount(spark, odd_dir, scratch_dir, monkeypatch):
    cfg = LayerConfig.under(scratch_dir)
    daily.first_load(spark, raw_requests(spark, odd_dir).where("month(created_date) < 7 or created_date is null"), cfg)
    lines = export_lines(spark, odd_dir)
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    before = {name: files_of(getattr(cfg, name)) for name in ("silver", "top_complaints", "by_borough")}
    assert daily.daily_run(spark, lines.where(F.col("file_name") == names[0]), cfg) == names[:1]
    assert_up_to_date(spark, cfg)
    for name, files in before.items():
        kept = [month for month, own in files_of(getattr(cfg, name)).items() if files.get(month) == own]
        assert 0 < len(kept) < len(files), name

    # A run that stops after it has merged silver, but not gold, is made up for by the next one.
    def stop_at_gold(rows, path, *rest):
        if path == cfg.top_complaints:
            raise OSError("stopped")
        replace(rows, path, *rest)

    replace = daily.replace_partitions
    monkeypatch.setattr(daily, "replace_partitions", stop_at_gold)
    with pytest.raises(OSError):
        daily.daily_run(spark, lines.where(F.col("file_name").isin(names[:3])), cfg)
    monkeypatch.undo()
    assert daily.daily_run(spark, lines.where(F.col("file_name").isin(names[:3])), cfg) == names[1:3]
    assert_up_to_date(spark, cfg)

    stored = files_of(scratch_dir)
    assert daily.daily_run(spark, lines.where(F.col("file_name").isin(names[:3])), cfg) == []
    assert files_of(scratch_dir) == stored and gold_rows(spark, cfg).count() > 0


def test_a_month_whose_last_request_moves_away_is_emptied(spark, odd_dir, scratch_dir):
    requests = raw_requests(spark, odd_dir).where("unique_key is not null and complaint_type is not null")
    one = requests.where("created_date > '2020-02-01'").limit(1).withColumn("created_date", F.lit("2020-01-05 10:00:00").cast("timestamp_ntz"))
    cfg = LayerConfig.under(scratch_dir)
    daily.first_load(spark, one, cfg)
    earlier = clean_requests(one.withColumn("created_date", F.lit("2019-12-31 23:00:00").cast("timestamp_ntz")))
    added, removed = daily.changed_requests(table_scan(spark, cfg.silver, schema=SILVER_SCHEMA), earlier)
    counts, months = daily.changed_counts(table_scan(spark, cfg.by_borough), added, removed, "borough")
    assert sorted(map(tuple, months.collect())) == [(2019, 12), (2020, 1)]
    daily.replace_partitions(counts, cfg.by_borough, [tuple(m) for m in months.collect()])
    left = table_scan(spark, cfg.by_borough).select("year", "month", "count").collect()
    assert [tuple(r) for r in left] == [(2019, 12, 1)]
    assert os.path.isdir(f"{cfg.by_borough}/year=2020/month=1")
