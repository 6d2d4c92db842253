"""Tables that keep every version, also when a write fails in a task."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from citylayers.config import LayerConfig
from citylayers.plans import layers
from citylayers.plans.inputs import raw_requests
from citylayers.sources import versions
from citylayers.sources.tables import EMPTY, MISSING, VERSIONED, input_status, replace_partitions, table_overwrite, table_scan


def test_readers_get_the_last_whole_version(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    assert versions.table_versions(spark, path) == [] and input_status(spark, path, VERSIONED) == MISSING
    with pytest.raises(versions.NoSuchVersionError):
        versions.version_folder(spark, path)
    assert versions.write_version(spark.range(10), path) == 1
    reader = table_scan(spark, path, VERSIONED)
    failing = spark.range(0, 1000, 1, 8).withColumn("id", F.when(F.col("id") < 900, F.col("id")).otherwise(F.raise_error(F.lit("full disk")).cast("long")))
    with pytest.raises(PySparkException):
        versions.write_version(failing, path)
    assert versions.table_versions(spark, path) == [1] and table_scan(spark, path, VERSIONED).count() == 10
    table_overwrite(spark.range(0), path, VERSIONED)
    assert input_status(spark, path, VERSIONED) == EMPTY and reader.count() == 10
    assert versions.restore_version(spark, path, 1) == 3
    assert table_scan(spark, path, VERSIONED).count() == 10
    assert [table_scan(spark, versions.version_folder(spark, path, n)).count() for n in (1, 2, 3)] == [10, 0, 10]
    with pytest.raises(versions.NoSuchVersionError):
        versions.version_folder(spark, path, 4)


def test_two_writers_get_numbers_of_their_own(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/t"
    versions.write_version(spark.range(1), path)
    known = versions.table_versions
    stale = iter([[]])  # the other writer's version appeared after this one had looked
    monkeypatch.setattr(versions, "table_versions", lambda *a: next(stale, None) or known(*a))
    assert versions.write_version(spark.range(2), path) == 2
    monkeypatch.undo()
    assert table_scan(spark, versions.version_folder(spark, path, 1)).count() == 1


def test_replacing_months_of_a_versioned_table(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    columns = "v string, year int, month int"
    versions.write_version(spark.createDataFrame([("a", 2020, 1), ("b", 2020, 2), ("n", None, None)], columns), path, ("year", "month"))
    replace_partitions(spark.createDataFrame([("c", 2020, 1)], columns), path, [(2020, 1), (None, None)], VERSIONED)
    assert sorted(map(tuple, table_scan(spark, path, VERSIONED).collect())) == [("b", 2020, 2), ("c", 2020, 1)]


def test_stages_run_on_versioned_tables(spark, small_dir, scratch_dir):
    cfg = LayerConfig.under(scratch_dir, VERSIONED)
    assert layers.silver_stage(spark, cfg).status == "skipped"
    table_overwrite(raw_requests(spark, small_dir), cfg.bronze, VERSIONED)
    first = [layers.silver_stage(spark, cfg), layers.gold_stage(spark, cfg)]
    assert [r.status for r in first] == ["written"] * 2
    assert layers.gold_rows(spark, cfg).count() == first[1].rows_written
