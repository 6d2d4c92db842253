"""Table reading and writing: status checks, schema checks, partition overwrites, CSV samples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylayers.schemas import REQUEST_COLUMNS, REQUEST_SCHEMA
from citylayers.sources import tables


def _requests(spark, rows: list[dict]):
    full = [tuple(r.get(c) for c in REQUEST_COLUMNS) for r in rows]
    return spark.createDataFrame(full, REQUEST_SCHEMA)


def test_csv_sample_round_trips_awkward_text(spark, scratch_dir):
    # Made-up values chosen to be hard to write as CSV.
    rows = [
        {"unique_key": "1", "descriptor": 'say "hi", then\nleave', "city": "", "landmark": None, "latitude": 40.123456789012,
         "created_date": dt.datetime(2021, 3, 4, 5, 6, 7)},
        {"unique_key": "2", "descriptor": "  leading and trailing  ", "city": " ", "landmark": ",", "latitude": -0.5},
        {"unique_key": None, "descriptor": "\"\"", "city": "x\r\ny", "landmark": "NA", "longitude": 1e-7},
    ]
    df = _requests(spark, rows)
    path = scratch_dir + "/sample"
    tables.csv_sample_export(df, path, 1000, tables.ordered_all_columns(df, ["unique_key"]))
    back = tables.read_csv_sample(spark, path, REQUEST_SCHEMA)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert len([p for p in __import__("os").listdir(path) if p.endswith(".csv")]) == 1


def test_schema_conflicts_name_and_type_changes():
    old = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.DoubleType())])
    same_other_case = T.StructType([T.StructField("B", T.DoubleType()), T.StructField("A", T.StringType())])
    assert tables.schema_conflicts(same_other_case, old) == []
    retyped = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    assert any("column b" in p for p in tables.schema_conflicts(retyped, old))
    assert any("missing column b" in p for p in tables.schema_conflicts(T.StructType(old.fields[:1]), old))


def test_refused_write_keeps_the_old_table(spark, scratch_dir):
    path = scratch_dir + "/t"
    df = spark.createDataFrame([("a", 1.0)], "a string, b double")
    tables.schema_checked_overwrite(spark, df, path)
    with pytest.raises(tables.SchemaConflictError):
        tables.schema_checked_overwrite(spark, df.withColumn("b", F.col("b").cast("string")), path)
    assert spark.read.parquet(path).collect() == [("a", 1.0)]


def test_input_status_and_partition_overwrite(spark, scratch_dir):
    path = scratch_dir + "/p"
    schema = T.StructType([T.StructField("v", T.StringType()), T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])
    assert tables.input_status(spark, path, "parquet", schema) == "missing"
    tables.table_overwrite_partitioned(spark.createDataFrame([], schema), path)
    assert tables.input_status(spark, path, "parquet", schema) == "empty"
    first = spark.createDataFrame([("a", 2020, 1), ("b", 2020, 2), ("n", None, None)], schema)
    tables.table_overwrite_partitioned(first, path)
    assert tables.input_status(spark, path, "parquet", schema) == "ready"
    tables.overwrite_partitions(spark.createDataFrame([("c", 2020, 2)], schema), path)
    got = sorted(tuple(r) for r in tables.table_scan(spark, path, "parquet", schema).collect())
    assert got == sorted([("a", 2020, 1), ("c", 2020, 2), ("n", None, None)], key=repr) or got == [("a", 2020, 1), ("c", 2020, 2), ("n", None, None)]
    tables.table_overwrite_partitioned(spark.createDataFrame([("d", 2021, 1)], schema), path)
    assert [tuple(r) for r in tables.table_scan(spark, path, "parquet", schema).collect()] == [("d", 2021, 1)]
