"""Profiles of a landed table: column quality and repeated keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylayers.functions.text import is_blank


def data_quality_profile(df: DataFrame) -> DataFrame:
    """Per column: type, rows, nulls, blank strings and exact distinct non-null values.

    The table is unpivoted to (column, value) and counted per distinct pair with a partial
    aggregate, so one pass yields every column's figures; a per-column count-distinct
    would instead replicate the table once per column.
    """
    types = dict(df.dtypes)
    cols = df.columns
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = as_text.unpivot([], cols, "column_name", "value")
    pairs = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    string_cols = [c for c in cols if types[c] == "string"]
    blank = F.col("column_name").isin(string_cols) & is_blank(F.col("value"))
    profile = pairs.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("null_count"),
        F.sum(F.when(blank, F.col("_n")).otherwise(0)).cast("bigint").alias("blank_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
    )
    type_rows = df.sparkSession.createDataFrame(
        [(c, types[c], i) for i, c in enumerate(cols)], "column_name string, column_type string, _pos int"
    )
    return (
        type_rows.join(profile, "column_name", "left")
        .orderBy("_pos")
        .select("column_name", "column_type", "row_count", "null_count", "blank_count", "distinct_count")
    )


def duplicate_key_report(df: DataFrame, key: str = "unique_key") -> DataFrame:
    """Keys in more than one row: copies, distinct versions, created-date spread, types.

    Identical copies are collapsed first (a partial aggregate over whole rows), so each
    key's versions, not its raw copies, reach the per-key aggregate.
    """
    cols = df.columns
    versions = df.filter(F.col(key).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
        F.min("created_date").alias("first_created"),
        F.max("created_date").alias("last_created"),
        F.count_distinct("complaint_type").cast("bigint").alias("n_types"),
    )
    return per_key.filter(F.col("n_rows") > 1)
