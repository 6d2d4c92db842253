"""Streams of landed request rows into silver and into distinct monthly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citylayers.operators.cleaning import add_year_month, filter_not_null
from citylayers.schemas import REQUEST_COLUMNS, SILVER_COLUMNS, monthly_counts_schema
from citylayers.streaming.common import batch_writer, read_batches


def silver_rows_stream(raw: DataFrame) -> DataFrame:
    """Typed rows, one per key across all batches, with month and year.

    ``dropDuplicates`` on the key keeps every key seen in the state store, so a key
    arriving again in a later batch, or after a restart, is dropped.  Which copy of a key
    survives is the first to arrive.
    """
    typed = filter_not_null(raw.select(*REQUEST_COLUMNS), ["complaint_type"])
    return add_year_month(typed.dropDuplicates(["unique_key"])).select(*SILVER_COLUMNS)


def start_silver_stream(raw: DataFrame, silver_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append deduplicated rows to silver, partitioned by year then month (file sink,
    exactly once through its commit log)."""
    writer = (
        silver_rows_stream(raw)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("year", "month")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(silver_path)


def distinct_type_counts_stream(raw: DataFrame) -> DataFrame:
    """Running count of distinct keys per (complaint_type, year, month)."""
    typed = add_year_month(filter_not_null(raw, ["complaint_type"]))
    first_sightings = typed.dropDuplicates(["complaint_type", "year", "month", "unique_key"])
    return first_sightings.groupBy("complaint_type", "year", "month").agg(F.count(F.lit(1)).alias("count"))


def start_type_counts_stream(raw: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Emit changed counts each batch (update mode) through the idempotent batch writer."""
    writer = (
        distinct_type_counts_stream(raw)
        .writeStream.foreachBatch(batch_writer(out_path))
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_type_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Current counts: the largest count written per group (counts only grow)."""
    rows = read_batches(spark, out_path, monthly_counts_schema("complaint_type"))
    return rows.groupBy("complaint_type", "year", "month").agg(F.max("count").alias("count"))
