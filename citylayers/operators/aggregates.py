"""Counting operators: monthly gold counts, yearly roll-ups and report series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylayers.functions.dates import year_month_label


def monthly_counts(silver: DataFrame, dimension: str) -> DataFrame:
    """Rows per (dimension, year, month); a null value or a null month is a group of its own.

    A hash aggregate with a partial step before the shuffle, so even a category holding a
    large share of all rows ships one partial count per map task.
    """
    return silver.groupBy(dimension, "year", "month").agg(F.count(F.lit(1)).alias("count"))


def sort_by_count(df: DataFrame) -> DataFrame:
    """Largest count first; only aggregated rows are ever sorted."""
    return df.orderBy(F.col("count").desc())


def sort_by_period(df: DataFrame) -> DataFrame:
    """Chronological by the zero-padded month label."""
    return df.orderBy(F.col("year_month").asc())


def yearly_totals(monthly: DataFrame, dimension: str) -> DataFrame:
    """Roll monthly counts up to (year, dimension) totals; null year and value stay groups."""
    return monthly.groupBy("year", dimension).agg(F.sum("count").cast("bigint").alias("total_count"))


def with_year_month(monthly: DataFrame) -> DataFrame:
    """Add the 'YYYY-MM' label of each monthly row."""
    return monthly.withColumn("year_month", year_month_label(F.col("year"), F.col("month")))


def monthly_series(monthly: DataFrame, dimension: str) -> DataFrame:
    """Sum counts per month label and dimension value."""
    return (
        with_year_month(monthly)
        .groupBy("year_month", dimension)
        .agg(F.sum("count").cast("bigint").alias("count"))
    )
