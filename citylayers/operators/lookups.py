"""Joining requests to the agency lookup, and filling boroughs from ZIP codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylayers.functions.text import is_blank


def agency_code_validation(silver: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per distinct agency value: known code?, rows, rows whose name differs from the
    lookup's, and the lookup code matching after trimming and upper-casing."""
    lookup = agencies.select("agency", F.col("agency_name").alias("_lookup_name"))
    per_name = silver.groupBy("agency", "agency_name").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_name.join(lookup, "agency", "left")
    known = F.col("_lookup_name").isNotNull()
    mismatch = known & (F.col("agency_name").isNull() | (F.col("agency_name") != F.col("_lookup_name")))
    per_value = joined.groupBy("agency").agg(
        F.max(known).alias("known"),
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.sum(F.when(mismatch, F.col("_n")).otherwise(0)).cast("bigint").alias("n_name_mismatch"),
    )
    suggestions = agencies.select(F.col("agency").alias("suggested"))
    return per_value.join(
        suggestions, F.upper(F.trim(per_value["agency"])) == suggestions["suggested"], "left"
    ).select("agency", "known", "n_rows", "n_name_mismatch", "suggested")


def agency_group_monthly_counts(silver: DataFrame, agencies: DataFrame) -> DataFrame:
    """Monthly counts per agency service group; unknown or null agencies go to 'Unknown'.

    Requests are counted per agency and month first, so the join sees one row per agency
    and month rather than one per request.
    """
    monthly = silver.groupBy("agency", "year", "month").agg(F.count(F.lit(1)).alias("_n"))
    lookup = agencies.select("agency", "agency_group")
    grouped = monthly.join(lookup, "agency", "left").withColumn(
        "agency_group", F.coalesce(F.col("agency_group"), F.lit("Unknown"))
    )
    return grouped.groupBy("agency_group", "year", "month").agg(F.sum("_n").cast("bigint").alias("count"))


def is_known_borough(c):
    return c.isNotNull() & ~is_blank(c) & (F.upper(F.trim(c)) != "UNSPECIFIED")


def borough_fill_from_zip(silver: DataFrame) -> DataFrame:
    """Fill missing or unspecified boroughs from the most frequent known borough of the
    same ZIP code (ties to the smaller text)."""
    known = is_known_borough(F.col("borough"))
    per_zip = (
        silver.filter(known & F.col("incident_zip").isNotNull())
        .groupBy("incident_zip", "borough")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("incident_zip")
        .agg(F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("borough").alias("b"))).alias("_best"))
        .select("incident_zip", F.col("_best.b").alias("_zip_borough"))
    )
    joined = silver.select("unique_key", "borough", "incident_zip").join(per_zip, "incident_zip", "left")
    after = F.when(known, F.col("borough")).otherwise(F.col("_zip_borough"))
    return joined.select(
        "unique_key",
        F.col("borough").alias("borough_before"),
        after.alias("borough_after"),
        (~known & F.col("_zip_borough").isNotNull()).alias("filled"),
    )
