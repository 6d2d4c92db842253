"""Monthly summaries that can be added up for any period.

A month's distinct addresses and resolution hours are kept as sketches: small, of bounded size, and
mergeable.  A report over a longer period merges the months' sketches and never reads requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylayers.operators.analytics import hours_between

#: 2**14 registers: a standard error of 0.8 % in distinct counts.
DISTINCT_PRECISION = 14
#: Ranks of percentiles are then off by less than 0.3 % almost always.
PERCENTILE_PRECISION = 2000


def _month_number(year: Column, month: Column) -> Column:
    return year * 12 + month - 1


def monthly_summaries(silver: DataFrame, dimension: str = "borough") -> DataFrame:
    """One row per ``dimension`` value and month: ``n_requests`` and two sketches.

    ``addresses`` holds the distinct incident addresses, ``hours`` the hours from creation to closing
    of the requests that were closed, and not before they were created; it is null when there are
    none.  Requests without a creation date belong to no month and are left out.
    """
    closed = F.when(F.col("closed_date") >= F.col("created_date"), hours_between(F.col("created_date"), F.col("closed_date")))
    return (
        silver.where("year is not null")
        .groupBy(dimension, "year", "month")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.hll_sketch_agg("incident_address", DISTINCT_PRECISION).alias("addresses"),
            F.when(F.count(closed) > 0, F.kll_sketch_agg_double(closed, PERCENTILE_PRECISION)).alias("hours"),
        )
    )


def trailing_summary(summaries: DataFrame, months: int = 12, dimension: str = "borough") -> DataFrame:
    """For each month that has a summary, the figures of that month and the ``months`` - 1 before it.

    Each summary is handed to the months whose period it falls into, so the work grows with the
    number of summaries alone.
    """
    own = _month_number(F.col("year"), F.col("month"))
    handed = summaries.withColumn("_period", F.explode(F.sequence(own, own + months - 1)))
    ends = summaries.select(F.col(dimension).alias("_value"), own.alias("_end"))
    merged = (
        handed.join(ends, F.col(dimension).eqNullSafe(F.col("_value")) & (F.col("_period") == F.col("_end")))
        .groupBy(dimension, "_period")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias("approx_addresses"),
            F.kll_merge_agg_double("hours").alias("_hours"),
            F.count("hours").alias("_closed"),
        )
    )

    def percentile(p: float) -> Column:
        return F.when(F.col("_closed") > 0, F.kll_sketch_get_quantile_double("_hours", F.lit(p)))

    return merged.select(
        dimension,
        F.floor(F.col("_period") / 12).cast("int").alias("year"),
        (F.col("_period") % 12 + 1).cast("int").alias("month"),
        "n_requests",
        "approx_addresses",
        percentile(0.5).alias("approx_median_hours"),
        percentile(0.9).alias("approx_p90_hours"),
    )
