"""Linking requests that report the same incident."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylayers.operators.sequences import previous_in_group, runs_in_group


def incident_components(
    silver: DataFrame, max_gap_seconds: int = 24 * 3600
) -> DataFrame:
    """Connected components of "same type and address, at most a day apart".

    Within one type and address, sorted by time, two requests are linked when they are at
    most a day apart, and then so is every request between them; the components are the
    runs of consecutive requests whose gaps are all at most a day.  That turns transitive
    closure into a running count over one sort, with no pairwise join.  Each component's
    smallest key and size come from an aggregate by run (partial aggregation absorbs a
    huge component) joined back by run id.
    """
    rows = silver.filter(
        F.col("unique_key").isNotNull()
        & F.col("complaint_type").isNotNull()
        & F.col("incident_address").isNotNull()
        & F.col("created_date").isNotNull()
    ).select("unique_key", "complaint_type", "incident_address", "created_date")
    place = ["complaint_type", "incident_address"]
    order = ["created_date", "unique_key"]
    with_prev = previous_in_group(rows, place, order, ["created_date"])
    gap = F.timestamp_diff("SECOND", F.col("prev_created_date"), F.col("created_date"))
    runs = runs_in_group(with_prev, place, order, gap.isNull() | (gap > max_gap_seconds))
    run_key = [*place, "run_id"]
    sizes = runs.groupBy(*run_key).agg(
        F.min("unique_key").alias("incident_key"), F.count(F.lit(1)).alias("incident_size")
    )
    return runs.join(sizes, run_key).select("unique_key", "incident_key", "incident_size")
