"""How requests end: how long they stay open, and what their resolutions say."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylayers.session import cut_lineage

PLACEHOLDER_DATE = datetime.datetime(1900, 1, 1)


def open_time_curves(requests: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """(complaint_type, day, at_risk, closed, share_open): the share of requests still open after each day.

    This is the Kaplan-Meier estimate, so requests that were open at ``as_of`` count for as long as
    they were watched.  There is a row for each age in whole days at which some request closed.
    Requests without type or creation time, with the placeholder date, created from ``as_of``
    on, or closed before they were created are left out.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    closed = F.coalesce(F.col("closed_date") < now, F.lit(False))
    created = F.col("created_date")
    watched = requests.where(
        F.col("complaint_type").isNotNull() & (created < now) & (created != F.lit(PLACEHOLDER_DATE).cast("timestamp_ntz"))
    ).where(F.col("closed_date").isNull() | (F.col("closed_date") >= created))
    seconds = F.timestamp_diff("SECOND", created, F.when(closed, F.col("closed_date")).otherwise(now))
    ages = watched.select("complaint_type", F.floor(seconds / 86400).cast("int").alias("day"), closed.alias("ended"))
    # From here on there is one row per type and day, however many requests there are.
    per_day = ages.groupBy("complaint_type", "day").agg(F.count("*").alias("n"), F.count_if("ended").alias("closed"))
    days = Window.partitionBy("complaint_type").orderBy("day")
    at_risk = F.sum("n").over(days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ended = per_day.withColumn("at_risk", at_risk).where("closed > 0")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ended.select(
        "complaint_type", "day", "at_risk", "closed", F.product(1 - F.col("closed") / F.col("at_risk")).over(so_far).alias("share_open")
    )


def resolution_outcomes(requests: DataFrame) -> DataFrame:
    """(agency, sentence, n_requests, share): the sentences of resolutions and how many requests have them.

    Each run of digits is read as one '#' and each run of white space as one space, so that dates
    and numbers don't split an outcome.  ``share`` is taken of the agency's requests with a
    resolution; a null agency is a group of its own.
    """
    text = F.regexp_replace(F.regexp_replace("resolution_description", "[0-9]+", "#"), "[ \t\r\n]+", " ")
    sentences = F.array_distinct(F.filter(F.split(F.trim(text), "(?<=[.!?]) "), lambda s: s != ""))
    # The null beside the sentences counts the requests themselves in the same pass.
    found = requests.where("resolution_description is not null").select(
        "agency", F.explode(F.concat(F.array(F.lit(None).cast("string")), sentences)).alias("sentence")
    )
    counts = cut_lineage(found.groupBy("agency", "sentence").agg(F.count("*").alias("n_requests")))
    totals = counts.where("sentence is null").select(F.col("agency").alias("_agency"), F.col("n_requests").alias("_all"))
    return (
        counts.where("sentence is not null")
        .join(totals, F.col("agency").eqNullSafe(F.col("_agency")))
        .select("agency", "sentence", "n_requests", (F.col("n_requests") / F.col("_all")).alias("share"))
    )
