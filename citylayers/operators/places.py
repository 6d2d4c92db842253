"""What requests at the same addresses have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylayers.functions.dates import extract_year
from citylayers.operators.sequences import previous_in_group
from citylayers.session import cut_lineage


def repeat_rates(requests: DataFrame, days: int = 30) -> DataFrame:
    """(borough, year, n_requests, n_repeats, repeat_rate): requests that follow an earlier one with
    the same address and complaint type by at most ``days`` times 24 hours.

    Requests without address, type or creation time are left out.  Those created at the same
    instant are counted together first, so each only looks back at the instant before.
    """
    place = ["complaint_type", "incident_address"]
    known = requests.dropna(subset=[*place, "created_date"])
    instants = (
        known.groupBy(*place, "created_date", "borough")
        .agg(F.count("*").alias("n"))
        .groupBy(*place, "created_date")
        .agg(F.collect_list(F.struct("borough", "n")).alias("boroughs"))
    )
    seen = previous_in_group(instants, place, ["created_date"], ["created_date"])
    limit = F.col("prev_created_date") + F.make_dt_interval(F.lit(days))
    repeats = F.coalesce(F.col("created_date") <= limit, F.lit(False))
    counted = seen.select(extract_year(F.col("created_date")).alias("year"), repeats.alias("again"), F.inline("boroughs"))
    rates = counted.groupBy("borough", "year").agg(
        F.sum("n").alias("n_requests"), F.sum(F.when(F.col("again"), F.col("n")).otherwise(0)).alias("n_repeats")
    )
    return rates.withColumn("repeat_rate", F.col("n_repeats") / F.col("n_requests"))


def types_sharing_addresses(requests: DataFrame) -> DataFrame:
    """(type_a, type_b, addresses_a, addresses_b, addresses_both, lift) per two complaint types that
    some address has together.

    Addresses with the same set of types are counted as one set, so pairs are formed once per
    distinct set and not per address.
    """
    known = requests.dropna(subset=["complaint_type", "incident_address"])
    by_address = known.groupBy("incident_address").agg(F.array_sort(F.collect_set("complaint_type")).alias("types"))
    sets = cut_lineage(by_address.groupBy("types").agg(F.count("*").alias("n")))
    total = sets.agg(F.sum("n")).first()[0] or 0
    single = sets.select("n", F.explode("types").alias("type")).groupBy("type").agg(F.sum("n").alias("addresses"))
    pairs = sets.select("n", "types", F.explode("types").alias("type_a"))
    pairs = pairs.select("n", "type_a", F.explode(F.filter("types", lambda t: t > F.col("type_a"))).alias("type_b"))
    pairs = pairs.groupBy("type_a", "type_b").agg(F.sum("n").alias("addresses_both"))
    first = single.select(F.col("type").alias("type_a"), F.col("addresses").alias("addresses_a"))
    second = single.select(F.col("type").alias("type_b"), F.col("addresses").alias("addresses_b"))
    lift = F.col("addresses_both") * F.lit(total) / (F.col("addresses_a") * F.col("addresses_b"))
    return pairs.join(first, "type_a").join(second, "type_b").select(
        "type_a", "type_b", "addresses_a", "addresses_b", "addresses_both", lift.alias("lift")
    )
