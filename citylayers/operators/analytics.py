"""Analytic operators over silver requests.

Every operator aggregates before it ranks, joins or windows, so windows and joins see
per-group counts rather than request rows; a category holding a large share of the rows
is reduced by the partial aggregate where it is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylayers.functions.dates import year_month_label
from citylayers.operators.sequences import running_total_in_group
from citylayers.session import cut_lineage


def hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` as a double, from whole-second differences."""
    return F.timestamp_diff("SECOND", start, end).cast("double") / F.lit(3600.0)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as a value, for keys that are groups (a null agency
    is a group of its own).  Right-side key columns are dropped."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def exact_percentiles(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: dict[str, float],
) -> DataFrame:
    """Per group, for each p: the smallest value v with at least a fraction p of values <= v.

    Values are first counted per (group, value) with a partial aggregate, so the running
    count runs over distinct values of a group, not over its rows, and a group with very
    many distinct values is split across slices (see :func:`running_total_in_group`).
    """
    # Materialised once: the group-size check, the running counts and the totals all read
    # it, and it is far smaller than the rows it counts.
    counted = cut_lineage(values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")))
    totals = counted.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    running = running_total_in_group(counted, keys, [value], "_c", "_cum")
    ranked = join_on_keys(running, totals, keys)
    aggs = [
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * F.lit(p)), F.col(value))).alias(name)
        for name, p in fractions.items()
    ]
    return ranked.groupBy(*keys).agg(*aggs)


def top_types_per_borough_year(silver: DataFrame, k: int = 3) -> DataFrame:
    counts = (
        silver.filter(F.col("year").isNotNull() & F.col("borough").isNotNull())
        .groupBy("borough", "year", "complaint_type")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("borough", "year").orderBy(F.col("count").desc(), F.col("complaint_type").asc_nulls_last())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= F.lit(k))
        .select("borough", "year", "complaint_type", "count", "rank")
    )


def type_borough_year_rollup(silver: DataFrame) -> DataFrame:
    sets = [["complaint_type", "borough", "year"], ["complaint_type", "year"], ["year"], []]
    grouped = silver.groupingSets(sets, "complaint_type", "borough", "year").agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id("complaint_type", "borough", "year").alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, "type_borough_year")
        .when(F.col("_gid") == 2, "type_year")
        .when(F.col("_gid") == 6, "year")
        .otherwise("total")
    )
    return grouped.select(level.alias("level"), "complaint_type", "borough", "year", "count")


def share_within(counts: DataFrame, group: Sequence[str], count_col: str = "count") -> DataFrame:
    """Add ``share`` = count / group total, over already-aggregated rows."""
    total = F.sum(count_col).over(Window.partitionBy(*group))
    return counts.withColumn("share", F.col(count_col).cast("double") / total.cast("double"))


def type_share_within_borough(silver: DataFrame) -> DataFrame:
    counts = (
        silver.filter(F.col("year").isNotNull())
        .groupBy("borough", "year", "complaint_type")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return share_within(counts, ["borough", "year"]).select("borough", "year", "complaint_type", "count", "share")


def channel_mix_by_year(silver: DataFrame) -> DataFrame:
    counts = (
        silver.filter(F.col("year").isNotNull())
        .groupBy("year", "open_data_channel_type")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return share_within(counts, ["year"]).select("year", "open_data_channel_type", "count", "share")


def yoy_type_change(silver: DataFrame) -> DataFrame:
    totals = (
        silver.filter(F.col("year").isNotNull())
        .groupBy("complaint_type", "year")
        .agg(F.count(F.lit(1)).alias("total"))
    )
    prev = totals.select(
        "complaint_type", (F.col("year") + 1).alias("year"), F.col("total").alias("prev_total")
    )
    joined = totals.join(prev, ["complaint_type", "year"], "left").withColumn(
        "prev_total", F.coalesce(F.col("prev_total"), F.lit(0).cast("bigint"))
    )
    change = F.col("total") - F.col("prev_total")
    return joined.select(
        "complaint_type",
        "year",
        "total",
        "prev_total",
        change.alias("change"),
        F.when(F.col("prev_total") != 0, change.cast("double") / F.col("prev_total").cast("double")).alias("pct_change"),
    )


def daily_counts(silver: DataFrame) -> DataFrame:
    return (
        silver.filter(F.col("created_date").isNotNull())
        .groupBy("complaint_type", F.to_date("created_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def daily_counts_rolling_7d(silver: DataFrame) -> DataFrame:
    daily = daily_counts(silver).withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("complaint_type").orderBy("_d").rangeBetween(-6, 0)
    return daily.select(
        "complaint_type", "day", "count", (F.sum("count").over(w).cast("double") / F.lit(7.0)).alias("avg_7d")
    )


def daily_volume_anomalies(silver: DataFrame, window_days: int = 28, z_limit: float = 3.0) -> DataFrame:
    """Days whose count is more than ``z_limit`` sample deviations above the mean of the
    previous ``window_days`` calendar days, days without requests counting 0.

    Only a day with requests can exceed a non-negative mean, so the gap-free series is
    never built: a range window over the days that have requests sums counts and squared
    counts of the preceding ``window_days`` calendar days, and the missing days enter the
    mean and the sample deviation as zeros.  A placeholder date decades before the rest
    therefore costs nothing.
    """
    daily = daily_counts(silver).withColumn("_d", F.unix_date("day"))
    prior = Window.partitionBy("complaint_type").orderBy("_d").rangeBetween(-window_days, -1)
    n = float(window_days)
    c = F.col("count").cast("double")
    stats = daily.withColumns(
        {
            "_s": F.coalesce(F.sum(c).over(prior), F.lit(0.0)),
            "_q": F.coalesce(F.sum(c * c).over(prior), F.lit(0.0)),
            "_first": F.min("_d").over(Window.partitionBy("complaint_type")),
        }
    )
    mean = F.col("_s") / F.lit(n)
    var = (F.col("_q") - F.col("_s") * F.col("_s") / F.lit(n)) / F.lit(n - 1)
    scored = stats.withColumns({"baseline_mean": mean, "baseline_sd": F.sqrt(F.greatest(var, F.lit(0.0)))}).withColumn(
        "z", (c - F.col("baseline_mean")) / F.col("baseline_sd")
    )
    return scored.filter(
        (F.col("_d") - F.col("_first") >= window_days) & (F.col("baseline_sd") > 0) & (F.col("z") > z_limit)
    ).select("complaint_type", "day", "count", "baseline_mean", "baseline_sd", "z")


def _month_index(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def open_backlog_month_end(silver: DataFrame, first_month: str = "2019-01", last_month: str = "2024-12") -> DataFrame:
    """Requests open at the end of each month, per agency.

    Each request is open at the month ends from its creation month up to the month before
    it closed.  Instead of expanding every request into its open months, each contributes
    +1 where its span starts and -1 after it ends; a running sum over months per agency,
    on a table of agencies x months, turns those changes into open counts.
    """
    fy, fm = (int(x) for x in first_month.split("-"))
    ly, lm = (int(x) for x in last_month.split("-"))
    lo, hi = fy * 12 + fm - 1, ly * 12 + lm - 1
    rows = silver.filter(F.col("created_date") >= F.lit(f"{first_month}-01 00:00:00").cast("timestamp_ntz"))
    start = F.greatest(_month_index(F.col("created_date")), F.lit(lo))
    stop = F.least(F.coalesce(_month_index(F.col("closed_date")) - 1, F.lit(hi)), F.lit(hi))
    spans = rows.select("agency", start.alias("_from"), stop.alias("_to")).filter(F.col("_from") <= F.col("_to"))
    changes = (
        spans.select("agency", F.col("_from").alias("_m"), F.lit(1).alias("_delta"))
        .unionByName(spans.select("agency", (F.col("_to") + 1).alias("_m"), F.lit(-1).alias("_delta")))
        .groupBy("agency", "_m")
        .agg(F.sum("_delta").alias("_delta"))
    )
    # Every month from an agency's first change on, as zero changes; a null agency is a
    # group like any other, so months and changes are combined by grouping, not joining.
    months = changes.groupBy("agency").agg(F.min("_m").alias("_first")).select(
        "agency", F.explode(F.sequence("_first", F.lit(hi))).alias("_m"), F.lit(0).cast("bigint").alias("_delta")
    )
    dense = months.unionByName(changes).groupBy("agency", "_m").agg(F.sum("_delta").alias("_delta"))
    w = Window.partitionBy("agency").orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    counted = (
        dense.filter(F.col("_m") <= F.lit(hi))
        .withColumn("open_count", F.sum("_delta").over(w).cast("bigint"))
        .filter(F.col("open_count") > 0)
    )
    label = year_month_label(F.floor(F.col("_m") / 12), (F.col("_m") % 12) + 1)
    return counted.select("agency", label.alias("year_month"), "open_count")


def resolution_hours(silver: DataFrame) -> DataFrame:
    return silver.filter(
        F.col("year").isNotNull() & F.col("closed_date").isNotNull() & (F.col("closed_date") >= F.col("created_date"))
    ).select("complaint_type", "year", hours_between(F.col("created_date"), F.col("closed_date")).alias("hours"))


def resolution_hours_by_type(silver: DataFrame) -> DataFrame:
    # Narrow (type, year, hours) rows, materialised once for the two aggregates below.
    hours = cut_lineage(resolution_hours(silver))
    stats = hours.groupBy("complaint_type", "year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("hours").alias("mean_hours")
    )
    pct = exact_percentiles(hours, ["complaint_type", "year"], "hours", {"median_hours": 0.5, "p90_hours": 0.9})
    return join_on_keys(stats, pct, ["complaint_type", "year"]).select(
        "complaint_type", "year", "n", "mean_hours", "median_hours", "p90_hours"
    )


def approx_resolution_percentiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile with a quantile sketch of rank error 1/accuracy."""
    hours = resolution_hours(silver)
    pct = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return (
        hours.groupBy("complaint_type", "year")
        .agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
        .select(
            "complaint_type",
            "year",
            "n",
            F.col("_p")[0].alias("approx_median_hours"),
            F.col("_p")[1].alias("approx_p90_hours"),
        )
    )


def due_date_compliance_by_agency(silver: DataFrame) -> DataFrame:
    rows = silver.filter(F.col("due_date").isNotNull() & F.col("year").isNotNull())
    met = F.col("closed_date").isNotNull() & (F.col("closed_date") <= F.col("due_date"))
    return (
        rows.groupBy("agency", "year")
        .agg(F.count(F.lit(1)).alias("with_due"), F.count(F.when(met, 1)).alias("met"))
        .withColumn("met_share", F.col("met").cast("double") / F.col("with_due").cast("double"))
    )


def closed_before_created_audit(silver: DataFrame, earliest: str = "2000-01-01 00:00:00") -> DataFrame:
    floor_ts = F.lit(earliest).cast("timestamp_ntz")
    reason = (
        F.when(F.col("created_date").isNull(), "created_missing")
        .when(F.col("created_date") < floor_ts, "created_placeholder")
        .when(F.col("closed_date") < floor_ts, "closed_placeholder")
        .when(F.col("closed_date") < F.col("created_date"), "closed_before_created")
    )
    return silver.select("unique_key", reason.alias("reason"), "created_date", "closed_date").filter(
        F.col("reason").isNotNull()
    )


def geo_grid_monthly_density(silver: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    rows = silver.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("year").isNotNull())
    return rows.groupBy(
        F.floor(F.col("latitude") * F.lit(float(cells_per_degree))).cast("bigint").alias("lat_cell"),
        F.floor(F.col("longitude") * F.lit(float(cells_per_degree))).cast("bigint").alias("lon_cell"),
        "year",
        "month",
    ).agg(F.count(F.lit(1)).alias("count"))


def approx_distinct_addresses(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct incident addresses per borough and month."""
    return (
        silver.filter(F.col("year").isNotNull())
        .groupBy("borough", "year", "month")
        .agg(F.approx_count_distinct("incident_address", rsd).alias("approx_addresses"))
    )


def top_addresses_by_year(silver: DataFrame, k: int = 20) -> DataFrame:
    """The k addresses with the most requests in each year.

    Counts are exact, so they meet any error allowance; the partial aggregate ships one
    row per (year, address) and map task, and the rank filter keeps k rows per year.
    """
    counts = (
        silver.filter(F.col("year").isNotNull() & F.col("incident_address").isNotNull())
        .groupBy("year", "incident_address")
        .agg(F.count(F.lit(1)).alias("approx_count"))
    )
    w = Window.partitionBy("year").orderBy(F.col("approx_count").desc(), F.col("incident_address").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= F.lit(k))
        .select("year", "rank", "incident_address", "approx_count")
    )
