"""Ranking, top-k and reshaping operators behind the leading-category reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylayers.operators.aggregates import monthly_series, sort_by_period, yearly_totals


def rank_within_year(
    df: DataFrame,
    partition_by: Sequence[str] = ("year",),
    order_by: Sequence[Column] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Number rows 1, 2, 3, ... inside each partition, without gaps or repeats."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def _total_then_value(dimension: str, total_col: str = "total_count") -> list[Column]:
    # Descending total, then the value in code point order with nulls last: a total order.
    return [F.col(total_col).desc(), F.col(dimension).asc_nulls_last()]


def rank_totals(totals: DataFrame, dimension: str) -> DataFrame:
    """Full ranking of yearly totals inside each year (the null year ranked as its own)."""
    return rank_within_year(totals, ["year"], _total_then_value(dimension))


def filter_project(df: DataFrame, predicate: Column, cols: Sequence[str]) -> DataFrame:
    """Keep rows matching ``predicate``, narrowed to ``cols``."""
    return df.filter(predicate).select(*cols)


def top_k_per_year(totals: DataFrame, dimension: str, k: int = 3) -> DataFrame:
    """(year, value) of each year's k leading values.

    The rank filter uses a literal bound, which Spark plans as a ``WindowGroupLimit`` both
    before and after the shuffle on year, so no more than k rows per year travel.
    """
    return filter_project(rank_totals(totals, dimension), F.col("rank") <= F.lit(k), ["year", dimension])


def join_leaders(monthly: DataFrame, leaders: DataFrame, on: Sequence[str]) -> DataFrame:
    """Monthly rows whose (year, value) is a leader.  Null keys never match.

    The leaders hold only key columns and at most k rows per year, so the join is written
    as a semi join: it can only filter, never multiply rows.  The physical strategy is left
    to Catalyst and AQE, which broadcast the leaders once their measured size is small.
    """
    return monthly.join(leaders, list(on), "left_semi")


def top_k_by_month(monthly: DataFrame, dimension: str, k: int = 3) -> DataFrame:
    """Monthly counts of each year's k leading values, as (year_month, value, count).

    Ranking is per year: months only display their year's leaders.  A null value can take a
    place but yields no rows (the join never matches null), and rows with a null year lead
    nothing for the same reason.
    """
    leaders = top_k_per_year(yearly_totals(monthly, dimension), dimension, k)
    kept = join_leaders(monthly, leaders, ["year", dimension])
    return sort_by_period(monthly_series(kept, dimension)).select("year_month", dimension, "count")


def pivot_month_by_category(
    series: DataFrame,
    index: str = "year_month",
    column: str = "complaint_type",
    value: str = "count",
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``index`` value, one bigint column per category, 0 where a cell is empty.

    Null categories are dropped (they would otherwise become a column named 'null').  Given
    no ``categories``, the distinct non-null values are found with one extra job, which
    reads only the already-aggregated series; they are placed in code point order.
    """
    if categories is None:
        found = [r[0] for r in series.filter(F.col(column).isNotNull()).select(column).distinct().collect()]
        categories = sorted(found, key=lambda s: s.encode("utf-8"))
    cats = list(categories)
    if not cats:
        return series.select(index).distinct().orderBy(index)
    # Sums under a condition, not a pivot: columns found by name would mix up values that differ in case.
    cells = [F.sum(F.when(F.col(column) == F.lit(c), F.col(value))) for c in cats]
    filled = series.groupBy(index).agg(*(F.coalesce(x, F.lit(0)).cast("bigint").alias(c) for x, c in zip(cells, cats)))
    return filled.orderBy(index)
