"""The leading-category reports: each year's three leading values, month by month.

Reports read a stored gold table of monthly counts.  :func:`report_from_table` returns no rows,
without failing, when the table is missing or empty; each report checks its own table.  The
``(spark, tables_dir)`` jobs first write that table from the landed requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citylayers.operators.aggregates import monthly_counts, yearly_totals
from citylayers.operators.ranking import pivot_month_by_category, rank_totals, top_k_by_month, top_k_per_year
from citylayers.plans.inputs import silver_requests
from citylayers.plans.sql import monthly_counts_sql, top_by_month_sql, with_silver
from citylayers.schemas import monthly_counts_schema, monthly_series_schema
from citylayers.session import new_work_dir
from citylayers.sources.tables import READY, read_if_ready, table_overwrite, table_scan

TOP_K = 3


def report_from_table(spark: SparkSession, gold_path: str, dimension: str, k: int = TOP_K, fmt: str = "parquet") -> DataFrame:
    """Top-k-by-month report over a stored gold table; empty when it is missing or empty."""
    status, monthly = read_if_ready(spark, gold_path, monthly_counts_schema(dimension), fmt)
    if status != READY:
        return spark.createDataFrame([], monthly_series_schema(dimension))
    return top_k_by_month(monthly, dimension, k)


def _stored_gold(spark: SparkSession, tables_dir: str, dimension: str) -> str:
    """Write the monthly counts as a gold table and return its path.

    The reports read the counts several times (totals, leaders, the join back), and they are
    small, while the deduplication behind them is the expensive step.
    """
    path = f"{new_work_dir(spark, 'gold')}/{dimension}"
    table_overwrite(monthly_counts(silver_requests(spark, tables_dir), dimension), path)
    return path


def _gold(spark: SparkSession, tables_dir: str, dimension: str) -> DataFrame:
    return table_scan(spark, _stored_gold(spark, tables_dir, dimension), schema=monthly_counts_schema(dimension))


def top_types_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report: monthly counts of each year's three leading complaint types."""
    return report_from_table(spark, _stored_gold(spark, tables_dir, "complaint_type"), "complaint_type")


def top_boroughs_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts of each year's three leading boroughs (a null borough may take a place)."""
    return report_from_table(spark, _stored_gold(spark, tables_dir, "borough"), "borough")


def top_agencies_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts of each year's three leading agencies; codes compared exactly."""
    return report_from_table(spark, _stored_gold(spark, tables_dir, "agency"), "agency")


def type_month_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report pivoted: one row per month, one count column per leading type."""
    return pivot_month_by_category(top_types_by_month(spark, tables_dir), "year_month", "complaint_type", "count")


def borough_month_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The borough report pivoted: one row per month, one count column per leading borough."""
    return pivot_month_by_category(top_boroughs_by_month(spark, tables_dir), "year_month", "borough", "count")


def yearly_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly totals per complaint type, rolled up from the monthly counts."""
    return yearly_totals(_gold(spark, tables_dir, "complaint_type"), "complaint_type")


def yearly_borough_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly totals per borough, rolled up from the monthly counts."""
    return yearly_totals(_gold(spark, tables_dir, "borough"), "borough")


def type_rank_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complaint type ranked inside its year by yearly total."""
    ranked = rank_totals(yearly_type_totals(spark, tables_dir), "complaint_type")
    return ranked.select("year", "complaint_type", "total_count", "rank")


def yearly_type_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three leading complaint types of each year."""
    return top_k_per_year(yearly_type_totals(spark, tables_dir), "complaint_type", TOP_K)


def yearly_borough_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three leading boroughs of each year, a null borough included when it ranks."""
    return top_k_per_year(yearly_borough_totals(spark, tables_dir), "borough", TOP_K)


def _yearly_totals_sql(dimension: str) -> str:
    return with_silver(
        f", gold AS ({monthly_counts_sql(dimension)}) "
        f"SELECT year, {dimension}, CAST(sum(count) AS BIGINT) AS total_count FROM gold GROUP BY year, {dimension}"
    )


def _leaders_sql(dimension: str) -> str:
    return with_silver(
        f", gold AS ({monthly_counts_sql(dimension)}), "
        f"totals AS (SELECT year, {dimension}, sum(count) AS total FROM gold GROUP BY year, {dimension}) "
        f"SELECT year, {dimension} FROM (SELECT year, {dimension}, row_number() OVER (PARTITION BY year "
        f"ORDER BY total DESC, {dimension} ASC NULLS LAST) AS rnk FROM totals) WHERE rnk <= {TOP_K}"
    )


TOP_TYPES_BY_MONTH_SQL = with_silver(
    f", gold AS ({monthly_counts_sql('complaint_type')}), " + top_by_month_sql("complaint_type", "gold", TOP_K)
)
TOP_BOROUGHS_BY_MONTH_SQL = with_silver(
    f", gold AS ({monthly_counts_sql('borough')}), " + top_by_month_sql("borough", "gold", TOP_K)
)
TOP_AGENCIES_BY_MONTH_SQL = with_silver(
    f", gold AS ({monthly_counts_sql('agency')}), " + top_by_month_sql("agency", "gold", TOP_K)
)
YEARLY_TYPE_TOTALS_SQL = _yearly_totals_sql("complaint_type")
YEARLY_BOROUGH_TOTALS_SQL = _yearly_totals_sql("borough")
TYPE_RANK_BY_YEAR_SQL = with_silver(
    f", gold AS ({monthly_counts_sql('complaint_type')}), "
    "totals AS (SELECT year, complaint_type, CAST(sum(count) AS BIGINT) AS total_count FROM gold GROUP BY year, complaint_type) "
    "SELECT year, complaint_type, total_count, CAST(row_number() OVER (PARTITION BY year "
    "ORDER BY total_count DESC, complaint_type ASC NULLS LAST) AS INTEGER) AS rank FROM totals"
)
YEARLY_TYPE_LEADERS_SQL = _leaders_sql("complaint_type")
YEARLY_BOROUGH_LEADERS_SQL = _leaders_sql("borough")



def _matrix_sql(series_sql: str, dimension: str) -> str:
    return (
        f"WITH series AS ({series_sql}) SELECT * FROM (PIVOT series ON {dimension} "
        "USING CAST(coalesce(sum(count), 0) AS BIGINT) GROUP BY year_month) ORDER BY year_month"
    )


TYPE_MONTH_MATRIX_SQL = _matrix_sql(TOP_TYPES_BY_MONTH_SQL, "complaint_type")
BOROUGH_MONTH_MATRIX_SQL = _matrix_sql(TOP_BOROUGHS_BY_MONTH_SQL, "borough")
