"""The leading-category reports against the SQL stating their results, on the small and the odd tables."""

from __future__ import annotations

import pytest
from citylayers.operators.ranking import pivot_month_by_category
from citylayers.plans import reports
from citylayers.schemas import monthly_counts_schema
from tests.oracle import assert_same_rows

CASES = [
    (reports.top_types_by_month, reports.TOP_TYPES_BY_MONTH_SQL, "year_month"),
    (reports.top_boroughs_by_month, reports.TOP_BOROUGHS_BY_MONTH_SQL, "year_month"),
    (reports.top_agencies_by_month, reports.TOP_AGENCIES_BY_MONTH_SQL, "year_month"),
    (reports.type_month_matrix, reports.TYPE_MONTH_MATRIX_SQL, "year_month"),
    (reports.borough_month_matrix, reports.BOROUGH_MONTH_MATRIX_SQL, "year_month"),
    (reports.yearly_type_totals, reports.YEARLY_TYPE_TOTALS_SQL, None),
    (reports.yearly_borough_totals, reports.YEARLY_BOROUGH_TOTALS_SQL, None),
    (reports.type_rank_by_year, reports.TYPE_RANK_BY_YEAR_SQL, None),
    (reports.yearly_type_leaders, reports.YEARLY_TYPE_LEADERS_SQL, None),
    (reports.yearly_borough_leaders, reports.YEARLY_BOROUGH_LEADERS_SQL, None),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, job, sql, ordered, which):
    tables = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, tables), sql, tables, ordered) > 0


def test_matrix_keeps_names_that_look_alike_apart(spark):
    rows = [("2020-01", "EASTMOOR", 1), ("2020-01", "Eastmoor", 2), ("2020-02", "a`b", 3), ("2020-02", "", 4)]
    series = spark.createDataFrame(rows, "year_month string, borough string, count long")
    matrix = pivot_month_by_category(series, "year_month", "borough")
    assert matrix.columns == ["year_month", "", "EASTMOOR", "Eastmoor", "a`b"]
    assert [tuple(r) for r in matrix.collect()] == [("2020-01", 0, 1, 2, 0), ("2020-02", 4, 0, 0, 3)]


def test_report_over_stored_gold_is_empty_without_rows(spark, small_dir, scratch_dir):
    series = reports.report_from_table(spark, f"{scratch_dir}/nothing-here", "borough")
    assert series.columns == ["year_month", "borough", "count"] and series.isEmpty()
    no_rows = spark.createDataFrame([], monthly_counts_schema("borough"))
    no_rows.write.parquet(f"{scratch_dir}/no-rows")
    assert reports.report_from_table(spark, f"{scratch_dir}/no-rows", "borough").isEmpty()
