"""Reference SQL (DuckDB dialect) shared by the queries' own SQL statements.

Each query module states, next to its job, what the job returns as one SQL statement over
the input tables registered as views under their names.  Tests run these statements in
DuckDB and compare the rows with the Spark job's.
"""

from __future__ import annotations

from citylayers.schemas import REQUEST_COLUMNS

_OTHER_COLUMNS = [c for c in REQUEST_COLUMNS if c != "created_date"]

# Silver rows: typed rows only, one per key (nulls one key), earliest created_date first,
# then the other columns in table order, nulls last; month and year appended.
SILVER_ROWS_SQL = (
    "SELECT "
    + ", ".join(REQUEST_COLUMNS)
    + ", CAST(month(created_date) AS INTEGER) AS month, CAST(year(created_date) AS INTEGER) AS year"
    + " FROM (SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY created_date ASC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in _OTHER_COLUMNS)
    + ") AS _rn FROM service_requests WHERE complaint_type IS NOT NULL) WHERE _rn = 1"
)


def with_silver(body: str) -> str:
    """Prefix a statement with the silver rows as the common table ``silver``."""
    return f"WITH silver AS ({SILVER_ROWS_SQL}) {body}"


def monthly_counts_sql(dimension: str) -> str:
    return (
        f"SELECT {dimension}, year, month, CAST(count(*) AS BIGINT) AS count "
        f"FROM silver GROUP BY {dimension}, year, month"
    )


def top_by_month_sql(dimension: str, monthly: str, k: int = 3) -> str:
    """Each year's k leaders of ``dimension`` over the monthly counts ``monthly``, by month."""
    return (
        f"totals AS (SELECT year, {dimension}, sum(count) AS total FROM {monthly} GROUP BY year, {dimension}), "
        f"ranked AS (SELECT year, {dimension}, row_number() OVER (PARTITION BY year "
        f"ORDER BY total DESC, {dimension} ASC NULLS LAST) AS rnk FROM totals), "
        f"leaders AS (SELECT year, {dimension} FROM ranked WHERE rnk <= {k}) "
        f"SELECT concat_ws('-', CAST(m.year AS VARCHAR), lpad(CAST(m.month AS VARCHAR), 2, '0')) AS year_month, "
        f"m.{dimension}, CAST(sum(m.count) AS BIGINT) AS count "
        f"FROM {monthly} m JOIN leaders l ON m.year = l.year AND m.{dimension} = l.{dimension} "
        f"GROUP BY 1, 2 ORDER BY 1"
    )
