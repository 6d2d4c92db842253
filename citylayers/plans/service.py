"""Jobs on service levels, places and the state of the layers, with the SQL that states each result."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylayers.operators import places
from citylayers.operators.aggregates import monthly_counts
from citylayers.operators.as_of import join_as_of
from citylayers.operators.cleaning import add_year_month
from citylayers.operators.summaries import monthly_summaries, trailing_summary
from citylayers.operators.updates import status_periods
from citylayers.plans.inputs import building_requests, raw_requests, request_updates, silver_requests
from citylayers.plans.layers import stored_layers
from citylayers.plans.reports import TOP_BOROUGHS_BY_MONTH_SQL, TOP_TYPES_BY_MONTH_SQL, report_from_table
from citylayers.plans.sql import with_silver
from citylayers.schemas import SILVER_SCHEMA, monthly_counts_schema
from citylayers.session import cut_lineage, new_work_dir
from citylayers.sources.tables import table_overwrite, table_scan

PLACE_COLUMNS = ["created_date", "complaint_type", "incident_address", "borough"]


def borough_variant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts per borough, spellings that differ in case or outer white space taken as one."""
    counts = monthly_counts(silver_requests(spark, tables_dir), "borough")
    folded = F.upper(F.regexp_replace("borough", r"(?U)^\s+|\s+$", ""))
    return counts.groupBy(folded.alias("borough"), "year", "month").agg(F.sum("count").alias("count"))


def resolution_breach_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of requests with a due date that closed after it, per complaint type and month."""
    due = silver_requests(spark, tables_dir).where("due_date is not null and created_date is not null")
    late = F.count_if(F.col("closed_date") > F.col("due_date"))
    found = due.groupBy("complaint_type", "year", "month").agg(F.count("*").alias("with_due"), late.alias("breached"))
    return found.withColumn("breach_share", F.col("breached") / F.col("with_due"))


def _all_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver requests and those of the desk for large buildings, each once."""
    buildings = building_requests(spark, tables_dir).distinct()
    return silver_requests(spark, tables_dir).select(PLACE_COLUMNS).unionByName(buildings.select(PLACE_COLUMNS))


def repeat_address_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often an address reports the same complaint type again within 30 days."""
    return places.repeat_rates(_all_requests(spark, tables_dir), days=30)


def types_sharing_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint types that meet at addresses more or less often than chance."""
    return places.types_sharing_addresses(_all_requests(spark, tables_dir))


def request_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each request's statuses with the time in which each was valid; return that table."""
    path = new_work_dir(spark, "feed") + "/status_history"
    table_overwrite(status_periods(request_updates(spark, tables_dir)), path)
    return table_scan(spark, path)


def status_at_due_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status that each request with a due date had reached when it fell due."""
    due = silver_requests(spark, tables_dir).where("unique_key is not null and due_date is not null")
    updates = request_updates(spark, tables_dir).where("status is not null").withColumnRenamed("status", "status_at_due")
    return join_as_of(
        due.select("unique_key", "complaint_type", "agency", "due_date"),
        updates,
        key="unique_key",
        row_time="due_date",
        event_time="updated_at",
        ties=["update_id"],
        values=["status_at_due", "updated_at"],
    )


def rolling_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, distinct addresses and resolution hours per borough over the last twelve months.

    Requests are read once, for the stored monthly summaries; every period is answered from those.
    """
    path = new_work_dir(spark, "summaries") + "/borough_months"
    table_overwrite(monthly_summaries(silver_requests(spark, tables_dir)), path)
    return trailing_summary(table_scan(spark, path), months=12)


def chart_data(spark: SparkSession, gold_paths: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """(dimension, year_month, value, count) of each dimension's report, zero where a month lacks a value.

    ``gold_paths`` maps dimensions to their stored gold tables; a missing or empty one gives no rows.
    """
    charts = []
    for dimension, path in gold_paths.items():
        report = cut_lineage(report_from_table(spark, path, dimension, fmt=fmt).withColumnRenamed(dimension, "value"))
        # a few leaders a year
        leaders = [r["value"] for r in report.select("value").distinct().collect()]
        values = F.explode(F.array(*map(F.lit, leaders)).cast("array<string>"))
        grid = report.select("year_month").distinct().select("year_month", values.alias("value"))
        filled = grid.join(report, ["year_month", "value"], "left")
        charts.append(filled.select(F.lit(dimension).alias("dimension"), "year_month", "value", F.coalesce("count", F.lit(0)).alias("count")))
    return reduce(DataFrame.unionByName, charts).orderBy("dimension", "year_month", "value")


def dashboard_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data behind the charts of leading complaint types and boroughs, from stored gold tables."""
    stored = stored_layers(spark, tables_dir, "charts")
    return chart_data(spark, {"complaint_type": stored.top_complaints, "borough": stored.by_borough})


def reconcile_layers(bronze: DataFrame, silver: DataFrame, types: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Bronze records per month against the rows of silver and the counts of both gold tables.

    The kept row of a key is its earliest, so the months of kept rows need no whole rows.
    """
    dated = add_year_month(bronze.select("unique_key", "created_date", "complaint_type"))
    typed = F.col("complaint_type").isNotNull()
    kept = add_year_month(dated.where(typed).groupBy("unique_key").agg(F.min("created_date").alias("created_date")))
    month = ["year", "month"]
    parts = [
        dated.groupBy(*month).agg(F.count("*").alias("bronze_rows"), F.count_if(~typed).alias("without_type")),
        kept.groupBy(*month).agg(F.count("*").alias("kept")),
        silver.groupBy(*month).agg(F.count("*").alias("silver_rows")),
        types.groupBy(*month).agg(F.sum("count").alias("type_count")),
        boroughs.groupBy(*month).agg(F.sum("count").alias("borough_count")),
    ]
    names = ["bronze_rows", "without_type", "kept", "silver_rows", "type_count", "borough_count"]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = together.groupBy(*month).agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names))
    sums = sums.withColumn("repeated_key", F.col("bronze_rows") - F.col("without_type") - F.col("kept"))
    balanced = F.expr(
        "bronze_rows = without_type + repeated_key + silver_rows and type_count = silver_rows and borough_count = silver_rows"
    )
    return sums.select(
        *month, "bronze_rows", "without_type", "repeated_key", "silver_rows", "type_count", "borough_count", balanced.alias("balanced")
    )


def layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every landed record is accounted for in the stored silver and gold tables."""
    stored = stored_layers(spark, tables_dir, "reconciliation")
    return reconcile_layers(
        raw_requests(spark, tables_dir),
        table_scan(spark, stored.silver, stored.table_format, SILVER_SCHEMA),
        table_scan(spark, stored.top_complaints, stored.table_format, monthly_counts_schema("complaint_type")),
        table_scan(spark, stored.by_borough, stored.table_format, monthly_counts_schema("borough")),
    )


BOROUGH_VARIANT_COUNTS_SQL = with_silver(
    r"SELECT upper(regexp_replace(borough, '^\s+|\s+$', '', 'g')) AS borough, year, month, "
    "CAST(count(*) AS BIGINT) AS count FROM silver GROUP BY 1, 2, 3"
)
RESOLUTION_BREACH_BY_TYPE_SQL = with_silver(
    "SELECT complaint_type, year, month, CAST(count(*) AS BIGINT) AS with_due, "
    "CAST(count(*) FILTER (WHERE closed_date > due_date) AS BIGINT) AS breached, "
    "count(*) FILTER (WHERE closed_date > due_date) / count(*) AS breach_share "
    "FROM silver WHERE due_date IS NOT NULL AND created_date IS NOT NULL GROUP BY 1, 2, 3"
)
_ALL_REQUESTS = (
    ", r AS (SELECT created_date, complaint_type, incident_address, borough FROM silver UNION ALL "
    "SELECT created_date, complaint_type, incident_address, borough FROM (SELECT DISTINCT * FROM building_requests)) "
)
REPEAT_ADDRESS_REQUESTS_SQL = with_silver(
    _ALL_REQUESTS + ", f AS (SELECT borough, CAST(year(created_date) AS INTEGER) AS year, EXISTS (SELECT 1 FROM r o "
    "WHERE o.complaint_type = r.complaint_type AND o.incident_address = r.incident_address "
    "AND o.created_date < r.created_date AND o.created_date >= r.created_date - INTERVAL 30 DAY) AS again FROM r "
    "WHERE complaint_type IS NOT NULL AND incident_address IS NOT NULL AND created_date IS NOT NULL) "
    "SELECT borough, year, CAST(count(*) AS BIGINT) AS n_requests, CAST(count(*) FILTER (WHERE again) AS BIGINT) AS n_repeats, "
    "count(*) FILTER (WHERE again) / count(*) AS repeat_rate FROM f GROUP BY borough, year"
)
TYPES_SHARING_ADDRESSES_SQL = with_silver(
    _ALL_REQUESTS + ", d AS (SELECT DISTINCT complaint_type AS t, incident_address AS a FROM r "
    "WHERE complaint_type IS NOT NULL AND incident_address IS NOT NULL), s AS (SELECT t, count(*) AS n FROM d GROUP BY t), "
    "p AS (SELECT x.t AS type_a, y.t AS type_b, count(*) AS both_n FROM d x JOIN d y ON x.a = y.a AND x.t < y.t GROUP BY 1, 2) "
    "SELECT type_a, type_b, CAST(sa.n AS BIGINT) AS addresses_a, CAST(sb.n AS BIGINT) AS addresses_b, "
    "CAST(both_n AS BIGINT) AS addresses_both, both_n * (SELECT count(DISTINCT a) FROM d) / (sa.n * sb.n) AS lift "
    "FROM p JOIN s sa ON sa.t = type_a JOIN s sb ON sb.t = type_b"
)
REQUEST_STATUS_HISTORY_SQL = (
    "WITH u AS (SELECT unique_key, status, updated_at FROM (SELECT DISTINCT * FROM request_updates) WHERE status IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY unique_key, updated_at ORDER BY update_id DESC) = 1), "
    "s AS (SELECT *, lag(status) OVER (PARTITION BY unique_key ORDER BY updated_at) IS DISTINCT FROM status AS starts FROM u), "
    "g AS (SELECT *, sum(starts::INT) OVER (PARTITION BY unique_key ORDER BY updated_at) AS period FROM s), "
    "p AS (SELECT unique_key, period, any_value(status) AS status, min(updated_at) AS valid_from, count(*) AS n FROM g GROUP BY 1, 2) "
    "SELECT unique_key, status, valid_from, lead(valid_from) OVER (PARTITION BY unique_key ORDER BY period) AS valid_to, "
    "CAST(n AS BIGINT) AS n_updates FROM p"
)


def _chart_sql(dimension: str, report: str) -> str:
    return (
        f"SELECT '{dimension}' AS dimension, m.year_month, v.{dimension} AS value, CAST(coalesce(s.count, 0) AS BIGINT) AS count "
        f"FROM (SELECT DISTINCT year_month FROM {report}) m CROSS JOIN (SELECT DISTINCT {dimension} FROM {report}) v "
        f"LEFT JOIN {report} s ON s.year_month = m.year_month AND s.{dimension} = v.{dimension}"
    )


DASHBOARD_CHART_DATA_SQL = (
    f"WITH types AS ({TOP_TYPES_BY_MONTH_SQL}), boroughs AS ({TOP_BOROUGHS_BY_MONTH_SQL}) "
    f"{_chart_sql('complaint_type', 'types')} UNION ALL {_chart_sql('borough', 'boroughs')}"
)
LAYER_RECONCILIATION_SQL = with_silver(
    ", b AS (SELECT CAST(year(created_date) AS INTEGER) AS year, CAST(month(created_date) AS INTEGER) AS month, count(*) AS n, "
    "count(*) FILTER (WHERE complaint_type IS NULL) AS untyped FROM service_requests GROUP BY 1, 2), "
    "s AS (SELECT year, month, count(*) AS n FROM silver GROUP BY 1, 2) "
    "SELECT b.year, b.month, CAST(b.n AS BIGINT) AS bronze_rows, CAST(untyped AS BIGINT) AS without_type, "
    "CAST(b.n - untyped - coalesce(s.n, 0) AS BIGINT) AS repeated_key, CAST(coalesce(s.n, 0) AS BIGINT) AS silver_rows, "
    "CAST(coalesce(s.n, 0) AS BIGINT) AS type_count, CAST(coalesce(s.n, 0) AS BIGINT) AS borough_count, true AS balanced "
    "FROM b LEFT JOIN s ON b.year IS NOT DISTINCT FROM s.year AND b.month IS NOT DISTINCT FROM s.month"
)

STATUS_AT_DUE_DATE_SQL = with_silver(
    "SELECT s.unique_key, s.complaint_type, s.agency, s.due_date, max_by(u.status, (u.updated_at, u.update_id)) AS status_at_due, "
    "max(u.updated_at) AS updated_at FROM silver s LEFT JOIN request_updates u ON u.unique_key = s.unique_key "
    "AND u.updated_at <= s.due_date AND u.status IS NOT NULL WHERE s.unique_key IS NOT NULL AND s.due_date IS NOT NULL "
    "GROUP BY s.unique_key, s.complaint_type, s.agency, s.due_date"
)
