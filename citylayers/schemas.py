"""Schemas of the request tables, the update feed and the agency lookup."""

from __future__ import annotations

from pyspark.sql import types as T

# The 45 columns of the service-request export, in export order, with their landing types.
REQUEST_FIELDS: list[tuple[str, T.DataType]] = [
    ("unique_key", T.StringType()),
    ("created_date", T.TimestampNTZType()),
    ("closed_date", T.TimestampNTZType()),
    ("agency", T.StringType()),
    ("agency_name", T.StringType()),
    ("complaint_type", T.StringType()),
    ("descriptor", T.StringType()),
    ("location_type", T.StringType()),
    ("incident_zip", T.StringType()),
    ("incident_address", T.StringType()),
    ("street_name", T.StringType()),
    ("cross_street_1", T.StringType()),
    ("cross_street_2", T.StringType()),
    ("intersection_street_1", T.StringType()),
    ("intersection_street_2", T.StringType()),
    ("address_type", T.StringType()),
    ("city", T.StringType()),
    ("landmark", T.StringType()),
    ("facility_type", T.StringType()),
    ("status", T.StringType()),
    ("due_date", T.TimestampNTZType()),
    ("resolution_description", T.StringType()),
    ("resolution_action_updated_date", T.TimestampNTZType()),
    ("community_board", T.StringType()),
    ("bbl", T.StringType()),
    ("borough", T.StringType()),
    ("x_coordinate_state_plane", T.StringType()),
    ("y_coordinate_state_plane", T.StringType()),
    ("open_data_channel_type", T.StringType()),
    ("park_facility_name", T.StringType()),
    ("park_borough", T.StringType()),
    ("vehicle_type", T.StringType()),
    ("taxi_company_borough", T.StringType()),
    ("taxi_pick_up_location", T.StringType()),
    ("bridge_highway_name", T.StringType()),
    ("bridge_highway_direction", T.StringType()),
    ("road_ramp", T.StringType()),
    ("bridge_highway_segment", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("location_city", T.StringType()),
    ("location", T.StringType()),
    ("location_address", T.StringType()),
    ("location_zip", T.StringType()),
    ("location_state", T.StringType()),
]

REQUEST_COLUMNS: list[str] = [name for name, _ in REQUEST_FIELDS]
REQUEST_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REQUEST_FIELDS])

TIMESTAMP_COLUMNS = [n for n, t in REQUEST_FIELDS if isinstance(t, T.TimestampNTZType)]
DOUBLE_COLUMNS = [n for n, t in REQUEST_FIELDS if isinstance(t, T.DoubleType)]

# Silver appends month then year of created_date to the raw columns.
SILVER_COLUMNS: list[str] = REQUEST_COLUMNS + ["month", "year"]
SILVER_SCHEMA = T.StructType(
    list(REQUEST_SCHEMA.fields)
    + [T.StructField("month", T.IntegerType(), True), T.StructField("year", T.IntegerType(), True)]
)

# Bronze loaded file by file carries the export file it came from.
BRONZE_WITH_SOURCE_SCHEMA = T.StructType(
    list(REQUEST_SCHEMA.fields) + [T.StructField("source_file", T.StringType(), True)]
)

UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType(), True),
        T.StructField("unique_key", T.StringType(), True),
        T.StructField("agency", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("updated_at", T.TimestampNTZType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("closed_date", T.TimestampNTZType(), True),
        T.StructField("resolution_description", T.StringType(), True),
    ]
)
UPDATE_COLUMNS = [f.name for f in UPDATE_SCHEMA.fields]

AGENCY_SCHEMA = T.StructType(
    [
        T.StructField("agency", T.StringType(), True),
        T.StructField("agency_name", T.StringType(), True),
        T.StructField("agency_group", T.StringType(), True),
    ]
)

BUILDING_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("created_date", T.TimestampNTZType(), True),
        T.StructField("complaint_type", T.StringType(), True),
        T.StructField("incident_address", T.StringType(), True),
        T.StructField("borough", T.StringType(), True),
    ]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


def monthly_counts_schema(dimension: str) -> T.StructType:
    """Schema of a gold table: one count per dimension value and calendar month."""
    return T.StructType(
        [
            T.StructField(dimension, T.StringType(), True),
            T.StructField("year", T.IntegerType(), True),
            T.StructField("month", T.IntegerType(), True),
            T.StructField("count", T.LongType(), True),
        ]
    )


def monthly_series_schema(dimension: str) -> T.StructType:
    """Schema of a report series: one count per month label and dimension value."""
    return T.StructType(
        [
            T.StructField("year_month", T.StringType(), True),
            T.StructField(dimension, T.StringType(), True),
            T.StructField("count", T.LongType(), True),
        ]
    )
