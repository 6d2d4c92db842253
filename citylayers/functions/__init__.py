"""Column functions: built-in Spark expressions only, so they stay inside whole-stage codegen."""

from citylayers.functions.dates import (
    coerce_timestamp,
    extract_month,
    extract_year,
    parse_export_timestamp,
    year_month_label,
)

__all__ = [
    "coerce_timestamp",
    "extract_month",
    "extract_year",
    "parse_export_timestamp",
    "year_month_label",
]
