"""Date and time expressions used by the layers and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The two timestamp layouts found in delivered export files.
ISO_MILLIS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"
US_12_HOUR_PATTERN = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)$"


def extract_year(c: Column) -> Column:
    """Calendar year of a timestamp as int; null stays null."""
    return F.year(c).cast("int")


def extract_month(c: Column) -> Column:
    """Month 1-12 of a timestamp as int; null stays null."""
    return F.month(c).cast("int")


def year_month_label(year: Column, month: Column) -> Column:
    """Label such as '2021-03'; zero padding makes text order chronological."""
    return F.concat_ws("-", year.cast("string"), F.lpad(month.cast("string"), 2, "0"))


def parse_export_timestamp(c: Column) -> Column:
    """Parse '2021-03-04T05:06:07.000' or '03/04/2021 05:06:07 PM' into a zone-less timestamp.

    Text is first checked against the two layouts; the 12-hour form is rewritten into the
    ISO form with a 24-hour clock, and both are cast with ``try_cast``, so the wall-clock
    value never passes through the session time zone and an impossible date (such as
    February 30) becomes null instead of failing the job.
    """
    us = F.regexp_extract_all(c, F.lit(r"(\d+|AM|PM)"), 1)
    hour12 = F.try_element_at(us, F.lit(4)).cast("int")
    hour24 = (hour12 % 12) + F.when(F.try_element_at(us, F.lit(7)) == "PM", F.lit(12)).otherwise(F.lit(0))
    us_iso = F.format_string(
        "%s-%s-%s %02d:%s:%s",
        F.try_element_at(us, F.lit(3)),
        F.try_element_at(us, F.lit(1)),
        F.try_element_at(us, F.lit(2)),
        hour24,
        F.try_element_at(us, F.lit(5)),
        F.try_element_at(us, F.lit(6)),
    )
    return (
        F.when(c.rlike(ISO_MILLIS_PATTERN), c.try_cast(T.TimestampNTZType()))
        .when(c.rlike(US_12_HOUR_PATTERN) & hour12.between(1, 12), us_iso.try_cast(T.TimestampNTZType()))
        .otherwise(F.lit(None).cast(T.TimestampNTZType()))
    )


def coerce_timestamp(df: DataFrame, cols: list[str], fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Make the named columns timestamps without losing their time of day.

    Columns that already hold timestamps pass through unchanged (applying a date pattern to
    a timestamp would not truncate it, and must not).  String columns are parsed with the
    pattern, and text that does not match becomes null rather than failing under ANSI mode.
    """
    types = dict(df.dtypes)
    out = {}
    for c in cols:
        if types[c] in ("timestamp", "timestamp_ntz"):
            continue
        out[c] = F.try_to_timestamp(F.col(c), F.lit(fmt)).cast(T.TimestampNTZType())
    return df.withColumns(out) if out else df
