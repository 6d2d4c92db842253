"""Cleaning operators behind the silver layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylayers.functions.dates import coerce_timestamp, extract_month, extract_year
from citylayers.schemas import REQUEST_COLUMNS, SILVER_COLUMNS


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null; empty and blank strings are kept.

    A plain null test, so Catalyst pushes it into the Parquet scan as ``IsNotNull``.
    """
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def derive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Replace columns in place or append new ones, in one projection."""
    return df.withColumns(dict(columns))


_NULL_STRING = "\u0001"
_VALUE_PREFIX = "\u0000"
_NULL_MICROS = (1 << 63) - 1
#: Numbers of 64 bits that mark keys: at most some 50 MB in every executor.
FILTER_WORDS = 1 << 20
#: A key's bit in its number, from other digits of the hash than the number's place.
_BIT = "cast(_place >>> 58 as int)"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _order_field(c: str, dtype: str) -> list[Column]:
    """One or two struct fields that sort ``c`` ascending with nulls last.

    Struct comparison puts null fields first, so nulls are re-encoded: a string becomes
    U+0000 followed by its text, and null becomes U+0001, which sorts after every such
    text; a timestamp becomes microseconds since the epoch, null the largest long (beyond
    any valid timestamp).  Other types get a separate is-null flag.  Keeping one field per
    column halves what the deduplication shuffles compared with a flag per column.
    """
    col = F.col(c)
    if dtype == "string":
        return [F.when(col.isNull(), F.lit(_NULL_STRING)).otherwise(F.concat(F.lit(_VALUE_PREFIX), col)).alias(c)]
    if dtype == "timestamp_ntz":
        micros = F.timestamp_diff("MICROSECOND", _epoch(), col)
        return [F.coalesce(micros, F.lit(_NULL_MICROS)).alias(c)]
    return [col.isNull().alias(f"_null_{c}"), col.alias(c)]


def _decoded(packed: str, c: str, dtype: str) -> Column:
    v = F.col(f"{packed}.{c}")
    if dtype == "string":
        return F.when(v == F.lit(_NULL_STRING), F.lit(None).cast("string")).otherwise(F.substring(v, 2, 1 << 30)).alias(c)
    if dtype == "timestamp_ntz":
        return F.when(v == F.lit(_NULL_MICROS), F.lit(None).cast("timestamp_ntz")).otherwise(
            F.timestamp_add("MICROSECOND", v, _epoch())
        ).alias(c)
    return v.alias(c)


def split_by_keys(df: DataFrame, keys: Sequence[str], wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose key is not in ``wanted``, rows whose key may be), null being a key like any other.

    Hashes of the wanted keys set bits in a table of fixed size, which every task looks up, so no row
    is moved.  Two keys may share a bit: the second part can hold a few rows of other keys, the first
    never holds a wanted one.
    """
    return _split_by_places(df, keys, wanted.select(F.xxhash64(*keys).alias("_place")))


def _split_by_places(df: DataFrame, keys: Sequence[str], places: DataFrame) -> tuple[DataFrame, DataFrame]:
    marks = places.select((F.col("_place") % F.lit(FILTER_WORDS)).alias("_word"), F.expr(f"1L << {_BIT}").alias("_bit"))
    bits = F.broadcast(marks.groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    marked = df.withColumn("_place", F.xxhash64(*keys))
    marked = marked.join(bits, marked["_place"] % F.lit(FILTER_WORDS) == bits["_word"], "left")
    met = F.coalesce(F.expr(f"getbit(_bits, {_BIT})") == 1, F.lit(False))
    return marked.where(~met).select(*df.columns), marked.where(met).select(*df.columns)


def _split_by_repeats(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows whose key occurs once, rows whose key may be repeated), as :func:`split_by_keys` parts them."""
    repeated = df.select(F.xxhash64(*keys).alias("_place")).groupBy("_place").count().where("count > 1")
    return _split_by_places(df, keys, repeated)


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep one whole row per key: the first by ``order_by`` ascending with nulls last.

    ``order_by`` defaults to every column in table order, which makes the choice total: two
    rows that tie on all columns are identical, so which one survives makes no difference.
    Null keys form one group, as in GROUP BY.

    Most keys occur once.  Hashes of the keys alone are counted first, and rows whose key is not
    repeated pass through without a shuffle, so a report that needs three columns reads only those
    three of them.

    Rows of repeated keys are compared as ``min(struct(order key, row))`` grouped by the key rather
    than by a ``row_number()`` window: the partial aggregate before the shuffle collapses each map
    partition's copies of a key into one row, so a key holding a large share of all rows
    (a hot key, or the null key) is reduced where it is read instead of arriving whole at a
    single task.  The ordering struct doubles as the row: each column is one field (see
    ``_order_field``), decoded after the aggregate.
    """
    cols = df.columns
    types = dict(df.dtypes)
    order = list(order_by) if order_by is not None else list(cols)
    order += [c for c in cols if c not in order]
    fields = [f for c in order for f in _order_field(c, types[c])]
    single, several = _split_by_repeats(df, keys)
    picked = several.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"))
    return single.unionByName(picked.select(*[_decoded("_first", c, types[c]) for c in cols]))


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per key.  Without ``order_by`` any copy may survive (the cheapest plan)."""
    if order_by is None:
        return df.dropDuplicates(list(keys))
    return keep_first_per_key(df, keys, order_by)


def add_year_month(df: DataFrame, ts_col: str = "created_date") -> DataFrame:
    """Append month and year of ``ts_col``; both null when it is null."""
    return derive_columns(df, {"month": extract_month(F.col(ts_col)), "year": extract_year(F.col(ts_col))})


def silver_order() -> list[str]:
    """Survivor order inside a key: earliest created_date, then the other columns in table order."""
    return ["created_date"] + [c for c in REQUEST_COLUMNS if c != "created_date"]


def clean_requests(bronze: DataFrame) -> DataFrame:
    """Bronze to silver rows: drop untyped rows, keep one row per key, add month and year.

    The null filter runs before deduplication, so a typed copy of a key beats an untyped one.
    No value is trimmed, recased or filled; timestamps keep their time of day.
    """
    typed = filter_not_null(bronze.select(*REQUEST_COLUMNS), ["complaint_type"])
    typed = coerce_timestamp(typed, ["created_date", "closed_date"])
    one_per_key = dedup_by_key(typed, ["unique_key"], silver_order())
    return add_year_month(one_per_key).select(*SILVER_COLUMNS)
