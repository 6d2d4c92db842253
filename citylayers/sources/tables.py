"""Reading and writing tables by path.

Parquet is the default format.  A Parquet overwrite is not atomic and keeps no history: a job that
dies mid-write leaves a partial folder that the next successful run replaces.  The format
``VERSIONED`` keeps Parquet files too, but readers see the last whole write at any time (see
``versions``).  Pass another ``fmt`` where one is installed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylayers.sources.versions import NoSuchVersionError, version_folder, write_version

VERSIONED = "versioned"
READY, MISSING, EMPTY = "ready", "missing", "empty"


class SchemaConflictError(ValueError):
    """Raised when a write would change the columns of an existing table."""


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if cond else None
    return name == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def _is_unreadable_empty(err: AnalysisException) -> bool:
    return "UNABLE_TO_INFER_SCHEMA" in str(err)


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Current contents of the table at ``path``.

    With a ``schema``, columns come back in that order and an empty partitioned table or an
    all-null partition column still reads with the declared types.
    """
    if fmt == VERSIONED:
        path, fmt = version_folder(spark, path), "parquet"
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.select(*[F.col(f.name) for f in schema.fields]) if schema is not None else df


def input_status(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> str:
    """'missing' when nothing exists at ``path``, 'empty' for a table with no rows, else 'ready'."""
    try:
        df = table_scan(spark, path, fmt, schema)
    except NoSuchVersionError:
        return MISSING
    except AnalysisException as err:
        if _is_missing_path(err):
            return MISSING
        if _is_unreadable_empty(err):
            return EMPTY
        raise
    return EMPTY if df.isEmpty() else READY


def is_finished(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether the last overwrite of the table ran to its end.

    Spark removes the marker file ``_SUCCESS`` with the old rows and writes it after the last new
    one.  Single files and transactional formats only ever show finished writes.
    """
    if fmt not in ("parquet", "orc", "csv", "json"):
        return True
    context = spark.sparkContext
    table = context._jvm.org.apache.hadoop.fs.Path(path)
    files = table.getFileSystem(context._jsc.hadoopConfiguration())
    return files.isFile(table) or files.exists(context._jvm.org.apache.hadoop.fs.Path(table, "_SUCCESS"))


def read_if_ready(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> tuple[str, DataFrame]:
    """(status, rows): the table when ready, else an empty frame with ``schema``.

    Lets a stage or report skip a missing or empty input without failing.
    """
    status = input_status(spark, path, fmt, schema)
    if status == READY:
        return status, table_scan(spark, path, fmt, schema)
    return status, spark.createDataFrame([], schema)


def table_overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace an unpartitioned table; a rerun does not add rows."""
    if fmt == VERSIONED:
        write_version(df, path)
        return
    df.write.format(fmt).mode("overwrite").save(path)


def table_overwrite_partitioned(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = ("year", "month"),
) -> None:
    """Replace the whole table, laid out by ``partition_by`` so period reads can prune.

    Partitions absent from the new rows disappear (static overwrite).  The rows are first
    rebalanced on the partition columns: AQE splits a heavy month into several tasks and
    packs light ones together, so each task writes few files and no task gets a whole
    month of a skewed table.
    """
    if fmt == VERSIONED:
        write_version(df, path, partition_by)
        return
    laid_out = df.hint("rebalance", *partition_by)
    (
        laid_out.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .save(path)
    )


def overwrite_partitions(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = ("year", "month"),
) -> None:
    """Replace only the partitions present in ``df``; all other partitions keep their files."""
    (
        df.hint("rebalance", *partition_by)
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )


def replace_partitions(df: DataFrame, path: str, months: Sequence[tuple[int | None, int | None]], fmt: str = "parquet") -> None:
    """Put ``df`` in place of the listed (year, month) partitions; all others keep their files.

    A listed month without rows in ``df`` is emptied.  ``df`` must not read from ``path``.  A versioned
    table gets a new version with the other months' rows as they were.
    """
    if fmt == VERSIONED:
        listed = df.sparkSession.createDataFrame(list(months), "_year int, _month int")
        same = F.col("year").eqNullSafe(F.col("_year")) & F.col("month").eqNullSafe(F.col("_month"))
        others = table_scan(df.sparkSession, path, fmt, df.schema).join(F.broadcast(listed), same, "left_anti")
        write_version(others.unionByName(df), path, ("year", "month"))
        return
    overwrite_partitions(df, path, fmt)
    filled = {(r["year"], r["month"]) for r in df.select("year", "month").distinct().collect()}
    for month in set(months) - filled:
        names = ("__HIVE_DEFAULT_PARTITION__" if v is None else v for v in month)
        folder = "/".join(f"{column}={name}" for column, name in zip(("year", "month"), names))
        df.drop("year", "month").limit(0).write.format(fmt).mode("overwrite").save(f"{path}/{folder}")


def _field_key(f: T.StructField) -> str:
    return f.name.lower()


def _comparable(t: T.DataType) -> str:
    # An all-null partition column reads back without a type; it cannot conflict.
    return "" if isinstance(t, T.NullType) else t.simpleString()


def schema_conflicts(new: T.StructType, existing: T.StructType) -> list[str]:
    """Columns that are added, missing or retyped; names compared without case, order ignored."""
    old = {_field_key(f): f for f in existing.fields}
    fresh = {_field_key(f): f for f in new.fields}
    problems = []
    for key, f in fresh.items():
        if key not in old:
            problems.append(f"added column {f.name} {f.dataType.simpleString()}")
        elif _comparable(old[key].dataType) and _comparable(old[key].dataType) != _comparable(f.dataType):
            problems.append(
                f"column {f.name} is {f.dataType.simpleString()}, table has {old[key].dataType.simpleString()}"
            )
    for key, f in old.items():
        if key not in fresh:
            problems.append(f"missing column {f.name}")
    return problems


def schema_checked_overwrite(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
    overwrite_schema: bool = False,
) -> None:
    """Overwrite ``path`` only when ``df`` has the table's columns, unless ``overwrite_schema``.

    The check runs before any file is written, so a refused write leaves the old table's
    rows and schema readable.
    """
    if not overwrite_schema:
        try:
            existing = spark.read.format(fmt).load(path).schema
        except AnalysisException as err:
            if not (_is_missing_path(err) or _is_unreadable_empty(err)):
                raise
            existing = None
        if existing is not None:
            problems = schema_conflicts(df.schema, existing)
            if problems:
                raise SchemaConflictError(f"refusing to overwrite {path}: " + "; ".join(problems))
    if partition_by:
        table_overwrite_partitioned(df, path, fmt, partition_by)
    else:
        table_overwrite(df, path, fmt)


def ordered_all_columns(df: DataFrame, first: Sequence[str] = ()) -> list:
    """Sort keys: ``first``, then every other column in table order, ascending, nulls last."""
    rest = [c for c in df.columns if c not in first]
    return [F.col(c).asc_nulls_last() for c in [*first, *rest]]


def preview_rows(df: DataFrame, n: int = 10, order_by: Sequence | None = None) -> DataFrame:
    """The first ``n`` rows in a stated order (a bounded top-n, planned as TakeOrderedAndProject)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


@dataclass(frozen=True)
class CsvLayout:
    """How a development sample is written so that it reads back exactly."""

    timestamp_ntz_format: str = "yyyy-MM-dd HH:mm:ss"

    def options(self, writing: bool) -> dict[str, str]:
        # Written, null is an empty field and an empty string the quoted field "".  Read,
        # an unquoted empty field stands for null and a quoted one for the empty string;
        # the reader's null marker is set to text no field holds so the two stay apart.
        return {
            "header": "true",
            "quote": '"',
            "escape": '"',
            "multiLine": "true",
            "timestampNTZFormat": self.timestamp_ntz_format,
            "nullValue": "" if writing else "\u0000\u0000null\u0000\u0000",
            "emptyValue": '""' if writing else "",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }


def csv_sample_export(
    df: DataFrame,
    path: str,
    n: int = 1000,
    order_by: Sequence | None = None,
    layout: CsvLayout = CsvLayout(),
) -> None:
    """Write the first ``n`` rows in ``order_by`` order as one CSV file with a header.

    Fields holding commas, quotes or line breaks are quoted with doubled quotes, so the
    file reads back to the same strings; nulls are written as empty fields and empty
    strings as "" so the two stay apart.
    """
    sample = preview_rows(df, n, order_by)
    sample.coalesce(1).write.mode("overwrite").options(**layout.options(writing=True)).csv(path)


def read_csv_sample(spark: SparkSession, path: str, schema: T.StructType, layout: CsvLayout = CsvLayout()) -> DataFrame:
    """Read a file written by :func:`csv_sample_export` back with its schema."""
    return spark.read.schema(schema).options(**layout.options(writing=False)).csv(path)
