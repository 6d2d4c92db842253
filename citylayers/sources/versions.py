"""Tables that are replaced as a whole and keep every version.

Each write puts its rows into a folder of their own below the table's path.  Only when all rows are
there does the new version appear, by the rename of one small file that names the folder.  So a
reader gets the last whole version at any time, also while a write runs or after one stopped.
Restoring an earlier version names its folder again and copies nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_LIST = "_versions"


class NoSuchVersionError(LookupError):
    """Raised when a table has no version of the wanted number, or none at all."""


def _hadoop(spark: SparkSession):
    return spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()


def table_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all whole versions, oldest first; none when nothing was written."""
    hadoop, conf = _hadoop(spark)
    folder = hadoop.Path(path, _LIST)
    files = folder.getFileSystem(conf)
    if not files.exists(folder):
        return []
    names = (found.getPath().getName() for found in files.listStatus(folder))
    return sorted(int(name) for name in names if name.isdigit())


def version_folder(spark: SparkSession, path: str, version: int | None = None) -> str:
    """Where the rows of a version lie; by default those of the newest."""
    known = table_versions(spark, path)
    if not known or version not in (None, *known):
        raise NoSuchVersionError(f"{path} has no version {version or ''}".rstrip())
    hadoop, conf = _hadoop(spark)
    entry = hadoop.Path(f"{path}/{_LIST}/{version or known[-1]:08d}")
    stream = entry.getFileSystem(conf).open(entry)
    try:
        return f"{path}/{spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, 'UTF-8')}"
    finally:
        stream.close()


def publish(spark: SparkSession, path: str, rows: str) -> int:
    """Make ``rows``, a finished folder of Parquet files below ``path``, the next version; its number."""
    hadoop, conf = _hadoop(spark)
    entry = hadoop.Path(f"{path}/{_LIST}/.{uuid.uuid4().hex}")
    files = entry.getFileSystem(conf)
    out = files.create(entry)
    out.write(rows.encode())
    out.close()
    context = hadoop.FileContext.getFileContext(files.getUri(), conf)
    plain = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    while True:
        number = max(table_versions(spark, path), default=0) + 1
        try:
            context.rename(files.makeQualified(entry), files.makeQualified(hadoop.Path(f"{path}/{_LIST}/{number:08d}")), plain)
            return number
        except Py4JJavaError as err:  # another writer took the number
            if "FileAlreadyExists" not in str(err.java_exception):
                raise


def write_version(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` as the table's next version and return its number.

    A write that fails or is stopped makes no version; its folder is never read.  With partition
    columns, rows are dealt so that a heavy partition spans several files.
    """
    rows = f"rows-{uuid.uuid4().hex}"
    laid_out = df.hint("rebalance", *partition_by) if partition_by else df
    laid_out.write.partitionBy(*partition_by).parquet(f"{path}/{rows}")
    return publish(df.sparkSession, path, rows)


def restore_version(spark: SparkSession, path: str, version: int) -> int:
    """Make an earlier version the newest again, under a new number."""
    return publish(spark, path, version_folder(spark, path, version).rpartition("/")[2])
