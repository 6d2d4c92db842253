"""Connected components of links between rows, without gathering a component anywhere.

Links are rewritten in rounds until each component is a star around its smallest id.  Every
round is two grouped minimums and two joins, so a component of any size, or one id with very
many links, is spread over the cluster; each round is written to the session's work folder, so
a lost executor never costs more than the current round.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylayers.session import new_work_dir


#: Makes Spark delete a query's shuffle files when it ends instead of when the driver collects garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Rows of two numbers sent to every executor at most, some 100 MB there; longer tables are shuffled.
SENT_ROWS = 2_000_000
#: Folders of the tables that ``saved`` wrote.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh work folder shared by all executors and read it back.

    Nothing reads the shuffle files of the write again, so they go when it ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(CLEAN_UP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def remove_saved(*tables: DataFrame) -> None:
    """Delete tables that ``saved`` returned, once all that is built on them is written itself."""
    for table in tables:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def sent_if_short(df: DataFrame, rows: int) -> DataFrame:
    """``df`` of two numbers a row, to be sent to every executor in a join if it has few ``rows``."""
    return F.broadcast(df) if rows <= SENT_ROWS else df


def _to_lowest(links: DataFrame) -> DataFrame:
    """(high, low) links with each ``high`` id's smallest ``low`` id beside them."""
    return links.join(links.groupBy("high").agg(F.min("low").alias("lowest")), "high")


def _large_star(links: DataFrame) -> DataFrame:
    """Link every id's larger neighbours to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    near = _to_lowest(both).where("low > high")
    return near.select(F.col("low").alias("high"), F.least("high", "lowest").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every id and its smaller neighbours to the smallest of them."""
    near = _to_lowest(links)
    moved = near.where("low <> lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return moved.unionByName(near.select("high", F.col("lowest").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (two id columns); the component is its smallest id.

    Repeated links, links in both directions and self-links are allowed; rows with a null end
    are ignored.  No links give no rows.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    state = saved(
        links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links"
    )
    mark = None
    while True:
        seen = state.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if seen == mark or not seen[0]:
            break
        mark = seen
        last, state = state, saved(_small_star(_large_star(state)), "links")
        remove_saved(last)
    members = state.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return members.unionByName(state.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())
