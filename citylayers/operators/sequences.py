"""Ordered operations within groups that stay parallel when one group is huge.

A window partitioned by a group key sends each group to one task.  That is fine while
groups are small, but a single request or address holding a large share of all rows
would then be processed by one task.  So rows are range-partitioned on (group, order): the
sampled range bounds split a large group across many slices, each slice is processed in
order by its own task, and the one row per slice needed to stitch neighbouring slices
together travels through a small per-slice table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylayers.session import cut_lineage


def sorted_slices(df: DataFrame, sort_cols: Sequence[str], n_slices: int | None) -> DataFrame:
    """``df`` with ``_slice``: the rows in order, cut into slices of about equal size."""
    n = n_slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.repartitionByRange(n, *sort_cols).withColumn("_slice", F.spark_partition_id())
    # Range bounds come from a sample; materialising fixes each row's slice for the
    # passes below, and a lost executor recovers from the checkpoint, not by resampling.
    return cut_lineage(sliced)


def previous_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    n_slices: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for each value column: its value on the previous row of the same
    group in ``order_cols`` order (ascending, nulls first), or null on a group's first row."""
    keys = [*group_cols, *order_cols]
    sliced = sorted_slices(df, keys, n_slices)
    in_slice = Window.partitionBy("_slice").orderBy(*keys)
    same_group_as_prev = None
    for g in group_cols:
        term = F.lag(g).over(in_slice).eqNullSafe(F.col(g))
        same_group_as_prev = term if same_group_as_prev is None else same_group_as_prev & term
    local = sliced.withColumns(
        {
            "_first_in_slice": F.row_number().over(in_slice) == 1,
            **{f"_lag_{c}": F.when(same_group_as_prev, F.lag(c).over(in_slice)) for c in value_cols},
        }
    )
    # The last row of each non-empty slice, handed to the next non-empty slice.
    carried = [*keys, *[c for c in value_cols if c not in keys]]
    lasts = sliced.groupBy("_slice").agg(F.max(F.struct(*carried)).alias("_last"))
    handed = lasts.select(
        F.lead("_slice").over(Window.orderBy("_slice")).alias("_slice"), F.col("_last").alias("_carry")
    ).filter(F.col("_slice").isNotNull())
    joined = local.join(F.broadcast(handed), "_slice", "left")
    carried_same = None
    for g in group_cols:
        term = F.col(f"_carry.{g}").eqNullSafe(F.col(g))
        carried_same = term if carried_same is None else carried_same & term
    prev = {
        f"prev_{c}": F.when(F.col("_first_in_slice"), F.when(carried_same, F.col(f"_carry.{c}"))).otherwise(F.col(f"_lag_{c}"))
        for c in value_cols
    }
    return joined.withColumns(prev).select(*df.columns, *prev)


def runs_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    starts_run: Column,
    n_slices: int | None = None,
) -> DataFrame:
    """Add ``run_id``: rows of a group in order, a new run wherever ``starts_run`` (an
    expression over the row and its ``prev_*`` columns) is true or a group begins.

    Run ids are global running counts of run starts in (group, order) order, computed per
    slice and offset by the starts of earlier slices, so they are unique across groups.
    """
    keys = [*group_cols, *order_cols]
    sliced = sorted_slices(df, keys, n_slices)
    in_slice = Window.partitionBy("_slice").orderBy(*keys)
    flagged = sliced.withColumn("_start", starts_run.cast("long"))
    per_slice = flagged.groupBy("_slice").agg(F.sum("_start").alias("_n"))
    offsets = per_slice.select(
        "_slice",
        F.coalesce(F.sum("_n").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    numbered = flagged.withColumn("_local", F.sum("_start").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        numbered.join(F.broadcast(offsets), "_slice")
        .withColumn("run_id", F.col("_offset") + F.col("_local"))
        .drop("_slice", "_start", "_local", "_offset")
    )


def _same_keys(cols: Sequence[str], other_prefix: str) -> Column:
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"{other_prefix}{c}"))
        cond = term if cond is None else cond & term
    return cond


def running_total_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_col: str | None = None,
    out_col: str = "running_total",
    n_slices: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the running sum of ``weight_col`` (1 per row when None) within the
    group, in ``order_cols`` order, including the current row.  With a unique order this is
    the row number within the group.

    A large group is split across range slices; its rows in each slice add the totals of
    the same group in earlier slices, taken from a per-(slice, group) table.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    keys = [*group_cols, *order_cols]
    sliced = sorted_slices(df, keys, n_slices).withColumn("_w", weight)
    in_part = Window.partitionBy("_slice", *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = sliced.withColumn("_local", F.sum("_w").over(in_part))
    per_slice = sliced.groupBy("_slice", *group_cols).agg(F.sum("_w").alias("_part"))
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select(
        F.col("_slice").alias("_c_slice"),
        *[F.col(g).alias(f"_c_{g}") for g in group_cols],
        F.coalesce(F.sum("_part").over(earlier), F.lit(0)).alias("_carry"),
    )
    joined = local.join(carry, (F.col("_slice") == F.col("_c_slice")) & _same_keys(group_cols, "_c_"))
    return joined.withColumn(out_col, F.col("_local") + F.col("_carry")).select(*df.columns, out_col)
