"""Matching each row to the last event of its key before a time of the row's own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylayers.operators.sequences import sorted_slices


def join_as_of(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    row_time: str,
    event_time: str,
    ties: Sequence[str],
    values: Sequence[str],
    n_slices: int | None = None,
) -> DataFrame:
    """``rows`` with ``values`` of the key's latest event at or before ``row_time``, else nulls.

    Of events at the same time the greatest ``ties`` count.  Rows and events are sorted together
    once, and each row takes the event last seen before it, so no row meets more than one event.
    The sorted whole is cut into slices of even size: a busy key spans several tasks, and a slice
    is told the last event before it.  Rows with a null key or time are kept, without an event.
    """
    row, event = F.struct(*rows.columns), F.struct(*values)
    tie = F.struct(*ties)
    late = rows.select(F.col(key).alias("_key"), F.col(row_time).alias("_time"), F.lit(1).alias("_kind"), row.alias("_row"))
    early = events.select(F.col(key).alias("_key"), F.col(event_time).alias("_time"), F.lit(0).alias("_kind"), tie.alias("_tie"), event.alias("_event"))
    known = F.col("_key").isNotNull() & F.col("_time").isNotNull()
    both = early.where(known).unionByName(late.where(known), allowMissingColumns=True)
    order = ["_key", "_time", "_kind", "_tie"]
    sliced = sorted_slices(both, order, n_slices)

    so_far = Window.partitionBy("_slice", "_key").orderBy("_time", "_kind", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    here = sliced.withColumn("_found", F.last("_event", ignorenulls=True).over(so_far)).where("_kind = 1")
    # One row per slice: the last event of all slices before it.
    lasts = sliced.groupBy("_slice").agg(F.max(F.when(F.col("_kind") == 0, F.struct("_key", "_time", "_tie", "_event"))).alias("_last"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select("_slice", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    matched = here.join(F.broadcast(carried), "_slice").select(
        "_row", F.coalesce("_found", F.when(F.col("_carried._key") == F.col("_key"), F.col("_carried._event"))).alias("_event")
    )
    unmatched = late.where(~known).select("_row", F.lit(None).cast(early.schema["_event"].dataType).alias("_event"))
    return matched.unionByName(unmatched).select("_row.*", *(F.col(f"_event.{v}").alias(v) for v in values))
