"""Ordered work in groups, cut into slices, against plain windows over whole groups."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from citylayers.operators.sequences import previous_in_group, running_total_in_group, runs_in_group


def _rows(spark):
    # one group holds half of all rows, one is null
    group = F.when(F.col("id") % 2 == 0, "a").when(F.col("id") % 7 == 0, None).otherwise(F.concat(F.lit("g"), F.col("id") % 5))
    return spark.range(400).select(group.alias("g"), ((F.col("id") * 37) % 401).alias("at"), (F.col("id") % 3).alias("v"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_slices_agree_with_whole_groups(spark):
    rows, order = _rows(spark), Window.partitionBy("g").orderBy("at")
    before = previous_in_group(rows, ["g"], ["at"], ["v"], n_slices=5)
    assert _same(before, rows.withColumn("prev_v", F.lag("v").over(order)))
    total = running_total_in_group(rows, ["g"], ["at"], "v", "total", n_slices=5)
    assert _same(total, rows.withColumn("total", F.sum("v").over(order)))
    starts = F.col("prev_v").isNull() | (F.col("prev_v") != F.col("v"))
    runs = runs_in_group(before, ["g"], ["at"], starts, n_slices=5).groupBy("g", "run_id").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    plain = rows.withColumn("prev_v", F.lag("v").over(order)).withColumn("run", F.sum(starts.cast("int")).over(order))
    assert _same(runs.drop("run_id"), plain.groupBy("g", "run").agg(F.min("at").alias("first"), F.count("*").alias("n")).drop("run"))
