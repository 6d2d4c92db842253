"""Repeatable stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylayers.operators.sequences import running_total_in_group


def stratified_sample(
    df: DataFrame,
    stratum: str,
    fraction: float,
    seed: int,
    key: str = "unique_key",
) -> DataFrame:
    """About ``fraction`` of each stratum's rows, the same rows for the same seed and input.

    Each row gets a pseudo-random rank from a hash of its key and the seed, independent of
    partitioning.  A stratum of n rows keeps its round(fraction * n) lowest-ranked rows, at
    least one when fraction * n >= 1.  To keep a large stratum out of one task, a cheap hash
    pre-filter first keeps rows ranked below a generous threshold (about 2*fraction + 20/n);
    only those few candidates are ordered per stratum, and a stratum with too many
    candidates for one task is ranked across slices.  Strata are few beside the rows, so their
    sizes go to the rows and not the rows to them.
    """
    rank = F.xxhash64(F.coalesce(F.col(key), F.lit("\u0000null")), F.lit(seed))
    unit = (F.abs(rank % F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0)).alias("_u")
    with_u = df.withColumn("_u", unit)
    sizes = df.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
    wanted = F.greatest(F.round(F.col("_n") * F.lit(fraction)), F.when(F.col("_n") * F.lit(fraction) >= 1, 1).otherwise(0))
    plan = sizes.withColumns(
        {
            "_k": wanted.cast("bigint"),
            "_cut": F.least(F.lit(1.0), F.lit(2 * fraction) + F.lit(20.0) / F.col("_n")),
        }
    )
    candidates = with_u.join(F.broadcast(plan), stratum, "left").filter(F.col("_u") <= F.col("_cut"))
    ranked = running_total_in_group(candidates, [stratum], ["_u", key], None, "_r")
    return ranked.filter(F.col("_r") <= F.col("_k")).select(*df.columns)
