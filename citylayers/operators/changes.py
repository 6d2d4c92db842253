"""What a new delivery changes in rows that are already known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_delivered(records: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The last record of each key by ``order``; records without a key are left out."""
    whole = F.struct(*(F.col(c) for c in records.columns if c not in order))
    last = records.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
    return last.agg(F.max_by(whole, F.struct(*order)).alias("_last")).select("_last.*")


def column_changes(known: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """(column_name, filled, cleared, changed, same) per column other than ``key``.

    Both tables have the same columns and one row per key; keys found on one side only are not
    compared.  ``filled`` counts null values that get one, ``cleared`` values that become null,
    ``changed`` values replaced by others.  All columns are counted in one pass over the joined rows.
    """
    names = [c for c in known.columns if c != key]
    pairs = known.alias("old").join(delivered.alias("new"), key)

    def counts(name: str):
        old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(old.isNull() & new.isNotNull()).alias("filled"),
            F.count_if(old.isNotNull() & new.isNull()).alias("cleared"),
            F.count_if(old != new).alias("changed"),
            F.count_if(old.eqNullSafe(new)).alias("same"),
        )

    return pairs.agg(F.array(*map(counts, names)).alias("_columns")).select(F.inline("_columns"))
