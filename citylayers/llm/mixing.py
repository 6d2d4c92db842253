"""Mixing sources to target weights: how much of each document goes into the mix.

Within each source, documents line up by a hash-random key and are taken from the front until
the source's budget is used up to the word.  The order is cut into ranges of equal key width,
whose totals give each range its start, so no source is ever sorted or summed in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylayers.llm.components import saved
from citylayers.llm.text import SPACE, SPACED_WORD, word_count

#: About as many documents are sorted together.
RANGE_ROWS = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """(source, source_size, docs, target) per source of ``sizes`` (source, size).

    Sources take the weights in turn, in code-point order with null last.  Together they get
    ``share`` times all words by weight; what a source can't fill within ``max_epochs`` passes is
    shared among the others by weight.  The table of sources has one row each and is ranked whole.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    everything, ranked = Window.partitionBy(F.lit(0)), Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)), ((F.row_number().over(ranked) - 1) % len(weights) + 1).cast("int")
    )
    sources = sources.withColumns({"weight": weight, "most": max_epochs * F.col("source_size")})
    # Sources fill up in order of most / weight.  The level that the rest reach, words per unit of
    # weight, is the highest found when all sources before one are taken as full.
    filling = Window.partitionBy(F.lit(0)).orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = sources.withColumn("level", left / F.sum("weight").over(onward))
    return level.withColumn(
        "target", F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight"))
    ).select("source", "source_size", "docs", "target")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 0,
) -> DataFrame:
    """(id, text_hash, size, source, source_size, target, taken) per document.

    ``taken`` counts the words that the mix takes of the document: whole passes over its source
    first, then once more for the documents at the front of the random order, the last of them in
    part.  Null and blank texts have size 0 and nothing taken.  Order and result depend on ids,
    texts and ``seed`` alone; rows that agree in both share a place and are taken in turn.
    """
    text = F.col(f"`{text_column}`")
    sizes = saved(
        docs.select(
            F.col(f"`{id_column}`").alias("id"),
            F.xxhash64(text).alias("text_hash"),
            word_count(text).alias("size"),
            F.col(f"`{source_column}`").alias("source"),
        ),
        "mixing",
    )
    targets = saved(source_targets(sizes, weights, share, max_epochs), "mixing")
    place = F.xxhash64(F.lit(seed), F.col("id"), F.col("text_hash"))
    unit = F.shiftrightunsigned(place, 11) / F.lit(float(1 << 53))
    rows = sizes.withColumnRenamed("source", "_source").join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    rows = rows.withColumns(
        {"place": place, "range": F.floor(unit * F.ceil(F.col("docs") / RANGE_ROWS)).cast("long")}
    )
    totals = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col("source").alias("_source"), F.col("range").alias("_range"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("source", "range").orderBy("place", "id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    rows = rows.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    last = F.least(F.col("size"), F.greatest(F.lit(0), budget - F.col("start") - F.col("before")))
    return rows.select(
        F.col("id").alias(id_column),
        "text_hash",
        "size",
        "source",
        "source_size",
        "target",
        (passes * F.col("size") + last).cast("long").alias("taken"),
    )


def mixed_documents(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id", **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, its last copy cut after its last taken word.

    Columns stay as they are.  Documents without words have no share in the mix and are left out.
    """
    taken = mix_sources(docs, text_column=text_column, id_column=id_column, **options)
    # Rows that agree in id and text are interchangeable, so each gets an equal part of their share.
    shares = taken.groupBy(F.col(id_column).alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.max("size").alias("_size"), F.floor(F.avg("taken")).cast("long").alias("_taken")
    )
    text = F.col(f"`{text_column}`")
    same = F.col(f"`{id_column}`").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash"))
    rest = F.col("_taken") % F.col("_size")
    copies = F.concat(
        F.array_repeat(F.col("_size"), F.floor(F.col("_taken") / F.col("_size")).cast("int")),
        F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<long>")),
    )
    spaced = F.regexp_extract_all(text, F.lit(SPACE + "*" + SPACED_WORD), F.lit(0))
    cut = F.when(F.col("_words") < F.col("_size"), F.array_join(F.slice(spaced, 1, F.col("_words").cast("int")), ""))
    return (
        docs.join(shares.where("_taken > 0"), same)
        .withColumn("_words", F.explode(copies))
        .withColumn(text_column, cut.otherwise(text))
        .select(*(F.col(f"`{c}`") for c in docs.columns))
    )
