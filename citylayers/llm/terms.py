"""Looking up a value per word for every document when the word table outgrows memory.

The most frequent words, a bounded number, go to every executor as a dictionary and cover most of
a text where it is read.  Only the rare rest of each document is shuffled and joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Words sent to every executor, none longer than HEAD_CHARS: at most some 50 MB in each worker.
HEAD_TERMS = 200_000
HEAD_CHARS = 40


def frequent_terms(terms: DataFrame, size: int = HEAD_TERMS) -> list:
    """The most frequent rows of ``terms`` (term, n, ...), at most ``size``.

    Counts that tie at the border are left out together.  How many terms have each count is added up
    first, so that only the wanted rows reach the driver.
    """
    short = terms.where(F.length("term") <= HEAD_CHARS)
    # One row per distinct count, of which there are about as many as the root of all words.
    above = F.sum("count").over(Window.orderBy(F.desc("n")))
    lowest = short.groupBy("n").count().withColumn("above", above).where(F.col("above") <= size).agg(F.min("n")).first()[0]
    return short.where(F.col("n") >= lowest).collect() if lowest is not None else []


def sum_over_rare(docs: DataFrame, terms: DataFrame, sums: dict) -> DataFrame:
    """(row, sums...) over the rare words of each document.

    ``docs`` has ``row`` (a unique number), ``rare`` (words) and ``times`` (how often each occurs);
    ``terms`` has one row per ``term``.  ``sums`` maps names to columns built from ``times`` and the
    term's columns, which are null for a word that ``terms`` lacks.
    """
    words = docs.select("row", F.explode(F.arrays_zip("rare", "times")).alias("_w"))
    words = words.select("row", F.col("_w.rare").alias("term"), F.col("_w.times").alias("times"))
    return words.join(terms, "term", "left").groupBy("row").agg(*(F.sum(c).alias(name) for name, c in sums.items()))
