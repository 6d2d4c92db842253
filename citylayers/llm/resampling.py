"""Drawing the documents that are most like a target set, by hashed word-run features.

Features are all runs of one to ``max_run`` words.  Separators are first collapsed to single
spaces; a regular expression with overlapping matches then yields each run's span, whose CRC-32
names its bucket.  A bucket gains weight by how much more often the target uses it than the
documents do, and documents are drawn without replacement by weight plus random noise.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylayers.llm.components import saved

#: Lower-case letters, digits and all non-ASCII characters make up words; the rest separates them.
_KEPT = (string.ascii_lowercase + string.digits).encode()
_PLAIN = bytes(b if b > 127 or b in _KEPT else b + 32 if chr(b) in string.ascii_uppercase else 32 for b in range(256))
_SPACES = regex.compile(rb" {2,}")


def run_pattern(words: int) -> regex.Pattern:
    """Matches ``words`` whole words in a row, to be searched for with overlaps."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}" % (words - 1))


class Features:
    """Buckets of a text's word runs."""

    def __init__(self, max_run: int, buckets: int):
        self.patterns = [run_pattern(n) for n in range(1, max_run + 1)]
        self.buckets = buckets

    def of(self, text: str | None) -> tuple[int, np.ndarray]:
        """Number of words, and the bucket of every run; null has neither."""
        plain = _SPACES.sub(b" ", (text or "").encode().translate(_PLAIN))
        found = [[crc32(run[0]) for run in p.finditer(plain, overlapped=True)] for p in self.patterns]
        return len(found[0]), (np.array([crc for runs in found for crc in runs], "i8") % self.buckets).astype("i4")


def hashed_features(texts: DataFrame, text_column: str, max_run: int, buckets: int) -> DataFrame:
    """The rows with ``n_words`` and ``features``, the buckets of all runs, written down.

    Texts are searched once; counting and weighing read the buckets.
    """

    @F.pandas_udf("n_words long, features array<int>")
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(Features(max_run, buckets).of, texts), columns=["n_words", "features"])

    found = texts.withColumn("found", find(F.col(f"`{text_column}`"))).drop(text_column)
    return saved(found.select("*", "found.*").drop("found"), "resampling-features")


def bucket_counts(featured: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, "i8")
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=buckets)
        yield pa.record_batch({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    total = np.zeros(buckets, "i8")
    counted = featured.select("features").mapInArrow(count, "bucket long, n long")
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
        total[bucket] = n
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the smoothed target and document shares, rounded down."""
    n = len(documents)
    ours, theirs = float(documents.sum() + n), float(target.sum() + n)
    ratios = ((t + 1.0) * ours / ((s + 1.0) * theirs) for s, t in zip(documents.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], "i8")


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the key's text and the seed; a null key counts as empty text."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    unit = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(unit))).cast("long")


def _with_place(rows: DataFrame) -> DataFrame:
    """Add ``place``: 1, 2, 3... by score from the top, ties by id, rows that may not be drawn last.

    Rows are sorted in ranges side by side; a range starts after the rows of all ranges before it.
    """
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("id")]
    # Written down, because range borders come from a sample and may differ when drawn anew.
    ranges = saved(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "resampling-ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.withColumn("place", inside).join(F.broadcast(starts), "range").withColumn("place", F.col("place") + F.col("start"))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    max_run: int = 2,
    buckets: int = 10_000,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_text_column: str = "text",
) -> DataFrame:
    """(id, n_features, weight, score, rank) of every document; ``rank`` is null for those not drawn.

    Of the documents with at least ``min_words`` words, ``percent`` per cent (rounded down) with the
    highest scores are drawn.  Null, empty and wordless texts have no features, weight 0 and are never
    drawn for ``min_words`` above 0.  An empty target makes rare features weigh most.  Rows that
    repeat an id each take part; the order of equal ones makes no difference.
    """
    docs = hashed_features(
        docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")), "text", max_run, buckets
    )
    target = hashed_features(target.select(F.col(f"`{target_text_column}`").alias("text")), "text", max_run, buckets)
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    @F.pandas_udf("long")
    def weigh(features: pd.Series) -> pd.Series:
        return pd.Series([int(gains[found].sum()) for found in features], dtype="i8")

    scored = docs.select(
        "id",
        F.size("features").cast("long").alias("n_features"),
        weigh("features").alias("weight"),
        (F.col("n_words") >= min_words).alias("eligible"),
    )
    scored = saved(scored.withColumn("score", F.col("weight") + noise(F.col("id"), seed)), "resampling-scores")
    drawn = scored.where("eligible").count() * percent // 100
    rank = F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place").cast("long"))
    return _with_place(scored).select(F.col("id").alias(id_column), "n_features", "weight", "score", rank.alias("rank"))
