"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is cut into segments.  Two fingerprints that differ in at most ``max_bits`` bits
must be close in one of the segments, so each one looks up its small Hamming balls in tables of
segment values, and only the rows met there are compared in full.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citylayers.llm.components import connected_components, saved

HASH_SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 for a text without words.

    Letters A-Z count as lower case and words end at ASCII white space.  A bit is set when more
    than half of the shingles' XXH64 hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(n, BITS)
    # 255 rows at a time, so that bytes can hold the sums
    ones = sum(np.add.reduce(bits[k : k + 255], axis=0, dtype=np.uint8).astype(np.int64) for k in range(0, n, 255))
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text_column: str = "text", shingle_words: int = 4) -> DataFrame:
    """Add column ``simhash`` to the documents."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("simhash", simhash(F.col(f"`{text_column}`")))


def segments(max_bits: int, count: int) -> list[tuple[int, int, int]]:
    """(first bit, width, radius) per segment: with these radii no pair within ``max_bits`` is missed.

    A pair outside every radius would differ in at least ``sum(radius + 1) = max_bits + 1`` bits.
    """
    count = min(count, max_bits + 1)
    edges = [BITS * k // count for k in range(count + 1)]
    extra = max_bits + 1 - count
    radii = [extra // count + (k < extra % count) for k in range(count)]
    return [(lo, hi - lo, r) for lo, hi, r in zip(edges, edges[1:], radii)]


def _place(segment: int, value: Column) -> Column:
    return F.struct(F.lit(segment).alias("segment"), value.cast("long").alias("value"))


def close_pairs(prints: DataFrame, max_bits: int = 4, segment_count: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values of column ``simhash`` at ``max_bits`` or fewer bits.

    A pair can appear once per segment in which it is close.  More segments mean fewer look-ups
    per fingerprint but more rows met by chance; three suit up to some hundred million texts.
    """
    look_ups, table = [], []
    for n, (first, width, radius) in enumerate(segments(max_bits, segment_count)):
        value = F.shiftrightunsigned("simhash", first).bitwiseAND(F.lit((1 << width) - 1))
        flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
        look_ups += [_place(n, value.bitwiseXOR(F.lit(flip))) for flip in flips]
        table.append(_place(n, value))
    queries = prints.select(F.col("simhash").alias("a"), F.explode(F.array(*look_ups)).alias("at"))
    stored = prints.select(F.col("simhash").alias("b"), F.explode(F.array(*table)).alias("at"))
    met = queries.select("a", "at.*").join(stored.select("b", "at.*"), ["segment", "value"])
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return met.where(near).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """(id, simhash, component_id) per document; documents linked by close fingerprints share a component.

    ``component_id`` is the smallest id that links reach, the document's own included.  Null and
    blank texts have fingerprint 0 and are linked like any other.  Equal fingerprints are merged
    before the search, so any number of copies costs one look-up.  Repeated ids keep their rows;
    a row with a null id takes part, and its component is null only if all ids there are null.
    """
    doc = F.col(f"`{id_column}`").alias(id_column)
    texts_only = docs.select(doc, F.col(f"`{text_column}`").alias("_text"))
    prints = saved(with_fingerprints(texts_only, "_text", shingle_words).drop("_text"), "simhash")
    distinct = saved(prints.groupBy("simhash").agg(F.min(doc).alias("first_id")), "simhash")
    groups = connected_components(close_pairs(distinct.select("simhash"), max_bits))
    labelled = distinct.join(groups.withColumnRenamed("id", "simhash"), "simhash", "left").withColumn(
        "component", F.coalesce("component", "simhash")
    )
    firsts = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = labelled.join(firsts, "component").select("simhash", "component_id")
    return prints.join(found, "simhash").select(id_column, "simhash", "component_id")
