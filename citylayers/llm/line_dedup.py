"""Near-duplicate lines across documents by MinHash, keeping one line of each group.

Lines become sets of character shingles.  One hash per shingle, dealt to bins, gives a signature
of many minimums at once; lines that agree in a band of it are compared exactly.  Each bucket first
compares its lines with one of them, which joins most of a large group, and then only pairs
that are not joined yet.  Two sketches spare unlike pairs the comparison.  The first, two bits of each
minimum, is part of every bucket.  The second, bits that each shingle flips, is made for the lines of
the pairs that are left.  A shingle that only one of two lines has changes one place of a sketch at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citylayers.llm.components import connected_components, remove_saved, saved, sent_if_short

SHINGLE_CHARS = 5
BANDS = 12
BAND_BINS = 4
BINS = BANDS * BAND_BINS
#: Bands whose keys are shuffled at once; fewer take less disk and more passes.
BANDS_AT_ONCE = 4
#: Sketches of long lines with a similarity of 0.8 differ in 7.2 of 48 minimums on average, in more than
#: 18 once in some 30,000 pairs.  Two lines with 162 shingles or fewer together never do.
SKETCH_PLACES = 18
#: The sketch's number holds the line's shingles, repeats included, above its bits.
MOST_SHINGLES = (1 << 15) - 1
#: Characters hashed at once, few enough to stay in a processor's cache.
CHUNK_CHARS = 50_000
#: Bits that the shingles of a line flip, a multiple of 64.
FLIPPED = 1024
#: Lines whose flipped bits are counted at once.
CHUNK_LINES = 250
#: Distinct lines that a task remembers so as not to write their signatures again.
REMEMBERED = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.iinfo(np.uint64).max
SIGNED = "line long, plain string, keys array<long>, sketch long, second long"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def plain_lines(text: str | None) -> list[str]:
    """The text's lines in lower case with single spaces."""
    return [" ".join(line.lower().split()) for line in text.split("\n")] if text is not None else []


def _shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(number of the line, hash) per shingle; a line under one shingle is padded to one."""
    lines = [line.ljust(SHINGLE_CHARS, "\0") for line in lines]
    chars = np.frombuffer("".join(lines).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    lengths = np.array([*map(len, lines)])
    starts = len(chars) - SHINGLE_CHARS + 1
    # characters have 21 bits: three fit in one number, the other two in the next
    pairs = chars[:-1] | (chars[1:] << np.uint64(21))
    hashes = _mixed((pairs[:starts] | (chars[2 : starts + 2] << np.uint64(42))) * _MIX + pairs[3:])
    whole = np.ones(len(chars), bool)
    ends = np.cumsum(lengths)
    for k in range(1, SHINGLE_CHARS):
        whole[ends - k] = False
    return np.repeat(np.arange(len(lines)), lengths)[:starts][whole[:starts]], hashes[whole[:starts]]


def _lowest_hashes(lines: list[str]) -> np.ndarray:
    """The smallest shingle hash per line and bin."""
    at, hashes = _shingle_hashes(lines)
    places = at * BINS + (((hashes >> np.uint64(40)) * np.uint64(BINS)) >> np.uint64(24)).astype(np.int64)
    lowest = np.full(len(lines) * BINS, _NONE, np.uint64)
    np.minimum.at(lowest, places, hashes)
    return lowest.reshape(len(lines), BINS)


def flipped_bits(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(number of distinct shingles, bits that an odd number of them fall on) per line, for up to 65,536 lines."""
    at, hashes = _shingle_hashes(lines)
    # the line's number stands above 48 bits of the hash
    found = np.unique((at.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    at = (found >> np.uint64(48)).astype(np.int64)
    places = at * FLIPPED + (found % np.uint64(FLIPPED)).astype(np.int64)
    odd = np.bincount(places, minlength=len(lines) * FLIPPED) % 2
    return np.bincount(at, minlength=len(lines)), np.packbits(odd.astype(bool).reshape(len(lines), -1), axis=1).view(np.int64)


def signatures(lines: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], list[int]]:
    """((band keys, second bits), sketches): lines that are much alike share keys and most bits of the others."""
    lowest = _lowest_hashes(lines)
    filled = lowest != _NONE
    bits, second = (
        (((lowest >> np.uint64(k)) & filled) << np.arange(BINS, dtype=np.uint64)).sum(axis=1) for k in range(2)
    )
    # an empty bin takes the next filled one's minimum, marked by the distance
    bins = np.arange(2 * BINS)
    at = np.where(np.hstack([filled, filled]), bins, 2 * BINS)
    after = np.minimum.accumulate(at[:, ::-1], axis=1)[:, ::-1][:, :BINS]
    lowest = np.take_along_axis(lowest, after % BINS, axis=1) + (after - bins[:BINS]).astype(np.uint64)
    keys = np.zeros((len(lines), BANDS), np.uint64)
    for k in range(BAND_BINS):
        keys = _mixed(keys * _MIX + lowest[:, k::BAND_BINS])
    shingles = (min(max(1, len(line) - SHINGLE_CHARS + 1), MOST_SHINGLES) for line in lines)
    sketches = [int(b) | n << BINS for b, n in zip(bits, shingles)]
    return ((keys + np.arange(BANDS, dtype=np.uint64) * _MIX).view(np.int64), second.astype(np.int64)), sketches


def _signed_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row per line that is not blank; plain text and signature only where the task first meets it."""
    met: set[int] = set()
    for batch in batches:
        rows, new, size, chunks = [], [], 0, 0
        for key, text in zip(batch["id"], batch["text"]):
            for n, plain in enumerate(plain_lines(text)):
                if not plain:
                    continue
                line = xxh64_intdigest(plain.encode("utf-8", "replace"), 42)
                line -= (line >> 63) << 64
                rows.append([key, n, line, None, None, None, None])
                if line not in met:
                    met.add(line)
                    rows[-1][3] = plain
                    new.append(rows[-1])
                    size += len(plain)
                if size >= CHUNK_CHARS:
                    _sign(new)
                    new, size, chunks = [], 0, chunks + 1
                if chunks == 20 or len(rows) == 50_000:
                    _sign(new)
                    yield _frame(rows)
                    rows, new, size, chunks = [], [], 0, 0
        _sign(new)
        if rows:
            yield _frame(rows)
        if len(met) > REMEMBERED:
            met.clear()


def _sign(rows: list[list]) -> None:
    if rows:
        (keys, second), sketches = signatures([row[3] for row in rows])
        for row, *signed in zip(rows, keys, sketches, second.tolist()):
            row[4:] = signed


def _frame(rows: list[list]) -> pd.DataFrame:
    found = pd.DataFrame(rows, columns=["id", "line_no", "line", "plain", "keys", "sketch", "second"])
    return found.assign(**{name: pd.array([row[k] for row in rows], dtype="Int64") for k, name in ((5, "sketch"), (6, "second"))})


def _flipped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lines with their numbers of shingles and flipped bits."""
    for batch in batches:
        # chunks end after so many lines or characters
        size = batch["plain"].str.len().cumsum() // CHUNK_CHARS
        for _, part in batch.groupby([size, np.arange(len(batch)) // CHUNK_LINES]):
            shingles, bits = flipped_bits(part["plain"].tolist())
            yield part.assign(shingles=shingles, bits=list(bits))


def _few_apart(places: Column, shingles: Column, threshold: float) -> Column:
    """Whether lines that differ in so many places of a sketch may be similar.

    Of x shingles in both lines together, similar ones have at most x * (1 - t) / (1 + t) that the other lacks.
    """
    return places <= shingles * ((1 - threshold) / (1 + threshold)) + 1e-6


def _sketches_agree(a: str, b: str, threshold: float) -> Column:
    """Whether two lines, columns with a ``sketch`` and ``second`` bits, may be similar."""
    one, other = F.col(a), F.col(b)
    first = one["sketch"].bitwiseXOR(other["sketch"]).bitwiseAND(F.lit((1 << BINS) - 1))
    apart = F.bit_count(first.bitwiseOR(one["second"].bitwiseXOR(other["second"])))
    shingles = F.shiftright(one["sketch"], BINS) + F.shiftright(other["sketch"], BINS)
    return (apart <= SKETCH_PLACES) & _few_apart(apart, shingles, threshold)


def _similar(pairs: DataFrame, lines: DataFrame, threshold: float) -> DataFrame:
    """Those of the saved ``pairs`` (a, b) whose lines' shingle sets have at least this Jaccard similarity."""

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        @lru_cache(1000)
        def shingles(line: str) -> set[str]:
            return {line[k : k + SHINGLE_CHARS] for k in range(max(1, len(line) - SHINGLE_CHARS + 1))}

        def share(x: str, y: str) -> bool:
            p, q = shingles(x), shingles(y)
            both = len(p & q)
            return both >= threshold * (len(p) + len(q) - both)

        return pd.Series([share(x, y) for x, y in zip(left, right)], dtype="bool")

    wanted = pairs.select(F.col("a").alias("line")).union(pairs.select("b")).distinct()
    texts = lines.where("plain is not null").select("line", "plain").join(
        sent_if_short(wanted, 2 * pairs.count()), "line", "left_semi"
    )
    texts = texts.dropDuplicates(["line"]).mapInPandas(_flipped, "line long, plain string, shingles long, bits array<long>")
    texts = saved(texts, "line-texts")

    def with_both(pairs: DataFrame, *columns: str) -> DataFrame:
        for end, name in (("a", "x"), ("b", "y")):
            pairs = pairs.join(texts.select(F.col("line").alias(end), *(F.col(c).alias(f"{name}_{c}") for c in columns)), end)
        return pairs

    apart = sum(F.bit_count(F.col("x_bits")[k].bitwiseXOR(F.col("y_bits")[k])) for k in range(FLIPPED // 64))
    near = with_both(pairs, "shingles", "bits").where(_few_apart(apart, F.col("x_shingles") + F.col("y_shingles"), threshold))
    near = saved(near.select("a", "b"), "line-pairs")
    links = saved(with_both(near, "plain").where(alike("x_plain", "y_plain")).select("a", "b"), "line-links")
    remove_saved(near, texts)
    return links


def _shared_buckets(lines: DataFrame, band: int) -> DataFrame:
    """(key, line, sketch, first) for the keys of a few bands that several lines share, saved."""
    keys = F.slice("keys", band + 1, BANDS_AT_ONCE)
    buckets = lines.where("keys is not null").select("line", F.struct("sketch", "second").alias("sketch"), F.explode(keys).alias("key"))
    # Most keys belong to one line alone; what is left is small beside the texts.
    shared = buckets.groupBy("key").agg(F.min("line").alias("first"), F.max("line").alias("last"))
    shared = saved(shared.where("first < last").select("key", "first"), "line-keys")
    found = saved(buckets.join(sent_if_short(shared, shared.count()), "key").distinct(), "line-buckets")
    remove_saved(shared)
    return found


def near_duplicate_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8
) -> DataFrame:
    """(id, line_no, line, group, kept) per line that is not blank.

    ``line`` is the hash of the line in lower case with single spaces, ``group`` the smallest such
    hash that similar lines reach.  Of each group the first line in order of id and line number is
    kept.  Null texts have no lines; rows that repeat an id count as one document.
    """
    key = F.col(f"`{id_column}`").alias("id")
    kind = docs.schema[id_column].dataType.simpleString()
    read = docs.select(key, F.col(f"`{text_column}`").alias("text"))
    lines = saved(read.mapInPandas(_signed_lines, f"id {kind}, line_no int, {SIGNED}"), "lines")

    parts = [_shared_buckets(lines, band) for band in range(0, BANDS, BANDS_AT_ONCE)]
    buckets = reduce(DataFrame.unionByName, parts)
    centres = buckets.where("line = first").select(F.col("line").alias("first"), F.col("sketch").alias("centre")).distinct()
    stars = buckets.where("line > first").select("first", "line", "sketch").distinct().join(centres, "first")
    stars = stars.where(_sketches_agree("sketch", "centre", threshold)).select(F.col("first").alias("a"), F.col("line").alias("b"))
    stars = saved(stars, "line-pairs")
    links = _similar(stars, lines, threshold)
    joined = connected_components(links).withColumnRenamed("id", "line")
    placed = buckets.join(joined, "line", "left").select("key", "line", "sketch", F.coalesce("component", "line").alias("part"))
    # only buckets that still hold several parts, and are more than a star already compared
    mixed = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    placed = saved(placed.join(mixed.select("key"), "key", "left_semi"), "line-buckets")
    remove_saved(*parts)
    other = placed.select("key", F.col("line").alias("b"), F.col("part").alias("part_b"), F.col("sketch").alias("sketch_b"))
    apart = (placed["key"] == other["key"]) & (F.col("line") < F.col("b")) & (F.col("part") != F.col("part_b"))
    rest = placed.join(other, apart & _sketches_agree("sketch", "sketch_b", threshold)).select(F.col("line").alias("a"), "b").distinct()
    rest = saved(rest.join(stars, ["a", "b"], "left_anti"), "line-pairs")
    remove_saved(placed, stars)
    groups = connected_components(links.unionByName(_similar(rest, lines, threshold))).withColumnRenamed("id", "line")

    labelled = lines.select("id", "line_no", "line").join(groups, "line", "left").withColumn(
        "group", F.coalesce("component", "line")
    )
    firsts = labelled.groupBy("group").agg(F.min(F.struct("id", "line_no")).alias("kept_line"))
    firsts = firsts.select(F.col("group").alias("_group"), F.col("kept_line.id").alias("_id"), F.col("kept_line.line_no").alias("_no"))
    # the place of the kept line is part of the key, so that a large group is not one task's work
    same = (F.col("group") == F.col("_group")) & F.col("id").eqNullSafe(F.col("_id")) & (F.col("line_no") == F.col("_no"))
    return labelled.join(firsts, same, "left").select(
        F.col("id").alias(id_column), "line_no", "line", "group", F.col("_group").isNotNull().alias("kept")
    )
