"""Finding benchmark passages in training documents by winnowed fingerprints.

Both sides hash every run of five words and keep, for each window of ten words, the smallest of
its six hashes.  Equal windows keep equal hashes, so a join on the kept ones meets every shared
window; each meeting is then extended to the full ten words.  Everything is built-in column
functions; only the benchmark's windows are sent to all executors, and only while they are few.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylayers.llm.components import saved
from citylayers.llm.text import ascii_lower



def _runs_without(excluded: Callable[[str], bool]) -> str:
    """Pattern of runs free of the ASCII characters for which ``excluded`` holds.

    Each is named by itself: Java looks single characters up in a table but tests ranges in turn.
    """
    return "[^" + "".join(f"\\x{c:02X}" for c in range(128) if excluded(chr(c))) + "]+"


#: Words are runs of letters, digits and non-ASCII characters; capitals are put in lower case first.
WORD = _runs_without(lambda c: not c.isalnum() or c.isupper())
ANY_CASE_WORD = _runs_without(lambda c: not c.isalnum())
GRAM = 5
WINDOW = 2 * GRAM
#: Benchmark windows up to this many rows (about 100 bytes each) are broadcast; more are shuffled.
MAX_BROADCAST_WINDOWS = 1_000_000


def _grams(hashes: str, length: int) -> Column:
    """Hash of each run of ``length`` words; empty when the text has fewer."""
    last = F.size(hashes) - length
    at = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(F.lit(length), *(F.get(hashes, i + k) for k in range(length))))


def _hashed_words(df: DataFrame, text: Column) -> DataFrame:
    words = F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    return df.withColumn("_hashes", F.transform(words, lambda w: F.xxhash64(w)))


def _with_lowest(df: DataFrame) -> DataFrame:
    """Add the five-word hashes and, for each ten-word window, the smallest one in it."""
    df = df.withColumn("_grams", _grams("_hashes", GRAM))
    last = F.size("_grams") - GRAM - 1
    at = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return df.withColumn("_lowest", F.transform(at, lambda i: F.least(*(F.get("_grams", i + k) for k in range(GRAM + 1)))))


def benchmark_windows(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """(length, lowest, first_half, second_half, items) for each distinct window of the benchmark.

    A window is ten words in a row; an item of fewer words is one shorter window of its own.
    ``items`` lists the ids that hold the window, as strings.  Null and wordless texts have none.
    """
    texts = _hashed_words(
        benchmark.select(F.col(f"`{id_column}`").cast("string").alias("item"), F.col(f"`{text_column}`").alias("_text")),
        F.col("_text"),
    ).drop("_text")
    # Written down, because Spark would otherwise compute the nested arrays anew for every element.
    items = saved(_with_lowest(texts), "benchmark-words")
    windows = F.transform(
        "_lowest",
        lambda lowest, i: F.struct(
            F.lit(WINDOW).alias("length"),
            lowest.alias("lowest"),
            F.get("_grams", i).alias("first_half"),
            F.get("_grams", i + GRAM).alias("second_half"),
        ),
    )
    full = items.select("item", F.explode_outer(windows).alias("_w")).where("_w is not null").select("item", "_w.*")
    n = F.size("_hashes")
    whole = F.coalesce(
        *(F.when(n == k, F.xxhash64(F.lit(k), *(F.get("_hashes", F.lit(i)) for i in range(k)))) for k in range(1, WINDOW))
    )
    brief = items.select("item", n.alias("length"), whole.alias("lowest")).where("lowest is not null")
    brief = brief.withColumns({"first_half": F.col("lowest"), "second_half": F.col("lowest")})
    return full.unionByName(brief).groupBy("length", "lowest", "first_half", "second_half").agg(
        F.array_sort(F.collect_set("item")).alias("items")
    )


def _fingerprints(docs: DataFrame, short_lengths: list[int]) -> DataFrame:
    """(key, lowest, at, grams): windows in a row that keep the same hash share one fingerprint.

    ``grams`` holds the five-word hashes of all those windows, to extend a meeting with.
    """
    docs = _with_lowest(docs)
    # explode_outer here and above: for a plain explode Spark adds a filter on the array's size, which
    # it moves down to the texts by computing the nested arrays anew for every element
    changes = F.filter(
        F.sequence(F.lit(0), F.size("_lowest")),
        lambda i: (i == 0) | (i == F.size("_lowest")) | (F.get("_lowest", i) != F.get("_lowest", i - 1)),
    )
    docs = docs.withColumn("_changes", changes)
    kept = F.when(
        F.size("_lowest") > 0,
        F.transform(
            F.sequence(F.lit(0), F.size("_changes") - 2),
            lambda k: F.struct(
                F.lit(WINDOW).alias("length"),
                F.get("_lowest", F.get("_changes", k)).alias("lowest"),
                F.get("_changes", k).alias("at"),
                F.transform(
                    F.sequence(F.get("_changes", k), F.get("_changes", k + 1) + GRAM - 1), lambda i: F.get("_grams", i)
                ).alias("grams"),
            ),
        ),
    )
    rows = docs.select("_key", F.explode_outer(kept).alias("_f")).where("_f is not null").select("_key", "_f.*")
    for n in short_lengths:
        brief = docs.select("_key", F.posexplode_outer(_grams("_hashes", n)).alias("at", "lowest"))
        rows = rows.unionByName(
            brief.select("_key", F.lit(n).alias("length"), "lowest", "at", F.array("lowest").alias("grams"))
        )
    return rows


def _covered(spans: Column) -> Column:
    """Number of words inside at least one of the (at, until) spans."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")),
        lambda done, span: F.struct(
            (done.words + F.greatest(F.lit(0), span["until"] - F.greatest(span["at"], done.upto))).alias("words"),
            F.greatest(done.upto, span["until"]).alias("upto"),
        ),
        lambda done: done.words,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The documents with ``n_words``, ``n_hit`` and ``items``, which replace columns of those names.

    ``n_hit`` counts the document's words inside any benchmark window, ``items`` lists the ids (as
    strings, sorted) of items that share a window with it.  A null or wordless text has no words
    and no hits; an empty benchmark hits nothing.  Rows that repeat an id are judged each by its
    own text.
    """
    windows = saved(benchmark_windows(benchmark, item_column, item_text_column), "benchmark-windows")
    counts = {r["length"]: r["count"] for r in windows.groupBy("length").count().collect()}  # at most ten rows
    small = sum(counts.values()) <= MAX_BROADCAST_WINDOWS
    text = F.col(f"`{text_column}`")
    key = F.struct(F.col(f"`{id_column}`").alias("id"), F.xxhash64(text).alias("text"))

    prints = _fingerprints(
        _hashed_words(docs.select(key.alias("_key"), text.alias("_text")), F.col("_text")).drop("_text"),
        sorted(n for n in counts if n < WINDOW),
    )
    met = prints.join(F.broadcast(windows) if small else windows, ["length", "lowest"])
    places = F.filter(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("grams") - GRAM - 1)),
        lambda i: (F.get("grams", i) == F.col("first_half"))
        & ((F.col("length") < WINDOW) | (F.get("grams", i + GRAM) == F.col("second_half"))),
    )
    spans = F.transform(
        places, lambda i: F.struct((F.col("at") + i).alias("at"), (F.col("at") + i + F.col("length")).alias("until"))
    )
    hits = (
        met.select("_key", "items", F.explode(spans).alias("span"))
        .groupBy("_key")
        .agg(F.collect_set("span").alias("spans"), F.collect_set("items").alias("items"))
        .select(
            "_key",
            _covered(F.col("spans")).cast("long").alias("_n_hit"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("_items"),
        )
    )
    counted = docs.withColumn(
        "n_words", F.coalesce(F.regexp_count(text, F.lit(ANY_CASE_WORD)), F.lit(0)).cast("long")
    )
    return (
        counted.withColumn("_key", key)
        .join(hits, "_key", "left")
        .withColumns(
            {
                "n_hit": F.coalesce("_n_hit", F.lit(0)).cast("long"),
                "items": F.coalesce("_items", F.array().cast("array<string>")),
            }
        )
        .drop("_key", "_n_hit", "_items")
    )
