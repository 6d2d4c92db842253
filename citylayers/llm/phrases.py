"""Phrases of a few words that occur together far more often than their parts would suggest.

Counting every phrase of a large corpus would take a table larger than the corpus, though few
phrases are frequent.  So hashes of phrases are first dealt to partitions, and each partition keeps
a Misra-Gries summary with only as many counters as can hold all its frequent phrases.  The phrases
left mark a bitmap of fixed size.  This is done for words and pairs, then for longer phrases, of
which only those made up of marked pairs can be frequent.  A last reading of the texts counts
exactly, by their text, the phrases that the bitmap marks.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citylayers.llm.components import saved

#: Lower-cases A-Z, makes tabs spaces, and makes every character that ends a piece a line break.
_PLAIN = bytes.maketrans(
    (string.ascii_uppercase + "\t" + ".,;:!?\n\v\f\r").encode(), (string.ascii_lowercase + " " + "\n" * 10).encode()
)
#: Bytes of text that a task works on at once (a longer text is still taken whole).
_CHUNK_BYTES = 4 << 20
#: Phrases that a task gathers before it hands their counts on.
_HELD_PHRASES = 2_000_000
#: Text behind one summary: its counters then take some 40 MB at a threshold of 30.
_SUMMARY_BYTES = 32 << 20
#: Slots of the bitmap that goes to every executor, 16 MB.
BITMAP_SLOTS = 1 << 27


class Words:
    """The words of some texts of one language in a row, and a hash for each phrase among them."""

    def __init__(self, lang: str, texts: list[bytes]):
        found = b"\n".join(texts).translate(_PLAIN).replace(b"\n", b" \n ").split(b" ")
        number: defaultdict[bytes, int] = defaultdict()
        number.default_factory = number.__len__  # a new word gets the next number
        ids = np.fromiter(map(number.__getitem__, found), "i4", len(found))
        ids = ids[ids != number.get(b"", -1)]
        self.lang, self.vocabulary, self.ids = lang, list(number), ids
        hashes = np.array([xxh64_intdigest(word) for word in self.vocabulary], "u8")[ids]
        breaks = ids == number.get(b"\n", -1)
        ends = np.append(np.flatnonzero(breaks), len(ids))
        self.room = ends[np.cumsum(breaks) - breaks] - np.arange(len(ids))  # words up to the end of the piece
        self.hashes = hashes

    def runs(self, max_words: int, marks: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(n, places, hashes) of all phrases of n words, for each n up to ``max_words``.

        With a bitmap ``marks``, phrases of three words or more come only if it has all their pairs.
        """
        places = np.flatnonzero(self.room >= 1)
        mixed = np.full(len(places), xxh64_intdigest(self.lang.encode()), "u8")
        pairs = np.ones(len(self.ids), bool)
        for n in range(1, max_words + 1):
            inside = self.room[places] >= n
            places, mixed = places[inside], mixed[inside]
            if n > 2:
                linked = pairs[places] & pairs[places + n - 2]
                places, mixed = places[linked], mixed[linked]
            mixed = (mixed ^ self.hashes[places + n - 1]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
            if n == 2 and marks is not None:
                pairs[places] = _marked(marks, mixed)
            yield n, places, mixed

    def phrase(self, place: int, n: int) -> bytes:
        return b" ".join([self.vocabulary[k] for k in self.ids[place : place + n]])


def _in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        size = 0
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size > _CHUNK_BYTES:
                yield from (Words(*rest) for rest in held.items())
                held, size = {}, 0
        yield from (Words(*rest) for rest in held.items())


def _part_and_key(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The partition of each hash in the upper half of a number, and a short key in the lower.

    Two phrases of a partition rarely share a key, and if they do, both are only counted once more.
    """
    return ((hashes >> np.uint64(32)) % np.uint64(parts)).astype("i8") << 32 | (hashes & np.uint64(0xFFFFFFFF)).astype("i8")


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key once, with the sum of its counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


class Summary:
    """Misra-Gries counters: every key that occurs ``threshold`` times or more is kept.

    Merging adds counters up.  When more than ``capacity`` are left, all are lowered by the same
    amount, so that the least go.  ``lost`` is the sum of those amounts, the most that any key's
    counter can be short; it stays below the threshold, and a capacity above the mass divided by the
    threshold is never exceeded for long.
    """

    def __init__(self, threshold: int, capacity: int):
        self.threshold, self.capacity, self.lost = threshold, capacity, 0
        self.keys, self.counts = np.array([], "u4"), np.array([], "i8")

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, self.counts = add_up(np.append(self.keys, keys), np.append(self.counts, counts))
        over = len(self.keys) - self.capacity
        if over > 0:
            lower = min(int(np.partition(self.counts, over - 1)[over - 1]), self.threshold - 1 - self.lost)
            self.lost += lower
            left = self.counts > lower
            self.keys, self.counts = self.keys[left], self.counts[left] - lower

    def frequent(self) -> np.ndarray:
        """All keys that may have reached the threshold."""
        return self.keys[self.counts + self.lost >= self.threshold]


def _phrase_hashes(texts: DataFrame, min_words: int, max_words: int, parts: int, marks: Broadcast | None) -> DataFrame:
    """(part, keys, counts): hashed phrases of the texts, in one block for each task and partition."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            keys, counts = add_up(np.concatenate(grams), np.concatenate(times))
            found, first = np.unique(keys >> 32, return_index=True)
            blocks = [[own.tobytes() for own in np.split(values.astype("u4"), first)[1:]] for values in (keys, counts)]
            keys, counts = (pa.array(own, pa.binary()) for own in blocks)
            return pa.record_batch({"part": found.astype("i4"), "keys": keys, "counts": counts})

        grams, times, held = [np.array([], "i8")], [np.array([], "i8")], 0
        for words in _in_chunks(batches):
            for n, _, hashes in words.runs(max_words, marks and marks.value):
                if n >= min_words:
                    keys, counts = np.unique(_part_and_key(hashes, parts), return_counts=True)
                    grams.append(keys)
                    times.append(counts)
                    held += len(keys)
            if held > _HELD_PHRASES:
                yield counted()
                grams, times, held = grams[:1], times[:1], 0
        yield counted()

    return texts.mapInArrow(count, "part int, keys binary, counts binary")


def _frequent_keys(blocks: DataFrame, threshold: int, parts: int, capacity: int) -> DataFrame:
    """(key): keys of all phrases that reach the threshold, and of few others."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, held, size = Summary(threshold, capacity), [], 0
        for batch in chain(batches, [None]):
            for keys, counts in zip(*(batch.column(k).to_pylist() for k in (1, 2))) if batch else ():
                held.append((np.frombuffer(keys, "u4"), np.frombuffer(counts, "u4")))
                size += len(held[-1][0])
            if held and (batch is None or size > capacity // 2):
                summary.merge(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        yield pa.record_batch({"key": summary.frequent().astype("i8")})

    return blocks.repartitionById(parts, "part").mapInArrow(summarize, "key long")


def _bitmap(keys: DataFrame) -> np.ndarray:
    """One bit per slot, set where a key falls; of this size whatever the number of keys."""
    word = F.floor(F.col("key") % BITMAP_SLOTS / 64).alias("word")
    words = keys.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, CAST(key % 64 AS INT))")).alias("bits"))
    bitmap = np.zeros(BITMAP_SLOTS // 64, "i8")
    found = words.toPandas()
    bitmap[found["word"].to_numpy("i8")] = found["bits"].to_numpy("i8")
    return bitmap


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = (hashes & np.uint64(BITMAP_SLOTS - 1)).astype("i8")
    return (bitmap[slot >> 6] >> (slot & 63)) & 1 == 1


_COUNTED = pa.schema({"part": pa.int32(), "lang": pa.string(), "phrases": pa.list_(pa.string()), "counts": pa.list_(pa.int64())})


def _marked_phrases(texts: DataFrame, max_words: int, parts: int, marks: Broadcast) -> DataFrame:
    """(part, lang, phrases, counts): the marked phrases, in one block for each task, language and partition.

    An empty phrase in partition 0 holds the number of all words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            rows = []
            for lang, seen in phrases.items():
                hashes, counts = add_up(*map(np.concatenate, zip(*times[lang])))
                part = _part_and_key(hashes, parts) >> 32
                order = np.argsort(part, kind="stable")
                found, first = np.unique(part[order], return_index=True)
                for number, own in zip(found.tolist(), np.split(order, first[1:])):
                    texts = [seen[h].decode() for h in hashes[own].tolist()]
                    rows.append({"part": number, "lang": lang, "phrases": texts, "counts": counts[own]})
                rows.append({"part": 0, "lang": lang, "phrases": [""], "counts": [totals[lang]]})
            return pa.RecordBatch.from_pylist(rows, _COUNTED)

        phrases: dict[str, dict[int, bytes]] = {}
        times: dict[str, list] = {}
        totals: Counter = Counter()
        for words in _in_chunks(batches):
            seen = phrases.setdefault(words.lang, {})
            for n, places, hashes in words.runs(max_words, marks.value):
                if n == 1:
                    totals[words.lang] += len(places)
                hit = _marked(marks.value, hashes)
                found, first, counts = np.unique(hashes[hit], return_index=True, return_counts=True)
                times.setdefault(words.lang, []).append((found, counts))
                for h, place in zip(found.tolist(), places[hit][first].tolist()):
                    if h not in seen:
                        seen[h] = words.phrase(place, n)
            if sum(map(len, phrases.values())) > _HELD_PHRASES // 2:
                yield counted()
                phrases, times, totals = {}, {}, Counter()
        yield counted()

    return texts.mapInArrow(count, "part int, lang string, phrases array<string>, counts array<long>")


def _exact_counts(blocks: DataFrame, min_count: int, parts: int) -> DataFrame:
    """(lang, phrase, f) of all phrases that reach ``min_count``, and of the empty phrase."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def added(tables: list[pa.Table]) -> pa.Table:
            return pa.concat_tables(tables).group_by(["lang", "phrase"]).aggregate([("f", "sum")]).rename_columns(names)

        names = ["lang", "phrase", "f"]
        held = [pa.table({"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.string()), "f": pa.array([], pa.int64())})]
        for batch in batches:
            lang, phrases, counts = (batch.column(k) for k in (1, 2, 3))
            lang = lang.take(pc.list_parent_indices(phrases))
            held.append(pa.table([lang, phrases.flatten(), counts.flatten()], names))
            if sum(map(len, held)) > max(_HELD_PHRASES, 2 * len(held[0])):
                held = [added(held)]
        total = added(held)
        enough = pc.or_(pc.greater_equal(total["f"], min_count), pc.equal(total["phrase"], ""))
        yield from total.filter(enough).to_batches()

    return blocks.repartitionById(parts, "part").mapInArrow(add, "lang string, phrase string, f long")


def frequent_phrases(docs: DataFrame, max_words: int, min_count: int, lang: Column, text: Column) -> DataFrame:
    """(lang, phrase, words, f): every phrase of 1 to ``max_words`` words that occurs ``min_count`` times.

    A row with 0 words and an empty phrase holds the number of all words of the language.
    """
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // _SUMMARY_BYTES + 1
    # A word and its separator take two bytes or more, so this is above mass / threshold on average;
    # where a partition has more than its share, its summary grows instead of losing a phrase.
    capacity = max_words * (size // 2 + 1) // parts // min_count + 1
    marks, shared = np.zeros(BITMAP_SLOTS // 64, "i8"), None
    for shortest, longest in ((1, 2), (3, max_words)):
        if shortest <= max_words:
            blocks = _phrase_hashes(texts, shortest, min(longest, max_words), parts, shared)
            marks |= _bitmap(_frequent_keys(blocks, min_count, parts, capacity))
            shared = docs.sparkSession.sparkContext.broadcast(marks.copy())
    found = _exact_counts(_marked_phrases(texts, max_words, parts, shared), min_count, parts)
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return found.select("lang", "phrase", words.alias("words"), "f")


def _with_weakest_cut(found: DataFrame, scale: int) -> DataFrame:
    """(lang, phrase, words, a, l, r, score) of each phrase of two words or more.

    A cut parts a phrase into its first words (``l`` occurrences) and the rest (``r``); the cut with
    the lowest score counts, and of equal ones the first.  Both parts are at least as frequent as
    the phrase, so ``found`` has them.
    """
    word = F.split("phrase", " ")
    cuts = found.where("words >= 2").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select(
        "lang", "phrase", "words", F.col("f").alias("a"), "k",
        F.array_join(F.slice(word, F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice(word, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("tail"),
    )
    parts = found.where("words >= 1")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
    # Decimals hold the product exactly; the quotient is at most half the scale.
    score = F.expr(f"CAST({scale} AS DECIMAL(10, 0)) * CAST(a AS DECIMAL(20, 0)) div (l + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "words", "a").agg(weakest).select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def _most_frequent_longer(found: DataFrame, max_words: int) -> DataFrame:
    """(lang, phrase, longer): the count of the most frequent longer phrase around each phrase."""
    word = F.split("phrase", " ")
    spans = [(at, n) for n in range(2, max_words) for at in range(max_words - n + 1)]
    inner = F.array(
        *(
            F.when((F.col("words") > n) & (F.col("words") >= at + n), F.array_join(F.slice(word, at + 1, n), " "))
            for at, n in spans
        )
    )
    pairs = found.where("words > 2").select("lang", "f", F.explode(F.array_compact(inner)).alias("phrase"))
    return pairs.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))


def collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    absorbed_percent: int = 80,
    top: int = 2000,
    scale: int = 2_000_000,
    lang_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    Phrases have 2 to ``max_words`` words, do not cross punctuation or line ends, and occur ``a`` >=
    ``min_count`` times.  A phrase goes when a longer one around it has ``absorbed_percent`` of its
    occurrences.  The score is ``scale * a / (l + r)``, rounded down, at the phrase's weakest cut;
    ``n`` is the number of words of the language.  Equal scores go by ``a``, then by the phrase's bytes.
    A null language counts as ``und``; null and empty texts have no words; repeated rows count each.
    """
    found = saved(
        frequent_phrases(docs, max_words, min_count, F.col(f"`{lang_column}`"), F.col(f"`{text_column}`")), "phrases"
    )
    scored = _with_weakest_cut(found, scale)
    if max_words > 2:
        scored = scored.join(_most_frequent_longer(found, max_words), ["lang", "phrase"], "left")
        scored = scored.where(F.coalesce(F.col("longer") * 100 < F.col("a") * absorbed_percent, F.lit(True)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = scored.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    sizes = found.where("words = 0").select("lang", F.col("f").alias("n"))
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
