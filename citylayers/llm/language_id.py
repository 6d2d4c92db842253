"""The language of texts by rank-order profiles of their letter groups.

A language's profile lists its most frequent letter groups in order.  A text is listed in the same
way and gets the language whose list differs least: each of the text's groups adds the number of
places it is out of place, and a group that the profile lacks adds the most possible.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Letter groups in a profile.  Groups have one to three letters; word ends count as a letter.
PLACES = 400
#: Profiles go to every executor: at most this many languages, some 100 MB of groups.
MAX_LANGUAGES = 10_000
UNKNOWN = "und"

_LETTERS = re.compile(r"[^\W\d_]+")
_CODE_BITS = 21  # of a code point
_WORD_END = ord("_")
#: Characters of text that a task gathers before it counts their letter groups.
_HELD_CHARS = 2_000_000


def letter_groups(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each letter group of the texts once, as a number, and how often it occurs.

    A group's number holds the code points of its letters, the last one lowest.
    """
    words = (word for text in texts for word in _LETTERS.findall(text.lower()))
    letters = np.frombuffer(f"_{'_'.join(words)}_".encode("utf-32-le"), "u4").astype("i8")
    end = letters == _WORD_END
    pairs = letters[:-1] << _CODE_BITS | letters[1:]
    triples = pairs[:-1] << _CODE_BITS | letters[2:]
    within = ~end[1:-1]  # no group reaches from one word into the next
    groups = np.concatenate([letters[~end], pairs[~(end[:-1] & end[1:])], triples[within]])
    return np.unique(groups, return_counts=True)


def _count_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(lang, gram, n) of a task's texts, in portions."""

    def counted() -> Iterator[pd.DataFrame]:
        for lang, texts in held.items():
            grams, n = letter_groups(texts)
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})

    held: dict[str, list[str]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size > _HELD_CHARS:
                yield from counted()
                held, size = {}, 0
    yield from counted()


def learn_profiles(docs: DataFrame, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """(lang, gram, place): the most frequent letter groups of each language, place 0 first.

    Groups are numbers as in :func:`letter_groups`.  All rows with a language and a text count; rows without either, and texts without letters, add
    nothing.  Groups that are equally frequent stand in the order of their numbers.
    """
    texts = docs.select(F.col(f"`{lang_column}`").alias("lang"), F.col(f"`{text_column}`").alias("text"))
    counts = texts.where("lang is not null and text is not null").mapInPandas(_count_groups, "lang string, gram long, n long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return totals.withColumn("place", place - 1).where(F.col("place") < PLACES).select("lang", "gram", "place")


class Profiles:
    """Profiles in memory, compared with one text at a time."""

    def __init__(self, rows: list[tuple[str, int, int]]):
        self.languages = sorted({lang for lang, _, _ in rows})
        number = {lang: k for k, lang in enumerate(self.languages)}
        table = np.array(sorted((gram, number[lang], place) for lang, gram, place in rows), "i8").reshape(-1, 3)
        # One entry per group; the languages that list it follow one another in the table.
        self.grams, self.first, self.listings = np.unique(table[:, 0], return_index=True, return_counts=True)
        self.language, self.place = table[:, 1], table[:, 2]

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language with the least out-of-place distance, and how near it is from 0 to 1.

        A text without letters, or any text when no language is known, has language ``und`` at 0.
        Equally near languages go by code-point order.
        """
        grams, n = letter_groups([text or ""])
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        listed = grams[np.argsort(-n, kind="stable")[:PLACES]]
        entry = np.minimum(np.searchsorted(self.grams, listed), len(self.grams) - 1)
        own = np.flatnonzero(self.grams[entry] == listed)
        first, listings = self.first[entry[own]], self.listings[entry[own]]
        rows = np.repeat(first - np.cumsum(listings) + listings, listings) + np.arange(listings.sum())
        # What a group spares a language, compared with a profile that lacks it.
        spared = PLACES - np.abs(self.place[rows] - np.repeat(own, listings))
        spared = np.bincount(self.language[rows], spared, len(self.languages))
        best = int(spared.argmax())
        return self.languages[best], float(spared[best] / (PLACES * len(listed)))


def identify_languages(docs: DataFrame, profiles: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` and ``lang_score`` (0 to 1), which replace columns of those names.

    Whole texts are read.  Null, empty and letterless texts get ``und`` and 0.  Each row is judged by
    its own text, so repeated rows agree.  More than ``MAX_LANGUAGES`` languages are refused.
    """
    rows = profiles.select("lang", "gram", "place").limit(MAX_LANGUAGES * PLACES + 1).collect()
    if len(rows) > MAX_LANGUAGES * PLACES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages; are these language codes?")
    known = docs.sparkSession.sparkContext.broadcast(Profiles([tuple(r) for r in rows]))

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([known.value.nearest(t) for t in texts], columns=["lang", "score"])

    found = docs.withColumn("_language", nearest(F.col(f"`{text_column}`")))
    return found.withColumns({"lang_pred": F.col("_language.lang"), "lang_score": F.col("_language.score")}).drop("_language")
