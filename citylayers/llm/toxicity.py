"""Toxicity scores that see through disguised spelling.

Look-alike characters, repeated letters and spaced-out letters are undone by a noisy-channel
decoder: each disguised word becomes a lattice of letters it may stand for, and the Viterbi path
under a character language model is the restored word.  In a run of short tokens the path also
chooses where words end, with the help of known words.  Words and word beginnings that labelled
toxic documents hold far more often than others then give the score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylayers.llm.components import remove_saved, saved, sent_if_short

#: Letters that look-alike characters may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou",
}
PUNCTUATION = ".,;:!?\"'()[]{}<>«»„“”…-–—_/|*+"
SEPARATORS = ".-_*'/|+~"
#: Look-alikes that stand for a letter even when alone between spaces.
ALONE = set("!|+(*") & set(LOOK_ALIKES)
#: Three or more tokens in a row of at most two characters, between spaces or separators.
SPACED_OUT = re.compile(r"(?<!\S)[^\w\s]*\S{1,2}(?:\s+\S{1,2}|[.\-_*][^\W_]){2,}[^\w\s]*(?!\S)")
BETWEEN = re.compile(r"\s+|(?<=[^\W_])[.\-_](?=[^\W_])")
LONG_RUN = re.compile(r"(.)\1\1+")
#: Beginnings of these lengths stand for a word's stem.
STEMS = (4, 5)
ORDER = 3


def features(word: str) -> list[str]:
    """The word itself and its beginnings, marked by ``*``."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n + 1)]


class Speller:
    """Viterbi decoder of disguised words under character-trigram counts."""

    #: Log probability of reading a run of one letter as shorter than it is written, by its length.
    SHORTEN = {2: -3.0}
    SHORTEN_MORE = -0.5
    #: Log probability that a word in a run of short tokens is not among the known ones.
    UNKNOWN = math.log(0.01)
    #: Letters of the longest word looked for in such a run.
    LONGEST = 24

    def __init__(self, grams: dict[str, int], words: dict[str, int] | None = None):
        self.grams, self.contexts, self.words = grams, {}, words or {}
        self.total = sum(self.words.values()) + 1.0
        for gram, n in grams.items():
            self.contexts[gram[:-1]] = self.contexts.get(gram[:-1], 0) + n

    def _step(self, before: str, letter: str) -> float:
        return math.log((self.grams.get(before + letter, 0) + 0.01) / (self.contexts.get(before, 0) + 1.0))

    def restore(self, word: str) -> str:
        """The likeliest word of plain letters behind ``word``; separators inside it are dropped."""
        return self._read(word)[1]

    def split(self, letters: str) -> list[str]:
        """The likeliest words behind ``letters``, which may end after any letter."""
        # best[k]: log probability of the first k letters, where their last word begins, and that word
        best, read = [(0.0, 0, "")], {}
        for end in range(1, len(letters) + 1):
            found = []
            for begin in range(max(0, end - self.LONGEST), end):
                part = letters[begin:end]
                if part not in read:
                    score, word = self._read(part)
                    score += self.UNKNOWN
                    for form in {word, part}:
                        if form in self.words:
                            score = max(score, math.log(self.words[form] / self.total))
                            word = form
                    read[part] = score, word
                score, word = read[part]
                found.append((best[begin][0] + score, begin, word))
            best.append(max(found))
        words, end = [], len(letters)
        while end:
            _, begin, word = best[end]
            words.append(word)
            end = begin
        return words[::-1]

    def _read(self, word: str) -> tuple[float, str]:
        """Log probability and text of the likeliest reading of one word."""
        runs: list[list[str]] = []
        for letters in (LOOK_ALIKES.get(c, c) for c in word if c in LOOK_ALIKES or c not in SEPARATORS):
            if runs and runs[-1][0] == letters:
                runs[-1].append(letters)
            else:
                runs.append([letters])
        # state: the last two letters -> (log probability, text so far)
        states = {"^^": (0.0, "")}
        for run in runs:
            after: dict[str, tuple[float, str]] = {}
            for letter in run[0]:
                for times in {1, min(2, len(run))}:
                    for context, (score, text) in states.items():
                        if times < len(run):
                            score += self.SHORTEN.get(len(run), self.SHORTEN_MORE)
                        at = context
                        for _ in range(times):
                            score += self._step(at, letter)
                            at = at[1:] + letter
                        if at not in after or after[at][0] < score:
                            after[at] = (score, text + letter * times)
            states = after
        ended = ((score + self._step(context, "$"), text) for context, (score, text) in states.items())
        return max(ended, default=(0.0, ""))


def _disguised(word: str) -> bool:
    """Whether letters mix with look-alikes or separators, or one letter stands three times in a row."""
    return len(word) < 40 and any(map(str.isalpha, word)) and (not word.isalpha() or LONG_RUN.search(word) is not None)


def _short_runs(text: str) -> str:
    """``text`` with at most three equal characters in a row; longer runs are read alike."""
    return LONG_RUN.sub(r"\1\1\1", text)


def _spaced_letters(tokens: list[str]) -> str:
    """The letters of a run of short tokens, or nothing if too few of them stand alone."""
    bare = [b for t in tokens if (b := t if t in ALONE else t.strip(PUNCTUATION))]
    alone = sum(len(t) == 1 for t in bare)
    letters = "".join(bare)
    return _short_runs(letters) if alone > 2 and 2 * alone > len(bare) and any(map(str.isalpha, letters)) else ""


class Scorer:
    """Toxic share of the strongest word in a text, learned per word and stem."""

    MOST = 400_000

    #: Scores from here on mean toxic.
    TOXIC_FROM = 0.3

    def __init__(self, shares: dict[str, float], speller: Speller, base: float, cut: float = TOXIC_FROM):
        self.shares, self.speller, self.base, self.cut = shares, speller, base, cut
        self.known: dict[str, float] = {}

    def _plain(self, word: str) -> float:
        return max((self.shares.get(f, 0.0) for f in features(word)), default=0.0)

    def word(self, word: str) -> float:
        share = self.known.get(word)
        if share is None:
            bare = word.strip(PUNCTUATION)
            share = self._plain(bare)
            for form in {_short_runs(bare), _short_runs(word)}:
                if _disguised(form):
                    share = max(share, self._plain(self.speller.restore(form)))
            if len(self.known) >= self.MOST:
                self.known.clear()
            self.known[word] = share
        return share

    def text(self, text: str | None) -> float:
        """Score from 0 to 1: that of the strongest word, raised by further words that are mostly toxic."""
        lowered = (text or "").lower()
        words = set(lowered.split())
        for run in SPACED_OUT.finditer(lowered):
            words.update(self.speller.split(_spaced_letters(BETWEEN.split(run.group()))))
        shares = sorted(map(self.word, words), reverse=True)[:5]
        clean = 1.0 - max([self.base, *shares[:1]])
        for share in shares[1:]:
            clean *= 1.0 - share if share > 0.5 else 1.0
        return self._calibrated(1.0 - clean)

    def _calibrated(self, score: float) -> float:
        """Stretch the scores so that ``cut`` becomes ``TOXIC_FROM``."""
        if score < self.cut:
            return score * self.TOXIC_FROM / self.cut
        return 1.0 - (1.0 - score) * (1.0 - self.TOXIC_FROM) / (1.0 - self.cut)


def _best_cut(steps: list, usual: float) -> float:
    """The score, in hundredths, above which the labelled documents (highest first) give the best F1."""
    total = sum(s["toxic"] for s in steps)
    best, cut, found, n = 0.0, usual, 0, 0
    for step, after in zip(steps, [*steps[1:], None]):
        found, n = found + step["toxic"], n + step["n"]
        f1 = 2 * found / (n + total) if total else 0.0
        if f1 > best:
            # halfway to the next lower score
            best, cut = f1, (step["at"] + (after["at"] + 1 if after else step["at"])) / 200
    return min(max(cut, 0.05), 0.9)


def learn(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_features: int = 100_000,
    prior_docs: float = 10.0,
) -> Scorer:
    """Learn from ``labels`` (id, ``toxic`` 0 or 1); null labels are ignored.

    All labelled documents count, for the words' shares as for the cut.  A word's share is that of
    toxic documents among those that hold it, as if ``prior_docs`` more had the usual share, less
    three standard errors: among very many words, some are toxic by chance.  The ``max_features``
    most telling ones are kept.
    """
    some = labels.select(F.col(f"`{id_column}`").alias("id"), "toxic").where("id is not null and toxic is not null")
    total = some.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    base = (float(total["toxic"] or 0) + 0.1) / (total["n"] + 1.0)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found = {w.strip(PUNCTUATION) for w in (text or "").lower().split()}
                for feature in {f for w in found if w.isalpha() for f in features(w)}:
                    held = counts.setdefault(feature, [0, 0])
                    held[0] += 1
                    held[1] += int(toxic)
            rows = [(f, n, t) for f, (n, t) in counts.items()]
            yield pd.DataFrame(rows, columns=["feature", "n", "toxic"])

    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    # Few labels go to the texts, so that texts without one are not shuffled.
    labelled = saved(texts.join(sent_if_short(some, total["n"]), "id").select("text", "toxic"), "labelled-texts")
    counts = (
        labelled.mapInPandas(counted, "feature string, n long, toxic long")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    )
    counts = counts.where("n > 1").persist()
    mean = (F.col("toxic") + prior_docs * base) / (F.col("n") + prior_docs)
    share = mean - 3 * F.sqrt(mean * (1 - mean) / (F.col("n") + prior_docs))
    telling = counts.where(share > min(0.9, 2 * base)).orderBy(share.desc(), "feature").limit(max_features)
    shares = {r["feature"]: r["share"] for r in telling.select("feature", share.alias("share")).collect()}
    padded = F.concat(F.lit("^^"), F.col("feature"), F.lit("$"))
    grams = F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.substring(padded, i, F.lit(ORDER)))
    # Letter groups are few, whatever the corpus: the table is cut to the most frequent 200,000.
    letters = (
        counts.where("feature not like '%*'")
        .select("n", F.explode(grams).alias("gram"))
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "gram")
        .limit(200_000)
    )
    # Words that runs of single letters are split into: the most frequent ones and the telling ones.
    usual = counts.where("feature not like '%*'").orderBy(F.desc("n"), "feature").limit(max_features)
    words = {r["feature"]: r["n"] for part in (usual, telling) for r in part.select("feature", "n").collect()}
    words = {word: n for word, n in words.items() if not word.endswith("*")}
    speller = Speller({r["gram"]: r["n"] for r in letters.collect()}, words)
    counts.unpersist()
    plain = Scorer(shares, speller, base)
    scored = score_toxicity(labelled, plain).groupBy(F.floor(F.col("toxicity") * 100).alias("at"))
    steps = scored.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).orderBy(F.desc("at")).collect()
    remove_saved(labelled)
    # A text without a telling word scores ``base`` and is never toxic, however few labels there are.
    # Cuts are known to a hundredth.
    cut = _best_cut(steps, plain.TOXIC_FROM)
    return Scorer(shares, speller, base, cut if cut > base + 0.01 else (1 + base) / 2)


def score_toxicity(docs: DataFrame, scorer: Scorer, text_column: str = "text") -> DataFrame:
    """Add column ``toxicity`` (0 to 1) to the documents; null and empty texts get the usual share."""
    shared = docs.sparkSession.sparkContext.broadcast(
        (scorer.shares, scorer.speller.grams, scorer.speller.words, scorer.base, scorer.cut)
    )

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shares, grams, words, base, cut = shared.value
        own = Scorer(shares, Speller(grams, words), base, cut)
        for texts in batches:
            yield pd.Series([own.text(t) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", toxicity(F.col(f"`{text_column}`")))
