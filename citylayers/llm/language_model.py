"""Log-likelihood of whole documents under a recurrent language model learned from the corpus.

Word counts and network learn from all training documents.  The most frequent words are the network's
vocabulary; all others share one of its ids and are told apart by their counts, so that the
probabilities of all words, one unseen word included, still add up to one.
"""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylayers.llm import gru
from citylayers.llm.components import saved
from citylayers.llm.terms import frequent_terms, sum_over_rare

#: Ends every text; white space can't be in a word.
END = b"\n"
#: Word id of all words outside the network's vocabulary.
OTHER = 0
#: Words that one training task reads in a round, once there are more than a few tasks.
TASK_WORDS = 50_000_000


def words_of(text: str | None) -> list[bytes]:
    """White-space separated words with A-Z in lower case, then the end mark."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """(term, n) for each distinct word, the end mark included, of column ``text``."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(words_of(text))
            if len(held) > 500_000:
                yield pd.DataFrame({"term": list(held), "n": list(held.values())})
                held.clear()
        yield pd.DataFrame({"term": pd.Series(list(held), dtype="object"), "n": pd.Series(list(held.values()), dtype="int64")})

    return texts.mapInPandas(counted, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _as_bytes(weights: dict) -> bytes:
    out = io.BytesIO()
    np.savez(out, **weights)
    return out.getvalue()


def _from_bytes(data: bytes) -> dict:
    with np.load(io.BytesIO(data)) as arrays:
        return {name: arrays[name] for name in arrays.files}


def train_network(
    texts: DataFrame, ids: dict[bytes, int], frequencies: np.ndarray, trainers: int = 6, rounds: int = 3
) -> dict[str, np.ndarray]:
    """Weights learned from column ``text`` by ``trainers`` tasks at once, averaged after each round.

    Every row is read in one of the rounds, chosen by its ``id`` and text, so that copies of a text
    are spread over the rounds; a task streams its share and writes 2 MB.
    """
    weights = gru.initial_weights(frequencies)
    context = texts.sparkSession.sparkContext
    part = F.pmod(F.xxhash64("id", "text"), F.lit(rounds))
    for k in range(rounds):
        shared = context.broadcast((weights, ids))

        def trained(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            start, known = shared.value
            trainer, seen = gru.Trainer(start, known[END]), 0
            for batch in batches:
                words = [known.get(w, OTHER) for text in batch["text"] for w in words_of(text)]
                trainer.learn(np.array(words))
                seen += len(words)
            yield pd.DataFrame({"weights": [_as_bytes(trainer.w)], "seen": [seen]})

        mine = texts.where(part == k).select("text").repartition(trainers)
        models = saved(mine.mapInPandas(trained, "weights binary, seen long"), "network")
        seen, total = 0, {name: np.zeros(w.shape) for name, w in weights.items()}
        for row in models.where("seen > 0").toLocalIterator():
            seen += row["seen"]
            for name, w in _from_bytes(row["weights"]).items():
                total[name] += w * float(row["seen"])
        if seen:
            weights = {name: (w / seen).astype(np.float32) for name, w in total.items()}
    return weights


def score_documents(
    docs: DataFrame,
    training: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(id, training, n_tokens, n_known, train_tokens, base_score, score) per document.

    ``training`` marks the documents to learn from.  Scores are log10 probabilities of the whole
    text with its end: ``base_score`` from smoothed word counts alone, ``score`` from the network;
    both learn from all training documents.  Null and blank texts hold only the end mark.  Without
    training documents every word is unseen.
    """
    text = F.col(f"`{text_column}`").alias("text")
    learned = docs.where(training).select(F.col(f"`{id_column}`").alias("id"), text)
    terms = saved(word_counts(learned), "word-counts")
    total = terms.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    n, size = total["n"], total["words"]
    head = {bytes(r["term"]): r["n"] for r in frequent_terms(terms)}
    ends = head.setdefault(END, 0)
    inside = [END, *(w for w in head if w != END)][: gru.VOCABULARY - 1]
    ids = {w: k + 1 for k, w in enumerate(inside)}
    # what all other words, and one unseen word, weigh together
    other = (n - sum(head[w] for w in inside)) + 0.5 * (size - len(inside) + (not ends)) + 0.5
    frequencies = np.full(gru.VOCABULARY, 0.5)
    frequencies[: len(inside) + 1] = [other, *(head[w] + 0.5 for w in inside)]
    rounds = 3
    weights = train_network(learned, ids, frequencies, max(6, n // (rounds * TASK_WORDS)), rounds)
    shared = docs.sparkSession.sparkContext.broadcast((weights, ids, head))
    unit = np.log10(n + 0.5 * (size + 1))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, ids, head = shared.value
        row = TaskContext.get().partitionId() << 40
        counts = {w: (np.log10(c + 0.5), ids.get(w, OTHER), int(c > 0)) for w, c in head.items()}
        for batch in batches:
            texts, found = [], []
            for text in batch["text"]:
                words = words_of(text)
                texts.append(np.fromiter((ids.get(w, OTHER) for w in words), np.int32, len(words)))
                base = outside = 0.0
                known, rare, others = 0, {}, 0
                for word, times in Counter(words).items():
                    entry = counts.get(word)
                    if entry is None:
                        rare[word] = times
                        others += times
                        continue
                    base += times * entry[0]
                    known += times * entry[2]
                    if entry[1] == OTHER:
                        outside += times * entry[0]
                        others += times
                row += 1
                found.append((row, len(words), known, base, outside - others * np.log10(other), list(rare), list(rare.values())))
            names = ("row", "n_tokens", "known", "base", "outside", "rare", "times")
            result = batch[["id", "training"]].assign(**dict(zip(names, map(list, zip(*found)))))
            result["network"] = gru.score_texts(weights, texts) / np.log(10)
            yield result

    kind = docs.schema[id_column].dataType.simpleString()
    read = docs.select(F.col(f"`{id_column}`").alias("id"), F.coalesce(training, F.lit(False)).alias("training"), text)
    read = saved(
        read.mapInPandas(
            scored,
            f"id {kind}, training boolean, row long, n_tokens long, known long, base double, outside double, "
            "rare array<binary>, times array<long>, network double",
        ),
        "language-model",
    )
    count = F.coalesce("n", F.lit(0))
    rare = sum_over_rare(
        read, terms, {"logs": F.col("times") * F.log10(count + 0.5), "met": F.when(count > 0, F.col("times")).otherwise(0)}
    )
    logs = F.coalesce("logs", F.lit(0.0))
    return read.join(rare, "row", "left").select(
        F.col("id").alias(id_column),
        "training",
        "n_tokens",
        (F.col("known") + F.coalesce("met", F.lit(0))).cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(unit)).alias("base_score"),
        (F.col("network") + F.col("outside") + logs).alias("score"),
    )
