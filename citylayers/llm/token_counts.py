"""Token counts per document without tokenizing each document.

A byte-level BPE tokenizer splits text into pre-tokens and never merges across them.  So the
pieces of each distinct pre-token are counted once, and a document's count is the sum over its
pre-tokens, weighted by how often they occur.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylayers.llm.components import saved
from citylayers.llm.terms import frequent_terms, sum_over_rare

#: How byte-level BPE tokenizers split text into pre-tokens.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Where a space is among other white space or ends the text, its neighbours decide the split.
MIXED_SPACE = regex.compile(r"\s \s|^ \s|\s $| $")


#: Documents whose pre-tokens are counted to choose those that every executor knows the pieces of.
#: The choice changes the speed alone: all other pre-tokens are looked up in a joined table.
SAMPLED_DOCS = 10_000


class PreTokens:
    """Counts a text's pre-tokens; the split of each space-separated word is kept for the next time."""

    MOST = 300_000

    def __init__(self, special: list[str]):
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.known: dict[str, list[str]] = {}

    def of(self, text: str) -> tuple[Counter, int]:
        """(pre-tokens, number of special tokens) in the text."""
        if self.special and self.special.search(text):
            parts, found = self.special.split(text), Counter()
            for part in parts[::2]:
                found.update(PRE_TOKEN.findall(part))
            return found, len(parts) // 2
        if MIXED_SPACE.search(text):
            return Counter(PRE_TOKEN.findall(text)), 0
        first, *rest = text.split(" ")
        found = Counter(PRE_TOKEN.findall(first))
        for word, n in Counter(rest).items():
            split = self.known.get(word)
            if split is None:
                split = PRE_TOKEN.findall(" " + word)
                if len(self.known) >= self.MOST:
                    self.known.clear()
                self.known[word] = split
            for piece in split:
                found[piece] += n
        return found, 0


def _tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _special_strings(path: str) -> list[str]:
    """Texts that the tokenizer turns into one token of their own, longest first."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
        raise ValueError("token counts by pre-token need a byte-level BPE tokenizer without a normalizer")
    plain = [t["content"] for t in spec["added_tokens"] if not (t["lstrip"] or t["rstrip"] or t["single_word"])]
    if len(plain) < len(spec["added_tokens"]):
        raise ValueError("added tokens that take in their surroundings are not supported")
    return sorted(plain, key=len, reverse=True)


def sampled_pre_tokens(docs: DataFrame, special: list[str], text_column: str) -> DataFrame:
    """(term, n) for each distinct pre-token of about ``SAMPLED_DOCS`` documents."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split = PreTokens(special)
        for batch in batches:
            held = Counter()
            for text in batch["text"]:
                held.update(split.of(text or "")[0])
            yield pd.DataFrame({"term": pd.Series(list(held), dtype="object"), "n": pd.Series(list(held.values()), dtype="int64")})

    texts = docs.select(F.col(f"`{text_column}`").alias("text")).sample(min(1.0, SAMPLED_DOCS / max(1, docs.count())), seed=1)
    return texts.mapInPandas(counted, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def with_pieces(terms: DataFrame, tokenizer_path: str) -> DataFrame:
    """``terms`` with ``pieces``, the number of tokens of each term."""

    def tokenized(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            encoded = tokenizer.encode_batch_fast(batch["term"].tolist(), add_special_tokens=False)
            yield batch.assign(pieces=[len(e.ids) for e in encoded])

    return terms.mapInPandas(tokenized, T.StructType([*terms.schema.fields, T.StructField("pieces", T.IntegerType())]))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", limit: int = 512
) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) per document.

    Counts equal those of encoding the whole text without added special tokens.  Null and empty
    texts have 0 bytes and 0 tokens; repeated ids keep their rows.
    """
    special = _special_strings(tokenizer_path)
    frequent = saved(with_pieces(sampled_pre_tokens(docs, special, text_column), tokenizer_path), "pre-tokens")
    head = docs.sparkSession.sparkContext.broadcast({r["term"]: r["pieces"] for r in frequent_terms(frequent)})

    def looked_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, split = head.value, PreTokens(special)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            found = []
            for text in batch["text"]:
                counts, known = split.of(text or "")
                rare = {}
                for term, n in counts.items():
                    if term in pieces:
                        known += n * pieces[term]
                    else:
                        rare[term] = n
                row += 1
                found.append((row, len((text or "").encode()), known, list(rare), list(rare.values())))
            yield batch[["id"]].assign(**dict(zip(("row", "n_bytes", "known", "rare", "times"), map(list, zip(*found)))))

    kind = docs.schema[id_column].dataType.simpleString()
    read = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")).mapInPandas(
        looked_up, f"id {kind}, row long, n_bytes long, known long, rare array<string>, times array<long>"
    )
    read = saved(read, "token-counts")
    terms = with_pieces(read.select(F.explode("rare").alias("term")).distinct(), tokenizer_path)
    rare = sum_over_rare(read, terms, {"more": F.col("times") * F.col("pieces")})
    n_tokens = (F.col("known") + F.coalesce("more", F.lit(0))).cast("long")
    return read.join(rare, "row", "left").select(
        F.col("id").alias(id_column), "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit")
    )
