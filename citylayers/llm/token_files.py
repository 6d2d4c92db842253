"""Token ids of documents in compact files: Simple-8b words in blocks, readable block by block.

A 64-bit word holds a 4-bit selector and up to 60 small ids: the selector says how many ids share
the other 60 bits.  An id too large for 60 bits follows its escape word in full.  Every block
starts at a stored offset, and all words of a block are decoded at once.

The files are Parquet rows of about a million ids each, so they can be written to and read
from any storage that Spark reaches:

| column | holds |
|-|-|
| shard, position | place in document order: the writing task, ids before the row in its shard |
| n_ids | ids in the row |
| keys, lengths | documents' ids and how many token ids each has |
| offsets, words | first word of each block of 65,536 ids; the packed words, little-endian |
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Ids per word for selectors 0 to 13, each id in 60 // count bits; selector 14 is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
ESCAPE = len(COUNTS)
BLOCK_IDS = 1 << 16
ROW_IDS = 1 << 20
FILE_SCHEMA = (
    "shard int, position long, n_ids long, keys array<long>, lengths array<long>, offsets array<long>, words binary"
)


def pack(ids: np.ndarray) -> np.ndarray:
    """Simple-8b words of unsigned ids; each word takes as many of the next ids as fit."""
    ids = np.asarray(ids, "<u8")
    n = len(ids)
    if not n:
        return np.zeros(0, "<u8")
    limits = np.array([1 << (60 // int(c)) for c in COUNTS], "u8")
    # class[i]: the largest selector that id i alone still rules out, plus one
    padded = np.zeros(n + 64, np.uint8)
    padded[:n] = np.searchsorted(limits, ids, side="right")
    widest = {1: padded}  # widest[c][i]: the most demanding of c ids from i on
    for c in range(2, 61):
        if c in COUNTS or c & (c - 1) == 0:
            half = 1 << ((c - 1).bit_length() - 1)
            base = widest[half]
            widest[c] = np.maximum(base[: len(base) - (c - half)], base[c - half :])
    selectors = np.full(n, ESCAPE, np.uint8)
    for s in range(len(COUNTS) - 1, -1, -1):
        selectors[widest[int(COUNTS[s])][:n] <= s] = s
    steps = np.append(COUNTS, 1)[selectors].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts)
    chosen = selectors[starts]
    place = np.arange(len(starts)) + np.concatenate([[0], np.cumsum(chosen == ESCAPE)[:-1]])
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), "<u8")
    source = np.append(ids, np.zeros(60, "u8"))
    for s in np.unique(chosen):
        mine = chosen == s
        packed = np.full(int(mine.sum()), int(s) << 60, "u8")
        if s == ESCAPE:
            words[place[mine] + 1] = source[starts[mine]]
        else:
            for k in range(int(COUNTS[s])):
                packed |= source[starts[mine] + k] << np.uint64(k * (60 // int(COUNTS[s])))
        words[place[mine]] = packed
    return words


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids in Simple-8b words."""
    words = np.asarray(words, "<u8")
    if not n:
        return np.zeros(0, "u8")
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    raw = np.zeros(len(words), bool)
    if (selectors >= ESCAPE).any():
        # a raw value may look like any word, so escapes are told apart from the front
        for at in np.flatnonzero(selectors == ESCAPE).tolist():
            if not raw[at]:
                raw[at + 1] = True
    heads = np.flatnonzero(~raw)
    selectors = selectors[heads]
    counts = np.append(COUNTS, 1)[selectors]
    begins = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), "u8")
    for s in np.unique(selectors):
        mine = selectors == s
        if s == ESCAPE:
            ids[begins[mine]] = words[heads[mine] + 1]
            continue
        bits = 60 // int(COUNTS[s])
        for k in range(int(COUNTS[s])):
            ids[begins[mine] + k] = (words[heads[mine]] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    return ids[:n]


#: How byte-level tokenizers write bytes as characters: visible ones of Latin-1 stand for themselves,
#: the others for the characters from 256 on, in turn.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
BYTE_CHARACTERS = {byte: 256 + k for k, byte in enumerate(_HIDDEN)}


class TokenIds(dict):
    """Token ids of words as bytes, filled as words are met.

    Where a tokenizer drops white space and never looks across it, a text's ids are those of its
    words in a row, and frequent words are tokenized once.  Other texts are encoded whole.
    """

    MOST = 500_000
    PROBES = ("ab cd", "Ab  cd", "ab\ncd", "ab\t,cd")
    #: Characters that Python, but not every tokenizer, counts as white space.
    UNSURE = re.compile("[\x1c-\x1f\x85]")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            text = file.read()
        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = json.loads(text)["added_tokens"]
        apart = not any(re.search(r"\s", t["content"]) for t in added)
        # Whether full stops and commas are apart from letters, and plain words need no preparation.
        self.stops_apart = all(self.whole(p) == self.whole(p[:-1]) + self.whole(p[-1]) for p in ("abc,", "Zyx."))
        self.plain = all(self.whole(p) == self.bare(self.prepared(p)) for p in ("abc", "Zyx", "unforeseeable", "Größe", "ÉTÉ"))
        self.by_word = apart and all(self.whole(p) == b"".join(map(self.whole, p.split())) for p in self.PROBES)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    @staticmethod
    def prepared(word: str) -> str:
        """The word composed and in lower case, letter by letter as the tokenizer does it."""
        return word.lower() if word.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", word)))

    def bare(self, word: str) -> bytes:
        """Ids of a prepared word of letters straight from the model, which is several times as fast."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return np.array([t.id for t in self.tokenizer.model.tokenize(word)], "<u4").tobytes()

    def _split(self, word: str) -> bytes:
        letters = word[:-1] if self.stops_apart and word[-1] in ".," else word
        prepared = self.prepared(letters)
        # Some letters leave a mark behind when prepared, which would join a full stop.
        if not (letters.isalpha() and prepared.isalpha()):
            return self.whole(word)
        if letters != word:
            return self[letters] + self[word[-1]]
        return self.bare(prepared) if self.plain else self.whole(word)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.MOST:
            self.clear()
        ids = self._split(word)
        if len(word) < 100:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if self.by_word and not self.UNSURE.search(text):
            return b"".join(map(self.__getitem__, text.split()))
        return self.whole(text)


_LOADED: dict[str, TokenIds] = {}


def token_ids(path: str) -> TokenIds:
    """The tokenizer at ``path``, loaded once per Python worker."""
    if path not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _LOADED[path] = TokenIds(path)
    return _LOADED[path]


def _packed_row(shard: int, position: int, keys: list, parts: list[bytes]) -> dict:
    ids = np.frombuffer(b"".join(parts), "<u4")
    blocks = [pack(ids[k : k + BLOCK_IDS]) for k in range(0, len(ids), BLOCK_IDS)]
    offsets = np.cumsum([0, *map(len, blocks)])[:-1] if blocks else []
    return {
        "shard": shard,
        "position": position,
        "n_ids": len(ids),
        "keys": keys,
        "lengths": [len(p) // 4 for p in parts],
        "offsets": list(offsets),
        "words": b"".join(b.tobytes() for b in blocks),
    }


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Write the token ids of all documents, each followed by ``end_id``, in ascending id order.

    Null and empty texts hold the end id alone.  Null ids come first; equal ids keep no order.
    ``tokenizer_path`` names a tokenizers JSON file that every executor can read.
    """

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of, shard = token_ids(tokenizer_path), TaskContext.get().partitionId()
        end, position, held, keys, parts = np.array([end_id], "<u4").tobytes(), 0, 0, [], []
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                keys.append(None if pd.isna(key) else int(key))
                parts.append(ids_of.of(text or "") + end)
                held += len(parts[-1]) // 4
                if held >= ROW_IDS:
                    yield pd.DataFrame([_packed_row(shard, position, keys, parts)])
                    position, held, keys, parts = position + held, 0, [], []
        if keys:
            yield pd.DataFrame([_packed_row(shard, position, keys, parts)])

    ordered = (
        docs.select(F.col(f"`{id_column}`").cast("long").alias("key"), F.col(f"`{text_column}`").alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key")
    )
    ordered.mapInPandas(packed, FILE_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) per document, read back from the packed ids.

    ``start`` counts the ids of all documents before it; the checksum covers the ids as
    little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                words = np.frombuffer(row.words, "<u8")
                edges = [*row.offsets, len(words)]
                left = [min(BLOCK_IDS, row.n_ids - k) for k in range(0, row.n_ids, BLOCK_IDS)]
                blocks = [unpack(words[a:b], n).astype("<u4") for a, b, n in zip(edges, edges[1:], left)]
                ids = np.concatenate(blocks) if blocks else np.zeros(0, "<u4")
                ends = np.cumsum(row.lengths)
                yield pd.DataFrame(
                    {
                        "key": pd.array(row.keys, dtype="Int64"),
                        "shard": row.shard,
                        "place": row.position + ends - row.lengths,
                        "n_tokens": row.lengths,
                        "ids_crc32": [zlib.crc32(ids[e - n : e]) for e, n in zip(ends, row.lengths)],
                    }
                )

    found = files.mapInPandas(unpacked, "key long, shard int, place long, n_tokens long, ids_crc32 long")
    # one row per file shard, so this window stays small
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))
    return found.join(shards, "shard").select(
        F.col("key").alias(id_column), (F.col("shard_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )
