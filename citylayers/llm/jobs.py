"""The corpus operators applied to a folder of tables, with the parameters used in production.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylayers.llm import decontamination, embedding_dedup, language_id, language_model, line_dedup, mixing, phrases
from citylayers.llm import resampling, simhash, token_counts, token_files, toxicity, url_filter
from citylayers.plans.inputs import table_path
from citylayers.session import new_work_dir

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
SOURCE_WEIGHTS = (3, 1, 2)
END_ID = 1
TOXIC_FROM = toxicity.Scorer.TOXIC_FROM


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents written to packed files, with position and checksum as read back."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(
        _table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_ID
    )
    return token_files.read_token_files(spark, path)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    judged = url_filter.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with the target source weights takes."""
    taken = mixing.mix_sources(_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 512 tokens."""
    docs = _table(spark, tables_dir, "documents")
    return token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), limit=512)


def id_remainder(divisor: int) -> Column:
    """Splits documents into folds by the CRC-32 of their id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def toxicity_scorer(spark: SparkSession, tables_dir: str) -> toxicity.Scorer:
    """A scorer learned from the labelled documents outside the held-out quarter."""
    labels = _table(spark, tables_dir, "labels").where(id_remainder(4) != 2)
    return toxicity.learn(_table(spark, tables_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_scorer(spark, tables_dir))
    return scored.select(
        "doc_id",
        (id_remainder(4) == 2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def document_log_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from four fifths of them."""
    docs = _table(spark, tables_dir, "documents")
    scored = language_model.score_documents(docs, id_remainder(5) != 1)
    return scored.withColumn("held_out", ~F.col("training")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many lines it has and which repeat a line kept elsewhere."""
    docs = _table(spark, tables_dir, "documents")
    lines = line_dedup.near_duplicate_lines(docs, threshold=0.8)
    found = lines.groupBy("doc_id").agg(
        F.count("*").alias("n_lines"),
        F.array_sort(F.collect_list(F.when(~F.col("kept"), F.col("line_no")))).alias("dropped"),
    )
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95 or more."""
    return embedding_dedup.near_duplicate_embeddings(_table(spark, tables_dir, "embeddings"), threshold=0.95)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by its text, learned from two thirds of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder(3) == 1
    found = language_id.identify_languages(docs, language_id.learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the words of the benchmark texts."""
    docs, benchmark = (_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resampling.resample(docs, benchmark, percent=10, min_words=20, max_run=1, buckets=10_000, seed=2024)


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))
