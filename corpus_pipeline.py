"""From raw documents to packed token ids of a clean, mixed training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the stage before kept;
``run`` writes every stage's result as Parquet and hands it to the next one, so a failure costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylayers.llm import decontamination, jobs, mixing, simhash, token_files, toxicity
from citylayers.llm.components import saved
from citylayers.plans.inputs import table_path
from citylayers.session import new_work_dir


def _packed(docs: DataFrame, used: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """The ``used`` columns, and all others in one, so that none meets a column which an operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*(others or [F.lit(0).alias("none")])).alias("_others"))


def _unpacked(rows: DataFrame, docs: DataFrame, used: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """``rows`` with the columns of ``docs``."""
    return rows.select(*(F.col(c) if c in used else F.col(f"_others.`{c}`").alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold.

    Rows are judged each by its own text, whatever their ids; null and empty texts stay.
    """
    scored = toxicity.score_toxicity(_packed(docs), jobs.toxicity_scorer(spark, sf_dir))
    return _unpacked(scored.where(F.col("toxicity") < jobs.TOXIC_FROM), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Rows are told apart by a number of their own, so of rows with the same id one stays, and a row
    without an id stays only where no row of its group has one.
    """
    # Written once, as numbers given anew could differ.
    rows = saved(_packed(docs).withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col("_row").alias("row"))
    groups = simhash.near_duplicate_groups(rows.withColumn("_key", key), "_key", shingle_words=4, max_bits=4)
    first = groups.where("_key.row = component_id.row").select(F.col("_key.row").alias("_row"))
    return _unpacked(rows.join(first, "_row", "left_semi"), docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that share no passage with a benchmark item.

    Null and wordless texts share none and stay; rows that repeat an id are judged each by its own text.
    """
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = decontamination.find_contamination(_packed(docs), benchmark)
    return _unpacked(found.where("n_hit = 0"), docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target shares.

    A null source is a source like any other.  Null and wordless texts are left out, as they add
    nothing to a share.  Repeated rows are taken equally often.
    """
    used = ("doc_id", "text", "source")
    mixed = _unpacked(mixing.mixed_documents(_packed(docs, used), weights=jobs.SOURCE_WEIGHTS), docs, used)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids to packed files and list them as read back.

    Null and empty texts hold the end id alone; rows that repeat an id are listed each.
    """
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(docs, path, jobs.tokenizer_file("word_bpe_49k.json"), jobs.END_ID)
    return token_files.read_token_files(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
