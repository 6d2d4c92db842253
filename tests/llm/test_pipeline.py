"""Stages of the corpus pipeline on small tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_operators import sentence


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (sentence(k, 200) for k in range(4))
    rows = [(None, a), (3, b), (3, b), (None, c), (5, c), (4, c), (None, d), (None, d), (3, sentence(9, 200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(None, a), (3, b), (4, c), (None, d), (3, sentence(9, 200))]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)


CLASHING = "n_words int, items string, _row string, _key int, toxicity string, size string, taken string, n_hit int"


@pytest.mark.parametrize("stage", ["drop_toxic", "drop_near_copies", "drop_benchmark_passages", "mix"])
def test_stages_keep_the_columns_of_documents(spark, small_dir, stage):
    """Columns named like those that the operators add come through as they were."""
    own = (77, "list", "r", 5, "none", "big", "all", -1)
    rows = [(k, sentence(k, 60), "web" if k % 2 else None, 0, *own) for k in range(6)] + [(9, None, "web", 0, *own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, " + CLASHING)
    kept = getattr(corpus_pipeline, stage)(spark, docs, small_dir)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    found = kept.collect()
    assert {r["doc_id"] for r in found} >= set(range(6)) and all(tuple(r)[4:] == own for r in found)
    assert getattr(corpus_pipeline, stage)(spark, docs.limit(0), small_dir).count() == 0
