"""Deduplication that moves only rows whose key may be repeated."""

from __future__ import annotations

import pytest

from citylayers.operators import sampling
from citylayers.operators.cleaning import keep_first_per_key


@pytest.fixture()
def no_small_tables(spark):
    """Tables count as too large to be sent to every task unless a job says so."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_first_row_per_key_without_moving_the_others(spark, no_small_tables, capsys):
    rows = [(str(k), k % 7, "x") for k in range(3000)] + [("5", -1, None), ("5", 9, "y"), (None, 3, "z"), (None, 2, None)]
    kept = keep_first_per_key(spark.createDataFrame(rows, "key string, n int, text string"), ["key"], ["n"])
    want = {(key, n, text) for key, n, text in rows if key not in ("5", None)} | {("5", -1, None), (None, 2, None)}
    got = [tuple(r) for r in kept.collect()]
    assert len(got) == len(want) and set(got) == want
    kept.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_sampling_does_not_move_rows_to_their_stratum(spark, no_small_tables, capsys, monkeypatch):
    monkeypatch.setattr(sampling, "running_total_in_group", lambda rows, *_: rows.explain() or rows.selectExpr("*", "1 as _r"))
    rows = spark.range(1000).selectExpr("string(id) as unique_key", "id % 3 as kind")
    sampling.stratified_sample(rows, "kind", 0.1, seed=1)
    assert "SortMergeJoin" not in capsys.readouterr().out
