"""Matching rows to the last event before them, against a plain search."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from citylayers.operators.as_of import join_as_of

START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("slices", [1, 7])
def test_last_event_before_each_row(spark, slices):
    """One key holds most rows and reaches over several slices; times tie, and some are missing."""
    pick = random.Random(slices)
    key = lambda: pick.choice(["busy"] * 8 + ["a", "b", None])
    time = lambda: None if pick.random() < 0.05 else START + dt.timedelta(hours=pick.randrange(60))
    rows = [(k, key(), time()) for k in range(300)]
    events = [(k, key(), time(), pick.choice(["Open", "Closed"])) for k in range(150)] + [(900, "late", START, "Open")]
    want = {}
    for k, own, at in rows:
        before = [(t, e, v) for e, other, t, v in events if own and at and t and other == own and t <= at]
        t, _, v = max(before, default=(None, None, None))
        want[k] = (own, at, v, t)
    got = join_as_of(
        spark.createDataFrame(rows, "id int, key string, due timestamp_ntz").repartition(3),
        spark.createDataFrame(events, "event int, key string, changed timestamp_ntz, state string"),
        key="key", row_time="due", event_time="changed", ties=["event"], values=["state", "changed"], n_slices=slices,
    )
    assert got.columns == ["id", "key", "due", "state", "changed"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want
