"""Timestamps made from text, and those that are timestamps already."""

from __future__ import annotations

import datetime as dt

from citylayers.functions.dates import coerce_timestamp


def test_text_becomes_timestamps_and_timestamps_keep_their_time(spark):
    day, moment = dt.datetime(2021, 3, 4), dt.datetime(2021, 3, 4, 5, 6, 7)
    df = spark.createDataFrame(
        [("2021-03-04", moment, moment), ("2021-02-30", None, None), ("soon", None, None), ("", None, None), (None, None, None)],
        "text string, local timestamp_ntz, zoned timestamp",
    )
    got = coerce_timestamp(df, ["text", "local", "zoned"])
    assert [t for _, t in got.dtypes] == ["timestamp_ntz", "timestamp_ntz", "timestamp"]
    rows = [tuple(r) for r in got.collect()]
    assert rows[0][:2] == (day, moment) and rows[0] == (day, *df.first()[1:])
    assert all(r[0] is None for r in rows[1:])
