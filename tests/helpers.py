"""Small helpers for building test DataFrames."""

from __future__ import annotations

import datetime as dt

from feedmerge.spec import FEED_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 5, 8, 0, tzinfo=UTC)


def ts(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def feed_rows(spark, rows):
    """Feed rows from tuples (supplier, listing_id, make, name, value, file, line, sent_min, recv_min)."""
    out = []
    for sup, lid, make, name, value, file, line, sent, recv in rows:
        out.append(
            (sup, lid, make, "Model", "Model X", "X", "Make Model X", name, value, file, line, ts(sent), ts(recv))
        )
    return spark.createDataFrame(out, FEED_SCHEMA)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
