"""Sink write batches against a sequential model, for several chunk sizes
(so chains cross chunk edges) and batch limits."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.operators.batching import _next_pointers, sink_batches


def sequential(folder, size, interval_ms):
    df = pd.read_parquet(f"{folder}/rating_messages.parquet").drop_duplicates(
        ["topic", "partition", "offset"])
    out = []
    for (t, p), g in df.groupby(["topic", "partition"]):
        g = g.sort_values("offset")
        ts = g.timestamp.dt.tz_convert("UTC").dt.as_unit("us").astype("int64").to_numpy()
        offs = g.offset.to_numpy()
        b, i, n = 0, 0, len(offs)
        while i < n:
            j = i + 1
            while j < n and j - i < size and ts[j] < ts[i] + interval_ms * 1000:
                j += 1
            out.append((t, p, b, int(offs[i]), int(offs[j - 1]), j - i, int(ts[i])))
            b, i = b + 1, j
    return sorted(out)


def test_next_pointers_match_scan():
    rng = np.random.default_rng(7)
    for _ in range(300):
        n = int(rng.integers(1, 50))
        size, interval = int(rng.integers(1, 9)), int(rng.integers(1, 40))
        ts = np.cumsum(rng.integers(-6, 15, n))
        got = _next_pointers(ts, size, interval)
        for i in range(n):
            j = i + 1
            while j < n and j < i + size and ts[j] < ts[i] + interval:
                j += 1
            assert got[i] == j


@pytest.mark.parametrize("size,interval_ms,chunk", [(1000, 1000, 1 << 20), (5, 200_000, 97),
                                                     (40, 3_600_000, 150)])
def test_sink_batches_match_sequential(spark, odd, size, interval_ms, chunk):
    got = sink_batches(spark.read.parquet(f"{odd}/rating_messages.parquet"), size, interval_ms,
                       chunk).withColumn("us", F.unix_micros("opened_at")).drop("opened_at")
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == sequential(odd, size, interval_ms)


def test_last_batch_spanning_into_a_short_final_chunk(spark):
    import datetime as dt
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("t", 0, o, base + dt.timedelta(milliseconds=o)) for o in range(12)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    got = sorted((r.batch_no, r.first_offset, r.last_offset, r.messages)
                 for r in sink_batches(df, size=7, interval_ms=60_000, chunk=10).collect())
    assert got == [(0, 0, 6, 7), (1, 7, 11, 5)]


def test_random_topics_match_sequential(spark):
    import datetime as dt
    import random
    rng = random.Random(11)
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = []
    for p in range(4):
        offset, ms = rng.randint(0, 50), 0
        for _ in range(rng.randint(1, 60)):
            offset += rng.choice([1, 1, 1, 2, 7])
            ms += rng.randint(-300, 900)
            rows.append(("t", p, offset, base + dt.timedelta(milliseconds=ms)))
    rows += rows[:5]  # positions read twice
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    pdf = pd.DataFrame(rows, columns=["topic", "partition", "offset", "timestamp"]).drop_duplicates()
    for size, interval_ms, chunk in [(3, 1000, 5), (7, 2500, 7), (1, 1000, 4), (20, 400, 25)]:
        want = []
        for (t, p), g in pdf.groupby(["topic", "partition"]):
            g = g.sort_values("offset")
            ts = [int(x.timestamp() * 1_000_000) for x in g.timestamp]
            offs = list(g.offset)
            b, i = 0, 0
            while i < len(offs):
                j = i + 1
                while j < len(offs) and j - i < size and ts[j] < ts[i] + interval_ms * 1000:
                    j += 1
                want.append((t, p, b, offs[i], offs[j - 1], j - i, ts[i]))
                b, i = b + 1, j
        got = sink_batches(df, size, interval_ms, chunk).withColumn(
            "us", F.unix_micros("opened_at")).drop("opened_at")
        assert sorted(tuple(r) for r in got.collect()) == sorted(want), (size, interval_ms, chunk)
