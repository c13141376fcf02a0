"""Topic jobs that decode text or follow commit logs, checked against
pandas models; and the laws of the ordering operators."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from tidewater.plans import  stream_jobs, topic_jobs

from . import model


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_topic_source_texts(spark, folder):
    rows = topic_jobs.topic_source(spark, folder).collect()
    msgs = model.messages(folder)
    assert len(rows) == len(msgs)
    want = {(m.topic, m.partition, m.offset): m.value for m in msgs.itertuples()}
    for r in rows:
        v = want[(r.topic, r.partition, r.offset)]
        assert r.text == model.text_of(v)
        if v is None:
            assert r.valid_utf8 is None
        else:
            try:
                bytes(v).decode("utf-8")
                ok = True
            except UnicodeDecodeError:
                ok = False
            assert r.valid_utf8 == ok
            if ok:
                assert r.text.encode("utf-8") == bytes(v)


def test_assign_row_id_unique(spark, folder):
    df = topic_jobs.assign_row_id(spark, folder)
    rows = df.collect()
    assert len(rows) == len(model.messages(folder))
    ids = [r.id for r in rows]
    assert len(set(ids)) == len(ids)
    assert all(len(i) == 36 and i == i.lower() and i.count("-") == 4 for i in ids)


def test_replay_from_timestamp(spark, folder):
    start = "2026-03-09 00:00:00"
    got = {(r.topic, r.partition, r.offset) for r in
           topic_jobs.replay_from_timestamp(spark, folder, start).collect()}
    msgs = model.messages(folder)
    t = pd.Timestamp(start, tz="UTC")
    want = set()
    for p, g in msgs.groupby("partition"):
        after = g[g.timestamp >= t]
        if len(after):
            s = after.offset.min()
            want |= {(r.topic, r.partition, r.offset) for r in g[g.offset >= s].itertuples()}
    assert got == want


def test_shape_rates_by_hour(spark, folder):
    msgs = model.messages(folder)
    want = Counter()
    from .model import classify_bytes
    for r in msgs.itertuples():
        s, shape = classify_bytes(r.value)
        want[(r.timestamp.floor("h").tz_localize(None).to_pydatetime(), s, shape)] += 1
    got = Counter({(r.window_start, r.status, r.shape): r.messages
                   for r in stream_jobs.shape_rates_by_hour(spark, folder).collect()})
    assert got == want


def test_rate_limited_drain_laws(spark, folder):
    rows = topic_jobs.rate_limited_drain(spark, folder, 7).collect()
    per = Counter((r.partition, r.batch_no) for r in rows)
    assert max(per.values()) <= 7
    by_part = {}
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        prev = by_part.get(r.partition, -1)
        assert r.batch_no >= prev
        by_part[r.partition] = r.batch_no


def test_chunked_ordering_matches_single_chunk(spark, folder):
    from tidewater.operators import topic as ops
    from tidewater.sources.tables import read_table
    msgs = read_table(spark, folder, "rating_messages")
    small = Counter(tuple(r) for r in ops.offset_ranks(msgs.select("topic", "partition", "offset"),
                                                        chunk=64).collect())
    big = Counter(tuple(r) for r in ops.offset_ranks(msgs.select("topic", "partition", "offset"))
                  .collect())
    assert small == big
    g_small = Counter(tuple(r) for r in ops.offset_gaps(msgs, chunk=50).collect())
    g_big = Counter(tuple(r) for r in ops.offset_gaps(msgs).collect())
    assert g_small == g_big


def _topic_rows(spark, rows):
    import datetime as dt
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    data = [("t", p, o, base + dt.timedelta(seconds=s), 0, k, v) for p, o, s, k, v in rows]
    return spark.createDataFrame(
        data, "topic string, partition int, offset long, timestamp timestamp, "
              "timestamp_type int, key binary, value binary")


def test_producer_retries_small_cases(spark):
    from tidewater.operators.topic import producer_retries
    rows = [
        (0, 1, 100, None, b"a"), (0, 2, 130, None, b"a"),      # retry of 1
        (0, 3, 95, None, b"a"),                                 # earlier time, later offset
        (0, 4, 300, None, b"a"),                                # too far from all
        (0, 5, 100, b"", b"a"),                                 # empty key differs from null
        (0, 6, 160, None, b"a"), (0, 6, 160, None, b"a"),       # read twice, retry of 2
        (1, 7, 100, None, b"a"),                                # other partition
        (0, 8, 100, None, None), (0, 9, 100, None, None),       # tombstones never retry
    ]
    got = {(r.partition, r.offset): r.original_offset
           for r in producer_retries(_topic_rows(spark, rows), 30).collect()}
    assert got == {(0, 2): 1, (0, 3): 1, (0, 6): 2}


def test_count_below_across_chunks(spark):
    from tidewater.operators.topic import count_below
    offsets = [0, 1, 2, 5, 9, 10, 11, 30, 31, 64]
    pos = spark.createDataFrame([("t", 0, o) for o in offsets + [5, 9]],
                                "topic string, partition int, offset long")
    probes = spark.createDataFrame([("t", 0, x, x) for x in (0, 3, 9, 12, 40, 64, 100)] +
                                   [("t", 1, 5, 5)],
                                   "topic string, partition int, x long, tag long")
    got = {(r.partition, r.tag): r.below for r in count_below(pos, probes, "x", chunk=4).collect()}
    want = {(0, x): sum(o < x for o in offsets) for x in (0, 3, 9, 12, 40, 64, 100)}
    want[(1, 5)] = 0
    assert got == want


def test_row_ids_stable_namespaced_or_random(spark, sf0001):
    a = {(r.offset, r.partition): r.id for r in topic_jobs.assign_row_id(spark, sf0001).collect()}
    b = {(r.offset, r.partition): r.id for r in topic_jobs.assign_row_id(spark, sf0001).collect()}
    assert a == b
    c = {(r.offset, r.partition): r.id
         for r in topic_jobs.assign_row_id(spark, sf0001, namespace="topic-v2").collect()}
    assert not set(a.values()) & set(c.values())
    rnd = [r.id for r in topic_jobs.assign_row_id(spark, sf0001, random_ids=True).collect()]
    assert len(set(rnd)) == len(rnd) == len(a)
