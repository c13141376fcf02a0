"""Pipelines and sinks: what lands in the target, and the laws of restarts,
reruns and reloads."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
import pytest

from tidewater.plans import keyed_jobs, stream_jobs
from tidewater.session import new_run_dir
from tidewater.sinks.keyed_table import KeyedTable

from . import model


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def decoded(folder):
    return Counter(model.text_of(v) for v in model.messages(folder).value)


def test_create_and_load_twice_changes_nothing(spark, folder):
    root = new_run_dir(spark, "cl-test")
    first = Counter(tuple(r) for r in keyed_jobs.create_and_load(spark, folder, root=root).collect())
    second = Counter(tuple(r) for r in keyed_jobs.create_and_load(spark, folder, root=root).collect())
    assert first == second


def test_compaction_keeps_latest_rows(spark, folder):
    compacted = keyed_jobs.keyed_table_compaction(spark, folder)
    again = Counter(tuple(r) for r in keyed_jobs.keyed_table_sink(spark, folder)
                    .select("batch_id", "id", "data", "written_at").collect())
    assert Counter(tuple(r) for r in compacted.collect()) == again


def test_partition_by_key(spark, folder):
    rows = keyed_jobs.partition_by_key(spark, folder, 5).collect()
    w = pd.read_parquet(f"{folder}/keyed_writes.parquet")
    assert len(rows) == len(w)
    parts = {}
    for r in rows:
        assert 0 <= r.part_no < 5
        assert parts.setdefault(r.id, r.part_no) == r.part_no


def test_windowed_rates_restart_counts_once(spark, folder):
    d = new_run_dir(spark, "rates-test")
    first = Counter(tuple(r) for r in stream_jobs.windowed_message_rates(spark, folder, d, 0).collect())
    again = Counter(tuple(r) for r in stream_jobs.windowed_message_rates(spark, folder, d, 1).collect())
    assert first == again
    assert sum(r[3] for r in first) == len(model.messages(folder))


def test_archive_rerun_is_idempotent(spark, folder):
    d = new_run_dir(spark, "archive-test")
    a = stream_jobs.archive_topic_by_day(spark, folder, d, reruns=0).count()
    b = stream_jobs.archive_topic_by_day(spark, folder, d, reruns=1).count()
    assert a == b == len(model.messages(folder))


def _forget_last_commit(checkpoint_dir: str) -> int:
    """Remove the newest commit record of a streaming checkpoint, as if the
    run had stopped after writing its batch but before committing it."""
    import os
    commits = f"{checkpoint_dir.removeprefix('file:')}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    return last


def test_running_rates_equal_batch_rates(spark, folder):
    from tidewater.plans import topic_jobs
    stream = Counter(tuple(r) for r in stream_jobs.windowed_message_rates(spark, folder).collect())
    batch = Counter(tuple(r) for r in topic_jobs.windowed_message_rates_batch(spark, folder)
                    .select("topic", "partition", "window_start", "messages", "tombstones",
                            "value_bytes").collect())
    assert stream == batch


def test_continuous_rates_then_stop(spark, sf0001):
    from tidewater.streaming.rates import read_totals
    out = new_run_dir(spark, "continuous-rates")
    q = stream_jobs.windowed_message_rates(spark, sf0001, out, until_caught_up=False)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    totals = read_totals(spark, f"{out}/totals", stream_jobs.RATE_SCHEMA,
                         ["topic", "partition", "window_start"]).collect()
    assert sum(r.messages for r in totals) == len(model.messages(sf0001))


def test_compacting_twice_changes_nothing(spark, sf0001):
    from tidewater.sources.tables import read_table
    kt = KeyedTable(spark, new_run_dir(spark, "compact-twice"), "flink_sink",
                    "movie_ratings").create_if_absent()
    kt.load(read_table(spark, sf0001, "keyed_writes").select("id", "data", "batch_id",
                                                             "written_at"), 0)
    before = Counter(tuple(r) for r in kt.rows().collect())
    first = kt.compact()
    once = Counter(tuple(r) for r in kt.log().drop("load").collect())
    second = kt.compact()
    assert first != second
    assert Counter(tuple(r) for r in kt.log().drop("load").collect()) == once
    assert Counter(tuple(r) for r in kt.rows().collect()) == before


def test_as_of_batch_laws(spark, folder):
    top = int(pd.read_parquet(f"{folder}/keyed_writes.parquet").batch_id.max())
    ids = [{r.id for r in keyed_jobs.keyed_table_as_of_batch(spark, folder, b).collect()}
           for b in (2, 9, top)]
    assert ids[0] <= ids[1] <= ids[2]
    current = Counter(tuple(r) for r in keyed_jobs.keyed_table_sink(spark, folder).collect())
    assert Counter(tuple(r) for r in
                   keyed_jobs.keyed_table_as_of_batch(spark, folder, top).collect()) == current


def test_archive_longer_input_adds_only_new_positions(spark, sf0001):
    from tidewater.sources.tables import read_table
    part = new_run_dir(spark, "archive-part")
    msgs = read_table(spark, sf0001, "rating_messages")
    msgs.where("offset % 2 = 0").write.parquet(f"{part}/rating_messages.parquet")
    out = new_run_dir(spark, "archive-grow")
    stream_jobs.archive_topic_by_day(spark, part, out, reruns=0).count()
    full = stream_jobs.archive_topic_by_day(spark, sf0001, out, reruns=0)
    rows = full.select("topic", "partition", "offset").collect()
    assert len(rows) == len(set(rows)) == len(model.messages(sf0001))
