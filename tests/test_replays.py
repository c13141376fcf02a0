"""Rows that a target holds survive streams, replays and compaction, and a message
read again in a later batch counts once."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tidewater.operators import topic
from tidewater.operators.documents import render_documents
from tidewater.operators.records import project
from tidewater.session import new_run_dir
from tidewater.sinks import keyed_table
from tidewater.sinks.keyed_table import KeyedTable, check_name

MESSAGE = "topic string, partition int, offset long, timestamp timestamp, timestamp_type int, key binary, value binary"


def add_messages(spark, folder, offsets, values=None):
    rows = [("t", 0, o, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), 0, None,
             (values or {}).get(o, f'{{"movie":"m{o}"}}').encode()) for o in offsets]
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(f"{folder}/rating_messages.parquet")


def forget_last_commit(checkpoint):
    """As after a crash between a batch's write and its commit."""
    commits = f"{checkpoint.removeprefix('file:')}/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


def one_row(spark, i):
    return spark.createDataFrame([(i, i)], "id string, data string")


def test_load_during_compaction_is_kept(spark, monkeypatch):
    root, replace, folder = new_run_dir(spark, "busy"), keyed_table.replace_table, KeyedTable._folder
    table, other = (KeyedTable(spark, root, "n", "t").create_if_absent() for _ in range(2))
    table.load(one_row(spark, "a"), 0)
    # One load ends just before the content is replaced.
    monkeypatch.setattr(keyed_table, "replace_table", lambda *args, **named: (
        other.load(one_row(spark, "b"), 1), replace(*args, **named))[1])
    table.compact()
    monkeypatch.undo()
    # Another begins before that and ends later.
    waiting = [table]
    monkeypatch.setattr(other, "_folder", lambda: (folder(other), waiting and waiting.pop().compact())[0])
    other.load(one_row(spark, "c"), 2)
    assert {r.id for r in table.rows().collect()} == {"a", "b", "c"}


def test_batch_that_failed_before_a_compaction_is_not_lost(spark):
    root = new_run_dir(spark, "failed-batch")
    table = KeyedTable(spark, root, "n", "t").create_if_absent()
    with pytest.raises(Exception, match="lost"):
        table.load_batch(one_row(spark, "a").selectExpr("id", "raise_error('lost') data"), 0, f"{root}/progress")
    table.load(one_row(spark, "b"), table.next_load_no())
    table.compact()
    table.load_batch(one_row(spark, "a"), 0, f"{root}/progress")
    assert {r.id for r in table.rows().collect()} == {"a", "b"}


def test_json_strings_with_line_separators(spark):
    # Invented values with characters that some patterns take for line ends.
    value = '{"movie":"a\u2028b\u0085c","rating":4.5,"x":1}'
    rows = spark.createDataFrame([("t", 0, 1, value.encode())], "topic string, partition int, offset long, value binary")
    found = json.loads(project(rows, ["movie", "rating"]).first().projected)
    assert found == {"movie": "a\u2028b\u0085c", "rating": 4.5}


def test_extra_that_is_no_object_stays_out(spark):
    docs = spark.createDataFrame([("a" * 24, 30, '{"a":1} junk'), ("b" * 24, 30, '{"a":1}')], "_id string, age int, extra string")
    assert [r.value for r in render_documents(docs, ["age"]).orderBy("_id").collect()] == [
        '{"_id":{"$oid":"%s"},"age":30}' % ("a" * 24), '{"_id":{"$oid":"%s"},"age":30,"a":1}' % ("b" * 24)]


def test_names_end_where_they_end():
    with pytest.raises(ValueError):
        check_name("ratings\n")


def test_replay_start_is_an_instant_in_any_session_zone(spark, sf0001):
    messages = spark.read.parquet(f"{sf0001}/rating_messages.parquet")
    zone, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append(topic.replay_from(messages, "2026-03-09 00:00:00").count())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1] > 0


def test_many_copies_of_one_payload(spark):
    n = 80_000
    rows = spark.range(n).selectExpr(
        "'t' topic", "0 partition", "id offset", f"timestamp_micros(id * {200_000_000 // n}) timestamp",
        "cast(null as binary) key", "cast('same' as binary) value")
    found = topic.producer_retries(rows).selectExpr("count(*)", "max(offset - original_offset)").first()
    assert tuple(found) == (n - 1, n * 60 // 200)
