"""Erasure of users, catching up with a topic, and new topic partitions."""

from __future__ import annotations

import json
import uuid
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tidewater.operators import keyed
from tidewater.plans import keyed_jobs, topic_jobs
from tidewater.sinks.storage import read_current

from . import model


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def attributed(data):
    """Every user_id of a record, or null if the text is not one JSON object."""
    if data is None:
        return []
    try:
        pairs = json.loads(data, object_pairs_hook=lambda p: ("object", p), parse_constant=model._reject_constant)
    except ValueError:
        return None
    if not (isinstance(pairs, tuple) and pairs[0] == "object"):
        return None
    return [v for k, v in pairs[1] if k == "user_id"]


@pytest.mark.parametrize("users", [(1,), (2, 3, 9007199254740993)])
def test_erasure(spark, folder, tmp_path, users):
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/keyed_writes.parquet").select(keyed.WRITE_COLUMNS).collect()]
    named = lambda v: type(v) in (int, float) and v in users or type(v) is str and v in map(str, users)
    gone = {r[1] for r in rows if any(map(named, attributed(r[2]) or []))}
    kept = [r for r in rows if r[1] not in gone]
    log = str(tmp_path)
    for _ in range(2):
        got = keyed_jobs.erase_user_ratings(spark, folder, users, log).select(keyed.WRITE_COLUMNS)
        assert Counter(map(tuple, got.collect())) == Counter(kept)
        review = read_current(spark, f"{log}/review").select(keyed.WRITE_COLUMNS)
        assert Counter(map(tuple, review.collect())) == Counter(r for r in kept if attributed(r[2]) is None)
    assert gone or users != (1,)


def test_erasure_of_odd_records(spark):
    """Made-up records that name user 7 in many ways, or only seem to."""
    yes = ['{"user_id":7}', ' {"user_id":"7"}\n', '{"user_id":7.0}', '{"user_id":7e0}', '{"user_id":1,"user_id":7}',
           '{"user_id":"\\u0037"}', '{"user\\u005fid":7}', '{"user_id":7,"x":' + "9" * 3000 + "}"]
    no = ['{"user_id":"07"}', '{"user_id":"7.0"}', '{"user_id":70}', '{"user_id":7.00000000000001}', '{"a":{"user_id":7}}',
          '{"user_id":[7]}', '{"user_id":null}', "{}", None, '{"user_id":true}']
    unclear = ['{"user_id":7} x', "[7]", "7", "", "{'user_id':7}", '[{"user_id":7}]']
    rows = [(f"{i}", t) for i, t in enumerate(yes + no + unclear)] + [("0", "another write"), ("0", None)]
    df = spark.createDataFrame(rows, "id string, data string")
    remaining, review = keyed.erase_users(df, [7])
    assert sorted(r.data or "" for r in remaining.collect()) == sorted(t or "" for t in no + unclear)
    assert sorted(r.data for r in review.collect()) == sorted(unclear)


@pytest.mark.parametrize("n", [1, 8])
def test_new_partitions(spark, folder, tmp_path, n):
    rows = [r.asDict() for r in topic_jobs.topic_partition_repartition(spark, folder, n, str(tmp_path / "out")).collect()]
    source = {(r.topic, r.partition, r.offset): r for r in
              spark.read.parquet(f"{folder}/rating_messages.parquet").distinct().collect()}
    assert len(rows) == len(source)
    offsets, homes, free = defaultdict(list), defaultdict(set), Counter()
    for r in rows:
        old = source[r["topic"], r["source_partition"], r["source_offset"]]
        assert all(r[c] == old[c] for c in ("timestamp", "timestamp_type", "key", "value"))
        offsets[r["topic"], r["new_partition"]].append(r["new_offset"])
        if r["key"] is None:
            free[r["new_partition"]] += 1
        else:
            homes[r["topic"], bytes(r["key"])].add(r["new_partition"])
    assert all(sorted(own) == list(range(len(own))) for own in offsets.values())
    assert all(len(own) == 1 for own in homes.values()) and {p for _, p in offsets} <= set(range(n))
    average = sum(free.values()) / n
    assert all(average / 2 <= free[p] <= 2 * average for p in range(n))
    last = {}
    for r in sorted(rows, key=lambda r: r["new_offset"]):
        if r["key"] is not None:
            place = r["topic"], r["source_partition"], bytes(r["key"])
            assert last.get(place, -1) < r["source_offset"]
            last[place] = r["source_offset"]


def test_payloads_become_documents(spark, folder, tmp_path):
    rows = {r.id: r.data for r in keyed_jobs.keyed_table_sink(spark, folder).collect()}
    records = {i: model.record(None if data is None else data.encode()) for i, data in rows.items()}
    pick = lambda doc, name, kinds: doc.get(name) if type(doc.get(name)) in kinds else None
    want = {i: (rows[i], pick(doc, "movie", [str]), pick(doc, "user_id", [int]), pick(doc, "rating", [int, float]))
            for i, doc in records.items() if doc is not None}
    got = {r._id: tuple(r)[1:] for r in keyed_jobs.keyed_table_to_collection(spark, folder, str(tmp_path)).collect()}
    assert got == want
    rejects = spark.read.parquet(f"{tmp_path}/rejects").collect()
    assert {r.id: r.data for r in rejects} == {i: d for i, d in rows.items() if records[i] is None}
    # Rejects are stored apart, so that neither part is read for the other.
    assert spark.read.parquet(f"{tmp_path}/parsed/document=false").count() == len(rejects)


@pytest.mark.parametrize("kind", ["documents", "rejects", "none"])
def test_all_payloads_of_one_kind(spark, tmp_path, kind):
    """Made-up writes; a row without an id becomes a document with a new one."""
    rows = [(1, i, "{}" if kind == "documents" else "{", datetime(2026, 3, 2)) for i in ("a", "b", None)]
    writes = spark.createDataFrame(rows, "batch_id long, id string, data string, written_at timestamp")
    (writes.limit(0) if kind == "none" else writes).write.parquet(f"{tmp_path}/in/keyed_writes.parquet")
    found = keyed_jobs.keyed_table_to_collection(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    ids = {r._id for r in found}
    assert len(ids) == len(found) == (3 if kind == "documents" else 0) and None not in ids
    assert spark.read.parquet(f"{tmp_path}/out/rejects").count() == (3 if kind == "rejects" else 0)


def test_repair_of_frequent_texts_and_empty_tables(spark):
    rows = spark.createDataFrame([("a", None), ("b", None), ("c", ""), ("d", "x"), (None, "x")], "id string, data string")
    sent = spark.createDataFrame([("0", None), ("1", "x"), ("2", "x"), ("3", "y"), ("4", "y")], "id string, data string")
    changes = lambda a, b: Counter((r.data, r.change) for r in keyed.repaired(a, b).collect())
    assert changes(rows, sent) == {(None, "none"): 1, (None, "removed"): 1, ("", "removed"): 1, ("x", "none"): 2, ("y", "added"): 2}
    assert changes(rows.limit(0), sent) == {(None, "added"): 1, ("x", "added"): 2, ("y", "added"): 2}
    assert set(changes(rows, sent.limit(0))) == {(None, "removed"), ("", "removed"), ("x", "removed")}
    assert not changes(rows.limit(0), sent.limit(0))


def test_repair_moves_only_texts_that_are_stored_too_often_or_too_seldom(spark, monkeypatch):
    moved, number_rows = [], keyed.number_rows
    monkeypatch.setattr(keyed, "number_rows", lambda df, *args: (moved.append(df.count()), number_rows(df, *args))[1])
    rows = spark.range(1000).selectExpr("concat('r', id) id", "concat('text ', id div 2) data")
    sent = spark.range(1, 1002).selectExpr("concat('m', id) id", "concat('text ', id div 2) data")
    # A message that was read twice counts once.
    found = keyed.repaired(rows, sent.union(sent)).groupBy("data", "change").count().where("change != 'none' or count != 2").collect()
    assert set(map(tuple, found)) == {("text 0", "none", 1), ("text 0", "removed", 1), ("text 500", "added", 2)}
    assert moved == [4]


def test_catch_up_reads_the_topic_once_for_all_batches(spark, tmp_path):
    folder, jobs = str(tmp_path), []
    spark.range(40).selectExpr("'t' topic", "0 partition", "id offset", "encode(string(id), 'UTF-8') value").write.parquet(
        f"{folder}/rating_messages.parquet")
    spark.sql("select 0L batch_id, 'a' id, 'old' data, now() written_at").write.parquet(f"{folder}/keyed_writes.parquet")
    spark.sql("select 'other' job_name, 7L batch_id, 't' topic, 0 partition, 9L end_offset, now() committed_at").write.parquet(
        f"{folder}/stream_commits.parquet")
    for size in (40, 1):
        spark.sparkContext.setJobGroup(f"{folder}-{size}", "catch up")
        rows = keyed_jobs.keyed_table_catch_up(spark, folder, size, f"{folder}/{size}")
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{folder}-{size}")))
        assert rows.where("new").select("batch_id").distinct().count() == 40 // size
    assert jobs[1] < jobs[0] + 20
    # A commit that was cut off does not count.
    keyed_jobs.keyed_table_catch_up(spark, folder, 1, f"{folder}/cut", most_batches=3)
    (tmp_path / "cut" / "commits" / "9.json").write_text(
        '[{"job_name": "topic_to_keyed_table", "batch_id": 9, "topic": "t", "partition": 0, "end_offset": 30}, {"job')
    rows = keyed_jobs.keyed_table_catch_up(spark, folder, 1, f"{folder}/cut").where("new")
    assert sorted(r.batch_id for r in rows.collect()) == list(range(1, 41))
