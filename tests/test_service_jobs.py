"""The jobs between services, run between folders that hold the connectors' columns."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from tidewater.plans import service_jobs as jobs

KAFKA = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
         "timestampType int")


@pytest.fixture
def places(spark, tmp_path):
    """A topic with made-up ratings, a collection, an empty target, and how to add messages."""
    def add(offset, *values):
        now = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
        rows = [(b"k", v, "t", 0, offset + i, now, 0) for i, v in enumerate(values)]
        spark.createDataFrame(rows, KAFKA).write.mode("append").parquet(f"{tmp_path}/topic")

    add(0, b'{"movie":"A","rating":4,"more":[1]}', b'{"movie":"B"}')
    spark.createDataFrame([("a" * 24, "cook", "Ann"), ("b" * 24, None, "Bo")], "_id string, position string, first_name string") \
        .write.parquet(f"{tmp_path}/people")
    place = lambda name, schema=None: jobs.Endpoint("parquet", {"path": f"{tmp_path}/{name}"}, schema)
    return place("topic", KAFKA), place("people"), place("target"), add


def stored(spark, place):
    return spark.read.parquet(place.options["path"])


def texts(spark, place):
    return Counter(bytes(r.value).decode() for r in stored(spark, place).collect())


def test_topic_to_topic_goes_on_after_a_stop(spark, places, tmp_path):
    topic, _, target, add = places
    jobs.relay_topic(spark, topic, target, f"{tmp_path}/c", True)
    add(2, b"not json")
    jobs.relay_topic(spark, topic, target, f"{tmp_path}/c", True)
    assert texts(spark, target) == Counter(['{"movie":"A","rating":4,"more":[1]}', '{"movie":"B"}', "not json"])


def test_topic_to_keyed_table(spark, places, tmp_path):
    topic, _, target, _ = places
    jobs.load_keyed_table(spark, topic, target, f"{tmp_path}/c", True)
    rows = stored(spark, target).collect()
    assert stored(spark, target).columns == ["id", "data"] and len({r.id for r in rows}) == len(rows) == 2


def test_collection_to_topic_and_collection(spark, places, tmp_path):
    _, people, target, _ = places
    jobs.export_collection(spark, people, target)
    assert {json.loads(t)["_id"]["$oid"][0] for t in texts(spark, target)} == {"a", "b"}
    other = jobs.Endpoint("parquet", {"path": f"{tmp_path}/other"})
    jobs.copy_collection(spark, people, other, limit=1)
    assert stored(spark, other).columns == ["_id", "position"] and stored(spark, other).count() == 1


def test_documents_and_messages_become_one_topic(spark, places, tmp_path):
    topic, people, target, add = places
    for _ in range(2):
        jobs.merge_into_topic(spark, people, topic, target, f"{tmp_path}/c", until_caught_up=True)
    found = texts(spark, target)
    assert found.total() == 4 and sum("first_name" in t for t in found) == 2


def test_connector_options():
    source = jobs.kafka_source("b:9092", "ratings", most_messages=10)
    assert source.format == "kafka" and source.options["maxOffsetsPerTrigger"] == "10"
    assert jobs.kafka_target("b:9092", "sink").options["topic"] == "sink"
    assert jobs.mongo_target("mongodb://h", "sink", "movies").options["convertJson"] == "objectOrArrayOnly"
    assert jobs.mongo_source("mongodb://h", "d", "c").format == "mongodb"
    assert jobs.cassandra_target("flink_sink", "movie_ratings").options["keyspace"] == "flink_sink"
