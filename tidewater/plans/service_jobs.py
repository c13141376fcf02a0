"""The pipelines between live services: Kafka topics, MongoDB collections and
Cassandra tables, each through its Spark connector.

An endpoint names a Spark data source and its options, so the same job also runs
between folders of files with the same columns.  Streams start at the earliest
offset, keep their progress in ``checkpoint`` and go on from there after a stop.
A batch that is written again after a failure may repeat messages in a topic; in a
keyed table it replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.ids import position_uuid
from tidewater.functions.json import RECORD
from tidewater.functions.text import decode_utf8
from tidewater.operators.common import POSITION
from tidewater.operators.documents import render_documents
from tidewater.plans.pipelines import SNAPSHOT_LIMIT, check_documents, message_documents, start_stream
from tidewater.sinks.collection import mongo_writer_options
from tidewater.sinks.keyed_table import cassandra_writer_options
from tidewater.sinks.topic import kafka_reader_options, kafka_writer_options
from tidewater.sources.collection import collection_scan, limit_scan, mongo_reader_options
from tidewater.sources.topic import from_kafka_rows
from tidewater.streaming import relay


class Endpoint(NamedTuple):
    """A Spark data source; streams of files also need their schema."""

    format: str
    options: dict[str, str]
    schema: T.StructType | str | None = None


def kafka_source(servers: str, topic: str, group_id: str | None = None,
                 most_messages: int = 1_000_000) -> Endpoint:
    """A topic to read.  A backlog is read in batches of at most ``most_messages``, and
    progress is recorded after each."""
    return Endpoint("kafka", kafka_reader_options(servers, topic, group_id) | {"maxOffsetsPerTrigger": str(most_messages)})


def kafka_target(servers: str, topic: str) -> Endpoint:
    return Endpoint("kafka", kafka_writer_options(servers, topic))


def mongo_source(uri: str, database: str, collection: str) -> Endpoint:
    return Endpoint("mongodb", mongo_reader_options(uri, database, collection))


def mongo_target(uri: str, database: str, collection: str) -> Endpoint:
    """A collection to insert into.  Ids written as ``{"$oid": ...}`` become ObjectIds,
    and fields that a document lacks stay absent."""
    return Endpoint("mongodb", mongo_writer_options(uri, database, collection)
                    | {"convertJson": "objectOrArrayOnly", "ignoreNullValues": "true"})


def cassandra_target(keyspace: str, table: str) -> Endpoint:
    return Endpoint("org.apache.spark.sql.cassandra", cassandra_writer_options(keyspace, table))


def _append(rows: DataFrame, target: Endpoint) -> None:
    rows.write.format(target.format).options(**target.options).mode("append").save()


def _messages(spark: SparkSession, source: Endpoint) -> DataFrame:
    reader = spark.readStream.format(source.format).options(**source.options)
    return from_kafka_rows((reader.schema(source.schema) if source.schema else reader).load())


def _object_id() -> Column:
    return F.format_string('{"$oid":"%s"}', F.col("_id")).alias("_id")


def _values(texts: DataFrame) -> DataFrame:
    return texts.select(F.encode("value", "UTF-8").alias("value"))


def _stream(messages: DataFrame, shape: Callable[[DataFrame], DataFrame], target: Endpoint, checkpoint: str,
            until_caught_up: bool):
    return start_stream(messages, lambda batch, _: _append(shape(batch), target), checkpoint, until_caught_up)


def relay_topic(spark: SparkSession, source: Endpoint, target: Endpoint, checkpoint: str, until_caught_up: bool = False):
    """Every message of a topic to another one, text unchanged, without key."""
    return _stream(_messages(spark, source), lambda batch: _values(batch.select(decode_utf8(F.col("value")).alias("value"))),
                   target, checkpoint, until_caught_up)


def load_keyed_table(spark: SparkSession, source: Endpoint, target: Endpoint, checkpoint: str,
                     until_caught_up: bool = False):
    """Every message's text into a keyed table (id, data), under an id made from its position."""
    return _stream(_messages(spark, source), lambda batch: batch.select(
        position_uuid(*map(F.col, POSITION)).alias("id"), decode_utf8(F.col("value")).alias("data")),
        target, checkpoint, until_caught_up)


def load_collection(spark: SparkSession, source: Endpoint, target: Endpoint, checkpoint: str,
                    until_caught_up: bool = False):
    """Every rating message into a collection, with its whole record as ``doc``.  A payload
    that is no JSON object fails the job before its batch is written."""
    def write(batch: DataFrame, _: int) -> None:
        docs = message_documents(batch).persist()
        try:
            check_documents(docs)
            _append(docs.drop(*POSITION, RECORD).withColumn("_id", _object_id()), target)
        finally:
            docs.unpersist()

    return start_stream(_messages(spark, source), write, checkpoint, until_caught_up)


def _documents(spark: SparkSession, source: Endpoint, fields: Sequence[str], limit: int | None) -> DataFrame:
    docs = spark.read.format(source.format).options(**source.options).load()
    return limit_scan(collection_scan(docs, ["_id", *fields]), limit)


def export_collection(spark: SparkSession, source: Endpoint, target: Endpoint, fields: Sequence[str] = ("position",),
                      limit: int | None = SNAPSHOT_LIMIT) -> None:
    """``_id`` and ``fields`` of at most ``limit`` documents to a topic, as JSON."""
    _append(_values(render_documents(_documents(spark, source, fields, limit), list(fields))), target)


def copy_collection(spark: SparkSession, source: Endpoint, target: Endpoint, fields: Sequence[str] = ("position",),
                    limit: int | None = SNAPSHOT_LIMIT) -> None:
    """``_id`` and ``fields`` of at most ``limit`` documents to another collection."""
    _append(_documents(spark, source, fields, limit).withColumn("_id", _object_id()), target)


def merge_into_topic(spark: SparkSession, documents: Endpoint, source: Endpoint, target: Endpoint, checkpoint: str,
                     fields: Sequence[str] = ("first_name",), limit: int | None = SNAPSHOT_LIMIT,
                     until_caught_up: bool = False):
    """Documents as JSON and all messages of a topic to another topic, as one stream.
    The documents are read once and kept beside the checkpoint, so a restart adds none."""
    staged = f"{checkpoint.rstrip('/')}-documents"
    relay.stage_snapshot_once(_values(render_documents(_documents(spark, documents, fields, limit), list(fields))), staged)
    both = spark.readStream.schema("value binary").parquet(staged).union(_messages(spark, source).select("value"))
    return _stream(both, lambda batch: _values(batch.select(decode_utf8(F.col("value")).alias("value"))),
                   target, checkpoint, until_caught_up)
