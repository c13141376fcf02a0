"""A topic written as a folder: one Parquet row per message value.

Appends go into their own sub-folder per write (``write=<id>``), so a write
that is retried with the same id replaces only its own files, and a stream's
micro-batch uses its batch id as the write id."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["key", "value"]


def to_messages(texts: DataFrame, value: str = "value") -> DataFrame:
    """Texts as message rows: value as UTF-8 bytes, no key."""
    return texts.select(F.lit(None).cast("binary").alias("key"),
                        F.encode(F.col(value), "UTF-8").alias("value"))


def append_to_topic(messages: DataFrame, topic_dir: str, write_id: str | None = None) -> str:
    """Append (key, value) rows to the topic folder; returns the write id.

    At least once: writing the same rows under a new id duplicates them,
    under the same id replaces that write."""
    write_id = write_id or uuid.uuid4().hex
    (messages.select(*MESSAGE_COLUMNS).write.mode("overwrite")
     .parquet(f"{topic_dir.rstrip('/')}/write={write_id}"))
    return write_id


def read_topic(spark: SparkSession, topic_dir: str) -> DataFrame:
    """All messages of a topic folder as (value STRING, key BINARY)."""
    df = spark.read.option("basePath", topic_dir).parquet(f"{topic_dir.rstrip('/')}/write=*")
    return df.select(F.decode(F.col("value"), "UTF-8").alias("value"), F.col("key"))


def kafka_writer_options(bootstrap_servers: str, topic: str) -> dict:
    """Options for writing the same rows to a Kafka topic with Spark's Kafka
    sink (``df.write.format("kafka").options(**opts)``) where the connector
    is installed; Kafka's producer delivers at least once."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def kafka_reader_options(bootstrap_servers: str, topic: str, group_id: str | None = None) -> dict:
    """Options for reading a Kafka topic from its earliest offsets with
    Spark's Kafka source; the consumer group is optional and changes no row."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": "earliest"}
    if group_id:
        opts["kafka.group.id"] = group_id
    return opts


def write_kafka(texts: DataFrame, bootstrap_servers: str, topic: str,
                value: str = "value") -> None:
    """Append texts to a Kafka topic as values without keys (needs Spark's
    Kafka connector on the classpath; delivery is at least once)."""
    (texts.select(F.col(value).cast("binary").alias("value")).write.format("kafka")
     .options(**kafka_writer_options(bootstrap_servers, topic)).save())
