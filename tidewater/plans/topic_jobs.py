"""Jobs over the rating topic's positions, offsets, times and sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.ids import position_uuid, random_uuid
from tidewater.functions.text import decode_utf8
from tidewater.operators import topic as ops
from tidewater.operators.common import POSITION, distinct_messages
from tidewater.session import new_run_dir
from tidewater.sources.tables import RATING_MESSAGES, read_table

__all__ = [
    "dedupe_reread_positions",
    "topic_source",
    "producer_retry_duplicates",
    "offset_gap_report",
    "partition_offset_summary",
    "partition_skew_report",
    "rate_limited_drain",
    "replay_from_timestamp",
    "assign_row_id",
    "sink_write_batches",
    "topic_log_compaction",
    "topic_partition_repartition",
]


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RATING_MESSAGES)


def dedupe_reread_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Rating messages with rows read twice removed: one row per position."""
    return ops.dedupe_positions(_messages(spark, folder))


def topic_source(spark: SparkSession, folder: str) -> DataFrame:
    """The rating topic from its earliest offset as text with positions."""
    return ops.topic_texts(ops.dedupe_positions(_messages(spark, folder)))


def producer_retry_duplicates(spark: SparkSession, folder: str,
                              within_seconds: int = 60) -> DataFrame:
    """Messages that repeat an earlier message's key and value bytes in the
    same partition within ``within_seconds``, as producer retries do."""
    return ops.producer_retries(_messages(spark, folder), within_seconds)


def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of offsets missing between the records of each partition."""
    return ops.offset_gaps(_messages(spark, folder))


def partition_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: messages, offset and time ranges, tombstones, bytes."""
    return ops.partition_offset_summary(_messages(spark, folder))


def partition_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """How unevenly messages spread over partitions and hours."""
    return ops.partition_skew(_messages(spark, folder))


def rate_limited_drain(spark: SparkSession, folder: str, max_per_partition: int = 500) -> DataFrame:
    """The micro-batch that carries each message when batches take at most
    ``max_per_partition`` records per partition."""
    return ops.rate_limited_batches(_messages(spark, folder), max_per_partition)


def replay_from_timestamp(spark: SparkSession, folder: str,
                          start: str = "2026-03-09 00:00:00") -> DataFrame:
    """Re-read each partition from its first record at or after ``start``
    (a UTC instant)."""
    return ops.replay_from(_messages(spark, folder), start)


def assign_row_id(spark: SparkSession, folder: str, namespace: str | None = None,
                  random_ids: bool = False) -> DataFrame:
    """Every message's payload text paired with a new unique row id.

    Ids derive from the message's position (and ``namespace``, for a topic
    that was recreated and reuses offsets), so a rerun assigns the same ids;
    ``random_ids`` gives random UUIDs instead, which change on every run."""
    msgs = distinct_messages(_messages(spark, folder).select(*POSITION, "value"))
    row_id = (random_uuid() if random_ids else
              position_uuid(F.col("topic"), F.col("partition"), F.col("offset"), namespace))
    return msgs.select(*POSITION, row_id.alias("id"), decode_utf8(F.col("value")).alias("data"))


def windowed_message_rates_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, tombstones and bytes per partition and UTC minute."""
    return ops.windowed_counts(_messages(spark, folder), "minute")


def sink_write_batches(spark: SparkSession, folder: str, size: int = 1000,
                       interval_ms: int = 1000) -> DataFrame:
    """Each partition's messages grouped into sink write batches that close
    at ``size`` records or ``interval_ms`` after the batch opened."""
    from tidewater.operators.batching import sink_batches
    return sink_batches(_messages(spark, folder), size, interval_ms)


def topic_log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The rating topic as a compacted topic keeps it: the latest message of
    each key per partition, without keys whose latest message is a
    tombstone."""
    return ops.compact_by_key(_messages(spark, folder))


def topic_partition_repartition(spark: SparkSession, folder: str, num_partitions: int = 8,
                                out_dir: str | None = None) -> DataFrame:
    """The rating topic rewritten into ``num_partitions`` partitions by message key.

    Every new partition is a folder ``topic=<name>/new_partition=<number>`` under
    ``out_dir``; its rows also tell where each message was before."""
    out_dir = out_dir or new_run_dir(spark, "topic_partition_repartition")
    placed = ops.repartition_by_key(_messages(spark, folder), num_partitions)
    placed.write.partitionBy("topic", "new_partition").parquet(out_dir)
    return spark.read.schema(placed.schema).parquet(out_dir).select(placed.columns)
