"""Operators over a topic captured as a table: positions, offsets, times and
payload sizes per partition.

Ordered computations (gaps, ranks, batching) never window over a whole topic
partition: they window over fixed offset chunks of it and carry what crosses
a chunk edge through a small per-chunk table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import byte_length, decode_utf8, is_valid_utf8, utc_floor
from tidewater.operators.common import (OFFSET_CHUNK, POSITION, TOPIC_PARTITION,
                                        bounded_broadcast, chunk_of, distinct_messages)
from tidewater.operators.numbering import number_rows

TOPIC_COLUMNS = ["topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value"]


def dedupe_positions(messages: DataFrame) -> DataFrame:
    """Rows read more than once collapse to one row per topic position; all
    columns unchanged.  Producer retries (same value, new offset) stay."""
    return distinct_messages(messages.select(*TOPIC_COLUMNS))


def topic_texts(messages: DataFrame) -> DataFrame:
    """Each message as text with its position: value decoded as UTF-8 (invalid
    sequences replaced by U+FFFD), plus whether the bytes were valid UTF-8.
    Works on batch and streaming frames alike."""
    return messages.select(
        "topic", "partition", "offset", "timestamp",
        decode_utf8(F.col("value")).alias("text"),
        is_valid_utf8(F.col("value")).alias("valid_utf8"))


def offset_gaps(messages: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Missing offset ranges between records of each partition.

    Inside a chunk, ``lag`` over the sorted offsets finds gaps (copies of a
    position sort next to each other and count as no gap); the gap between
    two chunks comes from a per-chunk min/max table.  One shuffle of the
    three position columns, nothing per whole partition."""
    pos = messages.select(*POSITION).withColumn("chunk", chunk_of(chunk=chunk))
    w = Window.partitionBy("topic", "partition", "chunk").orderBy("offset")
    inner = (pos.withColumn("prev", F.lag("offset").over(w))
             .where(F.col("offset") > F.col("prev") + 1)
             .select("topic", "partition", (F.col("prev") + 1).alias("gap_start"),
                     (F.col("offset") - 1).alias("gap_end")))
    bounds = pos.groupBy("topic", "partition", "chunk").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    wc = Window.partitionBy("topic", "partition").orderBy("chunk")
    edges = (bounds.withColumn("prev", F.lag("hi").over(wc))
             .where(F.col("lo") > F.col("prev") + 1)
             .select("topic", "partition", (F.col("prev") + 1).alias("gap_start"),
                     (F.col("lo") - 1).alias("gap_end")))
    return (inner.unionByName(edges)
            .withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1))


def offset_ranks(positions: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Number the distinct offsets of each partition 1, 2, ... in offset order.

    ``positions`` holds (topic, partition, offset) plus any other columns;
    copies of a position are dropped.  A chunk's rank base is the count of
    offsets in earlier chunks (a running sum over the small per-chunk table);
    the join back is co-partitioned with the chunk window, so the big side
    shuffles once."""
    pos = positions.withColumn("chunk", chunk_of(chunk=chunk))
    w = Window.partitionBy("topic", "partition", "chunk").orderBy("offset")
    local = (pos.withColumn("_prev", F.lag("offset").over(w))
             .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("offset")))
             .withColumn("_local", F.row_number().over(w))
             .drop("_prev"))
    counts = pos.groupBy("topic", "partition", "chunk").agg(
        F.countDistinct("offset").alias("_n"))
    wc = (Window.partitionBy("topic", "partition").orderBy("chunk")
          .rowsBetween(Window.unboundedPreceding, -1))
    bases = counts.select("topic", "partition", "chunk",
                          F.coalesce(F.sum("_n").over(wc), F.lit(0)).alias("_base"))
    return (local.join(bases, ["topic", "partition", "chunk"])
            .withColumn("rank", F.col("_base") + F.col("_local"))
            .drop("_base", "_local", "chunk"))


def count_below(positions: DataFrame, probes: DataFrame, probe_col: str,
                chunk: int = OFFSET_CHUNK) -> DataFrame:
    """For each probe row (topic, partition, <probe_col>, ...), the number of
    distinct positions of its partition with offset below the probe value.

    Probes and positions are sorted together per offset chunk (a probe sorts
    before a position at the same offset), and each chunk adds the count of
    all earlier chunks -- probes may sit in chunks with no positions, so the
    per-chunk table includes their chunks too."""
    extra = [c for c in probes.columns if c not in ("topic", "partition", probe_col)]
    pos = (positions.select(*POSITION).distinct()
           .withColumn("_w", F.lit(1)))
    for c in extra:
        pos = pos.withColumn(c, F.lit(None).cast(probes.schema[c].dataType))
    prb = (probes.select("topic", "partition", F.col(probe_col).alias("offset"), *extra)
           .withColumn("_w", F.lit(0)))
    both = pos.unionByName(prb).withColumn("chunk", chunk_of(chunk=chunk))
    w = (Window.partitionBy("topic", "partition", "chunk").orderBy("offset", "_w")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = (both.withColumn("_local", F.sum("_w").over(w)).where(F.col("_w") == 0))
    counts = both.groupBy("topic", "partition", "chunk").agg(F.sum("_w").alias("_n"))
    wc = (Window.partitionBy("topic", "partition").orderBy("chunk")
          .rowsBetween(Window.unboundedPreceding, -1))
    bases = counts.select("topic", "partition", "chunk",
                          F.coalesce(F.sum("_n").over(wc), F.lit(0)).alias("_base"))
    return (local.join(bases, ["topic", "partition", "chunk"])
            .select("topic", "partition", F.col("offset").alias(probe_col), *extra,
                    (F.col("_base") + F.col("_local")).cast("bigint").alias("below")))


def partition_offset_summary(messages: DataFrame) -> DataFrame:
    """Per partition: count, offset range, time range, tombstones and payload
    bytes.  Only the small per-row facts travel through the dedupe shuffle."""
    facts = distinct_messages(messages.select(
        *POSITION, "timestamp", byte_length(F.col("value")).alias("_len")))
    return facts.groupBy(*TOPIC_PARTITION).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("_len").isNull()).alias("tombstones"),
        F.coalesce(F.sum("_len"), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.coalesce(F.max("_len"), F.lit(0)).cast("bigint").alias("max_value_bytes"))


def partition_skew(messages: DataFrame) -> DataFrame:
    """How evenly messages spread over partitions and hours: count, share of
    all messages, ratio to the topic's mean per partition, and the busiest UTC
    hour (earliest on ties).  Windows run only over aggregated rows."""
    facts = distinct_messages(messages.select(
        *POSITION, utc_floor(F.col("timestamp"), "hour").alias("hour")))
    hourly = facts.groupBy("topic", "partition", "hour").agg(F.count(F.lit(1)).alias("n"))
    wbusy = Window.partitionBy(*TOPIC_PARTITION).orderBy(F.desc("n"), F.asc("hour"))
    per_part = (hourly
                .withColumn("messages", F.sum("n").over(Window.partitionBy(*TOPIC_PARTITION)))
                .withColumn("_rk", F.row_number().over(wbusy))
                .where(F.col("_rk") == 1)
                .select("topic", "partition", "messages",
                        F.col("hour").alias("busiest_hour"),
                        F.col("n").alias("busiest_hour_messages")))
    wt = Window.partitionBy("topic")
    return per_part.select(
        "topic", "partition", "messages",
        (F.col("messages") / F.sum("messages").over(Window.partitionBy())).alias("share"),
        (F.col("messages") / F.avg("messages").over(wt)).alias("ratio_to_mean"),
        "busiest_hour", "busiest_hour_messages")


def rate_limited_batches(messages: DataFrame, max_per_partition: int, keep: Sequence[str] = (),
                         chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Label each message with the micro-batch that carries it when every
    batch takes at most ``max_per_partition`` records per partition, in
    offset order: message k (1-based) goes to batch floor((k-1)/m).  The
    columns ``keep`` stay beside the position."""
    if max_per_partition < 1:
        raise ValueError("max_per_partition must be at least 1")
    ranked = offset_ranks(messages.select(*POSITION, *keep), chunk)
    return ranked.select(*POSITION, *keep, F.floor((F.col("rank") - 1) / F.lit(max_per_partition))
                         .cast("bigint").alias("batch_no"))


def replay_from(messages: DataFrame, start_ts) -> DataFrame:
    """Every message of a partition from the first offset whose broker time is
    at or after ``start_ts`` (later offsets with earlier times included).  A
    text or datetime without a time zone is in UTC."""
    start = datetime.fromisoformat(start_ts) if isinstance(start_ts, str) else start_ts
    start_ts = start if start.tzinfo else start.replace(tzinfo=timezone.utc)
    starts = (messages.where(F.col("timestamp") >= F.lit(start_ts))
              .groupBy(*TOPIC_PARTITION).agg(F.min("offset").alias("_start")))
    # One row per topic partition: a size-checked broadcast keeps the large
    # side from being shuffled onto a handful of partition keys.
    starts = bounded_broadcast(starts)
    picked = (messages.select("topic", "partition", "offset", "timestamp", "value")
              .join(starts, TOPIC_PARTITION)
              .where(F.col("offset") >= F.col("_start")))
    return distinct_messages(picked).select(
        "topic", "partition", "offset", "timestamp",
        decode_utf8(F.col("value")).alias("text"))


def payload_digest(key, value):
    """SHA-256 of a message's key and value bytes (a null key differs from an
    empty one): a fixed 64-character stand-in for the pair."""
    key_part = F.coalesce(F.sha2(key, 256), F.lit("-"))
    return F.sha2(F.concat_ws(":", key_part, F.sha2(value, 256)), 256)


def producer_retries(messages: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Messages repeating an earlier-offset message's key and value bytes in
    the same partition with broker times at most ``within_seconds`` apart.

    Each (partition, key, value) group is cut into time buckets as wide as the
    allowed distance w.  All of a message's own bucket lies within w; of the
    buckets before and after, only the part from t - w and up to t + w does.  So
    the smallest offset near a message is the least of one whole bucket and of
    two running minima, which takes time in proportion to the copies."""
    w_us = int(within_seconds) * 1_000_000
    if w_us <= 0:
        raise ValueError("within_seconds must be positive")
    facts = distinct_messages(messages.where(F.col("value").isNotNull()).select(
        *POSITION, F.unix_micros("timestamp").alias("_ts"),
        payload_digest(F.col("key"), F.col("value")).alias("_g")))
    # A message counts in its own bucket and asks the two beside it.
    bucket = F.expr(f"floor(_ts / {w_us})")
    asked = facts.select(*POSITION, "_ts", "_g", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("_d")).select(
        *POSITION, "_g", "_d", (bucket + F.col("_d")).alias("_bucket"),
        (F.col("_ts") + F.col("_d") * w_us).alias("_at"),
        F.when(F.col("_d") == 0, F.col("offset")).alias("_held"))
    own = Window.partitionBy("topic", "partition", "_g", "_bucket")
    running = (Window.unboundedPreceding, Window.currentRow)
    least = (F.when(F.col("_d") == 0, F.min("_held").over(own))
             .when(F.col("_d") == 1, F.min("_held").over(own.orderBy("_at").rangeBetween(*running)))
             .otherwise(F.min("_held").over(own.orderBy(F.desc("_at")).rangeBetween(*running))))
    return (asked.select(*POSITION, least.alias("_least"))
            .groupBy(*POSITION).agg(F.min("_least").alias("original_offset"))
            .where(F.col("original_offset") < F.col("offset"))
            .select(*POSITION, "original_offset"))


def windowed_counts(messages: DataFrame, unit: str = "minute") -> DataFrame:
    """Messages, tombstones and payload bytes per partition and time window
    of broker time (batch form of the running stream)."""
    facts = distinct_messages(messages.select(
        *POSITION, utc_floor(F.col("timestamp"), unit).alias("window_start"),
        byte_length(F.col("value")).alias("_len")))
    return facts.groupBy("topic", "partition", "window_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_len").isNull()).alias("tombstones"),
        F.coalesce(F.sum("_len"), F.lit(0)).cast("bigint").alias("value_bytes"))


def compact_by_key(messages: DataFrame) -> DataFrame:
    """Log compaction of a keyed topic: per (topic, partition, key) the
    latest message (highest offset), dropped when that latest message is a
    tombstone.  Messages without a key cannot be compacted and are left
    out.  A max over an ordered struct, combined map-side, so a hot key
    costs one partial row per task."""
    latest = (messages.where(F.col("key").isNotNull())
              .groupBy("topic", "partition", "key")
              .agg(F.max(F.struct("offset", "timestamp", "timestamp_type", "value")).alias("_m")))
    return (latest.where(F.col("_m.value").isNotNull())
            .select("topic", "partition", F.col("_m.offset").alias("offset"),
                    F.col("_m.timestamp").alias("timestamp"),
                    F.col("_m.timestamp_type").alias("timestamp_type"),
                    "key", F.col("_m.value").alias("value")))


def repartition_by_key(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Give every message a place among ``num_partitions`` new partitions of its topic.

    A key's hash picks its partition; messages without a key spread by position.
    Offsets follow the source partitions and their offsets, so messages of a key keep
    the order that they had in a source partition.  The offsets are counted over
    sorted pieces, so a partition that one key fills is not bound to one task."""
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    spread = F.when(F.col("key").isNotNull(), F.xxhash64("key")).otherwise(
        F.xxhash64("source_partition", "source_offset"))
    placed = dedupe_positions(messages).select(
        "topic", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        "timestamp", "timestamp_type", "key", "value",
    ).withColumn("new_partition", F.pmod(spread, F.lit(num_partitions)).cast("int"))
    return number_rows(placed, ["topic", "new_partition"], ["source_partition", "source_offset"], "new_offset").select(
        "topic", "source_partition", "source_offset", "new_partition", "new_offset",
        "timestamp", "timestamp_type", "key", "value")
