"""Running aggregates of the rating topic and batch jobs that write the
topic's messages out: archive by day, and the typed table with its
quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import json as J
from tidewater.functions.text import byte_length, utc_date, utc_floor
from tidewater.operators.common import POSITION
from tidewater.operators.records import typed_ratings
from tidewater.plans.pipelines import rating_stream
from tidewater.session import new_run_dir
from tidewater.sources.tables import RATING_MESSAGES, read_table
from tidewater.streaming import rates, relay

__all__ = [
    "windowed_message_rates",
    "shape_rates_by_hour",
    "archive_topic_by_day",
    "quarantine_bad_messages",
]

RATE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("messages", T.LongType()),
    T.StructField("tombstones", T.LongType()), T.StructField("value_bytes", T.LongType())])

SHAPE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("shape", T.StringType()), T.StructField("messages", T.LongType())])


def _minute_counts(batch: DataFrame) -> DataFrame:
    facts = batch.select(
        "topic", "partition", utc_floor(F.col("timestamp"), "minute").alias("window_start"),
        byte_length(F.col("value")).alias("_len"))
    return facts.groupBy("topic", "partition", "window_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_len").isNull()).alias("tombstones"),
        F.coalesce(F.sum("_len"), F.lit(0)).cast("bigint").alias("value_bytes"))


def windowed_message_rates(spark: SparkSession, folder: str, out_dir: str | None = None,
                           restarts: int = 1, until_caught_up: bool = True) -> DataFrame:
    """Messages, tombstones and payload bytes per partition and one-minute
    window of broker time, kept as a running stream (no message dropped as
    late; restarts do not double count).  Without ``until_caught_up`` the
    running query is returned; ``streaming.rates.read_totals`` reads the
    current totals at any time."""
    out_dir = out_dir or new_run_dir(spark, "windowed_message_rates")
    for _ in range(1 + restarts if until_caught_up else 1):
        q = rates.run_accumulator(rating_stream(spark, folder), f"{out_dir}/totals",
                                  f"{out_dir}/_checkpoint",
                                  ["topic", "partition", "window_start"],
                                  ["messages", "tombstones", "value_bytes"], _minute_counts,
                                  until_caught_up)
    if not until_caught_up:
        return q
    return rates.read_totals(spark, f"{out_dir}/totals", RATE_SCHEMA,
                             ["topic", "partition", "window_start"])


def _hourly_shapes(batch: DataFrame) -> DataFrame:
    msgs = batch.select(*POSITION, "timestamp", "value")
    classified = J.classify_ratings(msgs)
    return (classified.groupBy(utc_floor(F.col("timestamp"), "hour").alias("window_start"),
                               "status", "shape")
            .agg(F.count(F.lit(1)).alias("messages")))


def shape_rates_by_hour(spark: SparkSession, folder: str, out_dir: str | None = None,
                        restarts: int = 1, until_caught_up: bool = True) -> DataFrame:
    """Messages per UTC hour, status and shape, as a running stream."""
    out_dir = out_dir or new_run_dir(spark, "shape_rates_by_hour")
    for _ in range(1 + restarts if until_caught_up else 1):
        q = rates.run_accumulator(rating_stream(spark, folder), f"{out_dir}/totals",
                                  f"{out_dir}/_checkpoint", ["window_start", "status", "shape"],
                                  ["messages"], _hourly_shapes, until_caught_up)
    if not until_caught_up:
        return q
    return rates.read_totals(spark, f"{out_dir}/totals", SHAPE_SCHEMA,
                             ["window_start", "status", "shape"])


def archive_topic_by_day(spark: SparkSession, folder: str, out_dir: str | None = None,
                         reruns: int = 0) -> DataFrame:
    """Archive every rating message once into a folder partitioned by UTC
    day of broker time.  Each run replaces exactly the days it writes
    (dynamic partition overwrite), so a rerun never duplicates."""
    out_dir = out_dir or new_run_dir(spark, "archive")
    msgs = (read_table(spark, folder, RATING_MESSAGES).distinct()
            .withColumn("day", utc_date(F.col("timestamp"))))
    for _ in range(1 + reruns):
        # Cluster rows of a day together, but by (day, partition, offset
        # chunk), so no task receives a whole day.
        (msgs.repartition("day", "partition", F.expr("offset div 1048576"))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day")
         .parquet(out_dir))
    return spark.read.parquet(out_dir).select(
        "day", "topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value")


def quarantine_bad_messages(spark: SparkSession, folder: str,
                            out_dir: str | None = None) -> DataFrame:
    """Route usable messages to the typed ratings table and every other
    message to a quarantine with its status and original bytes; never
    fails on a bad message.  Returns the quarantine."""
    out_dir = out_dir or new_run_dir(spark, "quarantine")
    msgs = read_table(spark, folder, RATING_MESSAGES).select(*POSITION, "timestamp", "value")
    classified = J.classify_ratings(msgs.distinct())
    # Classify once: the written table feeds both outputs.
    classified.write.mode("overwrite").parquet(f"{out_dir}/_classified")
    done = spark.read.parquet(f"{out_dir}/_classified")
    typed_ratings(done.where(F.col("status") == "ok"), deduplicated=True) \
        .write.mode("overwrite").parquet(f"{out_dir}/ratings")
    (done.where(F.col("status") != "ok")
     .select(*POSITION, "timestamp", "status", F.col("value").alias("raw"))
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    return spark.read.parquet(f"{out_dir}/quarantine")
