"""Jobs over the keyed table flink_sink.movie_ratings and its write log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.functions.ids import position_uuid
from tidewater.functions.text import decode_utf8
from tidewater.operators import keyed as ops
from tidewater.operators.commits import committed_messages, latest_positions
from tidewater.operators.common import OFFSET_CHUNK, POSITION, TOPIC_PARTITION, bounded_broadcast
from tidewater.operators.topic import rate_limited_batches
from tidewater.session import new_run_dir
from tidewater.sinks import collection
from tidewater.sinks.keyed_table import KeyedTable
from tidewater.sinks.storage import path_exists, read_current, replace_table, write_in_two, write_json
from tidewater.sources.tables import (COMMIT_SCHEMA, KEYED_WRITES, RATING_MESSAGES, STREAM_COMMITS,
                                      read_table)

__all__ = [
    "keyed_table_sink",
    "keyed_table_as_of_batch",
    "keyed_write_repeats",
    "partition_by_key",
    "create_and_load",
    "keyed_table_compaction",
    "erase_user_ratings",
    "keyed_table_catch_up",
    "keyed_table_to_collection",
    "keyed_table_repair",
]

NAMESPACE = "flink_sink"
TABLE = "movie_ratings"


def _writes(spark, folder):
    return read_table(spark, folder, KEYED_WRITES)


def keyed_table_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table's current rows resolved from its write log."""
    return ops.latest_writes(_writes(spark, folder))


def keyed_table_as_of_batch(spark: SparkSession, folder: str, batch_id: int = 9) -> DataFrame:
    """The keyed table as it stood after micro-batch ``batch_id``."""
    return ops.as_of_batch(_writes(spark, folder), batch_id)


def keyed_write_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Ids written more than once: replays versus changed payloads."""
    return ops.repeated_ids(_writes(spark, folder))


def partition_by_key(spark: SparkSession, folder: str, num_partitions: int = 8) -> DataFrame:
    """Writes hash-partitioned by id, each labelled with its partition."""
    return ops.partition_by_id(_writes(spark, folder), num_partitions)


def create_and_load(spark: SparkSession, folder: str, root: str | None = None,
                    namespace: str = NAMESPACE, table: str = TABLE) -> DataFrame:
    """Create namespace and keyed table when absent, load the write log's
    (id, data) rows in batch then time order, and return the table's rows.

    ``root`` is the folder holding namespaces (a fresh folder in the work
    area when None)."""
    root = root or new_run_dir(spark, "keyed")
    kt = KeyedTable(spark, root, namespace, table).create_if_absent(replication=1)
    kt.load(_writes(spark, folder).select("id", "data", "batch_id", "written_at"),
            kt.next_load_no())
    return kt.rows().select("id", "data")


def keyed_table_compaction(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Copy the write log into a keyed table, replace its content by the latest
    write of each id, and return that content."""
    root = root or new_run_dir(spark, "compact")
    kt = KeyedTable(spark, root, NAMESPACE, TABLE).create_if_absent()
    kt.load(_writes(spark, folder).select("id", "data", "batch_id", "written_at"), 0)
    kt.compact()
    return kt.log().select("batch_id", "id", "data", "written_at")


def erase_user_ratings(spark: SparkSession, folder: str, users=(1,), log_dir: str | None = None) -> DataFrame:
    """The write log without any rating of ``users``, older versions included.

    ``log_dir`` holds the table's own log, which starts as a copy of the stored one
    and is replaced at once; writes that name no user for certain are listed in its
    sub-folder ``review``."""
    log_dir = log_dir or new_run_dir(spark, "erase_user_ratings")
    known = path_exists(spark, f"{log_dir}/_current")
    log = read_current(spark, log_dir) if known else _writes(spark, folder)
    remaining, review = ops.erase_users(log, list(users))
    replace_table(review, f"{log_dir}/review")
    replace_table(remaining, log_dir)
    return read_current(spark, log_dir)


def keyed_table_catch_up(spark: SparkSession, folder: str, max_per_partition: int = 500, root: str | None = None,
                         job_name: str = "topic_to_keyed_table", most_batches: int | None = None) -> DataFrame:
    """Load the messages that a stopped job has left, in batches of at most
    ``max_per_partition`` messages for each topic partition.

    The job goes on where its commit log ends.  One pass over the topic writes the rows of
    all batches aside; batch by batch, they then become part of the table, and the batch
    commits its own end offsets.  Under ``root`` lie the table, which starts with
    the rows stored before, and the new commits; a run with the same ``root`` goes on
    after the last committed batch.  A batch that was stored but not committed is
    written again in the same place with the same ids.  ``most_batches`` stops early.
    Returns (id, data, batch_id, new) of the table's rows."""
    root = root or new_run_dir(spark, "keyed_table_catch_up")
    table = KeyedTable(spark, root, NAMESPACE, TABLE).create_if_absent()
    before, messages = _writes(spark, folder), read_table(spark, folder, RATING_MESSAGES)
    if not table.has_load(0):
        table.load(before, 0)
    newest = before.agg(F.max("batch_id")).first()[0]

    # Where each partition goes on, and which batch takes each message.
    commits, log = read_table(spark, folder, STREAM_COMMITS).select(COMMIT_SCHEMA.names), f"{root}/commits"
    # A commit that was cut off while it was written does not count.
    done = (spark.read.schema(COMMIT_SCHEMA).json(log, mode="DROPMALFORMED") if path_exists(spark, log)
            else commits.limit(0))
    positions = latest_positions(commits.union(done).where(F.col("job_name") == job_name))
    last = done.agg(F.max("batch_id")).first()[0]
    if last is None:
        last = max(x for x in (positions.agg(F.max("batch_id")).first()[0], newest, -1) if x is not None)
    left = (messages.select(*POSITION, "value")
            .join(bounded_broadcast(positions.select(*TOPIC_PARTITION, "end_offset")), TOPIC_PARTITION, "left")
            .where(F.col("offset") >= F.coalesce("end_offset", F.lit(0))))
    # Smaller chunks than for positions alone, since each is sorted with its payloads.
    batches = (rate_limited_batches(left, max_per_partition, ["value"], OFFSET_CHUNK // 8)
               .withColumn("batch_id", F.col("batch_no") + last + 1))
    if most_batches is not None:
        batches = batches.where(F.col("batch_id") <= last + most_batches)
    prepared = table.prepare_loads(batches.select(
        position_uuid(*map(F.col, POSITION)).alias("id"), decode_utf8(F.col("value")).alias("data"), "batch_id"),
        F.col("batch_id") + 1)

    ends = batches.groupBy("batch_id", *TOPIC_PARTITION).agg((F.max("offset") + 1).alias("end_offset"))
    for batch in (ends.groupBy("batch_id").agg(F.collect_list(F.struct(*TOPIC_PARTITION, "end_offset")).alias("ends"))
                  .orderBy("batch_id").toLocalIterator()):
        table.load_prepared(prepared, batch.batch_id + 1)
        commit = {"job_name": job_name, "batch_id": batch.batch_id, "committed_at": datetime.now(timezone.utc).isoformat()}
        write_json(spark, f"{log}/{batch.batch_id}.json", [commit | end.asDict() for end in batch.ends], overwrite=True)
    return table.rows().select("id", "data", "batch_id", (F.col("batch_id") > (-1 if newest is None else newest)).alias("new"))


def keyed_table_to_collection(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The keyed table's current payloads as documents, one for each row.

    Rows whose payload is not exactly one JSON object without repeated keys go to
    ``<out_dir>/rejects`` unchanged; nothing fails the job.  Returns the collection:
    the row's id as _id, the payload text, and its movie, user_id and rating where
    they are a string, an integer within BIGINT and a number."""
    out_dir = out_dir or new_run_dir(spark, "keyed_table_to_collection")
    rows = ops.latest_writes(_writes(spark, folder)).select("id", "data")
    parsed = J.with_field_types(J.parse_records(rows, "data", binary=False), ["movie", "user_id", "rating"])
    parsed = write_in_two(parsed.select(
        "id", "data", F.coalesce(F.col(J.RECORD), F.lit(False)).alias("document"), J.field_string("movie").alias("movie"),
        J.field_bigint("user_id").alias("user_id"), J.field_double("rating").alias("rating")), "document", f"{out_dir}/parsed")
    parsed.where("not document").select("id", "data").write.parquet(f"{out_dir}/rejects")
    documents = parsed.where("document").select(F.col("id").alias("_id"), "data", "movie", "user_id", "rating")
    collection.insert_documents(documents, f"{out_dir}/documents")
    return collection.read_collection(spark, f"{out_dir}/documents").select(documents.columns)


def keyed_table_repair(spark: SparkSession, folder: str, out_dir: str | None = None,
                       job_name: str = "topic_to_keyed_table") -> DataFrame:
    """The keyed table with every message that ``job_name`` has committed stored once.

    ``out_dir`` holds the repaired table, which starts from the stored write log and is
    replaced at once; a further run repairs it again.  Surplus rows go to its sub-folder
    ``removed``.  Returns (id, data, added), ``added`` for the rows that were missing."""
    out_dir = out_dir or new_run_dir(spark, "keyed_table_repair")
    if path_exists(spark, f"{out_dir}/_current"):
        rows = read_current(spark, out_dir)
    else:
        stored = new_run_dir(spark, "keyed_table_rows")
        ops.latest_writes(_writes(spark, folder)).select("id", "data").write.parquet(stored)
        rows = spark.read.parquet(stored)
    sent = committed_messages(read_table(spark, folder, STREAM_COMMITS), read_table(spark, folder, RATING_MESSAGES), job_name)
    sent = sent.select(position_uuid(*map(F.col, POSITION)).alias("id"), decode_utf8(F.col("value")).alias("data"))
    changes = ops.repaired(rows.select("id", "data"), sent)
    replace_table(changes.where("change = 'removed'").select("id", "data"), f"{out_dir}/removed")
    replace_table(changes.where("change != 'removed'")
                  .select("id", "data", (F.col("change") == "added").alias("added")), out_dir)
    return read_current(spark, out_dir)
