"""Operators over a keyed table's append-only write log
(batch_id, id, data, written_at), where a later write of an id replaces the
earlier one.

The latest write of an id is the greatest (batch_id, written_at, data) --
exact repeats count once, and on a full tie the greater data in UTF-8 byte
order wins, a null data losing to any text.  Taking a max of that struct is
an aggregate, so Spark combines it map-side: a hot id costs no more than a
cold one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.operators.common import bounded_broadcast
from tidewater.operators.numbering import number_rows

WRITE_COLUMNS = ["batch_id", "id", "data", "written_at"]


def latest_writes(writes: DataFrame) -> DataFrame:
    """Current rows of the keyed table: the latest write of each id, with
    its data (null stays null), batch_id and written_at."""
    win = F.max(F.struct("batch_id", "written_at", "data")).alias("_w")
    return (writes.groupBy("id").agg(win)
            .select("id", "_w.data", "_w.batch_id", "_w.written_at"))


def as_of_batch(writes: DataFrame, batch_id: int) -> DataFrame:
    """The keyed table as it stood after micro-batch ``batch_id``."""
    return latest_writes(writes.where(F.col("batch_id") <= F.lit(batch_id)))


def compacted(writes: DataFrame) -> DataFrame:
    """The write log reduced to the latest write per id, in log layout."""
    return latest_writes(writes).select(*WRITE_COLUMNS)


def repeated_ids(writes: DataFrame) -> DataFrame:
    """Ids written more than once, with how many distinct payloads (null is
    one value) and batches their writes span."""
    return (writes.groupBy("id").agg(
        F.count(F.lit(1)).alias("writes"),
        (F.countDistinct("data") + F.max(F.col("data").isNull().cast("int")))
        .alias("distinct_data"),
        F.countDistinct("batch_id").alias("batches"),
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"))
        .where(F.col("writes") >= 2)
        .select("id", "writes", F.col("distinct_data").cast("bigint"), "batches",
                "first_batch", "last_batch"))


def partition_by_id(writes: DataFrame, num_partitions: int) -> DataFrame:
    """Hash-partition the writes by id into ``num_partitions`` partitions and
    label each row with its partition: all writes of an id share one."""
    return (writes.repartition(num_partitions, "id")
            .withColumn("part_no", F.spark_partition_id()))


def names_user(value: Column, users: list[int]) -> Column:
    """Whether a JSON value is one of the user ids, as a number or as its decimal digits."""
    kind = F.schema_of_variant(value)
    # A double alone would confuse large ids, and a decimal alone tiny fractions.
    number = (F.try_variant_get(value, "$", "decimal(38,9)").isin(users)
              & F.try_variant_get(value, "$", "double").isin([float(u) for u in users]))
    text = F.try_variant_get(value, "$", "string").isin([str(u) for u in users])
    return F.coalesce(F.when(kind == "STRING", text).when((kind == "BIGINT") | (kind == "DOUBLE")
                                                         | kind.startswith("DECIMAL"), number), F.lit(False))


def erase_users(writes: DataFrame, users: list[int]) -> tuple[DataFrame, DataFrame]:
    """(remaining writes, writes to review) once all ratings of ``users`` are gone.

    If any write of an id holds a listed user's rating, every write of that id goes.
    Where a record repeats ``user_id``, each occurrence counts.  Data that is not one
    JSON object names nobody: it stays, and is also returned for review.  Null data
    just stays."""
    parsed = J.parse_records(writes, "data", binary=False)
    found = F.col(J.SCAN)["members"]
    named = (names_user(F.variant_get(F.col(J.DOC), "$.user_id", "variant"), users)
             | F.coalesce(F.exists(found, lambda m: (m["name"] == "user_id") & names_user(
                 F.try_parse_json(m["text"]), users)), F.lit(False)))
    gone = bounded_broadcast(J.keep_rows(parsed, named).select("id").distinct())
    unclear = F.col("data").isNotNull() & ~F.col(J.RECORD) & found.isNull()
    review = J.keep_rows(parsed, unclear).select(writes.columns)
    return writes.join(gone, "id", "left_anti").select(writes.columns), review.join(gone, "id", "left_anti").select(
        writes.columns)


def repaired(rows: DataFrame, messages: DataFrame) -> DataFrame:
    """(id, data, change) of a table that should hold each text (data) of ``messages``
    (id, data) exactly as often as they do.  Messages of one id are copies and count once.

    ``change`` is ``removed`` for a surplus row of ``rows`` (id, data), ``added`` for a
    missing one, which gets a new random id, and ``none`` for all others.  Null is one
    text.  Both sides are counted by the digests of their texts.  Where the counts differ,
    the side that has more is numbered, and what lies beyond the other side's count is
    surplus or missing; so most rows stay where they are, and a text of any frequency
    spreads over tasks.  ``rows`` and ``messages`` are read more than once."""
    text = F.coalesce(F.unhex(F.sha2("data", 256)), F.lit(b"")).alias("_text")
    stored, sent = rows.select("id", "data", text), messages.select("id", "data", text)
    counts = (stored.select("_text", F.lit(1).alias("_rows"), F.lit(0).alias("_messages"))
              .unionByName(sent.select("id", "_text").distinct()
                           .select("_text", F.lit(0).alias("_rows"), F.lit(1).alias("_messages")))
              .groupBy("_text").agg(F.sum("_rows").alias("_rows"), F.sum("_messages").alias("_messages")))
    unequal = bounded_broadcast(counts.where("_rows != _messages"))
    compared = stored.join(unequal, "_text", "left")
    surplus = F.coalesce(F.col("_rows") > F.col("_messages"), F.lit(False))
    more = (compared.where(surplus).select("id", "data", "_text", F.col("_messages").alias("_enough"), F.lit(True).alias("_stored"))
            .unionByName(sent.join(unequal, "_text").where("_rows < _messages").select(
                "id", "data", "_text", F.col("_rows").alias("_enough"), F.lit(False).alias("_stored")).distinct()))
    copies = number_rows(more, ["_text"], ["id"], "_copy")
    beyond = F.col("_copy") >= F.col("_enough")
    # One random number for the whole run keeps a new id the same when a task runs again.
    new_id = F.regexp_replace(F.md5(F.concat_ws(":", F.lit(uuid.uuid4().hex), F.hex("_text"), "_copy")),
                              "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-4$3-8$4-$5")
    return (compared.where(~surplus).select("id", "data", F.lit("none").alias("change"))
            .unionByName(copies.where("_stored").select("id", "data", F.when(beyond, "removed").otherwise("none").alias("change")))
            .unionByName(copies.where(~F.col("_stored") & beyond).select(new_id.alias("id"), "data", F.lit("added").alias("change"))))
