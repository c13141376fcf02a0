"""Operators that look inside rating payloads: validation, typed ingest,
field census and drift, late payloads, title spellings, document ids and
projection.

Each operator parses every row where it is read, keeps only the small facts
it needs (status, field names, a title, a timestamp), and only then drops
the copies of positions read twice -- copies give identical facts, so this
is exact, and the shuffle carries the facts instead of the payload bytes.
Filters on parsed columns go through ``keep_rows`` so the parse runs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.functions.text import epoch_seconds_floor, title_key
from tidewater.operators.common import POSITION, distinct_messages

TYPED_COLUMNS = ["movie", "user_id", "rating", "timestamp", "format", "actor"]


def validate(messages: DataFrame) -> DataFrame:
    """Status (first defect, or ok) and shape (v1/v2/partial for ok) of every
    message."""
    classified = J.classify_ratings(messages.select(*POSITION, "value"))
    return distinct_messages(classified.select(*POSITION, "status", "shape"))


def typed_ratings(messages: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One typed row per message, keeping the raw text and every field name.

    ``raw`` is the decoded text; ``valid`` whether it is one JSON object with
    no repeated key (false for a null value); ``fields`` its top-level keys in
    text order.  Typed
    columns hold a field only when its JSON type fits: strings for movie,
    format and actor, integers within BIGINT for user_id and timestamp, any
    number for rating.  ``deduplicated`` says the input already holds one
    row per position (no dedupe shuffle then)."""
    msgs = messages.select(*POSITION, "value")
    msgs = msgs if deduplicated else distinct_messages(msgs)
    parsed = J.with_field_types(J.parse_records(msgs), TYPED_COLUMNS)
    return parsed.select(
        *POSITION, F.col(J.TEXT).alias("raw"),
        F.col(J.RECORD).alias("valid"),
        F.when(F.col(J.RECORD), F.json_object_keys(F.col(J.JSON))).alias("fields"),
        J.field_string("movie").alias("movie"),
        J.field_bigint("user_id").alias("user_id"),
        J.field_double("rating").alias("rating"),
        J.field_bigint("timestamp").alias("timestamp"),
        J.field_string("format").alias("format"),
        J.field_string("actor").alias("actor"))


def field_sets(messages: DataFrame) -> DataFrame:
    """Valid records counted by their exact set of top-level keys (sorted by
    code point, comma-joined), with first and last broker time."""
    rows = messages.select(*POSITION, "timestamp", "value")
    valid = J.valid_message_records(rows)
    keyed = distinct_messages(valid.select(
        *POSITION, "timestamp",
        F.array_join(F.array_sort(F.json_object_keys(F.col(J.JSON))), ",").alias("field_set")))
    return keyed.groupBy("field_set").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))


def field_types(messages: DataFrame) -> DataFrame:
    """For each top-level field of valid records, how many records carry it
    with each JSON type (integer means written without fraction or
    exponent).  A valid record has each key once, so (position, field)
    identifies an entry."""
    valid = J.valid_message_records(messages.select(*POSITION, "value"))
    entries = valid.select(
        *POSITION, F.col(J.JSON).alias("_text"),
        F.explode(F.map_entries(F.col(J.DOC).cast("map<string,variant>"))).alias("e"))
    typed = distinct_messages(entries.select(
        *POSITION, F.col("e.key").alias("field"),
        J.json_type_name(
            F.schema_of_variant(F.col("e.value")),
            F.from_json(F.col("_text"), "map<string,string>")[F.col("e.key")]).alias("json_type")))
    return typed.groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("messages"))


def _payload_times(messages: DataFrame) -> DataFrame:
    """(position, broker time, payload timestamp) of valid records whose
    top-level timestamp is a JSON integer within BIGINT, one row per
    position."""
    rows = messages.select(*POSITION, "timestamp", "value")
    valid = J.with_field_types(J.valid_message_records(rows), ["timestamp"])
    valid = J.keep_rows(valid, J.field_is_bigint("timestamp"))
    return distinct_messages(valid.select(
        *POSITION, "timestamp",
        F.variant_get(F.col(J.DOC), "$.timestamp", "bigint").alias("payload_ts")))


def late_payloads(messages: DataFrame, max_skew_seconds: int = 60) -> DataFrame:
    """Valid records whose own integer timestamp is more than
    ``max_skew_seconds`` from the broker time, either way."""
    lagged = _payload_times(messages).select(
        *POSITION, F.col("timestamp").alias("broker_ts"), "payload_ts",
        (epoch_seconds_floor(F.col("timestamp")) - F.col("payload_ts")).alias("lag_seconds"))
    d = int(max_skew_seconds)
    return J.keep_rows(lagged, (F.col("lag_seconds") > d) | (F.col("lag_seconds") < -d))


def record_lags(messages: DataFrame) -> DataFrame:
    """Broker time (whole seconds, rounded down) minus payload timestamp, for
    valid records whose timestamp is a JSON integer."""
    return _payload_times(messages).select(
        "topic", "partition",
        (epoch_seconds_floor(F.col("timestamp")) - F.col("payload_ts")).alias("lag"))


def movie_titles(messages: DataFrame) -> DataFrame:
    """The top-level movie string of each valid record (escapes resolved),
    one row per position."""
    rows = messages.select(*POSITION, "value")
    valid = J.with_field_types(J.valid_message_records(rows), ["movie"])
    valid = J.keep_rows(valid, J.field_is_string("movie"))
    return distinct_messages(valid.select(
        *POSITION, F.variant_get(F.col(J.DOC), "$.movie", "string").alias("movie"))
    ).select("movie")


def title_variants(messages: DataFrame) -> DataFrame:
    """Titles spelled more than one way (case, white space, Unicode form).

    Spellings are counted first, so the normalization UDF sees each distinct
    spelling once rather than every record."""
    spellings = movie_titles(messages).groupBy("movie").agg(F.count(F.lit(1)).alias("n"))
    keyed = spellings.withColumn("title_key", title_key(F.col("movie")))
    return (keyed.groupBy("title_key").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("messages"))
        .where(F.col("spellings") >= 2)
        .select("title_key", "spellings", F.col("messages").cast("bigint")))


def payload_id_collisions(messages: DataFrame) -> DataFrame:
    """Document ids ({"$oid": ...} in _id) carried by two or more messages,
    with how many distinct payload texts carry them (compared by SHA-256 of
    the payload bytes, so only the digest travels)."""
    rows = messages.select(*POSITION, "value")
    valid = J.with_field_types(J.valid_message_records(rows), ["_id"])
    id_map = F.variant_get(F.col(J.DOC), "$._id", "variant").cast("map<string,variant>")
    with_map = J.keep_rows(valid, F.coalesce(F.col("_t__id").startswith("OBJECT"), F.lit(False)))
    with_map = with_map.select(*POSITION, F.sha2(F.col("value"), 256).alias("digest"),
                               id_map.alias("_m"))
    oid_var = F.col("_m").getItem("$oid")
    oids = J.keep_rows(with_map, (F.size("_m") == 1)
                       & F.coalesce(F.schema_of_variant(oid_var) == "STRING", F.lit(False)))
    oids = distinct_messages(oids.select(
        *POSITION, F.variant_get(oid_var, "$", "string").alias("oid"), "digest"))
    return (oids.groupBy("oid").agg(F.count(F.lit(1)).alias("messages"),
                                    F.countDistinct("digest").alias("distinct_texts"))
            .where(F.col("messages") >= 2))


def project(messages: DataFrame, fields) -> DataFrame:
    """Keep only the listed top-level fields of each record, in the record's
    order, values unchanged; absent fields stay absent.  Null for a null
    value or a text that is not a valid record."""
    parsed = J.with_members(J.parse_records(messages.select(*POSITION, "value")), list(fields))
    return distinct_messages(parsed.select(*POSITION, J.object_text(F.col("_members")).alias("projected")))
