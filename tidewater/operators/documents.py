"""Operators over document collections (employees and the target collection
sink.employee): JSON rendering and parsing, profiles, validation, conflicts,
merges and diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.functions.text import has_outer_space, is_blank, nfc, non_ascii

TYPED_FIELDS = ["first_name", "last_name", "age", "position"]
JSON_WS = " \t\n\r"


def object_id(id_col) -> "F.Column":
    """The ObjectId wrapper {"$oid": id} as a struct."""
    return F.struct(id_col.alias("$oid"))


def render_documents(docs: DataFrame, fields=None) -> DataFrame:
    """Each document as one JSON text: _id as {"$oid": _id}, then the typed
    fields that are not null, then every field of ``extra`` (a JSON object
    text) in its own order with values unchanged.  An ``extra`` that is not one
    JSON object is left out.  Adds column ``value``."""
    fields = TYPED_FIELDS if fields is None else list(fields)
    base = F.to_json(F.struct(object_id(F.col("_id")).alias("_id"),
                              *[F.col(f) for f in fields]))
    if "extra" not in docs.columns:
        return docs.withColumn("value", base)
    # The body of extra without its braces, when extra is a non-empty object.
    inner = F.regexp_extract(F.trim(F.col("extra"), F.lit(JSON_WS)), r"(?s)^\{(.*)\}$", 1)
    readable = F.coalesce((F.size(F.json_object_keys(F.col("extra"))) >= 0) & J.nothing_trails(F.col("extra")), F.lit(False))
    staged = docs.withColumns({"_base": base, "_readable": readable})
    staged = staged.withColumn(J.SCAN, J.scanned(F.when(~F.col("_readable"), F.col("extra"))))
    has_fields = F.when(F.col("_readable"), F.size(F.json_object_keys(F.col("extra"))) > 0).otherwise(
        F.coalesce(F.size(F.col(J.SCAN)["members"]) > 0, F.lit(False)))
    value = F.when(has_fields,
                   F.concat(F.expr("substring(_base, 1, length(_base) - 1)"),
                            F.lit(","), inner, F.lit("}"))).otherwise(F.col("_base"))
    return staged.withColumn("value", value).drop("_base", "_readable", J.SCAN)


def parse_documents(texts: DataFrame, value: str = "value") -> DataFrame:
    """Parse employee JSON texts back into documents; the job fails on a
    text that is not exactly one JSON object or repeats a key.

    _id comes from _id.$oid; first_name, last_name and position when they
    are strings, age when it is an integer; ``extra`` is a JSON object of all
    remaining fields in text order (null when none)."""
    parsed = J.with_field_types(J.with_members(J.parse_records(texts, value, binary=False)),
                                ["_id", "first_name", "last_name", "age", "position"])
    # Every row passes through this check: a text that is not one JSON
    # object without repeated keys fails the job.
    failure = F.raise_error(F.concat(F.lit("not a JSON object: "),
                                     F.coalesce(F.substring(F.col(J.TEXT), 1, 200), F.lit("null"))))
    # A known field is taken into its typed column only when its JSON type
    # fits; otherwise it stays among the remaining fields in ``extra``.
    oid = F.variant_get(F.col(J.DOC), "$._id['$oid']", "string")
    taken = {
        "_id": F.col("_t__id").startswith("OBJECT") & oid.isNotNull(),
        "first_name": J.field_is_string("first_name"),
        "last_name": J.field_is_string("last_name"),
        "age": J.field_is_bigint("age")
               & F.try_variant_get(F.col(J.DOC), "$.age", "int").isNotNull(),
        "position": J.field_is_string("position"),
    }
    consumed = F.filter(F.array(*[F.when(c, F.lit(k)) for k, c in taken.items()]),
                        lambda x: x.isNotNull())
    rest = F.filter("_members", lambda m: ~F.array_contains(consumed, m["name"]))
    extra = F.when(F.size(rest) > 0, J.object_text(rest))
    return parsed.select(
        F.when(F.col(J.RECORD), oid).otherwise(failure).alias("_id"),
        J.field_string("first_name").alias("first_name"),
        J.field_string("last_name").alias("last_name"),
        F.when(J.field_is_bigint("age"), F.try_variant_get(F.col(J.DOC), "$.age", "int"))
        .alias("age"),
        J.field_string("position").alias("position"),
        extra.alias("extra"))


def field_profile(docs: DataFrame) -> DataFrame:
    """Per employee field: present and missing counts, distinct values, and
    how many strings have outer white space or are not in Unicode NFC.

    Values are counted per distinct value first; only distinct non-ASCII
    strings go to the NFC check."""
    cols = ["first_name", "last_name", "age", "position", "extra"]
    stacked = docs.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("v"))
        for c in cols])).alias("s")).select("s.column", "s.v")
    per_value = stacked.groupBy("column", "v").agg(F.count(F.lit(1)).alias("n"))
    checked = per_value.withColumn(
        "_untidy",
        F.when(F.col("v").isNull() | (F.col("column") == "age"), F.lit(False))
         .otherwise(has_outer_space(F.col("v"))
                    | (non_ascii(F.col("v"))
                       & (nfc(F.when(non_ascii(F.col("v")), F.col("v"))) != F.col("v")))))
    return checked.groupBy("column").agg(
        F.sum(F.when(F.col("v").isNotNull(), F.col("n")).otherwise(0)).cast("bigint")
        .alias("present"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("missing"),
        F.count("v").cast("bigint").alias("distinct"),
        F.sum(F.when(F.col("_untidy"), F.col("n")).otherwise(0)).cast("bigint").alias("untidy"))


def document_issues(docs: DataFrame) -> DataFrame:
    """Documents with defects, each listed once with its issue codes in a
    fixed order: bad_id, no_first_name, no_last_name, no_position, no_age,
    age_out_of_range, bad_extra."""
    parsed = J.parse_records(docs.select("_id", "first_name", "last_name", "position", "age",
                                         "extra"), "extra", binary=False)
    codes = [
        ("bad_id", ~F.coalesce(F.col("_id").rlike(r"\A[0-9a-f]{24}\z"), F.lit(False))),
        ("no_first_name", is_blank(F.col("first_name"))),
        ("no_last_name", is_blank(F.col("last_name"))),
        ("no_position", is_blank(F.col("position"))),
        ("no_age", F.col("age").isNull()),
        ("age_out_of_range", F.col("age").isNotNull() & ~F.col("age").between(22, 60)),
        ("bad_extra", F.col("extra").isNotNull() & ~F.col(J.RECORD)),
    ]
    issues = F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in codes]),
                      lambda x: x.isNotNull())
    return J.keep_rows(parsed.select("_id", issues.alias("issues")), F.size("issues") > 0)


def same_text(a, b):
    """Exact text equality with two nulls equal."""
    return a.eqNullSafe(b)


def insert_conflicts(incoming: DataFrame, target: DataFrame) -> DataFrame:
    """Incoming documents whose _id the target already holds, with both
    positions and whether they are equal."""
    return (incoming.select("_id", F.col("position").alias("new_position"))
            .join(target.select("_id", F.col("position").alias("old_position")), "_id")
            .withColumn("same", same_text(F.col("new_position"), F.col("old_position"))))


def upsert_by_id(incoming: DataFrame, target: DataFrame) -> DataFrame:
    """Merge (_id, position) documents into a target: same _id replaces,
    others are inserted, target-only documents are kept.  Adds the action
    taken: kept, inserted, replaced or unchanged."""
    joined = (incoming.select("_id", F.col("position").alias("_new"), F.lit(True).alias("_in"))
              .join(target.select("_id", F.col("position").alias("_old"),
                                  F.lit(True).alias("_tg")), "_id", "full"))
    action = (F.when(F.col("_in").isNull(), "kept")
               .when(F.col("_tg").isNull(), "inserted")
               .when(same_text(F.col("_new"), F.col("_old")), "unchanged")
               .otherwise("replaced"))
    return joined.select("_id",
                         F.when(F.col("_in").isNull(), F.col("_old")).otherwise(F.col("_new"))
                         .alias("position"),
                         action.alias("action"))


def snapshot_diff(current: DataFrame, target: DataFrame) -> DataFrame:
    """Documents added, removed or changed between a target collection and
    the current snapshot (equal documents give no row)."""
    joined = (current.select("_id", F.col("position").alias("new_position"),
                             F.lit(True).alias("_cur"))
              .join(target.select("_id", F.col("position").alias("old_position"),
                                  F.lit(True).alias("_tg")), "_id", "full"))
    change = (F.when(F.col("_tg").isNull(), "added")
               .when(F.col("_cur").isNull(), "removed")
               .when(~same_text(F.col("new_position"), F.col("old_position")), "changed"))
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select("_id", "change", "old_position", "new_position"))
