"""JSON record checks as Spark columns.

A *record* is a text that, apart from surrounding JSON white space, is exactly
one JSON object with no key repeated at any level.  Spark's ``try_parse_json``
is strict (no single quotes, NaN, leading zeros or control characters) and
rejects repeated keys, but it stops reading after the first value.  Parsing the
text wrapped as ``[text]`` and as ``{"k":text}`` closes that gap: trailing text
can only pass the first wrapper if it starts with ``]`` and the second only if
it starts with ``}``, so both pass exactly when nothing follows the value.

Rows that the strict parser rejects are rare: broken texts, repeated keys, and valid
records with huge numbers or very deep values.  Those only go to a reader without
limits (``jsonrules.scan``), which tells them apart and gives valid records back in a
form that Spark reads.  Its input is null for every other row, so almost no text
crosses to Python.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import jsonrules
from tidewater.functions.text import decode_utf8, is_valid_utf8

JSON_WS = " \t\n\r"


def wrapped_array(text: Column) -> Column:
    """Variant of ``[text]``: an array holding the text's value, or null when
    the text is not strict JSON without repeated keys."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def nothing_trails(text: Column) -> Column:
    """True when no text follows the first JSON value (given it parses)."""
    return F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()


def starts_object(text: Column) -> Column:
    return F.ltrim(text, F.lit(JSON_WS)).startswith("{")


TEXT, UTF8, STRICT, RECORD, DOC = "_text", "_utf8", "_strict", "_record", "_doc"
JSON, SCAN = "_json", "_scan"

_MEMBER = pa.struct([("name", pa.string()), ("text", pa.string())])
_SCANNED = pa.struct([("fault", pa.string()), ("json", pa.string()), ("members", pa.list_(_MEMBER))])
_SCANNED_TYPE = (T.StructType().add("fault", "string").add("json", "string")
                 .add("members", T.ArrayType(T.StructType().add("name", "string").add("text", "string"))))


@F.arrow_udf(_SCANNED_TYPE)
def scanned(texts: pa.Array) -> pa.Array:
    """What a reader without limits finds in a text; null in, null out.

    ``fault``    bad_json, not_object or repeated_key; null for a valid record;
    ``json``     the record with short stand-ins for huge numbers and deep values;
    ``members``  the name and the unchanged text of every field of an object."""
    found = []
    for text in texts.to_pylist() if texts.null_count < len(texts) else [None] * len(texts):
        got = None if text is None else jsonrules.scan(text)
        if text is None:
            found.append(None)
        elif got is None:
            found.append({"fault": "bad_json"})
        elif got.members is None:
            found.append({"fault": "not_object"})
        else:
            found.append({"fault": "repeated_key" if got.repeated else None,
                          "json": None if got.repeated else got.plain,
                          "members": [{"name": k, "text": v} for k, v in got.members]})
    return pa.array(found, _SCANNED)


def parse_records(df: DataFrame, value: str = "value", binary: bool = True) -> DataFrame:
    """Add the parsed view of column ``value`` to ``df``.

    ``_text``    the value as text (bytes decoded, invalid UTF-8 replaced);
    ``_utf8``    the bytes are valid UTF-8 (always true for text input);
    ``_strict``  the text is one JSON value, strict syntax, no repeated key;
    ``_record``  ``_strict`` and the value is an object;
    ``_doc``     that object as a variant (null unless ``_record``);
    ``_json``    that object as a text that Spark's JSON functions read: ``_text``
                 itself unless it holds huge numbers or very deep values;
    ``_scan``    what ``scanned`` finds in texts that Spark's parser rejects.

    Each step is its own projection so the parse runs once per row.
    """
    v = F.col(value)
    staged = df.withColumns({
        TEXT: decode_utf8(v) if binary else v,
        UTF8: is_valid_utf8(v) if binary else v.isNotNull(),
    })
    staged = staged.withColumns({"_arr": wrapped_array(F.col(TEXT)),
                                 "_tail_ok": nothing_trails(F.col(TEXT))})
    staged = staged.withColumn("_plain", F.coalesce(F.col("_arr").isNotNull() & F.col("_tail_ok"), F.lit(False)))
    staged = staged.withColumn(SCAN, scanned(F.when(~F.col("_plain"), F.col(TEXT))))
    rescued = F.col(SCAN)["json"]
    staged = staged.withColumns({
        STRICT: F.col("_plain") | rescued.isNotNull(),
        RECORD: F.col("_plain") & starts_object(F.col(TEXT)) | rescued.isNotNull(),
        JSON: F.when(F.col("_plain"), F.col(TEXT)).otherwise(rescued)})
    whole = F.when(F.col("_plain"), F.col("_arr")).otherwise(wrapped_array(rescued))
    doc = F.when(F.col(RECORD), F.variant_get(whole, "$[0]", "variant"))
    return staged.withColumn(DOC, doc).drop("_arr", "_tail_ok", "_plain")


def with_members(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Add ``_members`` to a parsed view: the top-level fields of each record in their
    order, or only those of ``names``, as (name, text) with every value written as it
    was in the record."""
    wanted = lambda k: F.lit(True) if names is None else k.isin(names)
    keys = F.filter(F.json_object_keys(F.col(JSON)), wanted)
    kept = F.transform(keys, lambda k: F.struct(
        k.alias("name"),
        F.when(F.schema_of_variant(F.col("_values")[k]) == "STRING", json_string(F.col("_raw")[k]))
         .when(F.schema_of_variant(F.col("_values")[k]) == "VOID", "null")
         .otherwise(F.col("_raw")[k]).alias("text")))
    return (df.withColumns({"_raw": F.from_json(F.col(JSON), "map<string,string>"),
                            "_values": F.col(DOC).cast("map<string,variant>")})
            .withColumn("_members", F.when(F.col(RECORD), F.coalesce(
                F.filter(F.col(SCAN)["members"], lambda m: wanted(m["name"])), kept)))
            .drop("_raw", "_values"))


def json_string(s: Column) -> Column:
    """A string rendered as a JSON string literal (quoted and escaped); a
    null renders as JSON null."""
    rendered = F.to_json(F.array(s))
    return F.substring(rendered, F.lit(2), F.length(rendered) - 2)


def object_text(members: Column) -> Column:
    """A JSON object text with the given members."""
    return F.concat(F.lit("{"), F.array_join(F.transform(
        members, lambda m: F.concat(json_string(m["name"]), F.lit(":"), m["text"])), ","), F.lit("}"))


def keep_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, for conditions on parsed columns.

    A ``where`` would be pushed below the projections that parse the JSON,
    with the parse expression substituted into the predicate once for every
    column it reaches -- several parses per row.  Exploding a one-element
    array that is null unless ``cond`` holds keeps exactly the same rows,
    but is not a predicate, so the parse runs once per row."""
    return (df.withColumn("_keep", F.explode(F.when(cond, F.array(F.lit(True)))))
            .drop("_keep"))


def with_field_types(df: DataFrame, names) -> DataFrame:
    """Add ``_t_<name>``: Spark's type name of top-level field ``name`` of
    ``_doc`` (STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID for JSON
    null, OBJECT<..>, ARRAY<..>), null when absent."""
    return df.withColumns({
        f"_t_{n}": F.schema_of_variant(F.variant_get(F.col(DOC), f"$.{n}", "variant"))
        for n in names})


def field_is_string(name: str) -> Column:
    return F.coalesce(F.col(f"_t_{name}") == "STRING", F.lit(False))


def field_is_number(name: str) -> Column:
    t = F.col(f"_t_{name}")
    return F.coalesce(t.isin("BIGINT", "DOUBLE") | t.startswith("DECIMAL"), F.lit(False))


def field_is_integer(name: str) -> Column:
    """A number written without fraction or exponent, of any size."""
    return json_integer(F.col(f"_t_{name}"), F.get_json_object(F.col(JSON), f"$.{name}"))


def field_is_bigint(name: str) -> Column:
    """An integer that fits in BIGINT (the parser keeps exactly those as BIGINT)."""
    return F.coalesce(F.col(f"_t_{name}") == "BIGINT", F.lit(False))


def field_present(name: str) -> Column:
    return F.col(f"_t_{name}").isNotNull()


def field_string(name: str) -> Column:
    return F.when(field_is_string(name), F.variant_get(F.col(DOC), f"$.{name}", "string"))


def field_bigint(name: str) -> Column:
    return F.when(field_is_bigint(name), F.variant_get(F.col(DOC), f"$.{name}", "bigint"))


def field_double(name: str) -> Column:
    return F.when(field_is_number(name), F.variant_get(F.col(DOC), f"$.{name}", "double"))


def json_integer(spark_type: Column, raw: Column) -> Column:
    """Whether a numeric value was written as a JSON integer.

    BIGINT always comes from an integer literal.  DECIMAL with scale 0 and
    DOUBLE can come from either form (the parser drops trailing zeros and
    turns very long integers into doubles), so only those look at the raw
    token, whose text keeps a '.' or exponent for any non-integer."""
    ambiguous = (spark_type == "DOUBLE") | spark_type.rlike(r"^DECIMAL\(\d+,0\)$")
    return F.coalesce(
        F.when(spark_type == "BIGINT", F.lit(True))
         .when(ambiguous, raw.rlike(r"^-?[0-9]+$"))
         .otherwise(F.lit(False)),
        F.lit(False))


def json_type_name(spark_type: Column, raw: Column) -> Column:
    """JSON type of a value from its variant type and raw token text:
    string, integer, number, boolean, null, object or array."""
    return (F.when(spark_type == "STRING", "string")
             .when(spark_type == "BOOLEAN", "boolean")
             .when(spark_type == "VOID", "null")
             .when(spark_type.startswith("OBJECT"), "object")
             .when(spark_type.startswith("ARRAY"), "array")
             .when(json_integer(spark_type, raw), "integer")
             .otherwise("number"))


RATING_FIELDS = jsonrules.REQUIRED_FIELDS + jsonrules.OPTIONAL_FIELDS


def classify_ratings(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``status`` and ``shape`` for the binary rating payload ``value``.

    Status is the first that applies: tombstone, bad_utf8, bad_json,
    not_object, repeated_key, missing_field, wrong_type, out_of_range, ok.
    Shape (ok only): v2 with both format and actor, v1 with neither, else
    partial.  Internal columns are dropped again."""
    cols = df.columns
    parsed = with_field_types(parse_records(df, value), RATING_FIELDS)
    v = F.col(value)
    missing = None
    for f in jsonrules.REQUIRED_FIELDS:
        c = ~field_present(f) | (F.col(f"_t_{f}") == "VOID")
        missing = c if missing is None else (missing | c)
    wrong = (~field_is_string("movie") | ~field_is_integer("user_id")
             | ~field_is_integer("timestamp") | ~field_is_number("rating"))
    for f in jsonrules.OPTIONAL_FIELDS:
        wrong = wrong | (field_present(f) & ~field_is_string(f))
    rating = F.variant_get(F.col(DOC), "$.rating", "double")
    out_of_range = (rating < 1.0) | (rating > 5.0)
    n_opt = field_present("format").cast("int") + field_present("actor").cast("int")
    status = (F.when(v.isNull(), "tombstone")
               .when(~F.col(UTF8), "bad_utf8")
               .when(~F.col(STRICT), F.col(SCAN)["fault"])
               .when(~F.col(RECORD), "not_object")
               .when(missing, "missing_field")
               .when(wrong, "wrong_type")
               .when(out_of_range, "out_of_range")
               .otherwise("ok"))
    parsed = parsed.withColumn("status", status)
    shape = F.when(F.col("status") == "ok", F.when(n_opt == 2, "v2").when(n_opt == 0, "v1").otherwise("partial"))
    return parsed.withColumn("shape", shape).select(*cols, "status", "shape")


def valid_message_records(df: DataFrame, value: str = "value") -> DataFrame:
    """Keep messages whose value is a valid record (valid UTF-8 whose text is
    exactly one JSON object with no key repeated at any level), with the
    parsed view columns added."""
    parsed = parse_records(df, value)
    return keep_rows(parsed, F.coalesce(F.col(UTF8), F.lit(False)) & F.col(RECORD))
