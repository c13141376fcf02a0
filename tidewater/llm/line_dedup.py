"""Drop lines that several documents repeat, such as menus and notices."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columnar import utf8

_SPACE = b" \t\n\v\f\r"
# Copies of the table of repeated lines, so that one line that stands in very
# many documents is looked up in several tasks.
_SALTS = 16


def dedup_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20,
                id_col: str = "doc_id", text_col: str = "text", keep_last: bool = True) -> DataFrame:
    """Keep a repeated line only in the largest document id that holds it, or in the
    smallest one without ``keep_last``.

    A line's key is the line without ASCII white space at its ends and with
    A-Z in lower case.  Keys of at least ``min_chars`` characters that stand in
    at least ``min_docs`` documents lose all their lines elsewhere.  Returns the
    input's columns with the new text, and ``n_lines`` (before) and
    ``n_dropped``; columns of those names are replaced.  A null or empty text is
    one empty line and stays as it is.  Rows that share an id count as one
    document, and each loses lines of its own text; rows without an id are not counted and keep all lines."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                ids, versions, places, found = [], [], [], []
                part = batch.slice(at, 1000)
                for doc, version, text in zip(*(part[c].to_pylist() for c in ("id", "version", "text"))):
                    for place, line in enumerate(text.split(b"\n")):
                        line = line.strip(_SPACE)
                        if len(line) >= min_chars and (
                                line.isascii() or len(line.decode("utf-8", "replace")) >= min_chars):
                            ids.append(doc)
                            versions.append(version)
                            places.append(place)
                            found.append(hashlib.blake2b(line.lower(), digest_size=16).digest())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, part["id"].type), pa.array(versions, pa.int64()),
                     pa.array(places, pa.int32()), pa.array(found, pa.binary())],
                    ["id", "version", "place", "line"])

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    # Tells rows apart that share an id but not the text.
    version = F.xxhash64(utf8(text_col)).alias("version")
    lines = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), version, utf8(text_col).alias("text"))
             .mapInArrow(keys, f"id {id_type}, version long, place int, line binary"))
    # The first grouping deals a common line out over its documents.
    repeated = (lines.groupBy("line", "id").agg(F.lit(1).alias("one"))
                .groupBy("line").agg(F.count("*").alias("n"), (F.max if keep_last else F.min)("id").alias("keeper"))
                .where(F.col("n") >= min_docs)
                .select("line", "keeper", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt")))
    dropped = (lines.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(_SALTS)).cast("int"))
               .join(repeated, ["line", "salt"]).where(F.col("id") != F.col("keeper"))
               .groupBy("id", "version").agg(F.array_sort(F.collect_set("place")).alias("dropped")))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        F.col(id_col).alias("id"), version,
                        F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "\n", -1).alias("lines"))
    found = (whole.join(dropped, ["id", "version"], "left")
             .withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>"))))
    # The kept lines are the runs between dropped ones.
    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size("dropped")), _run_of_kept))
    text = F.col("doc").getField(text_col)
    text = F.when(F.size("dropped") == 0, text).otherwise(F.array_join(kept, "\n"))
    return found.select(
        *[(text if c == text_col else F.col("doc").getField(c)).alias(c)
          for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"))


def _run_of_kept(i: Column) -> Column:
    """The lines between the dropped place before i and the one at i."""
    start = F.coalesce(F.get("dropped", i - 1), F.lit(-1)) + 1
    return F.slice("lines", start + 1, F.coalesce(F.get("dropped", i), F.size("lines")) - start)
