"""Reproducible sample data at any size: movie ratings and employee
documents, generated by Spark from ``spark.range``.

Every field is drawn from a hash of (seed, field, row id), not from a random
stream, so the same seed gives the same rows for any partition count and any
cluster size, and no driver-side loop or producer thread is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Value domains of the sample producers.
MOVIES = ["Movie A", "Movie B", "Movie C", "Movie D", "Movie E"]
FORMATS = ["MP4", "AVI", "MKV", "MOV", "WMV", "FLV"]
ACTORS = ["John", "Doe", "Mike", "Jennifer", "Julia", "Gasper"]
FIRST_NAMES = ["Alice", "Bob", "Charlie", "David", "Emma", "Frank", "Grace"]
LAST_NAMES = ["Smith", "Johnson", "Williams", "Jones", "Brown", "Davis"]
POSITIONS = ["Manager", "Developer", "Designer", "Accountant", "Salesperson"]
USER_IDS = (1, 1998)
AGES = (22, 60)


def draw(seed: int, field: str, row_id: Column) -> Column:
    """A non-negative integer from the first 8 hex digits of
    md5("seed:field:id")."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), row_id.cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint")


def pick(values, seed: int, field: str, row_id: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (draw(seed, field, row_id) % len(values) + 1).cast("int"))


def generate_ratings(spark: SparkSession, n: int, seed: int = 42, start: int = 1_772_409_600,
                     version: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """(id, version, value): ``n`` rating payloads as JSON text.

    Version v1 has movie, user_id, rating and timestamp, and v2 also format and actor;
    3 in 13 records are v1 unless ``version`` names one for all.  Ratings run from 1.0
    to 5.0 in steps of 0.1, the ends with half weight, like a rounded uniform draw.
    Timestamps start at ``start`` (epoch seconds) and rise by one for each record."""
    i = F.col("id")
    lo, hi = USER_IDS
    fields = {
        "movie": pick(MOVIES, seed, "movie", i),
        "user_id": draw(seed, "user_id", i) % (hi - lo + 1) + lo,
        "rating": ((F.lit(10) + F.floor((draw(seed, "rating", i) % 80 + 1) / 2)) / 10).cast("double"),
        "timestamp": F.lit(start) + i,
        "format": pick(FORMATS, seed, "format", i),
        "actor": pick(ACTORS, seed, "actor", i),
    }
    v1, v2 = (F.to_json(F.struct(*[c.alias(k) for k, c in list(fields.items())[:size]])) for size in (4, 6))
    chosen = F.lit(version) if version else F.when(draw(seed, "version", i) % 13 < 3, "v1").otherwise("v2")
    return (spark.range(0, n, numPartitions=num_partitions).withColumn("version", chosen)
            .select("id", "version", F.when(F.col("version") == "v1", v1).otherwise(v2).alias("value")))


def generate_employees(spark: SparkSession, n: int, seed: int = 42,
                       num_partitions: int | None = None) -> DataFrame:
    """``n`` employee documents with ObjectId-shaped ids (24 hex digits): 8 digits
    that the seed gives and 16 that count the documents."""
    ids = spark.range(0, n, numPartitions=num_partitions)
    i = F.col("id")
    lo, hi = AGES
    return ids.select(
        F.concat(F.substring(F.md5(F.lit(str(seed))), 1, 8), F.lpad(F.lower(F.hex(i)), 16, "0")).alias("_id"),
        pick(FIRST_NAMES, seed, "first_name", i).alias("first_name"),
        pick(LAST_NAMES, seed, "last_name", i).alias("last_name"),
        (draw(seed, "age", i) % (hi - lo + 1) + lo).cast("int").alias("age"),
        pick(POSITIONS, seed, "position", i).alias("position"))
