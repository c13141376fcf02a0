"""Scanning a document collection: projection, limit, sampled range splits
and Bernoulli samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LIMIT = 10_000
# Target bytes per range split and samples drawn per range for boundaries.
SPLIT_BYTES = 64 * 1024 * 1024
SAMPLES_PER_RANGE = 10


def collection_scan(docs: DataFrame, fields=None) -> DataFrame:
    """One row per document with _id and the listed fields (all when None),
    values unchanged.  A projection, so the Parquet scan reads only them."""
    if fields is None:
        return docs
    keep = ["_id"] + [f for f in fields if f != "_id"]
    return docs.select(*keep)


def limit_scan(docs: DataFrame, n: int | None = DEFAULT_LIMIT) -> DataFrame:
    """At most ``n`` documents, in no stated order (``None`` means all).

    A plain limit: each task stops reading after n rows and one task merges
    at most n rows per input partition, so the cost does not grow with the
    collection."""
    if n is None:
        return docs
    if n < 0:
        raise ValueError("limit must not be negative")
    return docs.limit(int(n))


def sample_documents(docs: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each document kept independently with probability ``fraction``.

    The draw is a hash of (seed, _id), not a per-partition random stream, so
    the same seed and input give the same sample for any partitioning."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie between 0 and 1")
    u = (F.xxhash64(F.lit(int(seed)), F.col("_id")).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    return docs.where(u < F.lit(fraction))


def range_count_for_bytes(total_bytes: int) -> int:
    """Ranges giving about SPLIT_BYTES of documents each (at least one)."""
    return max(1, -(-int(total_bytes) // SPLIT_BYTES))


def range_split_scan(docs: DataFrame, num_ranges: int,
                     samples_per_range: int = SAMPLES_PER_RANGE) -> DataFrame:
    """Split the scan into contiguous _id ranges of about equal size.

    Spark's range partitioner samples the keys (``samples_per_range`` per
    output range, via spark.sql.execution.rangeExchange.sampleSizePerPartition)
    to place the boundaries, then routes every document to its range; the
    range number is the partition the document landed in."""
    if not num_ranges:
        raise ValueError("num_ranges is required (see range_count_for_bytes)")
    n = int(num_ranges)
    spark = docs.sparkSession
    key = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    old = spark.conf.get(key, None)
    spark.conf.set(key, str(max(samples_per_range, 1)))
    try:
        ranged = (docs.select("_id").repartitionByRange(n, "_id")
                  .withColumn("range_no", F.spark_partition_id()))
        # Boundaries are sampled when the exchange runs: run it now, while
        # the setting holds, and keep the result in the shared work folder.
        from tidewater.session import work_root
        work_root(spark)
        ranged = ranged.checkpoint(eager=True)
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
    return ranged


def mongo_reader_options(uri: str, database: str, collection: str,
                         partition_size_mb: int = SPLIT_BYTES // (1024 * 1024),
                         samples_per_partition: int = SAMPLES_PER_RANGE) -> dict:
    """Options for scanning a MongoDB collection with Spark's MongoDB
    connector where it is installed (``spark.read.format("mongodb")``):
    sampled _id ranges of about ``partition_size_mb`` each.  Select the
    wanted fields on the frame; the connector pushes the projection down."""
    return {
        "connection.uri": uri, "database": database, "collection": collection,
        "partitioner": "com.mongodb.spark.sql.connector.read.partitioner.SamplePartitioner",
        "partitioner.options.partition.size": str(int(partition_size_mb)),
        "partitioner.options.samples.per.partition": str(int(samples_per_partition)),
    }
