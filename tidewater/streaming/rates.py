"""Running aggregates of a stream, kept as one table of counts per batch.

Each micro-batch counts its own messages, without those read before, and writes the counts into a folder
of its own, which a replay rewrites; reading adds the folders up.  A restart
never counts twice, and no record is ever dropped as late, because nothing is
evicted by a watermark.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sinks.storage import list_names, path_exists
from tidewater.streaming.relay import first_copies


def accumulator(state_dir: str, keys: list[str], sums: list[str],
                batch_agg: Callable[[DataFrame], DataFrame]):
    """foreachBatch function writing each batch's sums per key."""
    state_dir = state_dir.rstrip("/")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch_agg(batch).select(*keys, *sums).write.mode("overwrite").parquet(f"{state_dir}/batch={batch_id}")

    return apply


def run_accumulator(stream: DataFrame, state_dir: str, checkpoint_dir: str, keys, sums,
                    batch_agg, until_caught_up: bool = True):
    writer = (first_copies(stream).writeStream.foreachBatch(accumulator(state_dir, keys, sums, batch_agg))
              .option("checkpointLocation", checkpoint_dir))
    if until_caught_up:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception():
            raise q.exception()
        return q
    return writer.trigger(processingTime="5 seconds").start()


def read_totals(spark: SparkSession, state_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The totals of all complete batches (empty before any)."""
    state_dir = state_dir.rstrip("/")
    done = [f"{state_dir}/{name}" for name in list_names(spark, state_dir)
            if name.startswith("batch=") and path_exists(spark, f"{state_dir}/{name}/_SUCCESS")]
    if not done:
        return spark.createDataFrame([], schema)
    sums = [name for name in schema.names if name not in keys]
    return (spark.read.schema(schema).parquet(*done).groupBy(*keys)
            .agg(*[F.sum(name).cast("bigint").alias(name) for name in sums]).select(schema.names))
