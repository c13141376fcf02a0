"""Gapless numbers for the rows of each group, in a stated order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import new_run_dir


def number_rows(df: DataFrame, groups: list[str], order: list[str], name: str = "number") -> DataFrame:
    """``df`` with ``name``: 0, 1, 2, ... for the rows of each group by ``order``.

    A window over a whole group would put it into one task.  Here the rows are
    sorted over all tasks and stored, so one group spans as many pieces as it
    needs; a row's number is its place in its piece plus the sizes of the
    group's earlier pieces.  Rows that tie in ``order`` get numbers in no stated
    order.  Null groups and null order values count as values and come first."""
    spark = df.sparkSession
    path = new_run_dir(spark, "numbered")
    # The id counts a sorted piece's rows one by one, and its high bits name the piece.
    (df.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
     .withColumn("_place", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path).withColumn("_piece", F.shiftright("_place", 33))
    before = Window.partitionBy(*groups).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*groups, "_piece").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
              .select("_piece", "_first", "_before", *[F.col(g).alias(f"_{i}") for i, g in enumerate(groups)]))
    same = F.col("_piece") == F.col("_other")
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"_{i}"))
    return (rows.join(starts.withColumnRenamed("_piece", "_other"), same)
            .select(*df.columns, (F.col("_place") - F.col("_first") + F.col("_before")).alias(name)))
