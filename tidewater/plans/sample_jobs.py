"""Sample data for load tests, as many rows as the stored tables hold by default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.common import POSITION
from tidewater.sources import generate
from tidewater.sources.tables import EMPLOYEES, RATING_MESSAGES, read_table

__all__ = ["generate_ratings", "generate_employees"]


def generate_ratings(spark: SparkSession, folder: str, n: int | None = None, seed: int = 42,
                     start: int = 1_772_409_600) -> DataFrame:
    """Reproducible v1 and v2 rating payloads, by default one for each message of the topic."""
    if n is None:
        n = read_table(spark, folder, RATING_MESSAGES).select(*POSITION).distinct().count()
    return generate.generate_ratings(spark, n, seed, start)


def generate_employees(spark: SparkSession, folder: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Reproducible employee documents, by default as many as the collection holds."""
    if n is None:
        n = read_table(spark, folder, EMPLOYEES).count()
    return generate.generate_employees(spark, n, seed)
