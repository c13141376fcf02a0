"""Reading the stored tables a job works on.

Each table is a Parquet dataset named after it inside a folder.  Reads are
lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATING_MESSAGES = "rating_messages"
EMPLOYEES = "employees"
KEYED_WRITES = "keyed_writes"
STREAM_COMMITS = "stream_commits"
EMPLOYEE_SINK = "employee_sink"

# Column layout of a topic captured as a table (the record metadata a
# consumer sees for every message).
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

EMPLOYEE_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("position", T.StringType()),
    T.StructField("extra", T.StringType()),
])

KEYED_WRITE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

COMMIT_SCHEMA = T.StructType([
    T.StructField("job_name", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("end_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name``: every file already there and every
    file that arrives later, each exactly once across restarts.  The table
    is either a folder of part files (``<name>.parquet/``) or a single file
    ``<name>.parquet`` inside ``folder``."""
    from tidewater.sinks.storage import is_directory
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
