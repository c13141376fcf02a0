"""A keyed table (id primary key, data text), stored as one Parquet table.

Parquet cannot update rows in place, so every load appends a partition
``load=<n>``, and writing the same load again replaces its partition (a replayed
micro-batch rewrites only itself).  Reads take the latest write of each id, an
aggregate that Spark combines map-side.  Compaction replaces the table's content by
these latest writes, at once.

The folder ``<root>/<namespace>`` also holds ``_namespace.json`` (replication), and each
table's folder ``_schema.json`` (its columns).
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sinks.storage import (current_folder, finished_writes, list_names, mark_finished, move_folder,
                                     path_exists, read_json, replace_table, write_json)

SAFE_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
KEYED_COLUMNS = ["id", "data"]
LOG_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("load_no", T.LongType()),
])
# The partition of compacted rows; loads have numbers from 0.
COMPACTED = -1


class TableSchemaError(RuntimeError):
    """An existing table has other columns than the keyed layout."""


def check_name(name: str) -> str:
    if not isinstance(name, str) or not SAFE_NAME.fullmatch(name):
        raise ValueError(f"unsafe name {name!r}: use letters, digits and underscores, "
                         "starting with a letter")
    return name


class KeyedTable:
    """Handle on ``<root>/<namespace>/<table>``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str, table: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = check_name(namespace)
        self.table = check_name(table)
        self.ns_dir = f"{self.root}/{self.namespace}"
        self.dir = f"{self.ns_dir}/{self.table}"

    # -- creation ---------------------------------------------------------
    def create_if_absent(self, replication: int = 1) -> "KeyedTable":
        """Create the namespace (with its replication factor) and the table
        when absent; an existing table must have the keyed columns."""
        spark = self.spark
        ns_meta = f"{self.ns_dir}/_namespace.json"
        if not path_exists(spark, ns_meta):
            write_json(spark, ns_meta, {"namespace": self.namespace,
                                        "strategy": "SimpleStrategy",
                                        "replication": int(replication)}, overwrite=True)
        schema_file = f"{self.dir}/_schema.json"
        if path_exists(spark, schema_file):
            cols = read_json(spark, schema_file).get("columns")
            if cols != KEYED_COLUMNS:
                raise TableSchemaError(
                    f"table {self.namespace}.{self.table} exists with columns {cols}, "
                    f"expected {KEYED_COLUMNS}")
        else:
            write_json(spark, schema_file, {"columns": KEYED_COLUMNS, "key": "id"},
                       overwrite=True)
        return self

    # -- writing ----------------------------------------------------------
    @staticmethod
    def _log_rows(rows: DataFrame, load_no: Column) -> DataFrame:
        cols = rows.columns
        return rows.select(
            "id", "data",
            (F.col("batch_id") if "batch_id" in cols else load_no).cast("bigint")
            .alias("batch_id"),
            (F.col("written_at") if "written_at" in cols else F.current_timestamp())
            .alias("written_at"),
            load_no.cast("bigint").alias("load_no"))

    def load(self, rows: DataFrame, load_no: int) -> None:
        """Write rows (id, data[, batch_id, written_at]) as load ``load_no``;
        writing the same number again replaces that load's rows."""
        out = self._log_rows(rows, F.lit(int(load_no)))
        written = None
        # If a compaction has replaced the content meanwhile, the rows go there too.
        while written != (folder := self._folder()):
            out.write.mode("overwrite").parquet(f"{folder}/load={int(load_no)}")
            written = folder

    def prepare_loads(self, rows: DataFrame, load_no: Column) -> str:
        """Write the rows of many small loads in one job, each load into a folder of its
        own that is not yet part of the table; returns their common folder."""
        path = f"{self.dir}/prepared-{uuid.uuid4().hex[:12]}"
        out = self._log_rows(rows, load_no).withColumn("load", F.col("load_no"))
        out.repartition("load").write.partitionBy("load").parquet(path)
        mark_finished(self.spark, [f"{path}/{n}" for n in list_names(self.spark, path) if n.startswith("load=")])
        return path

    def load_prepared(self, path: str, load_no: int) -> None:
        """Make one load of ``prepare_loads`` part of the table, at once, as ``load`` does."""
        folder, name = self._folder(), f"load={int(load_no)}"
        written = f"{path}/{name}"
        if not path_exists(self.spark, f"{folder}/{name}"):
            move_folder(self.spark, written, f"{folder}/{name}")
            if self._folder() == folder:
                return
            written = f"{folder}/{name}"  # a compaction has replaced the content meanwhile
        self.load(self.spark.read.schema(LOG_SCHEMA).parquet(written), load_no)

    def load_batch(self, rows: DataFrame, batch_id: int, progress_dir: str) -> None:
        """Write a stream's micro-batch as the table's newest load.

        The load number is recorded in ``progress_dir``, beside the stream's
        checkpoint, before any row is written, so a replay takes the same one."""
        record = f"{progress_dir}/{int(batch_id)}.json"
        if not path_exists(self.spark, record):
            write_json(self.spark, record, {"load": self.next_load_no()})
        self.load(rows, read_json(self.spark, record)["load"])

    def next_load_no(self) -> int:
        """A number above those of all loads.  It follows the clock, in microseconds, so
        jobs that load at the same time take different ones."""
        loads = [int(n[5:]) for n in list_names(self.spark, self._folder()) if n.startswith("load=")]
        return max(time.time_ns() // 1000, max(loads, default=0) + 1)

    def has_load(self, load_no: int) -> bool:
        """Whether the load is complete and no compaction has merged it."""
        return path_exists(self.spark, f"{self._folder()}/load={int(load_no)}/_SUCCESS")

    # -- reading ----------------------------------------------------------
    def _folder(self) -> str:
        return current_folder(self.spark, self.dir) or f"{self.dir}/rows"

    def log(self) -> DataFrame:
        """Every write that is stored, with the number of its load."""
        folder = self._folder()
        if not path_exists(self.spark, folder):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(folder).select(LOG_SCHEMA.names)

    def rows(self) -> DataFrame:
        """Current rows: the latest write per id."""
        return resolve_latest(self.log())

    # -- maintenance ------------------------------------------------------
    def compact(self) -> str:
        """Replace the table's content by the latest write of each id; returns its folder.

        Writes keep their load numbers, so a replay of an older load wins over nothing
        newer.  Loads that end while this runs are copied over after the switch."""
        old = self._folder()
        before = finished_writes(self.spark, old)
        latest = self.rows().select(LOG_SCHEMA.names).withColumn("load", F.lit(COMPACTED))
        new = replace_table(latest, self.dir, partition_by=["load"])
        for name, ended in finished_writes(self.spark, old).items():
            if before.get(name) != ended:
                self.spark.read.schema(LOG_SCHEMA).parquet(f"{old}/{name}").write.mode("overwrite").parquet(f"{new}/{name}")
        return new


def resolve_latest(log: DataFrame) -> DataFrame:
    """Latest write per id: greatest (load_no, batch_id, written_at, data); a null
    data loses a full tie."""
    last = F.max(F.struct("load_no", "batch_id", "written_at", "data")).alias("_w")
    return log.groupBy("id").agg(last).select("id", "_w.data", "_w.batch_id", "_w.written_at", "_w.load_no")


def cassandra_writer_options(keyspace: str, table: str) -> dict:
    """Options for Spark's Cassandra connector writing (id, data) rows where
    it is installed (a CQL insert is an upsert by primary key)."""
    return {"keyspace": check_name(keyspace), "table": check_name(table)}
