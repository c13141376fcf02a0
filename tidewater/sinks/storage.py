"""Small metadata files on the cluster's file system (HDFS, S3, local),
through Hadoop's FileSystem API -- no Spark job for a few bytes."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession


@lru_cache(1)
def _path_class(jvm):
    return jvm.org.apache.hadoop.fs.Path


def _fs(spark: SparkSession, path: str):
    p = _path_class(spark.sparkContext._jvm)(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def write_json(spark: SparkSession, path: str, obj, overwrite: bool = False) -> None:
    """Write a small JSON document as one file.  Without ``overwrite`` an
    existing file is an error, so concurrent writers cannot both win."""
    fs, p = _fs(spark, path)
    out = fs.create(p, bool(overwrite))
    try:
        out.write(bytearray(json.dumps(obj).encode("utf-8")))
    finally:
        out.close()


def read_json(spark: SparkSession, path: str):
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def mark_finished(spark: SparkSession, folders: Sequence[str]) -> None:
    """Mark folders as completely written, as Spark marks the folder of a job."""
    def mark(folder: str) -> None:
        fs, p = _fs(spark, f"{folder}/_SUCCESS")
        fs.create(p, True).close()

    with ThreadPoolExecutor(8) as pool:  # each call mostly waits for the file system
        list(pool.map(mark, folders))


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder another place, where nothing may be yet.  No row is written again."""
    fs, old = _fs(spark, source)
    _, new = _fs(spark, target)
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under a file or folder (one summary call)."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def finished_writes(spark: SparkSession, folder: str) -> dict[str, int]:
    """The sub-folders of ``folder`` that Spark has written completely, and when."""
    fs, p = _fs(spark, f"{folder}/*/_SUCCESS")
    return {st.getPath().getParent().getName(): st.getModificationTime() for st in fs.globStatus(p) or []}


def write_in_two(df: DataFrame, flag: str, folder: str) -> DataFrame:
    """Write ``df`` with the rows where boolean column ``flag`` holds apart from the others,
    and return the stored table, of which a filter on ``flag`` reads only one part.

    Each task keeps a file open for both parts, so its rows need no sort by ``flag``.
    Row groups of half the usual size keep the memory of two files at that of one."""
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, "2")
    try:
        df.write.partitionBy(flag).option("parquet.block.size", 64 << 20).parquet(folder)
    finally:
        conf.set(name, before)
    # With a schema, a part without rows is no error.
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def replace_table(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> str:
    """Make ``df`` the content of the table in ``folder`` at once; returns its path.

    The rows go to a folder of their own, and one small file then names them as
    current.  Readers see the old rows until that file is there, and a job that fails
    before leaves the table as it was.  Earlier contents stay until whoever runs the
    table removes their folders."""
    spark, name = df.sparkSession, f"rows-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*partition_by).parquet(f"{folder}/{name}")
    number = max((int(n[:-5]) for n in _switches(spark, folder)), default=0) + 1
    write_json(spark, f"{folder}/_current/{number}.json", {"rows": name})
    return f"{folder}/{name}"


def _switches(spark: SparkSession, folder: str) -> list[str]:
    return [n for n in list_names(spark, f"{folder}/_current") if n.endswith(".json")]


def current_folder(spark: SparkSession, folder: str) -> str | None:
    """Where the content lies that ``replace_table`` last gave to the table in ``folder``."""
    last = max(_switches(spark, folder), key=lambda n: int(n[:-5]), default=None)
    return last and f"{folder}/{read_json(spark, f'{folder}/_current/{last}')['rows']}"


def read_current(spark: SparkSession, folder: str) -> DataFrame:
    """The content that ``replace_table`` last gave to the table in ``folder``."""
    return spark.read.parquet(current_folder(spark, folder))
