"""Shared fixtures: one local Spark session, the test table folders (from
TEST_DATA_DIR), a fresh work folder, and helpers to compare results."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from tidewater.session import local_session
    s = local_session("tidewater-tests", cores="4", shuffle_partitions=4)
    if not s.conf.get("spark.checkpoint.dir", None):
        work = tempfile.mkdtemp(prefix="tidewater-tests-")
        s.conf.set("spark.checkpoint.dir", work)
        s.sparkContext.setCheckpointDir(work)
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return norm_value(v.item())
        except Exception:
            return v
    return v


def spark_rows(df) -> Counter:
    """Result rows of a Spark frame as a multiset of normalized tuples,
    timestamps in UTC."""
    out = Counter()
    for r in df.collect():
        out[tuple(norm_value(x) for x in r)] += 1
    return out


def shuffled(df, metric: str = "shuffleRecordsWritten") -> int:
    """How many rows all shuffles of a Spark frame write when it is computed; bytes
    with ``dataSize``."""
    conf, name = df.sparkSession.conf, "spark.sql.adaptive.enabled"
    adaptive = conf.get(name)
    conf.set(name, "false")  # a plan without stages to look into
    try:
        df = df.select("*")
        df.collect()
        plans, total = [df._jdf.queryExecution().executedPlan()], 0
    finally:
        conf.set(name, adaptive)
    while plans:
        plan = plans.pop()
        if plan.nodeName() == "Exchange":
            total += plan.metrics().apply(metric).value()
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return total


def duck_rows(sql: str, folder: str) -> Counter:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("rating_messages", "employees", "keyed_writes", "stream_commits",
                 "employee_sink"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    out = Counter()
    for r in con.execute(sql).fetchall():
        out[tuple(norm_value(x) for x in r)] += 1
    return out
