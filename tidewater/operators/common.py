"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import work_root

POSITION = ["topic", "partition", "offset"]
TOPIC_PARTITION = ["topic", "partition"]

# Offsets per chunk when a computation needs an order inside a topic
# partition.  Windows run per (topic, partition, chunk), so no task ever holds
# more than one chunk of a partition, however large the partition grows.
OFFSET_CHUNK = 1 << 20


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per topic position.  Rows read twice are equal in every column,
    so a plain ``distinct`` over the selected columns is exact.  It plans as a
    hash aggregate with every column as a grouping key (binary payloads can
    be keys, but not aggregate buffers), so copies are combined map-side
    before the shuffle.  Select only the needed columns first: only those
    then travel through the shuffle."""
    return df.distinct()


def chunk_of(offset_col: str = "offset", chunk: int = OFFSET_CHUNK):
    """Chunk number of an offset (integral division, offsets are >= 0)."""
    return F.expr(f"`{offset_col}` div {int(chunk)}")


def bounded_broadcast(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Broadcast a small, derived table only after checking its size.

    The table is checkpointed first (cutting its lineage, so the count and
    the join do not recompute it) and broadcast when it has at most
    ``max_rows`` rows; above that it is returned as is and joins shuffle."""
    work_root(df.sparkSession)
    snap = df.checkpoint(eager=True)
    if snap.count() <= max_rows:
        return F.broadcast(snap)
    return snap
