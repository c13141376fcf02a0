"""Row ids derived from a record's topic position.

A random UUID changes when a micro-batch is replayed, so a replay would
store the same message twice.  An MD5 of the position, laid out as a UUID,
is the same on every replay and differs for every position -- equal
payloads at different positions still get different ids.  An optional
namespace keeps ids apart when a recreated topic reuses offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def position_uuid(topic: Column, partition: Column, offset: Column,
                  namespace: str | None = None) -> Column:
    """Canonical lower-case 8-4-4-4-12 UUID text from a topic position."""
    parts = [topic.cast("string"), partition.cast("string"), offset.cast("string")]
    if namespace:
        parts = [F.lit(namespace)] + parts
    h = F.md5(F.concat_ws(":", *parts))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12))


def random_uuid() -> Column:
    """A random UUID per row (different on replay)."""
    return F.expr("uuid()")
