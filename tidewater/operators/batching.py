"""Sink write batches: each partition's messages, in offset order, grouped
into batches that close at ``size`` records or ``interval`` after the
opening message's broker time.

A batch opened at message k ends just before next(k), the first later
message that may not join: the one at k + size, or an earlier one whose time
is at least ts(k) + interval.  Batches are thus contiguous, and the openers
are the chain 1, next(1), next(next(1)), ...  The chain is sequential, but a
partition is cut into chunks of ``chunk`` messages and worked on in three
passes, so no task ever holds more than one chunk:

1. per chunk (plus the first size-1 messages of the next chunk): next(k) by
   a range-maximum search, then -- for each possible entry point among the
   chunk's first ``size`` messages -- where its chain leaves the chunk and
   how many batches it opens on the way (pointer jumping in numpy);
2. per partition, over those small summaries only: fold the chunks in order
   to find each chunk's true entry point and first batch number;
3. per chunk again: walk the chain from the true entry and emit the batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.common import POSITION
from tidewater.operators.topic import offset_ranks

BATCH_CHUNK = 1 << 20


def _next_pointers(ts: np.ndarray, size: int, interval: int) -> np.ndarray:
    """next[i] (0-based, may equal len(ts) = past the end) for every i."""
    n = len(ts)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    levels = max(1, int(np.ceil(np.log2(max(size, 2)))) + 1)
    table = [ts.astype(np.int64)]
    for p in range(1, levels):
        prev = table[-1]
        step = 1 << (p - 1)
        cur = prev.copy()
        if step < n:
            # max over [i, i + 2^p), clipped at the end of the array
            cur[: n - step] = np.maximum(prev[: n - step], prev[step:])
        table.append(cur)
    idx = np.arange(n, dtype=np.int64)
    threshold = ts.astype(np.int64) + interval
    bound = np.minimum(idx + size, n)           # exclusive search bound
    pos = idx + 1
    for p in range(levels - 1, -1, -1):
        width = 1 << p
        ok = pos + width <= bound
        safe = np.minimum(pos, n - 1)
        below = table[p][safe] < threshold
        move = ok & below
        pos = np.where(move, pos + width, pos)
    return np.minimum(pos, bound)


def _chunk_frame(pdf: pd.DataFrame):
    pdf = pdf.sort_values("rank")
    return (pdf["rank"].to_numpy(np.int64), pdf["ts"].to_numpy(np.int64),
            pdf["offset"].to_numpy(np.int64), pdf["_look"].to_numpy(bool))


def _summarize(size: int, interval: int, chunk: int):
    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        topic, partition, c = key
        rank, ts, _, look = _chunk_frame(pdf)
        nxt = _next_pointers(ts, size, interval)
        n_own = int((~look).sum())
        # Pointer jumping over the chunk's own messages; leaving the chunk
        # goes to the sentinel n_own.
        own = nxt[:n_own]
        ptr = np.where(own < n_own, own, n_own)
        ptr = np.append(ptr, n_own)
        cnt = np.append(np.ones(n_own, dtype=np.int64), 0)
        term = np.where(ptr[:-1] < n_own, ptr[:-1], np.arange(n_own))
        term = np.append(term, n_own)
        for _ in range(int(np.ceil(np.log2(n_own + 1))) + 1):
            cnt = cnt + cnt[ptr]
            ptr = ptr[ptr]
            term = term[term]
        entries = np.arange(min(size, n_own))
        base_rank = int(rank[0]) if len(rank) else 0
        exit_local = nxt[term[entries]]
        return pd.DataFrame({
            "topic": topic, "partition": partition, "chunk": c,
            "entry": base_rank + entries,
            "exit": base_rank + exit_local,
            "opened": cnt[entries],
        })
    return run


def _fold(chunk: int):
    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        topic, partition = key
        table = {(int(r.chunk), int(r.entry)): (int(r.exit), int(r.opened))
                 for r in pdf.itertuples()}
        chunks = sorted({int(c) for c in pdf["chunk"]})
        out = []
        entry, base = 1, 0
        for c in chunks:
            if entry > (c + 1) * chunk:
                continue
            if (c, entry) not in table:
                break  # the last batch reached past the partition's end
            out.append((topic, partition, c, entry, base))
            exit_rank, opened = table[(c, entry)]
            entry, base = exit_rank, base + opened
        return pd.DataFrame(out, columns=["topic", "partition", "chunk", "entry", "base"])
    return run


def _label(size: int, interval: int):
    def run(key: tuple, pdf: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        cols = ["topic", "partition", "batch_no", "first_offset", "last_offset",
                "messages", "opened_at_us"]
        if pdf.empty or entries.empty:
            return pd.DataFrame({c: pd.Series([], dtype=object if c == "topic" else "int64")
                                 for c in cols})
        topic, partition, _ = key
        rank, ts, offset, look = _chunk_frame(pdf)
        nxt = _next_pointers(ts, size, interval)
        n_own = int((~look).sum())
        x = int(entries["entry"].iloc[0]) - int(rank[0])
        b = int(entries["base"].iloc[0])
        rows = []
        while 0 <= x < n_own:
            end = int(nxt[x])
            rows.append((topic, partition, b, int(offset[x]), int(offset[end - 1]),
                         end - x, int(ts[x])))
            x, b = end, b + 1
        return pd.DataFrame(rows, columns=cols)
    return run


def sink_batches(messages: DataFrame, size: int = 1000, interval_ms: int = 1000,
                 chunk: int = BATCH_CHUNK) -> DataFrame:
    """One row per write batch: topic, partition, batch_no, first_offset,
    last_offset, messages, opened_at."""
    if size < 1 or chunk < size:
        raise ValueError("need size >= 1 and chunk >= size")
    interval = int(interval_ms) * 1000
    pos = messages.select(*POSITION, F.unix_micros("timestamp").alias("ts"))
    ranked = offset_ranks(pos).withColumn(
        "chunk", F.floor((F.col("rank") - 1) / F.lit(chunk)).cast("bigint"))
    # The first size-1 messages of each chunk also travel with the chunk
    # before it, so a batch opened near a chunk's end can see its members.
    look = (ranked.where((F.col("chunk") > 0)
                         & (F.pmod(F.col("rank") - 1, F.lit(chunk)) < size - 1))
            .withColumn("chunk", F.col("chunk") - 1).withColumn("_look", F.lit(True)))
    rows = ranked.withColumn("_look", F.lit(False)).unionByName(look).select(
        "topic", "partition", "chunk", "rank", "offset", "ts", "_look")
    # Both chunk passes read these rows: checkpoint them once (a compact
    # table of numbers) instead of ranking the topic twice.
    from tidewater.session import work_root
    work_root(messages.sparkSession)
    rows = rows.checkpoint(eager=True)
    keys = ["topic", "partition", "chunk"]
    summary = rows.groupBy(*keys).applyInPandas(
        _summarize(size, interval, chunk),
        "topic string, partition int, chunk long, entry long, exit long, opened long")
    entries = summary.groupBy("topic", "partition").applyInPandas(
        _fold(chunk), "topic string, partition int, chunk long, entry long, base long")
    batches = rows.groupBy(*keys).cogroup(entries.groupBy(*keys)).applyInPandas(
        _label(size, interval),
        "topic string, partition int, batch_no long, first_offset long, last_offset long, "
        "messages long, opened_at_us long")
    return batches.select("topic", "partition", "batch_no", "first_offset", "last_offset",
                          "messages", F.timestamp_micros("opened_at_us").alias("opened_at"))
