"""Nearest neighbours by inner product from an inverted multi-index.

Vectors are cut into two halves, and each half has centroids of its own.  A pair
of centroids is a cell, so a few centroids give many cells.  A query visits cells
in falling order of the sum of its two inner products with their centroids, which
a heap yields one by one, until the cells hold enough vectors; those are then
compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.columnar import buckets_of, runs

CENTROIDS = 64  # for each half
SAMPLE = 20_000  # vectors that the centroids are fitted to
SHARE = 0.6  # of all vectors that a query's cells must hold
SHARD_VECTORS, QUERY_BLOCK = 8192, 1024


def centroids(half: np.ndarray, k: int = CENTROIDS, rounds: int = 12) -> np.ndarray:
    """k-means, started from evenly spaced rows of the distinct ones."""
    distinct = np.unique(half, axis=0)
    means = distinct[np.linspace(0, len(distinct) - 1, min(k, len(distinct))).astype(int)]
    for _ in range(rounds):
        own = nearest(half, means)
        size = np.bincount(own, minlength=len(means))
        sums = np.zeros_like(means)
        np.add.at(sums, own, half)
        means = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], means)
    return means


def nearest(half: np.ndarray, means: np.ndarray) -> np.ndarray:
    """The closest centroid of each row."""
    return np.argmin((means ** 2).sum(1) - 2 * half @ means.T, 1)


def visit(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, need: float) -> np.ndarray:
    """Cells by falling ``first[i] + second[j]`` until they hold ``need`` vectors,
    as a table of true cells."""
    a, b = np.argsort(-first, kind="stable").tolist(), np.argsort(-second, kind="stable").tolist()
    high, low, held = first[a].tolist(), second[b].tolist(), sizes[np.ix_(a, b)].tolist()
    seen = np.zeros(sizes.shape, bool)
    heap, got = [(-high[0] - low[0], 0, 0)], 0
    while heap and got < need:
        _, i, j = heapq.heappop(heap)
        seen[a[i], b[j]] = True
        got += held[i][j]
        # Each cell is entered once: along its row, or down the first column.
        if j + 1 < len(b):
            heapq.heappush(heap, (-high[i] - low[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-high[i + 1] - low[0], i + 1, 0))
    return seen


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = SHARE,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` vectors found of largest inner product.

    A query's own id is no candidate.  Ties go to the smaller id.  Vectors that
    are null, empty, zero, or hold null or non-finite components take no part, nor
    do rows without an id or with another length than the first vector's.  With
    fewer candidates than ``k`` all are returned.  Every vector is indexed; only
    the centroids come from a sample.  ``share`` trades recall for time."""
    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector_col)
        fit = (F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
               & F.exists(v, lambda x: x != 0) & F.col(id_col).isNotNull())
        return df.where(fit).select(F.col(id_col).alias("id"), v.cast("array<double>").alias("vector"))

    rows = usable(vectors)
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"query_id {id_type}, rank int, {id_col} {id_type}, score double"
    sample = rows.orderBy(F.xxhash64("id"), "vector").limit(SAMPLE).toArrow()
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], schema)
    width = len(sample["vector"][0])
    rows = rows.where(F.size("vector") == width)
    fitted = _matrix(sample.filter(pa.compute.equal(pa.compute.list_value_length(sample["vector"]), width))["vector"])
    means = centroids(fitted[:, :width // 2]), centroids(fitted[:, width // 2:])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(pa.chunked_array([batch["vector"]]))
            cell = nearest(own[:, :width // 2], means[0]) * len(means[1]) + nearest(own[:, width // 2:], means[1])
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(cell.astype(np.int32))],
                                             ["id", "vector", "cell"])

    index = rows.mapInArrow(place, f"id {id_type}, vector array<double>, cell int")
    # At most one row for each pair of centroids.
    sizes = np.zeros(len(means[0]) * len(means[1]), np.int64)
    for row in index.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    total, sizes = int(sizes.sum()), sizes.reshape(len(means[0]), len(means[1]))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(pa.chunked_array([batch["vector"]]))
            near = own[:, :width // 2] @ means[0].T, own[:, width // 2:] @ means[1].T
            cells = [np.packbits(visit(a, b, sizes, max(share * total, k + 1))).tobytes() for a, b in zip(*near)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(cells, pa.binary())],
                                             ["id", "vector", "cells"])

    asked = usable(queries).where(F.size("vector") == width)
    blocks = asked.count() // QUERY_BLOCK + 1
    shards = total // SHARD_VECTORS + 1
    # Every block of queries meets every shard of the index once.
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = (asked.repartition(buckets_of(vectors), "id")
            .mapInArrow(route, f"id {id_type}, vector array<double>, cells binary")
            .select("id", "vector", "cells", F.lit(-1).alias("cell"), part(blocks).alias("block"), every(shards).alias("shard")))
    right = index.select("id", "vector", F.lit(None).cast("binary").alias("cells"), "cell",
                         every(blocks).alias("block"), part(shards).alias("shard"))

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["block", "shard"]):
            cell = table["cell"].to_numpy()
            asked, held = table.filter(pa.array(cell < 0)), table.filter(pa.array(cell >= 0))
            if not asked.num_rows or not held.num_rows:
                continue
            ids, own, cell = held["id"].to_numpy(), _matrix(held["vector"]), cell[cell >= 0]
            order = np.argsort(ids, kind="stable")
            ids, own, cell = ids[order], own[order], cell[order]
            found = []
            for query, vector, cells in zip(asked["id"].to_pylist(), _matrix(asked["vector"]),
                                            asked["cells"].to_pylist()):
                near = np.flatnonzero(np.unpackbits(np.frombuffer(cells, np.uint8))[cell] & (ids != query))
                if len(near):
                    # Summed alike wherever a vector stands, so equal vectors tie.
                    score = np.einsum("ij,j->i", own[near], vector)
                    if len(near) > k:
                        least = np.partition(score, len(score) - k)[len(score) - k]
                        near, score = near[score >= least], score[score >= least]
                    best = np.argsort(-score, kind="stable")[:k]
                    found.append((np.full(len(best), query), ids[near[best]], score[best]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 ["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (left.unionByName(right).repartition(buckets_of(vectors), "block", "shard")
            .sortWithinPartitions("block", "shard")
            .mapInArrow(rerank, f"query_id {id_type}, id {id_type}, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
