"""Exact similarity join of texts on word n-grams, by T-occurrence search.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold.  A text can only link to others that share enough of its shingles,
so each text is a query over inverted lists: documents that occur in at least
T of its lists.  Three steps keep this small:

1. One shuffle of shingle hashes finds how many documents hold each shingle.
   Texts whose shingles are mostly theirs alone have no partner and leave.
2. Texts with equal sets become one class.  Classes that share one of their
   rarest shingles are gathered in regions; linked texts always are.
3. Inside a region, DivideSkip merges a query's short lists with a heap and
   probes its long lists by binary search.  Pairs that are connected already
   are not compared, so a large group of near copies does not cost all pairs.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columnar import (BLOCK_BYTES, binary_parts, blocks, buckets_of, frame_bytes, frame_of, hash_runs,
                                    hash_words, pack, runs, unpack, utf8, words)
from tidewater.llm.components import components
from tidewater.session import new_run_dir

# Texts of a region that are searched together.  A larger region is cut into
# parts, and every two parts meet in a task of their own.
PART_TEXTS = 4096

_LISTS = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("shingles", pa.binary()),
                    ("texts", pa.binary()), ("counts", pa.binary()), ("head", pa.binary())])
_LISTS_SQL = "block long, bucket int, shingles binary, texts binary, counts binary, head binary"


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (shingle hash, text number) pairs of a block by hash, and
    each text's number of distinct shingles."""
    found = words(texts)
    size = np.diff(found.bounds)
    count = np.where(size >= n_words, size - n_words + 1, np.minimum(size, 1))
    text = np.repeat(np.arange(len(size)), count)
    start = np.arange(len(text)) + np.repeat(found.bounds[:-1] - (np.cumsum(count) - count), count)
    shingle = hash_runs(hash_words(found.distinct)[found.codes], start,
                        np.minimum(start + n_words, found.bounds[1:][text]))
    order = np.argsort(shingle, kind="stable")
    shingle, text = shingle[order], text[order]
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
    return shingle[new], text[new], np.bincount(text[new], minlength=len(size))


def _shared_shingles(docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """(id, n_shingles, shared): each text's set size and, where enough of its
    shingles stand elsewhere too, those shingles from rare to common."""
    n = buckets_of(docs)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, table in enumerate(blocks(batches, max_bytes=BLOCK_BYTES // 8)):
            block = (TaskContext.get().partitionId() << 32) + k
            shingle, text, size = shingle_sets(table["text"], n_words)
            rows = [(block, block % n, None, None, None,
                     frame_bytes(id=table["id"].combine_chunks(), size=size))]
            cuts = np.searchsorted((shingle >> np.uint64(32)) * np.uint64(n) >> np.uint64(32),
                                   np.arange(n + 1))
            text = text.astype(np.uint32)
            for b in np.flatnonzero(np.diff(cuts)):
                own = slice(cuts[b], cuts[b + 1])
                rows.append((block, int(b), pack(shingle[own]), pack(text[own]), None, None))
            yield from _rows(rows, _LISTS).to_batches()

    def count(table: pa.Table) -> pa.Table:
        lists = [r for r in table.to_pylist() if r["head"] is None]
        rows = [tuple(r.values()) for r in table.to_pylist() if r["head"] is not None]
        if lists:
            shingles = [unpack(r["shingles"]) for r in lists]
            _, which, count = np.unique(np.concatenate(shingles), return_inverse=True,
                                        return_counts=True)
            count, at = count[which].astype(np.uint32), 0
            for row, own in zip(lists, shingles):
                docs_with = count[at:at + len(own)]
                at += len(own)
                shared = docs_with > 1
                rows.append((row["block"], row["bucket"], pack(own[shared]),
                             pack(unpack(row["texts"])[shared]), pack(docs_with[shared]), None))
        return _rows(rows, _LISTS)

    id_type = docs.schema["id"].dataType.simpleString()

    def by_text(table: pa.Table) -> pa.Table:
        lists = table.to_pylist()
        head = frame_of(next(r["head"] for r in lists if r["head"] is not None))
        lists = [r for r in lists if r["head"] is None]
        shingle, text, count = (np.concatenate([unpack(r[c]) for r in lists] or [np.zeros(0, np.uint64)])
                                for c in ("shingles", "texts", "counts"))
        text = text.astype(np.int64)
        order = np.lexsort((shingle, count, text))
        bounds = np.searchsorted(text[order], np.arange(head.num_rows + 1))
        size, shingle = head["size"].to_numpy(), shingle[order]
        enough = (100 * np.diff(bounds) >= percent * size) & (size > 0)
        return pa.table({"id": head["id"], "n_shingles": size, "shared": pa.array(
            [shingle[a:b].tobytes() if ok else None
             for a, b, ok in zip(bounds, bounds[1:], enough)], pa.binary())})

    return (docs.mapInArrow(index, _LISTS_SQL).groupBy("bucket").applyInArrow(count, _LISTS_SQL)
            .groupBy("block").applyInArrow(by_text, f"id {id_type}, n_shingles long, shared binary"))


def divide_skip(lists: list[np.ndarray], n_short: int, need: np.ndarray,
                skip: np.ndarray) -> np.ndarray:
    """Texts that occur in at least ``need[text]`` of the sorted lists.

    ``need`` must exceed the number of long lists, so a text that is in none of
    the ``n_short`` shortest lists cannot qualify.  Those are merged with a heap;
    the long ones are probed for the texts found, without ``skip``."""
    lists = sorted(lists, key=len)
    merged = np.fromiter(heapq.merge(*(x.tolist() for x in lists[:n_short])), np.int64)
    found, count = np.unique(merged, return_counts=True)
    open_ = ~skip[found]
    found, count = found[open_], count[open_]
    for left, own in zip(range(len(lists) - n_short, 0, -1), lists[n_short:]):
        able = count + left >= need[found]
        found, count = found[able], count[able]
        if not len(found):
            break
        place = np.minimum(np.searchsorted(own, found), len(own) - 1)
        count = count + (own[place] == found)
    return found[count >= need[found]]


def link(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """A component number for each text, given its shared shingles and set size."""
    texts = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    distinct, which = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(which, kind="stable")
    cuts = np.searchsorted(which[order], np.arange(len(distinct) + 1))
    inverted = texts[order]
    ends = np.cumsum([len(x) for x in sets])
    labels = np.arange(len(sets))
    for query, (end, own) in enumerate(zip(ends, sets)):
        # Whoever has joined the first text's component is found by the others.
        if query and labels[query] == labels[0]:
            continue
        lists = [inverted[cuts[i]:cuts[i + 1]] for i in which[end - len(own):end]]
        # |A & B| >= p |A | B|, solved for the intersection.
        need = -(-percent * (sizes + sizes[query]) // (100 + percent))
        least = -(-percent * int(sizes[query]) // 100)
        for other in divide_skip(lists, max(1, len(own) - least + 1), need, labels == labels[query]):
            if labels[other] != labels[query]:
                labels[labels == labels[other]] = labels[query]
    return labels


def ngram_components(docs: DataFrame, n_words: int = 5, percent: int = 75,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) of every text.

    Texts link when their sets of distinct ``n_words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; the component is the
    smallest id that links lead to.  A text with fewer words is one shingle.  A
    null or empty text has none and links with nothing.  Rows that share an id
    share a component; a row without an id gets a null component and links
    nothing.  Shingles are compared by 64-bit hashes."""
    source = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    path = new_run_dir(docs.sparkSession, "shingle-sets")
    complete = F.octet_length("shared") == 8 * F.col("n_shingles")
    (_shared_shingles(source, n_words, percent)
     .withColumn("same", F.when(complete, F.sha2("shared", 256)).otherwise(""))
     .write.parquet(path))
    texts = docs.sparkSession.read.parquet(path)
    sets = texts.where(F.col("shared").isNotNull() & F.col("id").isNotNull())

    # Texts with equal sets: the smallest id stands for them all.
    equal = sets.where("same != ''").groupBy("same").agg(F.min("id").alias("first"))
    copies = sets.select("id", "same").join(equal, "same").where("id != first")

    n = buckets_of(docs)
    rare = (sets.select("id", "same", "n_shingles", "shared")
            .mapInArrow(_rarest(percent), _rare_schema(sets))
            .join(copies.select("id", "same"), ["id", "same"], "left_anti"))
    heads = rare.groupBy("shingle").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    near = rare.join(heads.where("first != last"), "shingle").select("id", "first")
    regions = components(near)
    regions = regions.union(regions.select("component", "component").distinct())
    parts = regions.groupBy("component").agg(F.ceil(F.count("*") / PART_TEXTS).cast("int").alias("parts"))
    placed = (regions.join(parts, "component")
              .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .where("part != other or parts = 1")
              .select(F.col("node").alias("id"), F.col("component").alias("region"),
                      F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b")))
    found = (sets.join(copies.select("id", "same"), ["id", "same"], "left_anti")
             .select("id", "n_shingles", "shared").join(placed, "id")
             .repartition(n, "region", "a", "b").sortWithinPartitions("region", "a", "b", "id")
             .mapInArrow(_search(percent), _link_schema(sets)))
    joined = components(found.union(copies.select("id", "first")))
    return (texts.select("id", "n_shingles").join(joined.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "id").alias("component_id")))


def _rare_schema(sets: DataFrame) -> str:
    return f"id {sets.schema['id'].dataType.simpleString()}, same string, shingle long"


def _link_schema(sets: DataFrame) -> str:
    kind = sets.schema["id"].dataType.simpleString()
    return f"id {kind}, first {kind}"


def _rarest(percent: int) -> Callable:
    """Each text's rarest shingles, so many that every partner has one of them."""
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch["n_shingles"].to_numpy()
            ends, data = binary_parts(batch["shared"])
            ends, data = ends // 8, data.view(np.int64)
            # Shingles of this text alone are its rarest, and no partner has them.
            take = np.diff(ends) - -(-percent * size // 100) + 1
            row = np.repeat(np.arange(len(size)), take)
            at = np.arange(len(row)) + np.repeat(ends[:-1] - (np.cumsum(take) - take), take)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(row)), batch["same"].take(pa.array(row)), pa.array(data[at])],
                ["id", "same", "shingle"])
    return rarest


def _search(percent: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["region", "a", "b"]):
            sets = [np.frombuffer(x, np.uint64) for x in table["shared"].to_pylist()]
            labels = link(sets, table["n_shingles"].to_numpy(), percent)
            # The first text of each component stands for it.
            _, first, which = np.unique(labels, return_index=True, return_inverse=True)
            ids = table["id"].combine_chunks()
            yield pa.RecordBatch.from_arrays([ids, ids.take(pa.array(first[which]))], ["id", "first"])
    return search
