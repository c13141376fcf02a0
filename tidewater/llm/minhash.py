"""Near duplicates by MinHash with tensored banding, confirmed on full sets.

Texts are sets of word n-grams.  Texts that agree in all hashes of some table's
key are candidates.  Good recall takes many tables, and a key of its own for each
would take many hashes.  Here each text gets two small collections of half keys,
and every pair of a half from the first and one from the second is the key of a
table: ``HALVES`` squared tables for only twice ``HALVES`` half keys.

A text meets a candidate only in a table where both halves are shared, so halves
that one text has alone are dropped before any pair is formed.  Candidates that
hang together are gathered in regions, where the full sets decide.  Texts that are
linked already are not compared again, so a large group of copies does not cost all
its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columnar import BLOCK_BYTES, blocks, buckets_of, hash_runs, hash_words, mix, runs, utf8, words
from tidewater.llm.components import components
from tidewater.operators.common import bounded_broadcast
from tidewater.session import new_run_dir

# Half keys of each collection, and hashes of each half key.  Texts of similarity
# s share a table with probability (1 - (1 - s^4)^16)^2: 0.99998 at 0.85.
HALVES = 16
HASHES = 4

# Shingles and texts of a region that are compared together.  Larger regions are
# compared in parts.
PART_SHINGLES = 2_000_000
PART_TEXTS = 4096

_DRAW = np.random.default_rng(20240301)
_FACTORS = _DRAW.integers(0, 1 << 32, 2 * HALVES * HASHES, np.uint32) | np.uint32(1)
_SALTS = _DRAW.integers(0, 1 << 32, 2 * HALVES * HASHES, np.uint32)
_PLACES = _DRAW.integers(0, 1 << 63, (2 * HALVES, HASHES), np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes."""
    found = words(texts)
    size = np.diff(found.bounds)
    count = np.where(size >= n_words, size - n_words + 1, np.minimum(size, 1))
    ends = np.cumsum(count)
    start = np.arange(count.sum()) + np.repeat(found.bounds[:-1] - (ends - count), count)
    shingles = hash_runs(hash_words(found.distinct)[found.codes], start,
                         np.minimum(start + n_words, np.repeat(found.bounds[1:], count)))
    return [np.unique(shingles[a:b]) for a, b in pairwise([0, *ends.tolist()])]


def half_keys(sets: list[np.ndarray]) -> np.ndarray:
    """The half keys of both collections, one row for each set; none may be empty."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(sets), 2 * HALVES, HASHES), np.uint64)
    for i, (factor, salt) in enumerate(zip(_FACTORS, _SALTS)):
        least[:, i // HASHES, i % HASHES] = np.minimum.reduceat((shingles ^ salt) * factor, starts)
    return mix((least * _PLACES).sum(axis=2))


def _sketches(docs: DataFrame, n_words: int) -> DataFrame:
    """(id, n_shingles, content, first, second): each text's set size, a digest of
    the set, and its two collections of half keys; null without words."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches, max_bytes=BLOCK_BYTES // 4):
            sets = shingle_sets(table["text"], n_words)
            filled = [i for i, own in enumerate(sets) if len(own)]
            keys: list = [None] * len(sets)
            if filled:
                for i, own in zip(filled, half_keys([sets[i] for i in filled]).view(np.int64)):
                    keys[i] = own
            yield pa.RecordBatch.from_arrays([
                table["id"].combine_chunks(), pa.array([len(x) for x in sets], pa.int64()),
                pa.array([hashlib.blake2b(x, digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
                *(pa.array([None if k is None else k[side] for k in keys], pa.list_(pa.int64()))
                  for side in (slice(HALVES), slice(HALVES, None)))],
                ["id", "n_shingles", "content", "first", "second"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(
        sketch, f"id {kind}, n_shingles long, content binary, first array<long>, second array<long>")


def _shared(sets: DataFrame, side: str) -> DataFrame:
    """The half keys of one collection that several sets have, by set."""
    keys = sets.select("id", F.explode(side).alias("key"))
    common = keys.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1").select("key")
    return keys.join(common, "key", "left_semi").groupBy("id").agg(F.collect_list("key").alias(side))


def _candidates(sets: DataFrame, path: str) -> DataFrame:
    """(id, head): every set with the smallest id of each table key that it shares."""
    _shared(sets, "first").join(_shared(sets, "second"), "id").write.parquet(f"{path}/halves")
    halves = sets.sparkSession.read.schema(
        f"id {sets.schema['id'].dataType.simpleString()}, first array<long>, second array<long>").parquet(f"{path}/halves")
    keys = (halves.select("id", F.explode("first").alias("first"), "second")
            .select("id", "first", F.explode("second").alias("second"))
            .select("id", F.xxhash64("first", "second").alias("key")))
    heads = keys.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head != last")
    return keys.join(heads, "key").where("id != head").select("id", "head").distinct()


def link(sets: list[np.ndarray], labels: np.ndarray, asks: np.ndarray, percent: int) -> np.ndarray:
    """Join the labels of sets whose similarity reaches ``percent``.

    Each asking set is compared with all sets of other labels.  Where all of them
    ask, those with the first one's label need not, as the others find them."""
    sizes = np.array([len(x) for x in sets])
    bounds = np.cumsum([0, *sizes])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    own, labels, every = np.zeros(len(codes), bool), labels.copy(), bool(asks.all())
    for query in np.flatnonzero(asks):
        if every and query and labels[query] == labels[0]:
            continue
        size = sizes[query]
        able = (labels != labels[query]) & (100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size))
        if not able.any():
            continue
        mine = codes[bounds[query]:bounds[query + 1]]
        own[mine] = True
        shared = np.add.reduceat(own[codes], bounds[:-1], dtype=np.int64)
        own[mine] = False
        linked = able & (100 * shared >= percent * (sizes + size - shared))
        labels[np.isin(labels, labels[linked])] = labels[query]
    return labels


def _confirm(docs: DataFrame, placed: DataFrame, n_words: int, percent: int) -> DataFrame:
    """(id, first): links among the texts that ``placed`` (id, region, a, b, ask,
    label) puts together; texts of one label count as linked."""
    kind = docs.schema["id"].dataType.simpleString()
    places = ["region", "a", "b"]

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches, max_bytes=BLOCK_BYTES // 4):
            sets = pa.array([x.tobytes() for x in shingle_sets(table["text"], n_words)], pa.binary())
            yield from table.set_column(table.schema.get_field_index("text"), "shingles", sets).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, places):
            table = table.filter(pc.greater(pc.binary_length(table["shingles"]), 0))
            if table.num_rows > 1:
                given = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
                labels = link([np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()], given,
                              table["ask"].to_numpy(), percent)
                _, first, which = np.unique(labels, return_index=True, return_inverse=True)
                ids = table["id"].combine_chunks()
                yield pa.RecordBatch.from_arrays([ids, ids.take(pa.array(first[which]))], ["id", "first"])

    return (docs.join(bounded_broadcast(placed), "id").select("id", *places, "ask", "label", "text")
            .mapInArrow(shingle, f"id {kind}, region {kind}, a int, b int, ask boolean, label {kind}, shingles binary")
            .repartition(buckets_of(docs), *places).sortWithinPartitions(*places, "id")
            .mapInArrow(compare, f"id {kind}, first {kind}").where("id != first"))


def near_duplicates(docs: DataFrame, n_words: int = 3, percent: int = 85,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) of every text.

    Texts link when their sets of distinct ``n_words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; the component is the smallest id that
    links lead to.  Words are lower-cased (A-Z) and lie between ASCII white space.  A
    text with fewer words is one shingle; a null or empty text has none and links with
    nothing.  Rows that share an id share a component; a row without an id gets a
    null component and links nothing.  Shingles are compared by 64-bit hashes."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "near-duplicates")
    source = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    _sketches(source, n_words).write.parquet(f"{path}/sketches")
    texts = spark.read.parquet(f"{path}/sketches")

    # Texts with equal sets are one set; the smallest id stands for it.
    (texts.where("content is not null and id is not null")
     .groupBy("content", "n_shingles", "first", "second").agg(F.min("id").alias("id")).write.parquet(f"{path}/sets"))
    sets = spark.read.parquet(f"{path}/sets")

    regions = components(_candidates(sets, path))
    regions = (regions.union(regions.select("component", "component").distinct())
               .withColumnsRenamed({"node": "id", "component": "region"})
               .join(sets.groupBy("id").agg(F.sum("n_shingles").alias("n_shingles")), "id"))
    sizes = regions.groupBy("region").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / PART_SHINGLES), F.ceil(F.count("*") / PART_TEXTS)).cast("int").alias("parts"))
    (regions.join(sizes, "region").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
     .select("id", "region", "parts", "part").write.parquet(f"{path}/regions"))
    members = spark.read.parquet(f"{path}/regions")

    # Each part is searched by itself, together with the region's first text.
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    alone = members.select(
        "id", "region", F.explode(F.when(F.col("id") == F.col("region"), everywhere).otherwise(F.array("part"))).alias("a"),
        F.lit(0).alias("b"), F.lit(True).alias("ask"), F.col("id").alias("label"))
    _confirm(source, alone, n_words, percent).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")

    # In a region of several parts, texts outside its largest group then ask all parts.
    divided = members.where("parts > 1")
    if not divided.isEmpty():
        groups = components(links).withColumnsRenamed({"node": "id", "component": "label"})
        divided = divided.join(groups, "id", "left").withColumn("label", F.coalesce("label", "id"))
        largest = (divided.groupBy("region", "label").agg(F.count("*").alias("n"))
                   .groupBy("region").agg(F.max_by("label", F.struct("n", "label")).alias("main")))
        asking = divided.join(largest, "region").where("label != main")
        askers = asking.groupBy("region").agg(F.ceil(F.count("*") / PART_TEXTS).cast("int").alias("askers"))
        asking = (asking.join(askers, "region")
                  .select("id", "region", F.explode(everywhere).alias("a"),
                          F.pmod(F.xxhash64("id"), F.col("askers")).cast("int").alias("b"), F.lit(True).alias("ask"), "label"))
        asked = (divided.join(askers, "region")
                 .select("id", "region", F.col("part").alias("a"), F.explode(F.sequence(F.lit(0), F.col("askers") - 1)).alias("b"),
                         F.lit(False).alias("ask"), "label"))
        links = links.union(_confirm(source, asking.union(asked), n_words, percent))

    # Rows that share an id link the sets that they hold.
    repeated = texts.groupBy("id").agg(F.count("*").alias("rows")).where("rows > 1 and id is not null").select("id")
    held = texts.join(repeated, "id").select("id", "content").join(
        sets.select("content", F.col("id").alias("first")), "content").select("id", "first")
    joined = components(links.union(held))
    found = (sets.join(joined.withColumnRenamed("node", "id"), "id", "left")
             .select("content", F.coalesce("component", "id").alias("component")))
    return (texts.join(found, "content", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))
