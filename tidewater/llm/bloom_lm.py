"""Language-model scores from a log-frequency Bloom filter.

The filter does not store counts.  An n-gram that was seen c times is entered
once for each level from 1 to 1 + log(c), and a reader asks for level after
level until one is missing.  An n-gram is never forgotten; one that was not seen
is taken for a rare one now and then, equally often at every size of the corpus.

Counting runs over hash buckets, and each bucket fills a segment of the filter
of its own.  The texts' n-grams are looked up where their segment is, so no task
holds the whole filter and it grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columnar import (BLOCK_BYTES, blocks, buckets_of, frame_bytes, frame_of, hash_words, mix,
                                    pack, run_sums, unpack, utf8, words)
from tidewater.session import new_run_dir

LEVEL = 1.5  # counts of one level differ by less than this factor
BITS, PROBES = 10, 6  # of the filter for each entry
PRIOR = 50.0  # how many uses of a word its followers' overall frequency is worth
_END = np.uint64(0x5BD1E9955BD1E995)

_COUNTS = pa.schema([("kind", pa.string()), ("block", pa.int64()), ("bucket", pa.int32()),
                     ("grams", pa.binary()), ("counts", pa.binary()), ("head", pa.binary()),
                     ("tokens", pa.int64()), ("words", pa.int64())])
_COUNTS_SQL = ("kind string, block long, bucket int, grams binary, counts binary, head binary, "
               "tokens long, words long")


def _rows(rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(_COUNTS)
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, _COUNTS.types)], schema=_COUNTS)


def _bucket(grams: np.ndarray, n: int) -> np.ndarray:
    return ((grams >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of two words in a row."""
    return mix(before * np.uint64(0xC2B2AE3D27D4EB4F) + word)


def _salt(level: int) -> np.uint64:
    return np.uint64(level * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)


def _places(grams: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    key = mix(grams + _salt(level))
    step = key >> np.uint64(32) | np.uint64(1)
    for _ in range(PROBES):
        yield ((key & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        key = key + step


def segment(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The packed bits of one bucket's n-grams, ``BITS`` for each entry."""
    levels = 1 + np.floor(np.log(counts) / np.log(LEVEL) + 1e-9).astype(np.int64)
    size = -(-int(levels.sum()) * BITS // 8) * 8  # whole bytes, as readers see only those
    bits = np.zeros(size, np.uint8)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for place in _places(grams[levels >= level], level, size):
            bits[place] = 1
    return np.packbits(bits, bitorder="little")


def levels_of(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The highest level of each n-gram in its segment; 0 if it is not there."""
    seen, left = np.zeros(len(grams), np.uint8), np.arange(len(grams) if len(bits) else 0)
    level = 1
    while len(left):
        own, hit = grams[left], np.arange(len(left))
        key = mix(own + _salt(level))
        step = key >> np.uint64(32) | np.uint64(1)
        for _ in range(PROBES):
            at = ((key[hit] & np.uint64(0xFFFFFFFF)) * np.uint64(8 * len(bits)) >> np.uint64(32)).astype(np.int64)
            hit = hit[bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1]
            key = key + step
        left = left[hit]
        seen[left] = level
        level += 1
    return seen


def frequency(levels: np.ndarray) -> np.ndarray:
    """About how often n-grams of these levels were seen."""
    # The middle of the level's counts, by ratio; a single use stays 1.
    return np.where(levels > 1, LEVEL ** (levels - 0.5), levels)


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Score every text by a model of those rows for which ``training`` is true.

    Tokens are the lower-cased (A-Z) words between ASCII white space and one end
    for each text, so a null or empty text is one token.  Returns the id,
    ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability with exact single-word
    counts, one added to each) and ``score`` (that of a word given the one before,
    from the filter).  One row for each input row, repeated and null ids included."""
    spark, n = docs.sparkSession, buckets_of(docs)
    source = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"),
                         F.coalesce(training, F.lit(False)).alias("training"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, table in enumerate(blocks(batches, max_bytes=BLOCK_BYTES // 8)):
            block = (TaskContext.get().partitionId() << 32) + k
            found = words(table["text"])
            end = len(found.distinct)
            tokens = np.insert(found.codes, found.bounds[1:], end)
            bounds = found.bounds + np.arange(len(found.bounds))
            order = np.argsort(-np.bincount(tokens, minlength=end + 1), kind="stable")
            rank = np.empty(end + 1, np.uint32)
            rank[order] = np.arange(end + 1)
            tokens, grams = rank[tokens], np.append(hash_words(found.distinct), _END)[order]
            learnt = np.repeat(table["training"].to_numpy(), np.diff(bounds))
            head = frame_bytes(id=table["id"].combine_chunks(), training=table["training"].combine_chunks(),
                               tokens=np.diff(bounds))
            yield from _rows([("text", block, block % n, pack(grams), pack(tokens), head, None, None)]).to_batches()
            single = np.bincount(tokens[learnt], minlength=end + 1).astype(np.uint32)
            order = np.argsort(grams)
            before = np.roll(tokens, 1)
            before[bounds[:-1]] = rank[end]
            double, which = np.unique(pair(grams[before], grams[tokens]), return_inverse=True)
            uses = np.bincount(which[learnt], minlength=len(double))
            for kind, own, counts in (("word", grams[order], single[order]),
                                      ("pair", double, uses.astype(np.uint32))):
                cuts = np.searchsorted(_bucket(own, n), np.arange(n + 1))
                yield from _rows([(kind, block, b, pack(own[cuts[b]:cuts[b + 1]]),
                                   pack(counts[cuts[b]:cuts[b + 1]]), None, None, None)
                                  for b in np.flatnonzero(np.diff(cuts)).tolist()]).to_batches()

    def total(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out = [tuple(r.values()) for r in rows if r["kind"] == "text"]
        asked = []
        for kind in ("word", "pair"):
            own = [r for r in rows if r["kind"] == kind]
            if own:
                grams = [unpack(r["grams"]) for r in own]
                names, which = np.unique(np.concatenate(grams), return_inverse=True)
                sums = np.bincount(which, np.concatenate([unpack(r["counts"]) for r in own]),
                                   minlength=len(names)).astype(np.int64)
                asked.append((kind, [(r["block"], len(g)) for r, g in zip(own, grams)], names, which, sums))
        if not asked:
            return _rows(out)
        bucket = next(r["bucket"] for r in rows if r["kind"] != "text")
        bits = segment(*(np.concatenate(x) for x in zip(*((names[sums > 0], sums[sums > 0])
                                                          for *_, names, _, sums in asked))))
        for kind, own, names, which, sums in asked:
            levels, at = levels_of(bits, names), 0
            for block, size in own:
                part = which[at:at + size]
                out.append((kind, block, bucket, pack(levels[part]), pack(sums[part]) if kind == "word" else None,
                            None, None, None))
                at += size
            if kind == "word":
                out.append(("total", None, bucket, None, None, None, int(sums.sum()), int((sums > 0).sum())))
        return _rows(out)

    path = new_run_dir(spark, "word-counts")
    source.mapInArrow(count, _COUNTS_SQL).groupBy("bucket").applyInArrow(total, _COUNTS_SQL).write.parquet(path)
    counted = spark.read.parquet(path)
    n_train, n_words = (x or 0 for x in counted.where("kind = 'total'").agg(F.sum("tokens"), F.sum("words")).first())

    def score(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["bucket"])
        text = next(r for r in rows if r["kind"] == "text")
        head, grams, tokens = frame_of(text["head"]), unpack(text["grams"]), unpack(text["counts"])

        def answers(kind: str, column: str) -> np.ndarray:
            return np.concatenate([unpack(r[column]) for r in rows if r["kind"] == kind])

        # Answers come in the order of the n-grams' hashes, as buckets are ranges of them.
        order = np.argsort(grams)
        exact, about = np.empty(len(grams), np.int64), np.empty(len(grams))
        exact[order], about[order] = answers("word", "counts"), frequency(answers("word", "grams"))
        overall = (about + 1) / (n_train + n_words + 1)
        bounds = np.append(0, np.cumsum(head["tokens"].to_numpy()))
        before = np.roll(tokens, 1)
        before[bounds[:-1]] = np.flatnonzero(grams == _END)[0]
        which = np.unique(pair(grams[before], grams[tokens]), return_inverse=True)[1]
        both = np.minimum(frequency(answers("pair", "grams"))[which], about[before])
        logs = np.log10((both + PRIOR * overall[tokens]) / (about[before] + PRIOR))
        size = np.diff(bounds)
        return pa.table({
            "id": head["id"], "training": head["training"], "n_tokens": size,
            "n_known": run_sums((exact > 0)[tokens].astype(float), bounds).astype(np.int64),
            "train_tokens": np.full(len(size), n_train),
            "base_score": run_sums(np.log10(exact + 1)[tokens], bounds) - size * np.log10(n_train + n_words + 1),
            "score": run_sums(logs, bounds)})

    id_type = source.schema["id"].dataType.simpleString()
    return (counted.where("kind != 'total'").groupBy("block")
            .applyInArrow(score, f"id {id_type}, training boolean, n_tokens long, n_known long, "
                          "train_tokens long, base_score double, score double")
            .withColumnRenamed("id", id_col))
