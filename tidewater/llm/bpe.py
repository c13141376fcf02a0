"""Byte-level BPE encoding and decoding through one shuffle of distinct words.

Each task cuts its texts into pre-tokens and keeps their positions.  The
distinct ones travel to the task that owns their hash, where every distinct
word of the corpus is encoded once; the ids return to the block that asked and
are put back by position.  A common word travels once for each block of text,
not for each occurrence, so no word makes one task larger than the others.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columnar import (BLOCK_BYTES, binary_array, binary_parts, blocks, buckets_of,
                                    frame_bytes, frame_of, gather, give_back_memory, hash_words, pack,
                                    pieces, unpack, utf8)

# The split pattern that belongs to the public .tiktoken rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

# Pieces put back together at a time; it bounds memory, not results.
_PIECES_AT_ONCE = 1 << 18

_MESSAGE = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("sizes", pa.binary()),
                      ("data", pa.binary()), ("head", pa.binary())])
_MESSAGE_SQL = "block long, bucket int, sizes binary, data binary, head binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
           id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(id, ids array<int>): each text's token ids, without special tokens.

    Smaller ``block_bytes`` take less memory and shuffle common words more often.
    See ``encode_distinct`` for nulls and repeated rows."""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, pattern))

    def coder() -> Callable[[list[str]], Iterable[list[int]]]:
        import tiktoken
        ranks, pattern = shared.value
        made = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks,
                                 special_tokens={})
        return lambda texts: map(made.encode_ordinary, texts)

    return encode_distinct(docs, coder, id_col, text_col, block_bytes)


def encode_distinct(docs: DataFrame, coder: Callable[[], Callable[[list[str]], Iterable[list[int]]]],
                    id_col: str = "doc_id", text_col: str = "text",
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(id, ids array<int>): texts encoded by any byte-level tokenizer.

    ``coder()`` runs in a task and returns what encodes a list of texts.  One
    row for each input row, also where ids repeat or are null.  A null or
    empty text has no ids.  Other columns are left out.  ``docs`` should come
    from stored tables, so that a repeated task sees the same rows."""
    n = buckets_of(docs)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, table in enumerate(blocks(batches, max_bytes=block_bytes)):
            block = (TaskContext.get().partitionId() << 32) + k
            bounds, codes, distinct, _ = pieces(table["text"])
            order = np.argsort(-np.bincount(codes, minlength=len(distinct)), kind="stable")
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order))
            distinct = distinct.take(pa.array(order))
            bucket = (hash_words(distinct) % np.uint64(n)).astype(np.uint32)
            head = frame_bytes(id=table["id"].combine_chunks(), pieces=np.diff(bounds))
            rows = [(block, block % n, pack(bucket), pack(rank[codes]), head)]
            by = np.argsort(bucket, kind="stable")
            ends, data = binary_parts(distinct.take(pa.array(by)))
            cuts = np.searchsorted(bucket[by], np.arange(n + 1))
            for b in np.flatnonzero(np.diff(cuts)):
                own = ends[cuts[b]:cuts[b + 1] + 1]
                rows.append((block, int(b), pack(np.diff(own).astype(np.uint32)),
                             zstandard.compress(data[own[0]:own[-1]].tobytes(), 3), None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), _MESSAGE.types)], schema=_MESSAGE)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = coder()
        known: dict[bytes, bytes] = {}
        for message in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            # What describes a block passes through as it is.
            if not message["head"].null_count:
                yield message
                continue
            row = message.to_pylist()[0]
            ends = np.cumsum(unpack(row["sizes"])).tolist()
            data = zstandard.decompress(row["data"])
            asked = [data[a:b] for a, b in zip([0, *ends], ends)]
            new = [word for word in asked if word not in known]
            ids = encode_all([word.decode("utf-8", "replace") for word in new])
            known.update(zip(new, (array("I", x).tobytes() for x in ids)))
            found = [known[word] for word in asked]
            row["sizes"] = pack(np.fromiter(map(len, found), np.uint32, len(found)) // 4)
            row["data"] = pack(np.frombuffer(b"".join(found), np.uint32))
            yield pa.RecordBatch.from_pylist([row], schema=_MESSAGE)
        known.clear()
        del encode_all
        give_back_memory()

    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def reassemble(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        head = next(r for r in rows if r["head"] is not None)
        found = sorted((r for r in rows if r["head"] is None), key=lambda r: r["bucket"])
        docs_of = frame_of(head["head"])
        codes, order = unpack(head["data"]), np.argsort(unpack(head["sizes"]), kind="stable")
        sizes, starts = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        got = np.concatenate([unpack(r["sizes"]) for r in found] or [np.zeros(0)]).astype(np.int64)
        sizes[order], starts[order] = got, np.cumsum(got) - got
        values = np.concatenate([unpack(r["data"]) for r in found] or [np.zeros(0)]).astype(np.int32)
        ids = [gather(values, starts, sizes, codes[i:i + _PIECES_AT_ONCE])
               for i in range(0, len(codes), _PIECES_AT_ONCE)]
        bounds = np.concatenate([[0], np.cumsum(docs_of["pieces"].to_numpy())])
        before = np.concatenate([[0], np.cumsum(sizes[codes])])[bounds]
        del rows, head, found, codes, order
        give_back_memory()
        return pa.table({"id": docs_of["id"], "ids": pa.ListArray.from_arrays(
            pa.array(before, pa.int32()), pa.array(np.concatenate(ids or [values])))})

    return (docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
            .mapInArrow(ask, _MESSAGE_SQL).repartition(n, "bucket")
            .mapInArrow(answer, _MESSAGE_SQL)
            .groupBy("block").applyInArrow(reassemble, f"id {id_type}, ids array<int>")
            .withColumnRenamed("id", id_col))


def decode(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
           ids_col: str = "ids") -> DataFrame:
    """(id, ids, decoded binary): the bytes that the ids stand for.

    The token table is as small as the vocabulary, so every task holds it.
    Null ids decode to no bytes; an id outside the vocabulary is an error."""
    if len(set(ranks.values())) != len(ranks):
        raise ValueError("two tokens share an id")
    top = max(ranks.values(), default=-1) + 1
    tokens = [b""] * top
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast((tokens, set(range(top)) - set(ranks.values())))
    source = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))

    def join_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, gaps = shared.value
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        starts, table = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            ids = batch["ids"].fill_null([])
            for at in range(0, len(ids), 200):
                part = ids.slice(at, 200)
                flat = part.flatten().to_numpy(zero_copy_only=False)
                if len(flat) and (flat.min() < 0 or flat.max() >= len(tokens)
                                  or gaps and gaps & set(flat.tolist())):
                    raise ValueError("an id is outside the vocabulary")
                ends = np.concatenate([[0], np.cumsum(sizes[flat])])
                rows = np.concatenate([[0], np.cumsum(part.value_lengths().to_numpy())])
                yield pa.RecordBatch.from_pydict({
                    "id": batch["id"].slice(at, 200), "ids": part,
                    "decoded": binary_array(ends[rows], gather(table, starts, sizes, flat))
                    .cast(pa.binary())})
        give_back_memory()

    id_type = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(join_tokens, f"id {id_type}, ids array<int>, decoded binary")
            .withColumnRenamed("id", id_col).withColumnRenamed("ids", ids_col))
