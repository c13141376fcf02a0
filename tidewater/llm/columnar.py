"""Columnar text helpers for the Arrow batches that Spark hands to a task.

Texts are UTF-8 bytes.  The functions cut them into words for a whole batch
at once and name each distinct word by a small number, so per-word work in
Python runs once for each distinct word and not for each occurrence.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text bytes that are cut into words together.  It bounds a task's memory;
# results do not depend on it.
BLOCK_BYTES = 32 << 20

_VISIBLE = np.array([b > 32 and b != 0xC2 and not 0xE1 <= b <= 0xE3 for b in range(256)])
_LETTER_OR_DIGIT = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_STOP = np.array([b in b",.;:!?" for b in range(256)])
_LOWER = bytes(range(256)).lower().translate(bytes(32 if 9 <= b <= 13 else b for b in range(256)))


def utf8(column: str | Column) -> Column:
    """A text column as bytes; null becomes empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string").cast("binary"), F.lit(b""))


def drawn(docs: DataFrame, ids: DataFrame, most_docs: int, id_col: str) -> DataFrame:
    """The documents of at most ``most_docs`` rows of ``ids``, drawn by a hash of
    their id, in one partition.  Only the texts that were drawn are shuffled.
    Rows match where they agree in all columns that both tables have."""
    chosen = ids.where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(most_docs)
    return docs.join(F.broadcast(chosen), [c for c in ids.columns if c in docs.columns]).repartition(1)


def buckets_of(df: DataFrame) -> int:
    """How many hash buckets a shuffle uses: the session's own setting."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def give_back_memory() -> None:
    """Return freed memory to the system.

    A Python worker lives on after its task, and what it keeps for later would
    count against the executor while other workers run."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def binary_parts(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (from 0, one more than values) and bytes of an array."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if len(array) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    wide = pa.types.is_large_binary(array.type)
    _, offsets, data = array.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)
    ends = ends[array.offset:array.offset + len(array) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return ends - ends[0], data[ends[0]:ends[-1]]


def binary_array(offsets: np.ndarray, data: np.ndarray | bytes) -> pa.Array:
    """The reverse of ``binary_parts``."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)])


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text",
           max_bytes: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """The rows of a task in blocks of at most ``max_bytes`` of text each, or
    of one row where a single text is longer."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        ends, _ = binary_parts(batch[text])
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(ends, ends[at] + max_bytes - size, "right")) - 1
            if to <= at and held:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
                give_back_memory()
                continue
            to = max(to, at + 1)
            held.append(batch.slice(at, to - at))
            size += int(ends[to] - ends[at])
            at = to
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
    held.clear()
    give_back_memory()


def parts(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """The texts in order, in slices of at most ``max_bytes`` or of one text; an empty
    array is one slice."""
    ends, _ = binary_parts(texts)
    at = 0
    while at < len(texts) or not at:
        to = max(at + 1, int(np.searchsorted(ends, ends[min(at, len(texts))] + max_bytes, "right")) - 1)
        yield texts.slice(at, to - at)
        at = to


def _coded(bounds: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    coded = binary_array(bounds, data).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


class Words(NamedTuple):
    """The words of a block of texts."""

    bounds: np.ndarray  # where each text's words begin, and their count at the end
    codes: np.ndarray  # the number of each occurrence's word
    distinct: pa.Array  # the words by number
    at: np.ndarray  # the byte of the block's text where each occurrence begins


def words(texts: pa.Array) -> Words:
    """Lower-cased (A-Z) words between ASCII white space."""
    ends, data = binary_parts(texts)
    data = np.frombuffer(data.tobytes().translate(_LOWER), np.uint8)
    inside = data != 32
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = ends[:-1][ends[:-1] < ends[1:]]
    starts[heads] = inside[heads]
    at = np.flatnonzero(starts)
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | starts[1:]
    del starts
    bounds = np.zeros(len(at) + 1, np.int64)
    bounds[1:] = np.flatnonzero(stops)
    del stops
    bounds[1:] += 1
    bounds[1:] -= at
    np.cumsum(bounds, out=bounds)
    data = data[inside]
    del inside
    codes, distinct = _coded(bounds, data)
    return Words(np.searchsorted(at, ends), codes, distinct, at)


def pieces(texts: pa.Array, at_stops: bool = False) -> Words:
    """Whole texts cut before each space that a visible character follows, and with
    ``at_stops`` also between an ASCII letter or digit and one of ``,.;:!?``, so that a
    word before a comma is no word of its own.

    No match of a byte-level tokenizer's split pattern crosses such a place,
    so encoding the pieces one by one equals encoding the text.  Lead bytes
    of non-ASCII white space do not count as visible."""
    ends, data = binary_parts(texts)
    starts = np.zeros(len(data), bool)
    np.equal(data[:-1], 32, out=starts[:-1])
    starts[:-1] &= _VISIBLE[data[1:]]
    filled = ends[:-1] < ends[1:]
    starts[ends[1:][filled] - 1] = False
    starts[ends[:-1][filled]] = True
    if at_stops:
        stops = np.flatnonzero(_STOP[data[1:]]) + 1
        starts[stops[_LETTER_OR_DIGIT[data[stops - 1]]]] = True
    at = np.flatnonzero(starts)
    codes, distinct = _coded(np.append(at, len(data)), data)
    return Words(np.searchsorted(at, ends), codes, distinct, at)


def joins_on(ends: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Whether each piece begins with a space and a visible character, so that
    encoding it right after any other text gives the same ids as alone."""
    starts = ends[:-1]
    second = np.minimum(starts + 1, max(len(data) - 1, 0))
    return (np.diff(ends) > 1) & (data[starts] == 32) & _VISIBLE[data[second]]


# A random number for each byte value, and an odd base.
_BYTE_HASH = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def hash_runs(numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``numbers[start:end]``, wherever it stands."""
    power = np.cumprod(np.full(len(numbers) + 1, _BASE, np.uint64))
    total = np.zeros(len(numbers) + 1, np.uint64)
    np.cumsum(numbers * power[:-1], out=total[1:])
    # Multiplying by the inverse power of the start takes the place out again.
    back = np.cumprod(np.full(len(numbers) + 1, pow(_BASE, -1, 1 << 64), np.uint64))
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def hash_words(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, equal in every task."""
    ends, data = binary_parts(distinct)
    return hash_runs(_BYTE_HASH[data], ends[:-1], ends[1:])


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
           picks: np.ndarray) -> np.ndarray:
    """The runs ``values[starts[i]:starts[i] + sizes[i]]`` of all picks i, joined."""
    size = sizes[picks]
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts[picks] - (ends - size), size) + np.arange(total)]


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds; an empty run gives 0."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]))
    filled = bounds[:-1] < bounds[1:]
    if filled.any():
        out[filled] = np.add.reduceat(values, bounds[:-1][filled], axis=0)
    return out


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes together, then all second
    ones and so on, since the high bytes repeat."""
    kind = values.dtype
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, kind.itemsize).T
    return kind.char.encode() + zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """The reverse of ``pack``."""
    kind = np.dtype(packed[:1].decode())
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8)
    return np.ascontiguousarray(planes.reshape(kind.itemsize, -1).T).view(kind).ravel()


def frame_bytes(**columns) -> bytes:
    """Columns of equal length as one compressed value of a row."""
    batch = pa.RecordBatch.from_pydict(columns)
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema,
                           options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def frame_of(data: bytes) -> pa.Table:
    """The reverse of ``frame_bytes``."""
    return pa.ipc.open_stream(data).read_all().combine_chunks()


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table for each run of rows with equal keys, across batches."""
    held: list[pa.RecordBatch] = []
    own = None
    for batch in batches:
        columns = [batch[k].to_pylist() for k in keys]
        found = list(zip(*columns))
        cuts = [i for i in range(1, len(found)) if found[i] != found[i - 1]]
        for at, to in pairwise([0, *cuts, len(found)] if found else []):
            if held and found[at] != own:
                yield pa.Table.from_batches(held)
                held = []
            own = found[at]
            held.append(batch.slice(at, to - at))
    if held:
        yield pa.Table.from_batches(held)
