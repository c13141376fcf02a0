"""Token ids in compressed files with random access.

Documents stand in ascending id order in shards.  Each shard is compressed by
Re-Pair: again and again the most frequent pairs of neighbouring ids become new
symbols, until no pair is frequent.  A shard keeps the rules, how many ids each
symbol expands to, and where each document begins, so any document can be read
without expanding the others.  The files are Parquet, one row for each shard.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.columnar import (binary_parts, blocks, buckets_of, frame_bytes, frame_of,
                                    gather, joins_on, pack, pieces, unpack, utf8)
from tidewater.operators.common import bounded_broadcast

# Text bytes in a shard, or those of one document where it is longer.
SHARD_BYTES = 16 << 20
# Pairs replaced together, and the fewest uses worth a rule.
PAIRS_A_ROUND, LEAST_USES = 4096, 32
# Distinct words that the tokenizer gets as one text, and texts in one call.
_WORDS_AT_ONCE, _TEXTS_AT_ONCE = 64, 256
# How many words' ids a worker keeps for its next shards, and the most bytes of such a word.
_KEPT_WORDS, _KEPT_BYTES = 1 << 19, 32

_SHARD = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("n_ids", pa.int64()),
                    ("rules", pa.binary()), ("expansions", pa.binary()),
                    ("symbols", pa.binary()), ("docs", pa.binary())])
_SHARD_SQL = ("part int, shard int, n_ids long, rules binary, expansions binary, "
              "symbols binary, docs binary")

# Encodes distinct words: all their ids, and where those of each word begin
# (one more than words).
WordCoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class _Tokenizer:
    """The tokenizer that a JSON text describes.  It keeps the ids of the words that it
    has encoded, since most words of a shard were in earlier ones too."""

    def __init__(self, text: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each core has a task of its own
        from tokenizers import Tokenizer
        self.made = Tokenizer.from_str(text)
        self.made.encode_special_tokens = True
        # The bytes of each token; a byte-level vocabulary writes each byte as one character.
        self.sizes = np.zeros(self.made.get_vocab_size(), np.int64)
        for token, number in self.made.get_vocab().items():
            self.sizes[number] = len(token)
        self.words = pa.array([], pa.large_binary())
        self.ids, self.begins = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode_new(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """What a ``WordCoder`` returns, all from the tokenizer."""
        ends, data = binary_parts(words)
        cuts = ends[:-1][~joins_on(ends, data) | (np.arange(len(words)) % _WORDS_AT_ONCE == 0)]
        raw = data.tobytes()
        texts = [raw[a:b].decode() for a, b in pairwise([*cuts.tolist(), len(raw)])]
        ids = [np.array(found.ids, np.uint32) for at in range(0, len(texts), _TEXTS_AT_ONCE)
               for found in self.made.encode_batch_fast(texts[at:at + _TEXTS_AT_ONCE], add_special_tokens=False)]
        ids = np.concatenate(ids or [np.zeros(0, np.uint32)])
        # Tokens never cross words, so their bytes tell where each word ends.
        return ids, np.searchsorted(np.append(0, np.cumsum(self.sizes[ids])), ends)

    def encode_all(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """What a ``WordCoder`` returns; only words that are not kept are encoded."""
        place = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy()
        new = np.flatnonzero(place < 0)
        place = place.astype(np.int64)
        place[new] = len(self.words) + np.arange(len(new))
        new_words = words.take(pa.array(new))
        ids, begins = self.encode_new(new_words)
        all_words = pa.concat_arrays([self.words, new_words])
        all_ids = np.concatenate([self.ids, ids])
        all_begins = np.append(self.begins[:-1], begins + len(self.ids))

        def ids_of(picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            sizes = np.diff(all_begins)
            return gather(all_ids, all_begins[:-1], sizes, picks), np.append(0, np.cumsum(sizes[picks]))

        # When there are too many, those of this shard are the likeliest in the next.
        kept = np.arange(len(all_words)) if len(all_words) <= _KEPT_WORDS else place
        kept = kept[pc.binary_length(all_words).to_numpy()[kept] <= _KEPT_BYTES][:_KEPT_WORDS]
        self.words, (self.ids, self.begins) = all_words.take(pa.array(kept)), ids_of(kept)
        return ids_of(place)


@lru_cache(1)
def _tokenizer(text: str) -> _Tokenizer:
    """A worker keeps its tokenizer for its next task."""
    return _Tokenizer(text)


def tokenizer_json(path: str) -> Callable[[], WordCoder]:
    """A coder for ``write_token_files`` from a byte-level tokenizers file.
    Strings of special tokens in a text are ordinary text."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    return lambda: _tokenizer(text).encode_all


class Grammar(NamedTuple):
    """Symbols below ``first`` are ids; symbol ``first + i`` stands for rule i."""

    first: int
    rules: np.ndarray  # two symbols for each rule
    expansions: np.ndarray  # how many ids each rule stands for
    symbols: np.ndarray
    starts: np.ndarray  # where each document's symbols begin, and their count


def compress(ids: np.ndarray, starts: np.ndarray) -> Grammar:
    """Re-Pair over the documents ``ids[starts[i]:starts[i + 1]]``.

    No pair spans two documents.  Each round counts the pairs, gives the most
    frequent ones a symbol each, and replaces them from left to right, until no pair
    has ``LEAST_USES``.  A pair that is rare once stays so, so later rounds count only
    what was frequent before and what stands beside a new symbol.  Symbols keep their
    places and know their neighbours', so a round costs what it counts."""
    first, count = int(ids.max()) + 1 if len(ids) else 0, len(ids)
    symbols, gone = ids.astype(np.int32), np.zeros(count + 1, bool)
    # ``count`` comes after the last symbol of a document.
    after = np.arange(1, count + 1, dtype=np.int32)
    after[starts[1:][starts[1:] > starts[:-1]] - 1] = count
    before = np.maximum(np.arange(-1, count, dtype=np.int32), 0)
    size = np.ones(first, np.int64)
    rules: list[np.ndarray] = []
    slots, factor = 18, -7046029254386353131
    live = np.flatnonzero(after < count)
    while len(live):
        pairs = symbols[live].astype(np.int64) << 32 | symbols[after[live]]
        slot = (pairs * factor >> 64 - slots) & (1 << slots) - 1
        # A slot's uses bound those of its pairs.
        uses = np.bincount(slot, minlength=1 << slots)
        frequent = np.flatnonzero((uses >= LEAST_USES)[slot])
        live = live[frequent]  # one by one, so that fewer large arrays exist at once
        pairs = pairs[frequent]
        slot = slot[frequent]
        # One pair of each busy slot gets a rule, or is dropped if it is rare itself;
        # another pair of the slot waits for a later round, where pairs meet others.
        most = uses[uses >= LEAST_USES]
        floor = np.partition(most, -PAIRS_A_ROUND)[-PAIRS_A_ROUND] if len(most) > PAIRS_A_ROUND else LEAST_USES
        often = np.flatnonzero((uses >= floor)[slot])
        slot, pairs = slot[often], pairs[often]
        pair_of = np.full(1 << slots, -1, np.int64)
        pair_of[slot] = pairs
        shown = pair_of[slot] == pairs
        at, slot = live[often[shown]], slot[shown]
        busy = np.flatnonzero(np.bincount(slot, minlength=1 << slots) >= LEAST_USES)
        chosen, rule_of = pair_of[busy], np.full(1 << slots, -1, np.int64)
        rule_of[busy] = np.arange(len(busy))
        rule = rule_of[slot]
        waits = np.zeros(count + 1, bool)
        waits[live] = True
        waits[at] = False
        at, rule = at[rule >= 0], rule[rule >= 0]
        factor = factor * 5 + 2 & (1 << 62) - 1 | 1
        if len(at):
            # In a run of overlapping pairs every other one is taken.
            right, place = after[at], np.arange(len(at), dtype=np.int32)
            run_start = place.copy()
            run_start[1:][right[:-1] == at[1:]] = 0
            taken = np.flatnonzero((place - np.maximum.accumulate(run_start) & 1) == 0)
            at, right, rule = at[taken], right[taken], rule[taken]
            symbols[at] = len(size) + rule
            after[at] = behind = after[right]
            before[behind] = at
            gone[right] = True
            waits[at] = waits[before[at]] = True
            waits[right] = False
            both = np.stack([chosen >> 32, chosen & 0xFFFFFFFF], 1)
            rules.append(both)
            size = np.append(size, size[both].sum(1))
        live = np.flatnonzero(waits[:count])
        live = live[after[live] < count]
    kept = ~gone[:count]
    return Grammar(first, np.concatenate(rules or [np.zeros((0, 2), np.int64)]).astype(np.uint32),
                   size[first:].astype(np.uint32), symbols[kept].astype(np.uint32),
                   np.append(0, np.cumsum(kept))[starts])


def expand(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids of documents ``start`` to ``stop``, reading only their symbols."""
    sizes = np.append(np.ones(grammar.first, np.int64), grammar.expansions.astype(np.int64))
    places = np.cumsum(sizes) - sizes
    table = np.zeros(int(sizes.sum()), np.uint32)
    table[:grammar.first] = np.arange(grammar.first)
    for symbol, (left, right) in enumerate(grammar.rules.tolist(), grammar.first):
        at, middle = places[symbol], places[symbol] + sizes[left]
        table[at:middle] = table[places[left]:places[left] + sizes[left]]
        table[middle:middle + sizes[right]] = table[places[right]:places[right] + sizes[right]]
    stop = len(grammar.starts) - 1 if stop is None else stop
    own = grammar.symbols[grammar.starts[start]:grammar.starts[stop]]
    return gather(table, places, sizes, own.astype(np.int64))


def write_token_files(docs: DataFrame, coder: Callable[[], WordCoder], path: str, end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode the texts, append ``end_id`` to each, and write them in ascending
    id order.  Null and empty texts hold the end id only; null document ids come
    first; equal ids stay next to each other.

    ``coder()`` runs in a task and returns what encodes words.  Only texts are
    shuffled, into ranges of ids; each range is encoded and compressed where it is
    written.  Bytes that are not UTF-8 become U+FFFD."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, part = coder(), TaskContext.get().partitionId()
        for shard, table in enumerate(blocks(batches, max_bytes=SHARD_BYTES)):
            bounds, codes, distinct, _ = pieces(table["text"], at_stops=True)
            found, begins = encode_all(distinct)
            sizes = np.diff(begins)
            ids = gather(found, begins[:-1], sizes, codes)
            starts = np.append(0, np.cumsum(sizes[codes]))[bounds]
            if end_id is not None:
                ids = np.insert(ids, starts[1:], end_id)
                starts = starts + np.arange(len(starts))
            made = compress(ids, starts)
            held_docs = frame_bytes(id=table["id"].combine_chunks(), symbols=np.diff(made.starts))
            values = (part, shard, len(ids), pack(made.rules), pack(made.expansions),
                      pack(np.append(np.uint32(made.first), made.symbols)), held_docs)
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, _SHARD.types)], schema=_SHARD)

    (docs.select(F.col(id_col).alias("id"), utf8(F.make_valid_utf8(text_col)).alias("text"))
     .repartitionByRange(buckets_of(docs), "id").sortWithinPartitions("id")
     .mapInArrow(shards, _SHARD_SQL).write.parquet(path))


def read_token_files(spark: SparkSession, path: str, id_type: str = "long",
                     with_ids: bool = True) -> DataFrame:
    """(id, start, n_ids, crc32, ids) of each document in the files.

    ``start`` counts the ids of all documents before it; ``crc32`` is that of
    the ids as little-endian 32-bit numbers.  ``with_ids=False`` checks the
    files without returning the ids."""
    shards = spark.read.parquet(path)
    earlier = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each shard, so this order is over a small table.
    before = shards.select("part", "shard", F.coalesce(
        F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                symbols, docs = unpack(shard["symbols"]), frame_of(shard["docs"])
                grammar = Grammar(int(symbols[0]), unpack(shard["rules"]).reshape(-1, 2),
                                  unpack(shard["expansions"]), symbols[1:],
                                  np.concatenate([[0], np.cumsum(docs["symbols"].to_numpy())]))
                ids = expand(grammar).astype("<u4")
                sizes = np.append(np.ones(grammar.first, np.int64), grammar.expansions)
                starts = np.append(0, np.cumsum(sizes[grammar.symbols]))[grammar.starts]
                out = {"id": docs["id"].combine_chunks(), "start": starts[:-1] + shard["before"],
                       "n_ids": np.diff(starts),
                       "crc32": [zlib.crc32(ids[a:b]) for a, b in pairwise(starts.tolist())]}
                if with_ids:
                    out["ids"] = pa.ListArray.from_arrays(pa.array(starts, pa.int32()),
                                                          pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(out)

    return shards.join(bounded_broadcast(before), ["part", "shard"]).mapInArrow(
        documents, f"id {id_type}, start long, n_ids long, crc32 long" + ", ids array<int>" * with_ids)
