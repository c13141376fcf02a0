"""Find benchmark items in training texts, also with a few edits.

With an error budget of k edits an item is cut into k + 1 pieces: edits can
spoil at most k of them, so every occurrence holds one piece unchanged.  An
Aho-Corasick automaton finds the pieces of all items in one pass over a text,
and Myers' bit-parallel edit distance checks the place around each hit.  Short
items must stand in the text unchanged and as whole words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columnar import utf8

# Bytes of benchmark text that a task holds at once; more items take more passes.
ITEM_BYTES = 16 << 20

# A-Z in lower case; ASCII signs and control characters as spaces.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

Item = tuple[int, bytes]


def plain(text: bytes) -> bytes:
    """Letters and digits only, in lower case, with single spaces between words."""
    return b" ".join(text.translate(_PLAIN).split())


def closest(pattern: bytes, text: bytes) -> int:
    """The fewest edits that turn ``pattern`` into some part of ``text``."""
    at: dict[int, int] = {}
    for i, byte in enumerate(pattern):
        at[byte] = at.get(byte, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    plus, minus, edits = full, 0, len(pattern)
    best = edits
    for byte in text:
        equal = at.get(byte, 0)
        vertical = equal | minus
        horizontal = ((equal & plus) + plus ^ plus | equal) & full
        up, down = minus | ~(horizontal | plus) & full, plus & horizontal
        if up & top:
            edits += 1
        elif down & top:
            edits -= 1
            best = min(best, edits)
        up, down = up << 1, down << 1
        plus, minus = (down | ~(vertical | up)) & full, up & vertical & full
    return best


class Finder:
    """Finds items in texts; ``percent`` of an item's length is its error budget."""

    def __init__(self, items: list[Item], percent: int, min_chars: int):
        import ahocorasick
        # The spaces around a short item keep it from matching inside longer words.
        items = [(i, text if len(text) >= min_chars else b" %b " % text) for i, text in items]
        self.items, self.pieces = items, ahocorasick.Automaton()
        self.budget = [len(text) * percent // 100 if text[:1] != b" " else 0 for _, text in items]
        places: dict[bytes, list[tuple[int, int]]] = {}
        for item, (_, text) in enumerate(items):
            n = self.budget[item] + 1
            cuts = [len(text) * i // n for i in range(n + 1)]
            for a, b in zip(cuts, cuts[1:]):
                places.setdefault(text[a:b], []).append((item, b))
        for piece, found in places.items():
            self.pieces.add_word(piece.decode("latin-1"), found)
        self.pieces.make_automaton()

    def find(self, text: bytes) -> list[tuple[int, int]]:
        """(item id, edits) of each item that the text holds."""
        text, starts = b" %b " % text, {}
        for end, places in self.pieces.iter(text.decode("latin-1")):
            for item, offset in places:
                starts.setdefault(item, set()).add(end + 1 - offset)
        found = []
        for item, at in starts.items():
            name, pattern = self.items[item]
            budget, best = self.budget[item], len(pattern)
            span = None
            for start in [*sorted(at), None]:
                # Hits whose surroundings overlap are checked together.
                if span and (start is None or start - budget > span[1]):
                    best = min(best, closest(pattern, text[max(0, span[0]):span[1]]))
                    span = None
                if start is not None:
                    span = (span[0] if span else start - budget, start + len(pattern) + budget)
            if best <= budget:
                found.append((name, best))
        return sorted(found)


def _finders(benchmark: DataFrame, percent: int, min_chars: int, id_col: str,
             text_col: str, min_words: int = 1) -> Iterator[Column]:
    """For each part of the benchmark, what finds its items in a text column."""
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text")
                             ).where("id is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // ITEM_BYTES + 1
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        held = [(r["id"], text) for r in own if len((text := plain(bytes(r["text"]))).split()) >= min_words]
        shared = benchmark.sparkSession.sparkContext.broadcast(held)
        yield F.arrow_udf(_search(shared, percent, min_chars), "array<struct<item_id:long,edits:int>>")


def _search(items: Broadcast, percent: int, min_chars: int) -> Callable[[pa.Array], pa.Array]:
    made: list[Finder] = []

    def search(texts: pa.Array) -> pa.Array:
        if items.value and not made:
            made.append(Finder(items.value, percent, min_chars))
        return pa.array([[{"item_id": i, "edits": e} for i, e in made[0].find(plain(text.as_py()))]
                         if made else [] for text in texts], _FOUND)

    search.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return search


_FOUND = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))


def find_items(docs: DataFrame, benchmark: DataFrame, percent: int = 5, min_chars: int = 40,
               id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """(id, item_id, edits) for each document and each benchmark item in it.

    Case, ASCII punctuation and white space do not count.  ``edits`` is at most
    ``percent`` of the item's length.  Items shorter than ``min_chars`` then must
    stand unchanged as whole words.  Items without an id or without words are left
    out.  Null and empty texts hold no item.  Repeated rows are reported as often as they stand."""
    found = [docs.select(F.col(id_col).alias("id"), F.explode(find(utf8(text_col))).alias("hit"))
             for find in _finders(benchmark, percent, min_chars, item_id_col, item_text_col)]
    joined = found[0]
    for more in found[1:]:
        joined = joined.union(more)
    return joined.select(F.col("id").alias(id_col), "hit.item_id", "hit.edits")


def without_items(docs: DataFrame, benchmark: DataFrame, percent: int = 5, min_chars: int = 40,
                  min_words: int = 4, text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Items of fewer than ``min_words`` words condemn no document: ordinary texts hold
    answers such as "yes"."""
    for find in _finders(benchmark, percent, min_chars, item_id_col, item_text_col, min_words):
        docs = docs.where(F.size(find(utf8(text_col))) == 0)
    return docs
