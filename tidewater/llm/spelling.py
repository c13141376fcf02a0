"""Group words that are likely misspellings or variants of a commoner word.

Two words are near if one insertion, deletion or replacement of a character
turns one into the other.  That is so exactly when their common prefix and
common suffix together reach the longer word's length minus one.

Words are held as matrices of code points, padded to one width, so the prefix
and suffix lengths of all words of one block with all words of another come
from a few array operations.  Which blocks meet is known beforehand: of two
near words, at least one of prefix and suffix covers half of the longer word,
so only words that share such a half are laid out in blocks together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columnar import buckets_of, give_back_memory, runs, utf8
from tidewater.session import new_run_dir

# Words of a block.  A larger group is cut into blocks, and every two of them
# meet in a tile of their own.
BLOCK_WORDS = 512

_WORD = re.compile("[a-zÀ-ÿ]+")
# Distinct words that a task counts before it passes the counts on.
_HELD_WORDS = 500_000


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                typo_every: int | None = None) -> DataFrame:
    """(word, n) of all maximal runs of Latin letters (A-Z and U+00C0 to U+00FF).

    A-Z become lower case, other letters stay.  A null or empty text has no
    words.  With ``typo_every``, words get typing errors that any run repeats:
    let h be the CRC-32 of ``<id>:<word>``; if ``typo_every`` divides it, the
    word loses its character number h modulo its length.  Rows without an id
    keep their words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pydict(
                {"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})
            found.clear()
            return batch

        for batch in batches:
            for at in range(batch.num_rows):
                text = batch["text"][at].as_py().lower().decode("utf-8", "replace")
                own = Counter(map(re.Match.group, _WORD.finditer(text)))
                doc = batch["id"][at].as_py()
                if typo_every and doc is not None:
                    start = crc32(f"{doc}:".encode())
                    for word in [w for w in own if crc32(w.encode(), start) % typo_every == 0]:
                        gone = crc32(word.encode(), start) % len(word)
                        # The count moves to a word that may itself be in the text.
                        found[word[:gone] + word[gone + 1:]] += own.pop(word)
                for word, n in own.items():
                    found[word] += n
                if len(found) > _HELD_WORDS:
                    yield flush()
        yield flush()
        give_back_memory()

    return (docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
            .mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))


def code_points(words: list[str], width: int, right: bool, pad: int) -> np.ndarray:
    """Words as rows of code points, aligned left or right."""
    rows = [w.rjust(width, chr(pad)) if right else w.ljust(width, chr(pad)) for w in words]
    return np.frombuffer("".join(rows).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), width)


def near_pairs(a: list[str], b: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where words of ``a`` and of ``b`` are one edit apart, as row and column numbers."""
    width = max(map(len, a + b))
    longer = np.maximum.outer(*(np.array([len(w) for w in side]) for side in (a, b)))
    shared = np.zeros(longer.shape, np.int32)
    for right in (False, True):
        # The paddings differ, so nothing beyond a word's end counts as shared.
        left_side, right_side = (code_points(w, width, right, pad) for w, pad in ((a, 0), (b, 1)))
        same = np.ones(longer.shape, bool)
        for at in reversed(range(width)) if right else range(width):
            same &= left_side[:, at, None] == right_side[None, :, at]
            if not same.any():
                break
            shared += same
    lengths = [np.array([len(w) for w in side]) for side in (a, b)]
    close = np.abs(np.subtract.outer(*lengths)) <= 1
    equal = shared == 2 * longer  # only equal words share everything from both ends
    return np.nonzero((shared >= longer - 1) & close & ~equal)


def _halves() -> Column:
    """The keys that a word may share with a near one.

    For a longer length m of the pair, which is the word's own or one more, the
    first or the last half of m - 1 characters is common to both."""
    def key(more: int, side: str) -> Column:
        half = F.expr(f"{side}(word, (length(word) + {more}) div 2)")
        return F.concat_ws(":", F.lit(side), (F.length("word") + more).cast("string"), half)
    return F.array(*[key(more, side) for more in (0, 1) for side in ("left", "right")])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for all two distinct ``word`` values that are one edit apart,
    in both directions."""
    keyed = words.select("word", F.explode(_halves()).alias("half"))
    blocks = (keyed.groupBy("half").agg(F.count("*").alias("size")).where("size > 1")
              .select("half", F.expr(f"cast((size - 1) div {BLOCK_WORDS} + 1 as int)").alias("blocks")))
    placed = (keyed.join(blocks, "half")
              .withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("half", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"),
                      "block", "word"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, ["half", "a", "b"]):
            rows = tile.select(["block", "a", "word"]).to_pydict()
            a = [w for w, block, first in zip(rows["word"], rows["block"], rows["a"]) if block == first]
            b = [w for w, block, first in zip(rows["word"], rows["block"], rows["a"]) if block != first] or a
            if a:
                x, y = near_pairs(a, b)
                left, right = [a[i] for i in x], [b[i] for i in y]
                yield pa.RecordBatch.from_pydict({"word": pa.array(left + right, pa.string()),
                                                  "near": pa.array(right + left, pa.string())})

    return (placed.repartition(buckets_of(words), "half", "a", "b").sortWithinPartitions("half", "a", "b")
            .mapInArrow(compare, "word string, near string").distinct())


def group_variants(counts: DataFrame, min_chars: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every common enough word.

    ``counts`` has each distinct word once with its number n.  ``form`` is the
    commonest near word (ties: the first in code-point order) if it is at least
    ``ratio`` (2 or more) times as common, else null; ``root`` is where following
    forms ends, the word itself if it has none.  ``n_near`` counts the near words.
    Null words are left out."""
    spark = counts.sparkSession
    path = new_run_dir(spark, "spelling")
    counts.select("word", "n").where((F.length("word") >= min_chars) & (F.col("n") >= min_count)).write.parquet(
        f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    # The smallest struct is the largest count, then the first word.
    best = (near_words(words).join(words.withColumnsRenamed({"word": "near", "n": "near_n"}), "near")
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best")))
    form_n = -F.col("best.rarity")
    chosen = form_n >= ratio * F.col("n")
    (words.join(best, "word", "left")
     .select("word", F.when(chosen, F.col("best.near")).alias("form"), "n",
             F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, form_n).alias("form_n"))
     .write.parquet(f"{path}/forms"))
    forms = spark.read.parquet(f"{path}/forms")

    # Counts double along a chain, so it is short; each round doubles the steps taken.
    roots, left, number = forms.select("word", F.coalesce("form", "word").alias("root")), True, 0
    while left:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        (roots.join(ahead, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved"))
         .write.parquet(f"{path}/roots-{number}"))
        found = spark.read.parquet(f"{path}/roots-{number}")
        roots, left, number = found.select("word", "root"), not found.where("moved").isEmpty(), number + 1
    return forms.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
