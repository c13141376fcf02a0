"""Language identification by words, with a fall-back to their parts.

A word that was seen in training counts by its log frequency in each language.
For other words the longest character n-grams that were seen decide: first those
of five characters, then four, and so on down to single letters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columnar import (binary_parts, drawn, give_back_memory, hash_runs, mix, parts, run_sums,
                                    utf8, words)

LONGEST = 5
# Text bytes whose language is named together.
_SCORED_BYTES = 2 << 20

# For each length (0: whole words), sorted hashes and log frequencies by language.
Tables = list[tuple[np.ndarray, np.ndarray]]


def _characters(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All characters of the words, and where each word begins among them."""
    ends, data = binary_parts(distinct)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    text = data.tobytes().decode("utf-8", "replace")
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64), before[ends]


def _parts(characters: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(word number, hash) of the words (size 0) or of all their n-grams."""
    numbers = mix(characters + np.uint64(1))
    if not size:
        return np.arange(len(starts) - 1), hash_runs(numbers, starts[:-1], starts[1:])
    count = np.maximum(np.diff(starts) - size + 1, 0)
    word = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(word)) + np.repeat(starts[:-1] - (np.cumsum(count) - count), count)
    return word, hash_runs(numbers, at, at + size)


def train(texts: pa.Array, language: np.ndarray, n_languages: int) -> Tables:
    """Count words and n-grams of the texts in each language."""
    found = words(texts)
    spoken = np.repeat(language, np.diff(found.bounds))
    uses = np.zeros((len(found.distinct), n_languages))
    np.add.at(uses, (found.codes, spoken), 1)
    characters, starts = _characters(found.distinct)
    tables = []
    for size in range(LONGEST + 1):
        word, part = _parts(characters, starts, size)
        names, which = np.unique(part, return_inverse=True)
        count = np.stack([np.bincount(which, uses[word, k], minlength=len(names))
                          for k in range(n_languages)], 1)
        smooth = count + 0.1
        tables.append((names, np.log(smooth / smooth.sum(0)).astype(np.float32)))
    return tables


def classify(texts: pa.Array, tables: Tables, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's language number (-1: no letter) and its probability."""
    found = words(texts)
    characters, starts = _characters(found.distinct)
    kinds, which = np.unique(characters, return_inverse=True)
    letter = np.fromiter((chr(c).isalpha() for c in kinds.tolist()), bool, len(kinds))
    letters = np.append(0, np.cumsum(letter[which]))[starts]
    spelt = np.diff(letters) > 0
    votes, silent = np.zeros((len(found.distinct), len(prior))), spelt.copy()
    for size in (0, *range(LONGEST, 0, -1)):
        names, logs = tables[size]
        if not len(names) or not silent.any():
            continue
        word, part = _parts(characters, starts, size)
        word, part = word[silent[word]], part[silent[word]]
        at = np.minimum(np.searchsorted(names, part), len(names) - 1)
        hit = names[at] == part
        count = np.bincount(word[hit], minlength=len(votes))
        for k in range(len(prior)):
            votes[:, k] += np.bincount(word[hit], logs[at[hit], k], minlength=len(votes)) / np.maximum(count, 1)
        silent &= count == 0
    total = run_sums(votes[found.codes], found.bounds) + prior
    p = np.exp(total - total.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    has_letter = run_sums(spelt[found.codes].astype(float), found.bounds) > 0
    return np.where(has_letter, p.argmax(1), -1), np.where(has_letter, p.max(1), 0.0)


def fit(docs: DataFrame, most_docs: int = 5_000, id_col: str = "doc_id", text_col: str = "text",
        lang_col: str = "lang") -> tuple[list[str], np.ndarray, Tables]:
    """Learn from at most ``most_docs`` rows with a language, drawn by a hash of the
    id and fitted in one task.  Returns the languages, their log shares among
    these rows, and the tables."""
    known = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                        utf8(text_col).alias("text"))
    rows = drawn(texts, known, most_docs, "id").select("text", "lang")

    def one_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        names, language = np.unique(table["lang"].to_pylist(), return_inverse=True)
        yield pa.RecordBatch.from_pydict({
            "size": pa.array([-1], pa.int32()), "names": ["\0".join(names).encode()],
            "logs": [np.log(np.bincount(language) / len(language)).tobytes()]})
        for size, (parts, logs) in enumerate(train(table["text"].combine_chunks(), language, len(names))):
            yield pa.RecordBatch.from_pydict({"size": pa.array([size], pa.int32()),
                                              "names": [parts.tobytes()], "logs": [logs.tobytes()]})
        del held, table
        give_back_memory()

    made = {r["size"]: r for r in rows.mapInArrow(one_task, "size int, names binary, logs binary").collect()}
    if not made:
        return [], np.zeros(0), []
    head = made[-1]
    prior = np.frombuffer(head["logs"])
    return bytes(head["names"]).decode().split("\0"), prior, [
        (np.frombuffer(made[k]["names"], np.uint64),
         np.frombuffer(made[k]["logs"], np.float32).reshape(-1, len(prior))) for k in range(LONGEST + 1)]


def identifier(docs: DataFrame, model: tuple[list[str], np.ndarray, Tables]) -> Callable[[Column | str], Column]:
    """What names a text column's language: a struct of ``lang`` and ``score``.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text if the model has learnt no language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(texts: pa.Array) -> pa.Array:
        languages, prior, tables = shared.value
        named = []
        for own in parts(texts, _SCORED_BYTES):
            which, p = (classify(own, tables, prior) if languages
                        else (np.full(len(own), -1), np.zeros(len(own))))
            named.append(pa.StructArray.from_arrays(
                [pa.array([languages[k] if k >= 0 else "und" for k in which], pa.string()),
                 pa.array(p, pa.float64())], ["lang", "score"]))
        give_back_memory()
        return pa.concat_arrays(named)

    identify.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    found = F.arrow_udf(identify, "lang string, score double")
    return lambda text: found(utf8(text))
