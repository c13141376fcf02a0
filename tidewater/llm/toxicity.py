"""Toxicity of documents and of their sentences, learnt from document labels.

A label says that a document is toxic, not where.  Each sentence gets a
probability from its words, and a document is toxic unless all its sentences
are clean (noisy-or).  Training on document labels therefore moves the weight to
the sentences that explain them, and scoring can point these out.  The base rate
counts once for a document, and a sentence adds only what its words raise above
it, so length alone makes no text toxic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columnar import (_BYTE_HASH, Words, binary_parts, drawn, give_back_memory,
                                    hash_runs, parts, run_sums, utf8, words)

# A word counts as a whole and by its first letters, which inflected forms share.
PREFIXES = (4, 5, 6, 8)
# The log odds of a sentence without any telling word.
CLEAN = -11.0
# Text bytes that are scored together.
_SCORED_BYTES = 2 << 20
_BASE_RATE = 1 / (1 + np.exp(-CLEAN))


class Model(NamedTuple):
    features: np.ndarray  # sorted hashes of telling words and word beginnings
    weights: np.ndarray


def _features(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(word number, feature hash) of each word and its beginnings, without
    punctuation at the ends."""
    kinds = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for first in range(0, len(distinct), 1 << 16):
        ends, data = binary_parts(distinct.slice(first, 1 << 16))
        solid = np.append((data >= 48) & (data <= 57) | (data >= 97) & (data <= 122) | (data > 127), False)
        place = np.arange(len(solid))
        after = np.minimum.accumulate(np.where(solid, place, len(data))[::-1])[::-1]
        before = np.maximum.accumulate(np.where(solid, place, -1))
        start = np.minimum(after[ends[:-1]], ends[1:])
        stop = np.maximum(before[ends[1:] - 1] + 1, start)
        numbers, word = _BYTE_HASH[data], np.arange(first, first + len(start))
        whole = start < stop
        kinds.append((word[whole], hash_runs(numbers, start[whole], stop[whole])))
        for size in PREFIXES:
            longer = stop - start > size
            kinds.append((word[longer], hash_runs(numbers, start[longer], start[longer] + size)))
    return np.concatenate([k[0] for k in kinds]), np.concatenate([k[1] for k in kinds])


def _sentences(texts: pa.Array, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where sentences begin among the words, and each text's first sentence.
    A sentence ends after a word that ends in . ! or ? and at a line break."""
    _, data = binary_parts(texts)
    ends, letters = binary_parts(found.distinct)
    closes = np.isin(letters[ends[1:] - 1], np.frombuffer(b".!?", np.uint8))
    line = np.searchsorted(np.flatnonzero(data == 10), found.at)
    new = np.ones(len(found.codes), bool)
    new[1:] = closes[found.codes[:-1]] | (line[1:] != line[:-1])
    new[found.bounds[:-1][found.bounds[:-1] < found.bounds[1:]]] = True
    starts = np.flatnonzero(new)
    return starts, np.searchsorted(starts, found.bounds)


def _log_clean(p: np.ndarray) -> np.ndarray:
    """What sentences add to the log probability that their document is clean."""
    return np.log1p(-np.maximum(p - _BASE_RATE, 0))


def train(texts: pa.Array, toxic: np.ndarray, most_features: int = 3000, steps: int = 400) -> Model:
    """Fit sentence weights to document labels."""
    found = words(texts)
    uses = np.zeros((2, len(found.distinct)), np.int64)
    for first in range(0, len(texts), 500):
        bounds = found.bounds[first:first + 501]
        text = np.repeat(np.arange(first, first + len(bounds) - 1), np.diff(bounds))
        pairs = np.unique(text * len(found.distinct) + found.codes[bounds[0]:bounds[-1]])
        doc, word = np.divmod(pairs, max(1, len(found.distinct)))
        for k in (0, 1):
            uses[k] += np.bincount(word[toxic[doc] == k], minlength=len(found.distinct))
    owner, feature = _features(found.distinct)
    names, which = np.unique(feature, return_inverse=True)
    clean, bad = (np.bincount(which, u[owner], minlength=len(names)) for u in uses)
    share = (bad + 0.1) / max(1, toxic.sum()) / ((clean + 0.5) / max(1, len(toxic) - toxic.sum()))
    telling = np.where((bad >= 3) & (share >= 4), bad * np.log(share), 0)
    chosen = np.sort(np.argsort(-telling, kind="stable")[:most_features])
    chosen = chosen[telling[chosen] > 0]
    number = np.full(len(names), -1)
    number[chosen] = np.arange(len(chosen))

    # Only sentences with a telling word need weights; the others add nothing.
    own = number[which] >= 0
    owner, which = owner[own], number[which[own]]
    order = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[order], np.arange(len(found.distinct) + 1))
    place = np.flatnonzero((np.diff(cuts) > 0)[found.codes])
    codes = found.codes[place]
    size = np.diff(cuts)[codes]
    at = np.repeat(cuts[:-1][codes] - (np.cumsum(size) - size), size) + np.arange(size.sum())
    starts, firsts = _sentences(texts, found)
    sentence = np.repeat(np.searchsorted(starts, place, "right") - 1, size)
    rows = np.unique(np.stack([sentence, which[order][at]]), axis=1)
    used, row = np.unique(rows[0], return_inverse=True)
    doc_of = np.searchsorted(firsts, used, "right") - 1
    weights, mean, square = np.zeros(len(chosen)), np.zeros(len(chosen)), np.zeros(len(chosen))
    for step in range(1, steps + 1):
        odds = np.clip(CLEAN + np.bincount(row, weights[rows[1]], minlength=len(used)), -30, 30)
        p = 1 / (1 + np.exp(-odds))
        log_clean = np.bincount(doc_of, _log_clean(p), minlength=len(texts)) + np.log1p(-_BASE_RATE)
        pull = np.where(toxic == 1, 1 / np.expm1(-np.minimum(log_clean, -1e-12)), -1)[doc_of] * p
        slope = np.bincount(rows[1], pull[row], minlength=len(chosen)) - 0.02 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights += 0.2 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Model(names[chosen], weights)


def score(texts: pa.Array, model: Model, least: float) -> tuple[np.ndarray, list[list[str]]]:
    """Each text's probability, and its sentences of at least ``least``."""
    found = words(texts)
    owner, feature = _features(found.distinct)
    weight = np.zeros(len(found.distinct))
    if len(model.features):
        at = np.minimum(np.searchsorted(model.features, feature), len(model.features) - 1)
        hit = model.features[at] == feature
        weight = np.bincount(owner[hit], model.weights[at[hit]], minlength=len(weight))
    starts, firsts = _sentences(texts, found)
    odds = np.clip(CLEAN + run_sums(weight[found.codes], np.append(starts, len(found.codes))), -30, 30)
    p = 1 / (1 + np.exp(-odds))
    ends, data = binary_parts(texts)
    doc_of = np.searchsorted(firsts, np.arange(len(p)), "right") - 1
    offending: list[list[str]] = [[] for _ in range(len(texts))]
    for s in np.flatnonzero(p >= least):
        text = doc_of[s]
        stop = found.at[starts[s + 1]] if s + 1 < firsts[text + 1] else ends[text + 1]
        offending[text].append(data[found.at[starts[s]]:stop].tobytes().decode("utf-8", "replace").strip())
    base = np.where(np.diff(firsts) > 0, np.log1p(-_BASE_RATE), 0)
    return -np.expm1(run_sums(_log_clean(p), firsts) + base), offending


def fit(docs: DataFrame, labels: DataFrame, most_docs: int = 10_000, id_col: str = "doc_id",
        text_col: str = "text", label_col: str = "toxic") -> Model:
    """Train on at most ``most_docs`` labels, drawn by a hash of the document id.

    The bounded sample is fitted in one task.  Rows without a label do not count;
    without toxic rows every text scores near 0."""
    def one_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        model = train(table["text"].combine_chunks(), table["toxic"].to_numpy())
        yield pa.RecordBatch.from_pydict({"feature": model.features.view(np.int64), "weight": model.weights})
        del held, table, model
        give_back_memory()

    known = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("toxic"))
    rows = (drawn(docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text")), known, most_docs, "id")
            .select("text", "toxic")
            .mapInArrow(one_task, "feature long, weight double").collect())
    return Model(np.array([r["feature"] for r in rows], np.int64).view(np.uint64),
                 np.array([r["weight"] for r in rows]))


def scorer(model: Model, least: float = 0.3) -> Callable[[Column | str], Column]:
    """What scores a text column: a struct of ``score`` (0 to 1) and ``sentences``,
    those that alone reach ``least``.  Null and empty texts score 0."""
    def toxicity(texts: pa.Array) -> pa.Array:
        found = []
        for own in parts(texts, _SCORED_BYTES):
            p, sentences = score(own, model, least)
            found.append(pa.StructArray.from_arrays(
                [pa.array(p), pa.array(sentences, pa.list_(pa.string()))], ["score", "sentences"]))
        give_back_memory()
        return pa.concat_arrays(found)

    toxicity.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    scored = F.arrow_udf(toxicity, "score double, sentences array<string>")
    return lambda text: scored(utf8(text))
