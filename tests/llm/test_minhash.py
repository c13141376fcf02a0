"""Near duplicates by MinHash against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tidewater.llm import minhash


def components(rows, n_words, percent):
    sets = []
    for _, text in rows:
        own = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[k:k + n_words]) for k in range(max(1, len(own) - n_words + 1))} if own else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for k in range(i):
            b = sets[k]
            linked = a and b and 100 * len(a & b) >= percent * len(a | b)
            if linked or rows[i][0] is not None and rows[i][0] == rows[k][0]:
                label = [label[k] if x == label[i] else x for x in label]
    least = {}
    for x, (doc, _) in zip(label, rows):
        if doc is not None:
            least[x] = min(doc, least.get(x, doc))
    return [(doc, len(s), None if doc is None else least[x]) for x, s, (doc, _) in zip(label, sets, rows)]


def edited(draw, words, n):
    words = list(words)
    for _ in range(n):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return words


@pytest.mark.parametrize("part", [3, 4096])
def test_components_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(minhash, "PART_TEXTS", part)
    draw = random.Random(part)
    texts = []
    for size in (200, 60, 40, 9, 3):
        words = [f"w{draw.randrange(3000)}" for _ in range(size)]
        for _ in range(10):
            # A chain of edits: its ends may be linked only through the texts between.
            words = edited(draw, words, draw.randint(0, 1 + size // 60))
            texts.append(" ".join(words))
    texts += ["", None, " \t\n", "one", "ONE ", "one two", "ONE\ttwo", texts[0].upper(), "same " * 50, "same " * 90]
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    rows += [(500, texts[0]), (500, texts[25]), (501, texts[30]), (501, texts[30])]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id int, text string, first int, id string")
    got = [tuple(r) for r in minhash.near_duplicates(df).collect()]
    assert sorted(got, key=str) == sorted(components(rows, 3, 85), key=str)


def test_rows_without_id_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (4, "a b c d"), (7, "A b c d")], "doc_id int, text string")
    got = sorted((tuple(r) for r in minhash.near_duplicates(df).collect()), key=str)
    assert got == [(4, 2, 4), (7, 2, 4), (None, 2, None), (None, 2, None)]
    assert minhash.near_duplicates(df.limit(0)).count() == 0


def test_similar_sets_share_a_table():
    draw = np.random.default_rng(3)
    missed, far = 0, 0
    for _ in range(300):
        both, a, b = (draw.integers(0, 1 << 63, n, np.uint64) for n in (340, 30, 30))
        keys = minhash.half_keys([np.append(both, a), np.append(both, b), np.append(both[:60], a), np.append(both[60:120], b)])
        same = keys[0] == keys[1]
        missed += not (same[:minhash.HALVES].any() and same[minhash.HALVES:].any())
        far += (keys[2] == keys[3]).any()
    assert missed == 0 and far <= 3
