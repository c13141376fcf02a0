"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from tidewater.llm import spelling


def near(a, b):
    """Whether one edit turns a into b, by trying all edits that make b shorter or equal."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return b in {a[:i] + a[i + 1:] for i in range(len(a))}


@pytest.mark.parametrize("block", [3, 512])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    draw = random.Random(block)
    counts = {"aaaaa": 9, "aaaaaa": 4, "aaaa": 99, "ÀÉÎÕÜ": 3, "ÀÉÎÕà": 8, "ÀÉÎÕ": 50, "common": 80, "comon": 40, "commn": 9}
    while len(counts) < 250:
        counts["".join(draw.choice("abé") for _ in range(draw.randint(4, 8)))] = draw.randint(1, 30)
    df = spark.createDataFrame([(w, n, 1) for w, n in counts.items()] + [(None, 9, 1)], "word string, n long, root int")
    common = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    want, form = {}, {}
    for w, n in common.items():
        own = sorted((-common[x], x) for x in common if near(w, x))
        form[w] = own[0][1] if own and -own[0][0] >= 2 * n else None
        want[w] = [form[w], n, len(own), common.get(form[w])]
    for w in want:
        root = w
        while form[root]:
            root = form[root]
        want[w].insert(1, root)
    got = spelling.group_variants(df).collect()
    assert {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in got} == want and len(got) == len(want)


def test_words_of_texts(spark):
    texts = [(i, "The Café's menu_THE ×÷ ŒUVRE naïve\nÉté " * (i % 4)) for i in range(40)]
    texts += [(99, None), (100, ""), (None, "the the nobody"), (101, "x" * 100_000)]
    for every in (None, 3):
        want = Counter()
        for i, text in texts:
            for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
                run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
                h = crc32(f"{i}:{run}".encode())
                if every and i is not None and h % every == 0:
                    run = run[:h % len(run)] + run[h % len(run) + 1:]
                want[run] += 1
        df = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, word string")
        assert {r.word: r.n for r in spelling.count_words(df, typo_every=every).collect()} == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.group_variants(spelling.count_words(docs)).count() == 0
