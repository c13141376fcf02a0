"""Merkle proofs against a tree that is built row by row."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidewater.llm import merkle

COLUMNS = ["doc_id", "lang", "text"]


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root, and each node's siblings from the bottom up."""
    proofs, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for at in range(0, len(nodes), 2):
            for i, below in enumerate(own[at:at + 2]):
                for x in below:
                    proofs[x] += [n for k, n in enumerate(nodes[at:at + 2]) if k != i]
            above.append(h(*nodes[at:at + 2]))
            joined.append(sum(own[at:at + 2], []))
        nodes, own = above, joined
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [4, 10])
def test_every_row_has_its_proof(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "WIDTH", 2 ** levels)
    draw = random.Random(1)
    rows = [(i, draw.choice(["en", "en", "de", None, "é"]), draw.choice(["", None, "some text", "ü\n" * 9]))
            for i in range(-5, 150)] + [(900, "one", "alone"), (None, "en", "no id"), (7, "en", "again"), (7, "en", "again")]
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, x and x.encode()))
    want, subroots, below = [], [], []
    for lang in langs:
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        subroot, proofs = tree([leaf(r) for r in own])
        subroots.append(subroot)
        below.append([(r[0], leaf(r), subroot, p) for r, p in zip(own, proofs)])
    root, above = tree(subroots)
    for own, rest in zip(below, above):
        want += [(i, x, subroot, root, "".join(p + rest)) for i, x, subroot, p in own]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, lang string, text string, rank int, path int")
    found = merkle.prove_rows(df, COLUMNS, offered=F.when(F.col("doc_id") == 3, F.sha2(F.lit("other"), 256))).select(
        "*", merkle.fold(F.coalesce("offered", "digest"), F.col("path")).alias("folded")).collect()
    got = [(r.doc_id, r.digest, r.subroot, r.root, "".join(s.before + s.after for s in r.path)) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {r.doc_id for r in found if r.folded != r.root} == {3}


def test_small_tables(spark):
    one = spark.createDataFrame([(1, None, None)], "doc_id long, lang string, text string")
    found = merkle.prove_rows(one, COLUMNS).first()
    assert found.digest == found.root == leaf((1, None, None)) and found.path == []
    assert merkle.prove_rows(one.limit(0), COLUMNS).count() == 0
