"""The Spark columns that classify payloads agree with the plain-Python rule
on generated texts: valid records, near-misses and byte-level damage.  All
payloads here are made up for the test."""

from __future__ import annotations

import json
import random

from tidewater.functions.json import classify_ratings
from tidewater.operators import documents, records

from .model import classify_bytes


def scalar(rng):
    return rng.choice([
        None, True, False, rng.randint(-10**20, 10**20), rng.randint(0, 100),
        rng.uniform(-1e6, 1e6), rng.choice([0.0, 1.0, 4.5, 1e300, -0.0]),
        "".join(rng.choice("aé b\\\"é́\n") for _ in range(rng.randint(0, 6))),
    ])


def value(rng, depth=0):
    roll = rng.random()
    if depth > 2 or roll < 0.6:
        return scalar(rng)
    if roll < 0.8:
        return [value(rng, depth + 1) for _ in range(rng.randint(0, 3))]
    return {rng.choice("abcxyz") * rng.randint(1, 3): value(rng, depth + 1)
            for _ in range(rng.randint(0, 3))}


def record(rng):
    doc = {
        "movie": rng.choice(["Amber", " Amber ", "Café", ""]) if rng.random() < 0.8 else value(rng),
        "user_id": rng.randint(0, 10**6) if rng.random() < 0.8 else value(rng),
        "rating": rng.choice([1.0, 2.5, 5.0, 0.9, 5.1, 3, 4.25]) if rng.random() < 0.8 else value(rng),
        "timestamp": rng.choice([1772409889, 1772409889000]) if rng.random() < 0.8 else value(rng),
    }
    for f in ("format", "actor"):
        if rng.random() < 0.7:
            doc[f] = rng.choice(["MKV", "Anlo"]) if rng.random() < 0.85 else value(rng)
    if rng.random() < 0.2:
        doc["client"] = value(rng)
    if rng.random() < 0.15:
        doc.pop(rng.choice(list(doc)))
    keys = list(doc)
    rng.shuffle(keys)
    return {k: doc[k] for k in keys}


DAMAGE = [
    lambda s: s, lambda s: " \n" + s + "\t ", lambda s: s + " junk", lambda s: s + "]",
    lambda s: s + "}", lambda s: s[:-1], lambda s: s.replace('"', "'"), lambda s: "[" + s + "]",
    lambda s: s[:-1] + ', "rating": 1}', lambda s: s + s, lambda s: "﻿" + s,
    lambda s: "", lambda s: s.replace("1", "01", 1), lambda s: s.replace('"', "", 2),
]


def payload(rng):
    text = json.dumps(record(rng), separators=rng.choice([(",", ":"), (", ", ": ")]),
                      ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.4:
        text = rng.choice(DAMAGE)(text)
    raw = text.encode("utf-8")
    if rng.random() < 0.05:
        raw += rng.choice([b"\xff", b"\xe2\x82"])
    return raw


def test_spark_matches_python_rule(spark):
    rng = random.Random(20260302)
    batch = [None if rng.random() < 0.03 else payload(rng) for _ in range(2000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(batch)], "i int, value binary")
    got = {r.i: (r.status, r.shape) for r in classify_ratings(df).collect()}
    statuses = set()
    for i, v in enumerate(batch):
        want = classify_bytes(v)
        statuses.add(want[0])
        assert got[i] == want, v
    assert len(statuses) == 9


def test_records_beyond_the_parser_s_limits(spark):
    """Huge numbers and very deep values are as valid as any others."""
    deep = "[" * 20_000 + "]" * 20_000
    texts = [f'{{"movie":"Amber","user_id":7,"rating":4.5,"timestamp":1772409889,"x":{x}}}'
             for x in ("9" * 5000, "-" + "1." + "0" * 5000, deep, f'{{"a":[{{"b":{deep}}}]}}')]
    long_rating = '{"movie":"Amber","user_id":7,"rating":3.' + "0" * 3000 + ',"timestamp":1772409889}'
    huge_user = '{"movie":"Amber","user_id":' + "8" * 5000 + ',"rating":3,"timestamp":1}'
    repeated = texts[2][:-1] + ',"x":1}'
    rows = [*texts, long_rating, huge_user, repeated, deep, deep[:-1], texts[0] + "}"]
    df = spark.createDataFrame([("t", 0, i, None, t.encode()) for i, t in enumerate(rows)],
                               "topic string, partition int, offset long, timestamp timestamp, value binary")
    got = {r.offset: r for r in classify_ratings(df).collect()}
    # The user id's 5,000 digits are an integer, so only its size is odd.
    assert [got[i].status for i in range(len(rows))] == ["ok"] * 6 + ["repeated_key", "not_object", "bad_json", "bad_json"]
    typed = {r.offset: r for r in records.typed_ratings(df).collect()}
    assert [typed[i].valid for i in range(10)] == [True] * 6 + [False] * 4
    assert [typed[i].user_id for i in range(6)] == [7] * 5 + [None] and typed[4].rating == 3.0
    assert typed[2].raw == texts[2] and typed[2].fields == ["movie", "user_id", "rating", "timestamp", "x"]
    kept = {r.offset: r.projected for r in records.project(df, ["x", "rating"]).collect()}
    assert [kept[i] for i in range(4)] == ["{" + t[t.index('"rating"'):].replace(',"timestamp":1772409889', "") for t in texts]
    assert kept[6] is None
    kinds = {(r.field, r.json_type): r.messages for r in records.field_types(df).collect()}
    assert kinds["x", "integer"] == kinds["x", "number"] == kinds["x", "array"] == kinds["x", "object"] == 1
    assert kinds["user_id", "integer"] == 6

    extras = [f'{{"x":{"9" * 5000}}}', f'{{"x":{deep},"y":"é"}}', f" {{\"x\":{'[' * 1100}{']' * 1100}}} "]
    docs = spark.createDataFrame([(f"{i:024}", "Ann", None, 30, "Manager", e) for i, e in enumerate(extras)],
                                 "_id string, first_name string, last_name string, age int, position string, extra string")
    texts = documents.render_documents(docs)
    assert all(e.strip()[1:] in r.value for e, r in zip(extras, texts.orderBy("_id").collect()))
    back = documents.parse_documents(texts.select("value")).orderBy("_id").collect()
    assert [(r._id, r.age, r.extra) for r in back] == [(f"{i:024}", 30, e.strip()) for i, e in enumerate(extras)]
    assert documents.document_issues(docs).where("array_contains(issues, 'bad_extra')").count() == 0
