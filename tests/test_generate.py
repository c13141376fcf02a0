"""Generated sample data: value domains, shares, and the same rows for any
partitioning."""

from __future__ import annotations

import json
from collections import Counter
from itertools import combinations

from tidewater.plans import sample_jobs
from tidewater.sources import generate as G


def close(n, p, seen):
    return abs(seen - n * p) <= 5 * (n * p * (1 - p)) ** 0.5 + 5


def test_ratings(spark, sf001):
    rows = sample_jobs.generate_ratings(spark, sf001).orderBy("id").collect()
    messages = spark.read.parquet(f"{sf001}/rating_messages.parquet").select("topic", "partition", "offset").distinct()
    n = messages.count()
    assert [r.id for r in rows] == list(range(n))
    docs = [json.loads(r.value) for r in rows]
    fields = ["movie", "user_id", "rating", "timestamp", "format", "actor"]
    assert all(list(d) == fields[:4 if r.version == "v1" else 6] for d, r in zip(docs, rows))
    assert docs[0]["timestamp"] >= 1772409600 and all(a["timestamp"] <= b["timestamp"] for a, b in zip(docs, docs[1:]))
    assert close(n, 3 / 13, sum(r.version == "v1" for r in rows))
    ratings = Counter(d["rating"] for d in docs)
    assert set(ratings) == {x / 10 for x in range(10, 51)}
    assert all(close(n, 1 / 80 if r in (1.0, 5.0) else 1 / 40, c) for r, c in ratings.items())
    for field, values in (("movie", G.MOVIES), ("format", G.FORMATS), ("actor", G.ACTORS), ("user_id", range(1, 1999))):
        found = Counter(d[field] for d in docs if field in d)
        assert set(found) <= set(values) and all(close(sum(found.values()), 1 / len(values), found[v]) for v in values)


def test_employees(spark, sf001):
    rows = sample_jobs.generate_employees(spark, sf001).collect()
    n = spark.read.parquet(f"{sf001}/employees.parquet").count()
    assert len(rows) == len({r._id for r in rows}) == n and all(len(r._id) == 24 and int(r._id, 16) >= 0 for r in rows)
    values = {"first_name": G.FIRST_NAMES, "last_name": G.LAST_NAMES, "age": range(22, 61), "position": G.POSITIONS}
    for field, own in values.items():
        found = Counter(r[field] for r in rows)
        assert set(found) <= set(own) and all(close(n, 1 / len(own), found[v]) for v in own)
    for a, b in combinations(values, 2):
        p = 1 / len(values[a]) / len(values[b])
        assert all(close(n, p, c) for c in Counter((r[a], r[b]) for r in rows).values())


def test_rows_depend_on_the_seed_alone(spark):
    for make in (G.generate_ratings, G.generate_employees):
        one, seven = (sorted(map(tuple, make(spark, 300, seed=3, num_partitions=p).collect())) for p in (1, 7))
        other = sorted(map(tuple, make(spark, 300, seed=4).collect()))
        assert one == seven and not set(one) & set(other) and make(spark, 0).count() == 0
