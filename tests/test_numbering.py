"""Gapless numbers within groups."""

from __future__ import annotations

import random

from tidewater.operators.numbering import number_rows


def test_numbers_follow_the_order_in_every_group(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["a", "a", "a", "b", None]), draw.choice([None, *range(50)]), i) for i in range(700)]
    df = spark.createDataFrame(rows, "g string, x int, id int")
    got = number_rows(df, ["g"], ["x", "id"], "at").collect()
    want = {}
    for g in ("a", "b", None):
        own = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        want |= {r[2]: k for k, r in enumerate(own)}
    assert {r.id: r["at"] for r in got} == want
    assert number_rows(df.limit(0), ["g"], ["x"]).count() == 0


def test_repeated_rows_get_numbers_of_their_own(spark):
    df = spark.createDataFrame([("a", 1)] * 40, "g string, x int")
    assert sorted(r.number for r in number_rows(df, ["g"], ["x"]).collect()) == list(range(40))
