"""Line dedup, n-gram join and decontamination against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tidewater.llm import contamination, line_dedup, ngram_join

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_repeated_lines_stay_in_one_document(spark):
    draw = random.Random(2)
    lines = ["A line that many documents repeat", " a line that MANY documents repeat\t", "É" * 20, "é" * 20,
             "ab" * 9, "", "short", *(f"only here, number {i:04}" for i in range(30))]
    docs = [(i, "\n".join(draw.choice(lines) for _ in range(draw.randint(1, 9)))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "\n"), (63, f"{lines[0]}\r\n{lines[0]}")]
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    want = {}
    for i, text in docs:
        own = (text or "").split("\n")
        kept = [x for x in own if len(holders.get(key(x), ())) < 3 or i == max(holders[key(x)])]
        want[i] = (len(own), len(own) - len(kept), "\n".join(kept))
    df = spark.createDataFrame([(*d, 5, "x") for d in docs], "doc_id long, text string, n_lines int, id string")
    got = line_dedup.dedup_lines(df)
    assert got.columns == ["doc_id", "text", "id", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in got.collect()} == want
    assert line_dedup.dedup_lines(df.limit(0)).count() == 0


def test_repeated_lines_can_stay_in_the_first_document(spark):
    df = spark.createDataFrame([(i, "x" * 30) for i in (5, 4, 7)], "doc_id long, text string")
    assert [r.doc_id for r in line_dedup.dedup_lines(df, keep_last=False).where("n_dropped = 0").collect()] == [4]


def test_lines_without_document_id_stay(spark):
    df = spark.createDataFrame([(i, "x" * 30) for i in (None, None, 1, 2, 3)], "doc_id long, text string")
    got = line_dedup.dedup_lines(df).where("n_dropped = 0").collect()
    assert sorted(str(r.doc_id) for r in got) == ["3", "None", "None"]


def brute_components(rows):
    sets = []
    for _, text in rows:
        own = WORD.findall(lower(text))
        sets.append({tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set())
    above = {i: i for i, _ in rows}

    def top(i):
        while above[i] != i:
            i = above[i]
        return i

    for a, (i, _) in enumerate(rows):
        for b, (j, _) in enumerate(rows[:a]):
            both = len(sets[a] & sets[b])
            if None not in (i, j) and both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                above[max(top(i), top(j))] = min(top(i), top(j))
    return sorted((str(i), len(s), top(i)) for (i, _), s in zip(rows, sets))


@pytest.mark.parametrize("part", [4096, 20])
def test_near_copies_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(ngram_join, "PART_TEXTS", part)
    draw = random.Random(3)
    names = [f"w{i}" for i in range(300)]
    base = [[draw.choice(names) for _ in range(draw.choice([3, 6, 40, 80]))] for _ in range(12)]
    rows = []
    for i in range(220):
        own = list(draw.choice(base))
        for _ in range(draw.choice([0, 0, 1, 1, 2, 3])):
            own[draw.randrange(len(own))] = draw.choice(names)
        rows.append((i, draw.choice([" ", "\n", "  "]).join(own)))
    rows += [(300, None), (301, ""), (302, " \n"), (303, "One"), (304, "one "), (305, "one two"),
             (None, rows[0][1]), (5, rows[5][1]), (7, rows[5][1] + " x"), (400, "É a b c d e"), (401, "é a b c d e")]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, region int, id string")
    got = ngram_join.ngram_components(df).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in got) == brute_components(rows)


def test_near_copies_of_nothing(spark):
    assert ngram_join.ngram_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_edit_distance_equals_dynamic_programming():
    draw = random.Random(1)
    for _ in range(300):
        pattern = bytes(draw.choice(b"abc") for _ in range(draw.randint(1, 12)))
        text = bytes(draw.choice(b"abc") for _ in range(draw.randint(0, 25)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert contamination.closest(pattern, text) == min(row)


def test_rows_of_one_id_lose_only_lines_of_their_own_text(spark):
    menu, own = "Home | News | Contact | About", "A line that stands in this text only."
    rows = [(1, f"{own}\n{own}\n{menu}"), (1, own), (1, f"{menu}\n{own}\nend"), (2, menu), (3, menu)]
    got = line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got) == [
        (1, own, 1, 0), (1, f"{own}\n{own}", 3, 1), (1, f"{own}\nend", 3, 1), (2, "", 1, 1), (3, menu, 1, 0)]


@pytest.mark.parametrize("item_bytes", [16 << 20, 100])
def test_items_are_found_with_edits_up_to_the_budget(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(contamination, "ITEM_BYTES", item_bytes)
    item = "Which of these rivers, in the north of the old country, is the longest one of all?"
    other = "A second question that stands in no document, whatever the case or the white space."
    bench = spark.createDataFrame([(1, item), (2, other), (3, "yes"), (4, None), (None, item)],
                                  "item_id long, text string")
    docs = [(1, f"Before. {item.upper()} After."), (2, item.replace(" ", "\n").replace("rivers", "rivars")),
            (3, item.replace("river", "mountain").replace("north", "middle")), (4, None), (5, ""), (6, "yes"),
            (7, item), (7, item), (None, item), (8, "Oh,\nYes!"), (9, "eyes")]
    df = spark.createDataFrame([(*d, 9) for d in docs], "doc_id long, text string, item_id int")
    got = sorted((str(r.doc_id), r.item_id, r.edits) for r in contamination.find_items(df, bench).collect())
    assert got == [("1", 1, 0), ("2", 1, 1), ("6", 3, 0), ("7", 1, 0), ("7", 1, 0), ("8", 3, 0), ("None", 1, 0)]
    clean = contamination.without_items(df, bench)
    assert clean.columns == df.columns and sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6, 8, 9]
    assert contamination.find_items(df, bench.limit(0)).count() == 0
