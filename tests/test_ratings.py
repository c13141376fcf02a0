"""Current ratings, score history, similar movies and recommendations against
plain-Python statements of the same rules."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tidewater.operators import ratings as ops
from tidewater.operators import recommend
from tidewater.plans import rating_jobs as jobs

from . import model
from .conftest import shuffled


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def events(folder):
    """(order, user, movie, rating) of every rating message, oldest first."""
    out = []
    for r in model.messages(folder).itertuples():
        doc = model.record(r.value)
        if doc is None or not isinstance(doc.get("movie"), str) or type(doc.get("user_id")) is not int:
            continue
        rating = doc.get("rating")
        if type(rating) in (int, float) and 1 <= rating <= 5 and -2 ** 63 <= doc["user_id"] < 2 ** 63:
            out.append(((r.timestamp, r.topic, r.partition, r.offset), doc["user_id"], model.title_key(doc["movie"]), rating))
    return sorted(out)


def current(rows):
    return {(user, movie): (rating, order[0]) for order, user, movie, rating in rows}


def test_current_ratings(spark, folder):
    got = {(r.user_id, r.movie): (r.rating, pd.Timestamp(r.rated_at)) for r in jobs.current_user_ratings(spark, folder).collect()}
    want = {k: (v, at.tz_localize(None) if at.tzinfo else at) for k, (v, at) in current(events(folder)).items()}
    assert got == want


def test_table_goes_on_after_a_stop(spark, odd, tmp_path):
    """Files arrive in any order, some of them after the job has stopped."""
    source, state = tmp_path / "in", str(tmp_path / "state")
    rows = spark.read.parquet(f"{odd}/rating_messages.parquet")
    parts = [p.coalesce(1) for p in rows.randomSplit([1.0] * 4, seed=5)]
    for part in parts[:3]:
        part.write.mode("append").parquet(str(source / "rating_messages.parquet"))
    before = jobs.current_user_ratings(spark, str(source), state, max_files_per_trigger=1).count()
    parts[3].write.mode("append").parquet(str(source / "rating_messages.parquet"))
    got = {tuple(r) for r in jobs.current_user_ratings(spark, str(source), state).collect()}
    want = {tuple(r) for r in ops.current_ratings(ops.rating_events(rows)).collect()}
    assert got == want and before < len(want)


def test_score_history(spark, folder):
    totals, last, new = defaultdict(dict), defaultdict(dict), defaultdict(int)
    for order, user, movie, rating in events(folder):
        day = order[0].date()
        last[movie][user] = rating
        new[movie, day] += 1
        totals[movie, day] = (len(last[movie]), sum(last[movie].values()) / len(last[movie]))
    got = {(r.movie, r.day): (r.new_ratings, r.users, r.score) for r in jobs.movie_score_history(spark, folder).collect()}
    assert got.keys() == totals.keys()
    for key, (users, score) in totals.items():
        assert got[key] == (new[key], users, pytest.approx(score, abs=1e-9))


@pytest.mark.parametrize("part", [16, 256])
def test_similar_movies(spark, monkeypatch, folder, part):
    monkeypatch.setattr(ops, "PART_MOVIES", part)
    users, movies = defaultdict(set), defaultdict(set)
    for user, movie in current(events(folder)):
        users[user].add(movie)
        movies[movie].add(user)
    others = defaultdict(list)
    for a, b in {p for own in users.values() for p in combinations(sorted(own), 2)}:
        shared = len(movies[a] & movies[b])
        for x, y in ((a, b), (b, a)):
            others[x].append((-shared / len(movies[a] | movies[b]), y.encode(), y, shared))
    want = {(movie, place): (y, shared, -s) for movie, own in others.items()
            for place, (s, _, y, shared) in enumerate(sorted(own)[:10], 1)}
    got = {(r.movie, r.place): (r.other_movie, r.shared_users, r.similarity)
           for r in jobs.similar_movies(spark, folder).collect()}
    assert got == want


def test_similar_movies_does_not_shuffle_titles_of_pairs(spark, tmp_path):
    """Made-up titles of 1,000 letters."""
    spark.range(3000).selectExpr("id % 100 as user_id", "rpad('m' || id div 100, 1000, 'x') as movie").write.parquet(f"{tmp_path}/in")
    found = ops.similar_movies(spark.read.parquet(f"{tmp_path}/in"), 1)
    assert shuffled(found, "dataSize") < 3000 * 1000 / 2
    assert {(r.place, r.shared_users, r.similarity) for r in found.collect()} == {(1, 100, 1.0)} and found.count() == 30


def test_recommendations(spark, odd, monkeypatch, tmp_path):
    monkeypatch.setattr(recommend, "BLOCK_MOVIES", 500)
    monkeypatch.setattr(recommend, "BLOCK_USERS", 3000)
    tested = jobs.movie_recommendations(spark, odd, str(tmp_path)).toPandas()
    rated, movies = defaultdict(dict), set()
    for (user, movie), (rating, at) in current(events(odd)).items():
        rated[user][movie] = (-at.value, movie.encode(), rating)
        movies.add(movie)
    held = {user: min(own, key=own.get) for user, own in rated.items() if len(own) > 1}
    assert {(r.user_id, r.movie): r.rating for r in tested.itertuples()} == {
        (u, m): rated[u][m][2] for u, m in held.items()}
    known = [own[m][2] for u, own in rated.items() for m in own if held.get(u) != m]
    mean = sum(known) / len(known)
    assert tested.predicted.between(1, 5).all()
    error, plain = ((tested.predicted - tested.rating) ** 2).mean(), ((mean - tested.rating) ** 2).mean()
    assert error <= 1.05 ** 2 * plain
    found = spark.read.parquet(f"{tmp_path}/recommendations").toPandas()
    assert set(found.user_id) == set(rated) and (found.groupby("user_id").size() == 10).all()
    assert not any(r.movie in rated[r.user_id] for r in found.itertuples())
    # The best ten of all, for a few users.
    tastes = recommend.Tastes(mean, *(spark.read.parquet(f"{tmp_path}/tastes/{t}") for t in ("users", "movies")))
    some = sorted(rated)[:3]
    pairs = spark.createDataFrame([(u, m) for u in some for m in movies if m not in rated[u]], "user_id long, movie string")
    best = recommend.predict(tastes, pairs).toPandas()
    for user in some:
        want = sorted(best[best.user_id == user].predicted, reverse=True)[:10]
        assert sorted(found[found.user_id == user].predicted, reverse=True) == pytest.approx(want, abs=1e-4)


def test_clear_tastes_are_learnt(spark, tmp_path):
    """Made-up users of two kinds, who like opposite halves of the movies."""
    rows = [(u, f"m{m}", 5.0 if (u + m) % 2 else 1.0) for u in range(60) for m in range(30) if (u * 7 + m * 3) % 5]
    hidden = [(u, f"m{m}", 5.0 if (u + m) % 2 else 1.0) for u in range(60) for m in range(30) if not (u * 7 + m * 3) % 5]
    known, asked = (spark.createDataFrame(x, "user_id long, movie string, rating double") for x in (rows, hidden))
    found = recommend.predict(recommend.learn(known, known.union(asked), str(tmp_path)), asked).toPandas()
    assert ((found.predicted > 3) == (found.rating > 3)).mean() > 0.9


def test_no_ratings(spark, sf0001, tmp_path):
    messages = spark.read.parquet(f"{sf0001}/rating_messages.parquet").limit(0)
    found = ops.rating_events(messages)
    assert ops.score_history(found).count() == ops.similar_movies(ops.current_ratings(found)).count() == 0
    messages.write.parquet(f"{tmp_path}/rating_messages.parquet")
    assert jobs.movie_recommendations(spark, str(tmp_path)).count() == 0


def test_catalogue(spark, folder):
    facts = defaultdict(lambda: defaultdict(Counter))
    for r in model.messages(folder).itertuples():
        doc = model.record(r.value)
        if doc is None or not isinstance(doc.get("movie"), str) or type(doc.get("user_id")) is not int or type(
                doc.get("rating")) not in (int, float) or not 1 <= doc["rating"] <= 5:
            continue
        for field in ("movie", "actor", "format"):
            if isinstance(doc.get(field), str):
                text = " ".join(unicodedata.normalize("NFC", doc[field]).split())
                facts[model.title_key(doc["movie"])][field][text] += bool(text) or field == "movie"
    best = lambda found: min(((-n, t.encode(), t) for t, n in found.items() if n), default=(0, b"", None))[2]
    want = {m: (best(f["movie"]), best(f["actor"]), sorted(t for t in f["format"] if t), f["movie"].total())
            for m, f in facts.items()}
    got = {r.movie: (r.title, r.actor, r.formats, r.ratings) for r in jobs.movie_catalogue(spark, folder).collect()}
    assert got == want


def test_fair_scores(spark, odd):
    rows = [(user, movie, rating) for (user, movie), (rating, _) in current(events(odd)).items()]
    users, movies = ({x: i for i, x in enumerate(sorted({r[k] for r in rows}))} for k in (0, 1))
    user, movie = (np.array([own[r[k]] for r in rows]) for k, own in ((0, users), (1, movies)))
    rest = np.array([float(r[2]) for r in rows])
    mean = rest.mean()
    rest -= mean
    s, t = np.zeros(len(users)), np.zeros(len(movies))
    for _ in range(300):
        s = np.bincount(user, rest - t[movie], len(s)) / (np.bincount(user, minlength=len(s)) + 5)
        t = np.bincount(movie, rest - s[user], len(t)) / (np.bincount(movie, minlength=len(t)) + 5)
    got = {r.movie: (r.users, r.score) for r in jobs.fair_movie_scores(spark, odd).collect()}
    assert got == {m: (np.bincount(movie)[i], pytest.approx(mean + t[i], rel=1e-3)) for m, i in movies.items()}


def test_trending(spark, folder):
    hour, windows = 3_600_000_000_000, defaultdict(lambda: defaultdict(set))
    for (at, *_), user, movie, _ in events(folder):
        for ahead in range(1, 25):
            windows[at.value // hour + ahead][movie].add(user)
    want = {(pd.Timestamp(end * hour), place): (movie, n) for end, own in windows.items() for place, (n, _, movie) in enumerate(
        [(-n, b, m) for n, b, m in sorted((-len(u), m.encode(), m) for m, u in own.items())[:10]], 1)}
    got = {(pd.Timestamp(r.window_end), r.place): (r.movie, r.users) for r in jobs.trending_movies(spark, folder).collect()}
    assert got == want


def test_trending_counts_a_user_once_in_each_window(spark):
    """Made-up hours with short and long pauses, some ratings without a time."""
    rows = sorted({(f"m{i * i % 5}", i * i * 7 % 211 - 90 if i % 13 else None, i % 6) for i in range(300)}, key=str)
    raters = spark.createDataFrame(rows, "movie string, hour long, user_id long").selectExpr(
        "movie", "timestamp_seconds(hour * 3600) as hour", "user_id")
    windows = defaultdict(lambda: defaultdict(set))
    for movie, hour, user in rows:
        for end in [None] if hour is None else range(hour + 1, hour + 7):
            windows[end][movie].add(user)
    want = {(end, place, movie, -n) for end, own in windows.items()
            for place, (n, movie) in enumerate(sorted((-len(u), m) for m, u in own.items())[:3], 1)}
    got = ops.trending(raters, 3, 6).selectExpr("unix_seconds(window_end) div 3600", "place", "movie", "users").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_trending_does_not_shuffle_a_row_for_every_window(spark):
    raters = spark.range(3000).selectExpr("concat('m', id % 3) as movie", "timestamp_seconds(id % 50 * 3600) as hour",
                                          "id * 7 as user_id")
    assert shuffled(ops.trending(raters)) < 2 * 3000


def test_sessions(spark, folder):
    own, want = defaultdict(list), set()
    for (at, *_), user, movie, _ in events(folder):
        own[user].append((at.value // 1000, movie))
    for user, rows in own.items():
        start = 0
        for i in range(1, len(rows) + 1):
            if i == len(rows) or rows[i][0] - rows[i - 1][0] >= 1_800_000_000:
                part, start = rows[start:i], i
                want.add((user, part[0][0], part[-1][0], len(part), len({m for _, m in part})))
    got = jobs.rating_sessions(spark, folder).selectExpr(
        "user_id", "unix_micros(started_at)", "unix_micros(ended_at)", "ratings", "movies").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
