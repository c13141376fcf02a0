"""Language model, language ID, toxicity, URL rules and vector search."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidewater.llm import bloom_lm, language_id, multi_index, toxicity, url_rules
from tidewater.llm.components import components


def test_scores_use_exact_word_counts(spark):
    texts = [(1, "The cat sat"), (2, None), (3, ""), (4, "the CAT\nsat on"), (5, "dog"), (5, "dog"), (None, "x y")]
    df = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, kind int")
    got = bloom_lm.score_texts(df, F.col("doc_id") != 4).collect()
    tokens = lambda text: [*(text or "").lower().split(), None]
    counts = Counter(w for i, t in texts if i not in (4, None) for w in tokens(t))
    total = sum(counts.values()) + len(counts) + 1
    want = sorted((str(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)),
                   round(sum(math.log10((counts[w] + 1) / total) for w in tokens(t)), 9)) for i, t in texts)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 9)) for r in got) == want
    assert all(r.score < 0 and r.train_tokens == counts.total() for r in got)
    assert bloom_lm.score_texts(df.limit(0), F.lit(True)).count() == 0


def test_filter_keeps_every_entry_near_its_count():
    draw = np.random.default_rng(4)
    grams, counts = draw.integers(0, 1 << 63, 5000, np.uint64), draw.geometric(0.05, 5000)
    bits = bloom_lm.segment(grams, counts)
    ratio = bloom_lm.frequency(bloom_lm.levels_of(bits, grams)) / counts
    assert ratio.min() > 0.6 and np.median(abs(np.log(ratio))) < 0.25
    assert (bloom_lm.levels_of(bits, draw.integers(0, 1 << 63, 5000, np.uint64)) > 0).mean() < 0.03


def test_large_filters_are_as_exact_as_small_ones():
    draw = np.random.default_rng(5)
    for size in (1 << 12, 1 << 22):
        bits = bloom_lm.segment(draw.integers(0, 1 << 63, size, np.uint64), np.ones(size, np.int64))
        assert 8 * len(bits) == bloom_lm.BITS * size
        assert (bloom_lm.levels_of(bits, draw.integers(0, 1 << 63, 5000, np.uint64)) > 0).mean() < 0.03


def test_scores_follow_word_pairs_of_the_training_texts(spark):
    draw = random.Random(9)
    rows = [(i, " ".join(draw.choice("abcdefgh") for _ in range(30))) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    tokens = lambda text: [None, *text.split(), None]
    single = Counter(w for i, t in rows if i % 4 for w in tokens(t)[1:])
    double = Counter(p for i, t in rows if i % 4 for p in zip(tokens(t), tokens(t)[1:]))
    near = lambda c: bloom_lm.LEVEL ** (math.floor(math.log(c, bloom_lm.LEVEL) + 1e-9) + 0.5) if c > 1 else c
    total = single.total() + len(single) + 1
    want = {i: sum(math.log10((min(near(double[a, b]), near(single[a])) + bloom_lm.PRIOR * (near(single[b]) + 1) / total)
                              / (near(single[a]) + bloom_lm.PRIOR)) for a, b in zip(tokens(t), tokens(t)[1:])) for i, t in rows}
    got = bloom_lm.score_texts(df, F.col("doc_id") % 4 != 0).collect()
    assert len(got) == 40 and all(abs(r.score - want[r.doc_id]) < 0.5 for r in got)


def test_language_of_unseen_words(spark):
    # Made-up languages: words of different syllables.
    draw = random.Random(6)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ür", "ng"]}
    say = lambda lang: " ".join("".join(draw.choice(parts[lang]) for _ in range(3)) for _ in range(12))
    rows = [(i, say(lang), lang) for i in range(80) for lang in parts]
    docs = spark.createDataFrame(rows + [(99, None, "aa"), (98, "12 ..", None)], "doc_id long, text string, lang string")
    identify = language_id.identifier(docs, language_id.fit(docs.where("doc_id < 40")))
    got = docs.where("doc_id >= 40").select("lang", identify("text").alias("found")).collect()
    assert all(r.found.lang == r.lang for r in got if r.found.lang != "und")
    assert [r.found.score for r in got if r.found.lang == "und"] == [0, 0]
    nothing = language_id.identifier(docs, language_id.fit(docs.limit(0)))
    assert {r[0] for r in docs.select(nothing("text")["lang"]).collect()} == {"und"}


def test_toxic_sentences_are_found_from_document_labels(spark):
    # Invented insults in invented text.
    draw = random.Random(7)
    say = lambda: " ".join(draw.choice(["calm", "words", "about", "rain", "and", "trees"]) for _ in range(8)) + "."
    rows = []
    for i in range(300):
        bad = i % 4 == 0
        rows.append((i, "\n".join([say(), f"You {draw.choice(['blurgh', 'grommelig', 'grommelhaft'])}!" if bad else say(), say()]), int(bad)))
    docs = spark.createDataFrame(rows + [(500, None, None), (501, "", 0)], "doc_id long, text string, toxic int")
    found = toxicity.scorer(toxicity.fit(docs, docs.where("doc_id % 3 != 0")))
    got = docs.select("toxic", found("text").alias("t")).collect()
    assert all((r.t.score >= 0.3) == (r.toxic == 1) for r in got)
    assert all(len(r.t.sentences) == 1 and r.t.sentences[0].startswith("You ") for r in got if r.toxic == 1)
    untaught = toxicity.scorer(toxicity.fit(docs, docs.limit(0)))
    assert docs.where(untaught("text")["score"] > 0.01).count() == 0


def test_length_alone_makes_no_text_toxic():
    # Invented insults in invented text.
    texts = [b"Calm words about rain.\nTrees grow." + b"\nYou blurgh!" * (i % 4 == 0) for i in range(200)]
    model = toxicity.train(pa.array(texts), np.array([int(i % 4 == 0) for i in range(200)]))
    long = b"Calm words about rain.\n" * 100_000
    clean, toxic = toxicity.score(pa.array([long, long + b"You blurgh!"]), model, 0.3)[0]
    assert clean < 0.01 and toxic > 0.3


def test_blocks_reach_aliases_but_not_allowed_addresses(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    to = '<LINK href="%s" rel="canonical">'
    pages = [(1, "http://a.net/es/1", None, "net/es/", "block"), (2, "https://b.org/x?q#f", to % "http://A.net/es/1", None, "block"),
             (3, "http://c.org/y", "<meta http-equiv=refresh content='0; URL=//b.org/x?q'>", None, "block"),
             (4, "http://www.example.com/en/2", to % "http://c.org/y", "www.example.com/en/", "allow"),
             (5, "http://d.org", to % "/z", None, "allow"), (6, None, "x", None, "allow"),
             (7, "nothing", to % "http://a.net/es/1", None, "allow"), (8, "http://q.EXAMPLE.com/en/", None, "example.com/en/", "block"),
             (9, "http://notexample.com/en/", "", "com/", "allow"), (10, "http://x.com", None, None, "allow"), (10, "http://x.com", None, None, "allow"),
             (11, "http://k.net/es/9", to % "https://", "net/es/", "block"), (12, "https://", to % "?", None, "allow")]
    df = spark.createDataFrame([(*p[:3], 1) for p in pages], "page_id long, url string, html string, host int")
    got = url_rules.judge_pages(df, rules).collect()
    assert sorted((r.page_id, r.rule, r.verdict) for r in got) == [(p[0], *p[3:]) for p in pages]
    assert url_rules.judge_pages(df.limit(0), rules).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (200, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 150)}


def test_vector_search_recall_and_exact_scores(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(1500, 16)) + 3 * draw.normal(size=(12, 16))[draw.integers(0, 12, 1500)]
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, []), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (None, [1.0] * 16)]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, cell int")
    got = multi_index.nearest_vectors(df, df.where("vec_id % 20 = 0"), k=10).collect()
    exact = vectors @ vectors.T
    np.fill_diagonal(exact, -np.inf)
    hits = sum(r.vec_id in np.argsort(-exact[r.query_id], kind="stable")[:10] for r in got)
    assert len(got) == 750 and hits >= 0.9 * 750
    assert all(abs(r.score - exact[r.query_id, r.vec_id]) < 1e-9 for r in got)
    few = multi_index.nearest_vectors(df.where("vec_id < 5 or vec_id > 8000"), df.where("vec_id = 0"), k=10)
    assert sorted(r["rank"] for r in few.collect()) == [1, 2, 3, 4]
    assert multi_index.nearest_vectors(df.limit(0), df).count() == 0
