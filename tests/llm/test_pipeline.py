"""The steps from raw documents to token ids, on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

PASSAGE = "This long notice stands in several documents of the corpus and must stay in one of them."
QUESTION = "Which of these rivers in the north of the old country is the longest one of them all?"


@pytest.fixture
def folder(spark, tmp_path):
    draw = random.Random(8)
    body = lambda n=120: " ".join(f"word{draw.randrange(5000)}" for _ in range(n))
    shared = body()
    docs = [(i, body()) for i in range(40)]
    docs += [(50, f"{shared}\n{PASSAGE}"), (51, f"{shared} more\n{PASSAGE}"), (52, f"{shared} again\n{PASSAGE}")]
    docs += [(60, f"{body()}\n{QUESTION}\n{body()}"), (61, None), (62, ""), (63, "Yes.")]
    docs += [(i, f"{body(30)}. You vile dreadful scumbag. {body(30)}") for i in range(100, 140)]
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in docs],
                          "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 100)) for i, _ in docs if i % 4], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION), (2, "yes")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_every_step_keeps_what_is_clean(spark, folder):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, step in pipeline.STAGES[:-1]:
        found = step(spark, docs, folder)
        assert found.columns == docs.columns, name
        found.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        left.append({r.doc_id: r.text for r in docs.collect()})
    clean = {*range(40), 50, 61, 62, 63}
    assert set(left[0]) == set(left[1]) == clean | {51, 52, 60}
    assert set(left[2]) == clean | {60} and set(left[3]) == clean
    # Near copies share the passage, and the one that stays still has it.
    assert PASSAGE in left[3][50] and left[3][61] is None
    ids = {r.doc_id: r for r in pipeline.run(spark, folder).collect()}
    assert {i: bytes(r.decoded).decode() for i, r in ids.items()} == {i: t or "" for i, t in left[3].items()}


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert pipeline.run(spark, f"{tmp_path}/none").count() == 0
