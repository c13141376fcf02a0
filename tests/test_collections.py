"""Collection jobs: rendering and parsing documents, profiles, validation,
scans, samples and insert-only loads."""

from __future__ import annotations

import json
import unicodedata

import pandas as pd
import pytest


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def employees(folder):
    return pd.read_parquet(f"{folder}/employees.parquet")


def expected_json(r):
    doc = [("_id", {"$oid": r._1})]
    for f in ("first_name", "last_name", "age", "position"):
        v = getattr(r, f)
        if v is not None and not (isinstance(v, float) and pd.isna(v)):
            doc.append((f, int(v) if f == "age" else v))
    if r.extra is not None:
        doc.extend(json.loads(r.extra, object_pairs_hook=list))
    return doc


def as_pairs(obj):
    if isinstance(obj, list) and obj and all(isinstance(x, tuple) for x in obj):
        return [(k, as_pairs(v)) for k, v in obj]
    if isinstance(obj, dict):
        return [(k, as_pairs(v)) for k, v in obj.items()]
    return obj


def test_json_to_documents_fails_on_non_object(spark):
    from tidewater.operators.documents import parse_documents
    texts = spark.createDataFrame([('{"_id": {"$oid": "aa"}}',), ("[1]",)], "value string")
    with pytest.raises(Exception, match="not a JSON object"):
        parse_documents(texts).collect()


def test_upsert_twice_is_unchanged(spark, folder):
    from tidewater.operators.documents import upsert_by_id
    from tidewater.sources.tables import read_table
    emp = read_table(spark, folder, "employees")
    once = upsert_by_id(emp, read_table(spark, folder, "employee_sink"))
    twice = upsert_by_id(emp, once.select("_id", "position")).collect()
    emp_ids = {r._id for r in emp.select("_id").collect()}
    assert {r.action for r in twice if r._id in emp_ids} == {"unchanged"}
    assert {r.action for r in twice if r._id not in emp_ids} <= {"kept"}


def test_sample_ignores_partitioning(spark, folder):
    from tidewater.sources.collection import sample_documents
    from tidewater.sources.tables import read_table
    emp = read_table(spark, folder, "employees")
    a = {r._id for r in sample_documents(emp.repartition(1), 0.25, 5).collect()}
    b = {r._id for r in sample_documents(emp.repartition(7, "age"), 0.25, 5).collect()}
    assert a == b and a
