"""Columns and types derived from documents, against Python's own JSON reader."""

from __future__ import annotations

import json

import pytest

from curbwatch.sources import inferred


def expected_profile(bodies: list[str]) -> dict:
    """By key: type, filled rows and distinct values, from a whole-document parse."""
    values: dict = {}
    for body in bodies:
        for key, value in json.loads(body).items():
            values.setdefault(key, [])
            if value is not None:
                values[key].append(value)
    out = {}
    for key, found in values.items():
        kinds = {type(v) for v in found}
        kind = {(int,): "bigint", (float,): "double", (bool,): "boolean"}.get(tuple(kinds), "string")
        kind = "double" if kinds == {int, float} else kind
        texts = {v if isinstance(v, str) else json.dumps(v) for v in found} if kind == "string" else set(found)
        out[key] = kind, len(found), len(texts)
    return out


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_profile_of_history_documents(spark, data_dir, name):
    tables = f"{data_dir}/{name}"
    bodies = [row.body for row in spark.read.parquet(f"{tables}/history_docs.parquet").collect()]
    rows = inferred.history_inferred_load_job(spark, tables).collect()
    assert {row.field: tuple(row[1:]) for row in rows} == expected_profile(bodies)


def test_odd_documents(spark):
    # Made-up documents with every kind of value, repeated keys and broken bodies.
    bodies = [
        '{"n": 1, "big": 9223372036854775807, "x": 1, "s": "14", "flag": true, "gone": null, "N": "upper", "": 0}',
        ' {"n" : -0, "big" : 9223372036854775808, "x": 2.50, "s": 14, "flag": false, "o": {"a" : [1, 2]}, "a.b`c": 1} ',
        '{"n": 5, "n": 7, "s": 1.50, "x": -0.0}', "{}", "[1]", "7", "", None, '{"n": 1', '{"n": 1} x', '{"n": NaN}', '{"n": 1,}',
        "[" * 100_000, '{"s": "\\ud800"}', '{"n": ' + "9" * 5_000 + "}, ",
    ]
    docs = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "doc_id string, body string")
    schema = inferred.infer_schema(docs)
    assert {f.metadata["key"]: f.dataType.simpleString() for f in schema} == {
        "n": "bigint", "big": "double", "x": "double", "s": "string", "flag": "boolean", "gone": "string", "N": "string",
        "": "bigint", "o": "string", "a.b`c": "bigint",
    }
    assert len({f.name.lower() for f in schema}) == len(schema)
    names = {f.metadata["key"]: f.name for f in schema}
    rows = [row.asDict() for row in inferred.load_documents(docs, schema).collect()]
    assert len(rows) == len(bodies)
    column = lambda key: [row[names[key]] for row in rows]
    assert column("n")[:4] == [1, 0, 7, None] and column("s")[:3] == ["14", "14", "1.50"]
    assert column("o")[1] == '{"a" : [1, 2]}' and column("s")[13] == "?" and column("N")[0] == "upper"
    assert all(v is None for row in rows[3:13] for v in row.values())
    found = {r.field: (r.filled, r.distinct_values) for r in inferred.profile(inferred.load_documents(docs, schema), schema).collect()}
    assert found["s"] == (4, 3) and found["gone"] == (0, 0) and found["n"] == (3, 3)
    assert inferred.profile(docs.limit(0), inferred.infer_schema(docs.limit(0))).count() == 0
