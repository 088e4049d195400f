"""Whitened embeddings against NumPy over the same vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from curbwatch.llm import whitening
from curbwatch.llm.jobs import whitened_embeddings


def codes(vectors: dict) -> dict:
    """The vectors that can be used, as whole numbers."""
    usable = {i: v for i, v in vectors.items() if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    return {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in usable.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whitened_embeddings(spark, data_dir, name):
    tables = f"{data_dir}/{name}"
    read = spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    expected = codes({row.vec_id: row.embedding for row in read})
    fit = np.array(sorted(set(map(tuple, expected.values()))))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - fit.mean(axis=0)
    variances = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    new = np.zeros((len(expected), 16))
    places = {i: at for at, i in enumerate(expected)}
    rows = whitened_embeddings(spark, tables).collect()
    assert len(rows) == 16 * len(expected)
    for row in rows:
        assert row.n == n
        assert row.deviation == sum((n * c - int(s)) ** 2 for c, s in zip(expected[row.vec_id], sums))
        assert row.explained == pytest.approx(variances[row.component - 1] / variances.sum(), rel=1e-9)
        assert row.identity_error < 1e-9
        new[places[row.vec_id], row.component - 1] = row.whitened
    everything = np.array(list(expected.values())) - fit.mean(axis=0)
    directions = np.linalg.lstsq(everything, new, rcond=None)[0]
    assert np.abs(everything @ directions - new).max() < 1e-8
    assert np.abs((directions * np.sqrt(variances[:16])).T @ (directions * np.sqrt(variances[:16])) - np.eye(16)).max() < 1e-8


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 2.0]), (2, [5.0, 2.0]), (3, None), (4, []), (5, [1.0]),
        (6, [1.0, None]), (7, [float("nan"), 1.0]), (8, [1.0, float("inf")]), (9, [1e300, 1.0]),
    ]
    frame = spark.createDataFrame(rows, "vec_id bigint, v array<double>")
    whole = frame.select("vec_id", whitening.quantised(frame.v, 1, 0).alias("vector"))
    found = sorted(whitening.whiten(whole).collect(), key=lambda r: abs(r.whitened))
    assert [r.vec_id for r in found][0] is None and sorted(r.vec_id for r in found[1:]) == [1, 1, 2]
    assert {(r.component, r.n, r.explained) for r in found} == {(1, 3, 1.0)}
    assert [r.deviation for r in found] == [0, 36, 36, 36]
    for empty in (whole.limit(0), whole.where("vec_id = 1")):
        assert whitening.whiten(empty).collect() == []
