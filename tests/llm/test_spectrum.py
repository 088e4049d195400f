"""Eigenvectors by contour integration against a full decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from curbwatch.llm.spectrum import leading_pairs

SPECTRA = {
    "noise": lambda n: np.random.default_rng(1).uniform(1, 2, n),
    "steep": lambda n: 0.6 ** np.arange(n),
    "flat": lambda n: 1 + 1e-3 * np.arange(n),
    "few": lambda n: np.where(np.arange(n) < 5, 3.0 + np.arange(n), 0),
    "equal": lambda n: np.where(np.arange(n) < 20, 2.0, 1.0),
    "far": lambda n: np.where(np.arange(n) == 0, 1e6, 1 + np.arange(n) / n),
    "all equal": lambda n: np.full(n, 7.0),
}


@pytest.mark.parametrize("size", [1, 2, 7, 64, 200])
@pytest.mark.parametrize("name", SPECTRA)
def test_leading_pairs(name, size):
    turn = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]
    matrix = (turn * SPECTRA[name](size)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_pairs(matrix, 16)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    expected = expected[expected > 1e-11 * expected[0]][:16]
    assert values == pytest.approx(expected, rel=1e-8, abs=1e-13 * expected[0])
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * expected[0]


def test_a_matrix_without_spread_has_no_pairs():
    values, vectors = leading_pairs(np.zeros((4, 4)), 16)
    assert len(values) == 0 and vectors.shape == (4, 0)
