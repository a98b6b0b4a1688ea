"""Whitening against the covariance matrix of all vectors."""

import math

import numpy as np
import pytest

from snapwire.llm.whitening import Spectrum, whiten

RNG = np.random.default_rng(5)


@pytest.mark.parametrize("rows", [RNG.normal(size=(300, 12)) * np.arange(1, 13), RNG.normal(size=(5, 12)), RNG.normal(size=(40, 1)),
                                  np.repeat(RNG.normal(size=(3, 6)), 9, axis=0), RNG.integers(0, 2, (50, 8)).astype(float),
                                  np.eye(6), np.ones((4, 3))])
def test_updates_and_merges_give_the_spectrum(rows):
    parts = []
    for block in np.array_split(rows, 3):
        parts.append(Spectrum.empty(rows.shape[1]))
        for k in range(0, len(block), 40):
            parts[-1].add(block[k:k + 40])
    whole = parts[0]
    for part in parts[1:]:
        whole.merge(part)
    away = rows - rows.mean(axis=0)
    scale = max(1.0, (away**2).sum())
    assert whole.n == len(rows) and np.allclose(whole.mean, rows.mean(axis=0))
    assert np.abs(whole.vectors * whole.values @ whole.vectors.T - away.T @ away).max() < 1e-12 * scale
    assert np.abs(whole.vectors.T @ whole.vectors - np.eye(rows.shape[1])).max() < 1e-12


def test_coordinates_match_the_covariance_of_all_vectors(spark):
    made = RNG.normal(size=(500, 10)) @ RNG.normal(size=(10, 10)) + 3
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(made)] + [(7, [float(x) for x in made[7]])]
    odd = [(900, None), (901, [None] + [0.0] * 9), (902, [math.nan] * 10), (903, [math.inf] * 10), (904, [1.0]), (905, [])]
    found = whiten(spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, n int").repartition(40)).collect()
    x = np.floor(1024 * np.array([v for _, v in rows], np.float32).astype(float)).astype(np.int64) + 100_000
    values, vectors = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    away = x * len(x) - x.sum(axis=0)
    assert len(found) == 8 * len(rows) and {r.n for r in found} == {len(rows)} and found[0].identity_error < 1e-9
    signs = {}
    for r in found:
        expected = away[r.vec_id] / len(x) @ vectors[:, -r.component] / math.sqrt(values[-r.component])
        signs.setdefault(r.component, np.sign(expected * r.whitened) or 1)
        assert r.whitened == pytest.approx(signs[r.component] * expected, abs=1e-8)
        assert r.deviation == (away[r.vec_id] ** 2).sum() and r.explained == pytest.approx(values[-r.component] / values.sum())


def test_tables_without_variance_have_no_coordinates(spark):
    for rows in ([], [(1, None)], [(1, [0.5, 2.0])], [(k, [0.5, 2.0]) for k in range(9)]):
        assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect() == []
