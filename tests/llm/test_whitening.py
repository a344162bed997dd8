"""Exact sums and whitened components against numpy, on made-up vectors."""

import numpy as np
import pytest

from cartolog.llm.whitening import cross_products, fit, identity_error, whiten


def test_common_bits_give_exact_products():
    draw = np.random.default_rng(1)
    rows = draw.integers(-(1 << 40), 1 << 40, (130, 3))
    rows[:, 2] = 7
    exact = rows.astype(object)
    assert (cross_products(rows) == exact.T @ exact).all()


def test_whitened_rows(spark):
    draw = np.random.default_rng(2)
    points = draw.normal(size=(300, 5)) @ draw.normal(size=(5, 5)) + 3
    points[10] = points[11]
    odd = [None, [], [1.0], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate([*points.tolist(), *odd])], "vec_id long, embedding array<double>").repartition(7)
    model = fit(rows)
    found = whiten(rows, model, components=4)
    x = np.floor(64 * points).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :4]
    got = sorted(found.collect())
    assert [r.vec_id for r in got] == list(range(300)) and model.n == 300
    assert [r.deviation for r in got] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    whitened = np.array([r.whitened for r in got])
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected)
    assert model.explained == pytest.approx((values / values.sum())[::-1])
    assert identity_error(found) < 1e-9
    assert fit(rows.repartition(1)).sums == model.sums


def test_without_variance(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0]), (2, [3.0, 2.0])], "vec_id long, embedding array<float>")
    found = whiten(rows, fit(rows)).collect()
    assert [r.whitened[1] for r in found] == [None] * 3 and None not in [r.whitened[0] for r in found]
    assert identity_error(whiten(rows, fit(rows))) < 1e-9
    assert fit(rows.limit(0)) is None
