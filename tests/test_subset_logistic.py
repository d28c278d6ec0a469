"""Logistic models fitted side by side against separate fits.  All rows are made up for these tests."""

import numpy as np

from tessera.operators.features import assemble
from tessera.operators.models import logistic_regression
from tessera.operators.subset_logistic import SubsetLogistic


def test_models_match_separate_fits_in_few_passes(spark, monkeypatch):
    rng = np.random.default_rng(5)
    a, b, c = rng.normal(50, 9, 900), rng.normal(0, 0.1, 900), rng.integers(0, 5, 900)
    y = rng.random(900) < 1 / (1 + np.exp(-(0.1 * (a - 50) + 8 * b - 0.5 * c)))
    rows = spark.createDataFrame([(*map(float, r), i % 3) for i, r in enumerate(zip(a, b, c, a + c, y))],
                                 "a double, b double, c double, sum double, label double, fold int").persist()
    passes, sums = [], SubsetLogistic._sums
    monkeypatch.setattr(SubsetLogistic, "_sums", lambda self, *args: passes.append(1) or sums(self, *args))
    models = [(0, ["a", "b", "c"]), (2, ["b"]), (None, ["c", "a"])]
    learner = SubsetLogistic(rows, ["a", "b", "c", "sum"], "label", "fold")
    found = learner.fit(models)
    assert len(passes) <= 12
    for (fold, own), weights in zip(models, found, strict=True):
        fit = rows if fold is None else rows.where(f"fold != {fold}")
        want = logistic_regression(max_iter=500).setTol(1e-12).fit(assemble(own).transform(fit))
        assert np.allclose([weights["abc".index(f)] for f in own], want.coefficients.toArray(), rtol=1e-3)
        assert np.isclose(weights[-1], want.intercept, rtol=1e-3, atol=1e-3)
        assert all(weights[i] == 0 for i, f in enumerate(learner.features) if f not in own)
    # One column is the sum of two others: the predictions are those without it.
    both = learner.fit([(None, ["a", "b", "c", "sum"]), (None, ["a", "b", "c"])], learner.fit([(None, ["a"])] * 2))
    x = np.column_stack([a, b, c, a + c, np.ones(900)])
    assert np.allclose(x @ both[0], x @ both[1], atol=1e-3)
