import numpy as np
import pytest

from tessera.plans import property as pr
from tests.conftest import assert_same, data_root


def _arrays(spark, root):
    rows = pr.trades(spark, root).collect()
    x = np.array([[r[c] for c in pr.FEATURES] for r in rows], dtype=float)
    y = np.array([r[pr.LABEL] for r in rows], dtype=float)
    return rows, x, y


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentile_matches_sql(spark, scale):
    root = data_root(scale)
    assert_same(pr.property_feature_percentile(spark, root), pr.PROPERTY_FEATURE_PERCENTILE_SQL, root, 5)


def test_f_values_match_numpy(spark, small):
    _, x, y = _arrays(spark, small)
    r = np.array([np.corrcoef(x[:, i], y)[0, 1] for i in range(x.shape[1])])
    want = r * r * (len(y) - 2) / (1 - r * r)
    ours = {row["feature"]: row for row in pr.property_feature_percentile(spark, small).collect()}
    assert np.allclose([ours[c]["f_value"] for c in pr.FEATURES], want, rtol=1e-6)
    kept = [c for c in pr.FEATURES if ours[c]["kept"]]
    assert kept == [pr.FEATURES[int(np.argmax(want))]]


def test_ridge_matches_numpy(spark, small):
    _, x, y = _arrays(spark, small)
    a = np.hstack([np.ones((len(y), 1)), x])
    pen = np.diag([0.0] + [1.0] * x.shape[1])
    sol = np.linalg.solve(a.T @ a + pen, a.T @ y)
    got = {r["term"]: r["coefficient"] for r in pr.property_ridge_coefficients(spark, small).collect()}
    assert np.isclose(got["intercept"], sol[0], rtol=1e-6, atol=1e-6)
    assert np.allclose([got[c] for c in pr.FEATURES], sol[1:], rtol=1e-6, atol=1e-9)


def test_cross_validation_matches_numpy(spark, small):
    from tessera.operators.split import assign_folds

    folds = {r[pr.KEY]: r["fold"] for r in assign_folds(pr.trades(spark, small), pr.KEY, 5).collect()}
    rows, x, y = _arrays(spark, small)
    f = np.array([folds[r[pr.KEY]] for r in rows])
    a = np.hstack([np.ones((len(y), 1)), x])
    got = {r["fold"]: r for r in pr.property_linear_cross_validation(spark, small).collect()}
    rmses = []
    for k in range(5):
        sol = np.linalg.lstsq(a[f != k], y[f != k], rcond=None)[0]
        rmse = float(np.sqrt(np.mean((a[f == k] @ sol - y[f == k]) ** 2)))
        rmses.append(rmse)
        assert got[str(k)]["n_test"] == int((f == k).sum())
        assert np.isclose(got[str(k)]["rmse"], rmse, rtol=1e-6)
    assert np.isclose(got["mean"]["rmse"], np.mean(rmses), rtol=1e-6)
    assert got["mean"]["n_test"] == len(y)


def test_price_regression_reloaded_equals_original(spark, small):
    out = {r["split"]: r for r in pr.property_price_regression(spark, small).collect()}
    assert set(out) == {"train", "test"}
    rows, x, y = _arrays(spark, small)
    from tessera.functions import keyed_uniform

    u = {r[pr.KEY]: r["u"] for r in pr.trades(spark, small).select(pr.KEY, keyed_uniform(pr.KEY).alias("u")).collect()}
    train = np.array([u[r[pr.KEY]] < 0.7 for r in rows])
    a = np.hstack([np.ones((len(y), 1)), x])
    sol = np.linalg.lstsq(a[train], y[train], rcond=None)[0]
    resid = a[~train] @ sol - y[~train]
    assert out["test"]["n_rows"] == int((~train).sum())
    assert np.isclose(out["test"]["rmse"], np.sqrt(np.mean(resid ** 2)), rtol=1e-5)
    assert np.isclose(out["test"]["r2"], 1 - np.mean(resid ** 2) / np.var(y[~train]), rtol=1e-5)
