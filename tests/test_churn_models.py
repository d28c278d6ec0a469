"""Properties of the churn classifiers (they have no fixed numeric output)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import churn_models as cm


def majority_share(rows, col="label"):
    values = [r[col] for r in rows]
    return max(values.count(v) for v in set(values)) / len(values)


def test_logistic_classification(spark, small):
    out = {r["split"]: r for r in cm.churn_logistic_classification(spark, small).collect()}
    train, test, _ = cm._prepared(spark, small)
    test_rows = test.select("label").collect()
    assert out["test"]["n_rows"] == len(test_rows)
    assert out["test"]["accuracy"] > majority_share(test_rows)
    assert out["test"]["weighted_f1"] >= 0.80


def test_pca_comparison(spark, small):
    rows = {r["variant"]: r for r in cm.churn_pca_comparison(spark, small).collect()}
    _, test, _ = cm._prepared(spark, small)
    share = majority_share(test.select("label").collect())
    assert rows["all"]["accuracy"] > share and rows["pca"]["accuracy"] > share
    assert abs(rows["all"]["accuracy"] - rows["pca"]["accuracy"]) <= 0.05


def test_classifier_comparison(spark, small):
    rows = cm.churn_classifier_comparison(spark, small).collect()
    _, test, _ = cm._prepared(spark, small)
    share = majority_share(test.select("label").collect())
    assert {r["model"] for r in rows} == {"decision_tree", "random_forest", "boosted_trees",
                                          "logistic_regression"}
    for r in rows:
        assert r["accuracy"] > share
        # with a 0/1 score, ROC AUC = (TPR + TNR) / 2
        assert 0.0 <= r["roc_auc"] <= 1.0


def test_encoded_forest(spark, small):
    out = {r["split"]: r for r in cm.churn_encoded_forest(spark, small).collect()}
    n = spark.read.parquet(f"{small}/card_holders.parquet").select("clientnum").distinct().count()
    assert out["train"]["n_rows"] + out["test"]["n_rows"] == n
    assert out["test"]["accuracy"] > 0.84


@pytest.mark.parametrize("job", ["churn_svm_rbf", "churn_bagging", "churn_adaboost", "churn_stacking"])
def test_ensembles_beat_majority(spark, small, job):
    rows = getattr(cm, job)(spark, small).collect()
    acc = np.mean([r["prediction"] == r["label"] for r in rows])
    assert acc > majority_share(rows)
    if "probability" in rows[0].asDict():
        assert all(0.0 <= r["probability"] <= 1.0 for r in rows)


def test_voting_rule(spark, small):
    rows = cm.churn_voting(spark, small).collect()
    for r in rows:
        expected = r["pred_tree"] if r["pred_tree"] == r["pred_logistic"] else min(r["pred_tree"], r["pred_logistic"])
        assert r["vote"] == expected
    acc = np.mean([r["vote"] == r["attrition_flag"] for r in rows])
    assert acc > majority_share(rows, "attrition_flag")


def test_score_udf_equals_transform(spark, small):
    from tessera.operators.models import logistic_regression

    train, test, _ = cm._prepared(spark, small)
    model = logistic_regression(max_iter=100).fit(train)
    from pyspark.ml.functions import vector_to_array

    ref = {r["clientnum"]: float(r["p"]) for r in model.transform(test).select(
        "clientnum", vector_to_array("probability")[1].alias("p")).collect()}
    got = {r["clientnum"]: r["probability"] for r in cm.churn_score_udf(spark, small).collect()}
    assert set(got) == set(ref)
    assert max(abs(got[k] - ref[k]) for k in got) < 1e-9


def test_grid_search(spark, small):
    rows = cm.churn_logistic_grid_search(spark, small).collect()
    assert sorted(r["reg_param"] for r in rows) == [0.0, 0.01, 0.1, 1.0]
    assert sum(r["chosen"] for r in rows) == 1
    best = max(rows, key=lambda r: (r["mean_f1"], -r["reg_param"]))
    assert best["chosen"]


def test_threshold_curve_brute_force(spark):
    from tessera.operators.metrics import threshold_curve

    rng = np.random.default_rng(11)
    # made-up scores with many ties, and labels
    scores = rng.integers(0, 40, size=3000) / 7.0
    labels = (rng.random(3000) < 0.3).astype(float)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(labels, scores)], "label double, s double")
    got = {r["threshold"]: r for r in threshold_curve(df, "label", "s").collect()}
    assert len(got) == len(set(scores.tolist()))
    for t, r in got.items():
        sel = scores >= t
        assert r["tp"] == int((sel & (labels == 1)).sum()) and r["fp"] == int((sel & (labels == 0)).sum())


def test_model_threshold_curve(spark, small):
    rows = sorted(cm.churn_model_threshold_curve(spark, small).collect(), key=lambda r: -r["threshold"])
    _, test, _ = cm._prepared(spark, small)
    labels = [r["label"] for r in test.select("label").collect()]
    assert rows[-1]["tp"] == sum(labels) and rows[-1]["fp"] == len(labels) - sum(labels)
    assert all(a["tp"] <= b["tp"] and a["fp"] <= b["fp"] for a, b in zip(rows, rows[1:]))
    assert rows[-1]["recall"] == 1.0 and rows[-1]["fpr"] == 1.0


def test_stump_matches_brute_force(spark):
    from tessera.operators.stumps import bin_features, candidate_thresholds, class_histogram, fit_stump

    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3))
    y = (x[:, 1] + 0.3 * rng.normal(size=400) > 0.2).astype(float)
    w = rng.uniform(0.5, 2.0, size=400)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(l), float(v))
                                for (a, b, c), l, v in zip(x, y, w)], "a double, b double, c double, label double, w double")
    feats = ["a", "b", "c"]
    th = candidate_thresholds(df, feats)
    stump, err = fit_stump(class_histogram(bin_features(df, feats, th), feats, th, [], weight="w"), feats, th)

    def gini(mask):
        out = 0.0
        for m in (mask, ~mask):
            tot = w[m].sum()
            if tot > 0:
                p = w[m & (y == 1)].sum() / tot
                out += tot * 2 * p * (1 - p)
        return out

    best = min((gini(x[:, i] < t), f, t) for i, f in enumerate(feats) for t in th[f])
    assert stump.feature == best[1] and stump.threshold == best[2]
    pred = np.where(x[:, feats.index(stump.feature)] < stump.threshold, stump.left, stump.right)
    assert np.isclose(err, w[pred != y].sum() / w.sum())


def test_generic_adaboost_with_mllib_trees(spark):
    from tessera.operators.ensembles import adaboost, boosted_vote
    from tessera.operators.features import assemble
    from tessera.operators.models import decision_tree

    rng = np.random.default_rng(9)
    # made-up two-feature data whose class needs more than one split
    x = rng.uniform(-1, 1, size=(600, 2))
    y = ((x[:, 0] > 0.1) ^ (x[:, 1] > -0.2)).astype(float)
    df = spark.createDataFrame([(i, float(a), float(b), float(c)) for i, ((a, b), c) in enumerate(zip(x, y))],
                               "id long, a double, b double, label double")
    df = assemble(["a", "b"]).transform(df)
    members, history = adaboost(df, lambda: decision_tree(max_depth=2, seed=1), rounds=8)
    assert history and all(0 < h[1] < 0.5 for h in history if h[3] == "ok")
    pred = boosted_vote(members, df).select("label", "prediction").collect()
    acc = np.mean([r["label"] == r["prediction"] for r in pred])
    assert acc > 0.8


def test_stumps_match_plain_boosting(spark):
    from tessera.operators.stumps import candidate_thresholds, samme

    rng = np.random.default_rng(12)
    # made-up rows with repeated values, a constant column and noisy classes
    x = np.column_stack([rng.integers(0, 9, 700), rng.normal(size=700), np.ones(700)]).astype(float)
    y = ((x[:, 0] > 4) ^ (rng.random(700) < 0.2) | (x[:, 1] > 1)).astype(float)
    df = spark.createDataFrame([(*map(float, row), float(c)) for row, c in zip(x, y)], "a double, b double, c double, label double").repartition(5).cache()
    members, history = samme(df, ("a", "b", "c"), rounds=12)
    thresholds = candidate_thresholds(df, ["a", "b", "c"])
    weight = np.ones(700)
    for (stump, alpha), (_, error, _, status) in zip(members, history, strict=True):
        found = []
        for i, name in enumerate("abc"):
            for t in thresholds[name]:
                left, impurity, wrong = x[:, i] < t, 0.0, 0.0
                for side in (left, ~left):
                    pos, neg = weight[side & (y == 1)].sum(), weight[side & (y == 0)].sum()
                    impurity += 2 * pos * neg / (pos + neg) if pos + neg else 0.0
                    wrong += min(pos, neg)
                found.append((impurity, wrong / weight.sum(), name, t))
        best = min(found)
        own = next(f for f in found if f[2:] == (stump.feature, stump.threshold))
        assert status == "ok" and own[0] == pytest.approx(best[0]) and error == pytest.approx(own[1])
        says = np.where(x[:, "abc".index(stump.feature)] < stump.threshold, stump.left, stump.right)
        assert alpha == pytest.approx(np.log((1 - error) / error))
        weight = weight * np.exp(alpha * (says != y))
    assert len(members) == 12


@pytest.mark.parametrize("bucket_rows", [100_000, 60])
def test_bootstrap_samples_have_the_size_of_the_table(spark, bucket_rows):
    from tessera.operators.ensembles import bootstrap_counts

    df = spark.range(1000).withColumnRenamed("id", "k")
    rows = bootstrap_counts(df, "k", 5, 42, bucket_rows).collect()
    times = np.array([r.times for r in sorted(rows)])
    assert times.shape == (1000, 5) and (times.sum(axis=0) == 1000).all()
    # A row is left out with a chance of 1/e, and samples are drawn apart.
    assert np.allclose((times == 0).mean(axis=0), np.exp(-1), atol=0.06)
    assert np.abs(np.corrcoef(times.T) - np.eye(5)).max() < 0.15
    again = bootstrap_counts(df.repartition(7), "k", 5, 42, bucket_rows).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    assert bootstrap_counts(df.limit(0), "k", 2).collect() == []
