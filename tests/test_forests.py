"""Forests that share trees: errors, nesting, and how much work is done."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.forests import SharedForests
from tessera.operators.models import fit_pipeline, forest_regressor
from tessera.operators.tuning import Choice, Uniform, random_trials


@pytest.fixture(scope="module")
def rows(spark):
    x = np.random.default_rng(1).uniform(0, 1, (3000, 3)).round(3)
    y = 10 * np.sin(6 * x[:, 0]) + 5 * (x[:, 1] > 0.5) + x[:, 2]
    return spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, c double, y double").persist()


def setting(n_trees, max_depth, max_features=2):
    return {"n_trees": n_trees, "max_depth": max_depth, "max_features": max_features}


def test_shared_trees_give_each_settings_own_forest(rows):
    train, valid = rows.where("pmod(hash(a), 4) > 0"), rows.where("pmod(hash(a), 4) = 0")
    asked = [setting(12, 3), setting(5, 6), setting(12, 6), setting(4, 2, 3)]
    forests = SharedForests(train, ["a", "b", "c"], "y")
    checked = forests.binned(valid, 200)
    together = forests.losses(asked, checked)
    # Twelve trees of two features a split and four of three; none is deeper than asked.
    assert sorted(t.depth for t in forests.trees.values()) == [2] * 4 + [6] * 12
    alone = SharedForests(train, ["a", "b", "c"], "y")
    assert alone.losses(asked[:1], alone.binned(valid, 1000)) == pytest.approx(together[:1])
    model = fit_pipeline(train, ["a", "b", "c"], forest_regressor("features", "y", 12, 6, 2))
    spread, other = model.transform(valid).agg(F.var_pop("y"), F.avg((F.col("y") - F.col("prediction"))**2)).first()
    assert max(together) < spread and abs(together[2] - other) < 0.1 * spread


def test_trees_grow_on_for_later_settings(rows):
    forests = SharedForests(rows, ["a", "b", "c"], "y")
    checked = forests.binned(rows, 1000)
    first = forests.losses([setting(3, 2)], checked)
    later = forests.losses([setting(5, 5), setting(3, 2)], checked)
    assert later[1] == pytest.approx(first[0]) and later[0] < first[0]


def test_one_unsplit_tree_of_exact_means(spark):
    rows = spark.createDataFrame([(0.0, 1.0)] * 50 + [(1.0, 3.0)] * 50, "x double, y double")
    forests = SharedForests(rows, ["x"], "y")
    checked = forests.binned(rows, 1000)
    assert forests.losses([setting(4, 4, 1)], checked) == pytest.approx([0])
    same = SharedForests(rows.withColumn("x", F.lit(1.0)), ["x"], "y")
    assert same.losses([setting(2, 3, 1)], same.binned(rows.withColumn("x", F.lit(1.0)), 1000)) == pytest.approx([1])


def test_random_trials_share_one_growth(rows):
    forests = SharedForests(rows, ["a", "b", "c"], "y")
    checked, rounds = forests.binned(rows, 1000), []

    def together(settings):
        rounds.append(settings)
        return forests.losses(settings, checked)

    space = {"n_trees": Uniform(2, 9, 1), "max_depth": Uniform(1, 4, 1), "max_features": Choice((1, 2))}
    trials = random_trials(None, space, 8, together=together)
    assert [len(r) for r in rounds] == [8] and [t["trial_id"] for t in trials] == list(range(1, 9))
    assert len(forests.trees) == sum(max((t["n_trees"] for t in trials if t["max_features"] == m), default=0) for m in (1, 2))
