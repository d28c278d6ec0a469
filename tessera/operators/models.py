"""Learners with the settings the jobs use, all distributed MLlib estimators.

Linear models, trees, forests, boosted trees, k-means and linear SVMs fit by
aggregating statistics across executors; the driver only updates parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame

from tessera.operators.features import assemble

# Split statistics a forest task may hold at once.  Deep forests need more passes per
# level with a smaller buffer, but several concurrent fits stay within a modest heap.
FOREST_TASK_MB = 128


def most_parts(df: DataFrame) -> int:
    """Partitions that a tree learner's rows should have at most.

    Every partition shuffles statistics of every node, so more partitions than keep the cores busy only add to them.
    """
    return max(32, 2 * df.sparkSession.sparkContext.defaultParallelism)


def linear_regression(features: str = "features", label: str = "label", max_iter: int = 10,
                      reg: float = 0.0) -> LinearRegression:
    """Least squares with an intercept (normal equations when unpenalised)."""
    return LinearRegression(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg,
                            elasticNetParam=0.0, solver="normal")


def logistic_regression(features: str = "features", label: str = "label", max_iter: int = 100,
                        reg: float = 0.0, weight: str | None = None, c: float | None = None,
                        n_train: int = 1) -> LogisticRegression:
    """Binary or multinomial logistic regression; unpenalised unless ``reg`` > 0 or ``c`` is given.

    With ``c`` the sum of log losses over the ``n_train`` training rows plus half the squared
    weights over ``c`` is minimised, on the features as they are.
    """
    lr = LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg,
                            elasticNetParam=0.0)
    if c is not None:
        lr.setRegParam(1.0 / (c * max(n_train, 1))).setStandardization(False)
    if weight:
        lr.setWeightCol(weight)
    return lr


def decision_tree(features: str = "features", label: str = "label", max_depth: int = 5,
                  seed: int = 42, weight: str | None = None) -> DecisionTreeClassifier:
    """Gini classification tree."""
    tree = DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=max_depth, seed=seed)
    if weight:
        tree.setWeightCol(weight)
    return tree


def forest_classifier(features: str = "features", label: str = "label", trees: int = 20,
                      max_depth: int = 5, seed: int = 42) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=trees,
                                  maxDepth=max_depth, seed=seed, cacheNodeIds=True,
                                  maxMemoryInMB=FOREST_TASK_MB)


def boosted_classifier(features: str = "features", label: str = "label", max_depth: int = 5,
                       rounds: int = 20, seed: int = 42) -> GBTClassifier:
    return GBTClassifier(featuresCol=features, labelCol=label, maxDepth=max_depth, maxIter=rounds,
                         seed=seed)


def forest_regressor(features: str = "features", label: str = "label", trees: int = 100,
                     max_depth: int = 6, max_features: int | str = 3, min_leaf: int = 1,
                     seed: int = 42) -> RandomForestRegressor:
    """Mean of bootstrapped variance-impurity trees; ``max_features`` per split."""
    return RandomForestRegressor(featuresCol=features, labelCol=label, numTrees=trees,
                                 maxDepth=max_depth, featureSubsetStrategy=str(max_features),
                                 minInstancesPerNode=min_leaf, seed=seed, cacheNodeIds=True,
                                 maxMemoryInMB=FOREST_TASK_MB)


def boosted_regressor(features: str = "features", label: str = "label", rounds: int = 20,
                      max_depth: int = 5, step: float = 0.1, seed: int = 42) -> GBTRegressor:
    """Gradient-boosted regression trees on squared error."""
    return GBTRegressor(featuresCol=features, labelCol=label, maxIter=rounds, maxDepth=max_depth,
                        stepSize=step, seed=seed)


def linear_svm(features: str = "features", label: str = "label", c: float = 1.0,
               n_train: int = 1, max_iter: int = 100) -> LinearSVC:
    """Hinge-loss linear classifier; ``C`` maps to ``regParam = 1 / (C n)``."""
    return LinearSVC(featuresCol=features, labelCol=label, regParam=1.0 / (c * max(n_train, 1)),
                     maxIter=max_iter, standardization=False)


def kmeans(features: str = "features", k: int = 7, seed: int = 42, max_iter: int = 50) -> KMeans:
    """k-means (k-means|| initialisation) with Euclidean distance."""
    return KMeans(featuresCol=features, k=k, seed=seed, maxIter=max_iter, predictionCol="cluster")


def fit_pipeline(train: DataFrame, features: Sequence[str], learner, extra_stages=()) -> PipelineModel:
    """Assemble (rows with a missing feature are skipped) and fit ``learner`` on ``train``."""
    if isinstance(learner, (RandomForestClassifier, RandomForestRegressor)):
        train = train.coalesce(most_parts(train))
    return Pipeline(stages=[*extra_stages, assemble(features), learner]).fit(train)
