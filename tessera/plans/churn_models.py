"""Churn classifiers: training, comparison, ensembles, kernel approximation, tuning and scoring.

Every job keeps one row per customer, labels attrition as 1.0, splits 70/30 on
a keyed hash of ``clientnum``, and fits on training customers only.  The key
and the two leaking scores are never features.  Training data that a fit
iterates over is persisted for the fit and released afterwards.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, Imputer, PCA, StandardScaler, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.column_groups import ColumnGroups
from tessera.operators.ensembles import (
    bagged_probability,
    bagging,
    out_of_fold,
    positive_probability,
)
from tessera.operators.features import assemble, index_strings, one_hot
from tessera.operators.kernels import RandomFourierFeatures
from tessera.operators.metrics import classification_scores, curve_areas
from tessera.operators.models import (
    boosted_classifier,
    decision_tree,
    forest_classifier,
    linear_svm,
    logistic_regression,
)
from tessera.operators.parallel import run_all
from tessera.operators.stages import ConstantFill
from tessera.operators.stumps import samme, stump_vote
from tessera.operators.subset_logistic import SubsetLogistic
from tessera.operators.split import assign_folds
from tessera.plans.churn import (
    CATEGORY_COLUMNS,
    KEY,
    LABEL_COLUMN,
    LEAKING_COLUMNS,
    customers,
    labelled_customers,
    numeric_features,
    train_test,
    with_label,
)
from tessera.session import work_dir


def _prepared(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Complete customers assembled into ``features``: (train, test, feature names)."""
    df, features = labelled_customers(spark, root)
    df = df.drop(*LEAKING_COLUMNS)
    df = assemble(features, "features", "skip").transform(df).select(
        KEY, LABEL_COLUMN, "label", "u", "features", *features)
    train, test = train_test(df)
    return train, test, features


def churn_logistic_classification(spark: SparkSession, root: str) -> DataFrame:
    """Test and train accuracy and weighted F1 of an unpenalised logistic regression."""
    train, test, _ = _prepared(spark, root)
    train = train.persist()
    model = logistic_regression(max_iter=100).fit(train)
    both = model.transform(train.withColumn("split", F.lit("train"))).unionByName(
        model.transform(test.withColumn("split", F.lit("test"))))
    scores = classification_scores(both, "label", "prediction", 1.0, by=["split"])
    return scores.select("split", F.col("n").alias("n_rows"), "accuracy", "weighted_f1")


def _comparison_metrics(predictions: DataFrame, group: str) -> DataFrame:
    """n, accuracy, weighted F1, class-1 precision and recall, and AUCs of the 0/1 prediction."""
    scores = classification_scores(predictions, "label", "prediction", 1.0, by=[group])
    areas = curve_areas(predictions, "label", "prediction", 1.0, by=[group])
    return scores.join(areas, group)


def churn_pca_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression on all numeric features versus on their top ten principal components."""
    train, test, _ = _prepared(spark, root)
    train = train.persist()
    variants = {
        "all": Pipeline(stages=[logistic_regression(max_iter=100)]),
        "pca": Pipeline(stages=[PCA(k=10, inputCol="features", outputCol="pca_features"),
                                logistic_regression("pca_features", max_iter=100)]),
    }
    names = list(variants)
    models = run_all([lambda n=n: variants[n].fit(train) for n in names], 2)
    preds = None
    for name, model in zip(names, models):
        p = model.transform(test).select("label", "prediction").withColumn("variant", F.lit(name))
        preds = p if preds is None else preds.unionByName(p)
    out = _comparison_metrics(preds, "variant")
    return out.select("variant", F.col("n").alias("n_test"), "accuracy", "weighted_f1", "roc_auc", "pr_auc")


def churn_classifier_comparison(spark: SparkSession, root: str) -> DataFrame:
    """A tree, a forest, boosted trees and logistic regression fitted on one split and compared."""
    train, test, _ = _prepared(spark, root)
    train = train.persist()
    learners = {
        "decision_tree": decision_tree(max_depth=5, seed=42),
        "random_forest": forest_classifier(trees=20, max_depth=5, seed=42),
        "boosted_trees": boosted_classifier(max_depth=5, rounds=20, seed=42),
        "logistic_regression": logistic_regression(max_iter=100),
    }
    names = list(learners)
    models = run_all([lambda n=n: learners[n].fit(train) for n in names], 4)
    preds = None
    for name, model in zip(names, models):
        p = model.transform(test).select("label", "prediction").withColumn("model", F.lit(name))
        preds = p if preds is None else preds.unionByName(p)
    out = _comparison_metrics(preds, "model")
    return out.select("model", F.col("n").alias("n_test"), "accuracy", "weighted_f1", "precision",
                      "recall", "roc_auc", "pr_auc")


def encoded_forest_pipeline(numeric: list[str]) -> Pipeline:
    """Numbers get their training mean, categories are filled, indexed and one-hot encoded; all are
    scaled to unit variance for a 20-tree forest.  Unseen categories encode as all zeros."""
    indexed = [f"{c}_f" for c in CATEGORY_COLUMNS]
    prepared = ColumnGroups(
        chains={
            "numbers": [Imputer(inputCols=numeric, outputCols=[f"{c}_imp" for c in numeric], strategy="mean")],
            "categories": [
                ConstantFill(inputCols=list(CATEGORY_COLUMNS), value="missing"),
                StringIndexer(inputCols=list(CATEGORY_COLUMNS), outputCols=indexed, handleInvalid="keep",
                              stringOrderType="frequencyDesc"),
                one_hot(indexed, suffix="_vec", drop_last=True, invalid="keep")],
        },
        outputs={"numbers": [f"{c}_imp" for c in numeric], "categories": [f"{c}_vec" for c in indexed]},
        outputCol="raw_features")
    return Pipeline(stages=[
        prepared,
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
        forest_classifier(trees=20, max_depth=5, seed=42),
    ])


def churn_encoded_forest(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per split of a forest on imputed, encoded and scaled churn features."""
    df = with_label(customers(spark, root)).drop(*LEAKING_COLUMNS)
    numeric = numeric_features(df)
    df = df.withColumns({c: F.col(c).cast("double") for c in numeric})
    from tessera.functions import keyed_uniform

    df = df.withColumn("split", F.when(keyed_uniform(KEY) < 0.7, "train").otherwise("test"))
    train = df.filter(F.col("split") == "train").persist()
    model = encoded_forest_pipeline(numeric).fit(train)
    scores = classification_scores(model.transform(df), "label", "prediction", 1.0, by=["split"])
    return scores.select("split", F.col("n").alias("n_rows"), "accuracy")


def churn_svm_rbf(spark: SparkSession, root: str, components: int = 256) -> DataFrame:
    """A linear max-margin classifier on random Fourier features approximating an RBF kernel."""
    train, test, features = _prepared(spark, root)
    scaler = StandardScaler(inputCol="features", outputCol="std_features", withMean=True,
                            withStd=True).fit(train)
    train_s = scaler.transform(train).persist()
    # gamma = 1 / (d * variance of all standardised training values)
    values = train_s.select(F.explode(vector_to_array("std_features")).alias("v"))
    var_all = values.agg(F.var_pop("v")).first()[0]
    gamma = 1.0 / (len(features) * var_all)
    n_train = train_s.count()
    rff = RandomFourierFeatures(inputCol="std_features", outputCol="rff", gamma=gamma,
                                components=components, numInputs=len(features), seed=42)
    svm = linear_svm("rff", "label", c=1.0, n_train=n_train, max_iter=200)
    # The optimiser passes over the mapped rows every iteration: map them once.
    mapped = rff.transform(train_s).select("rff", "label").persist()
    model = PipelineModel(stages=[rff, svm.fit(mapped)])
    scored = model.transform(scaler.transform(test))
    mapped.unpersist()
    return scored.select(KEY, "label", "prediction")


def _label_indexer(train: DataFrame):
    return StringIndexer(inputCol=LABEL_COLUMN, outputCol="class_idx", stringOrderType="frequencyDesc").fit(train)


def churn_voting(spark: SparkSession, root: str) -> DataFrame:
    """Majority vote of a depth-5 tree and a logistic regression over the original class names.

    With two members every disagreement is a tie, which goes to the class
    name that sorts first.
    """
    train, test, _ = _prepared(spark, root)
    indexer = _label_indexer(train)
    train_i = indexer.transform(train).persist()
    members = {"pred_tree": decision_tree("features", "class_idx", max_depth=5, seed=42),
               "pred_logistic": logistic_regression("features", "class_idx", max_iter=100)}
    names = list(members)
    models = run_all([lambda n=n: members[n].fit(train_i) for n in names], 2)
    scored = test
    for name, model in zip(names, models):
        m = model.copy()
        m.setPredictionCol(f"{name}_idx").setProbabilityCol(f"__p_{name}").setRawPredictionCol(f"__r_{name}")
        scored = m.transform(scored).drop(f"__p_{name}", f"__r_{name}")
        scored = IndexToString(inputCol=f"{name}_idx", outputCol=name,
                               labels=indexer.labels).transform(scored)
    vote = F.when(F.col("pred_tree") == F.col("pred_logistic"), F.col("pred_tree")).otherwise(
        F.least("pred_tree", "pred_logistic"))
    return scored.select(KEY, LABEL_COLUMN, "pred_tree", "pred_logistic", vote.alias("vote"))


def churn_bagging(spark: SparkSession, root: str, members: int = 10) -> DataFrame:
    """Ten depth-5 trees on bootstrap weights of training customers; probabilities averaged."""
    train, test, _ = _prepared(spark, root)
    train = train.persist()
    models = bagging(train, KEY, lambda: decision_tree(max_depth=5, seed=42), n=members, seed=42,
                     parallelism=8)
    out = bagged_probability(models, test, "probability")
    return out.select(KEY, "label", "probability",
                      F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def churn_adaboost(spark: SparkSession, root: str, rounds: int = 50) -> DataFrame:
    """SAMME boosting of depth-one trees; each round's error and weight are written to a table.

    Each round is one histogram aggregate over the training customers; row
    weights are recomputed from the earlier stumps rather than stored.
    """
    train, test, features = _prepared(spark, root)
    members, history = samme(train.select("label", *features).persist(), features, rounds=rounds)
    spark.createDataFrame(history, "round int, error double, alpha double, status string").write.parquet(
        work_dir(spark, "churn_adaboost") + "/rounds")
    return test.select(KEY, "label", stump_vote(members).alias("prediction"))


def churn_stacking(spark: SparkSession, root: str, folds: int = 10) -> DataFrame:
    """A final logistic model on out-of-fold member probabilities plus the original features."""
    train, test, features = _prepared(spark, root)
    train = assign_folds(train, KEY, folds, salt="fold").persist()
    makers = {"tree": lambda: decision_tree(max_depth=5, seed=42),
              "logistic": lambda: logistic_regression(max_iter=100)}
    oof = out_of_fold(train, "fold", folds, makers, parallelism=8)
    stack_features = ["oof_tree", "oof_logistic", *features]
    final_train = assemble(stack_features, "stack_features", "skip").transform(oof).persist()
    final = logistic_regression("stack_features", max_iter=100).fit(final_train)
    full = run_all([lambda n=n: makers[n]().fit(train) for n in makers], 2)
    scored = test
    for name, model in zip(makers, full):
        scored = positive_probability(model, scored, f"oof_{name}")
    scored = assemble(stack_features, "stack_features", "skip").transform(scored)
    out = positive_probability(final, scored, "probability", "stack_features")
    return out.select(KEY, "label", "probability",
                      F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def logistic_scorer(coefficients: np.ndarray, intercept: float, features: list[str]):
    """A pandas UDF scoring a struct of named features with fixed logistic coefficients."""
    coef = np.asarray(coefficients, dtype=float)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for pdf in batches:
            margin = pdf[features].to_numpy(dtype=float) @ coef + intercept
            yield pd.Series(1.0 / (1.0 + np.exp(-margin)))

    return score


def churn_score_udf(spark: SparkSession, root: str) -> DataFrame:
    """Attrition probability of test customers from a fitted model applied as a column function."""
    train, test, features = _prepared(spark, root)
    model = logistic_regression(max_iter=100).fit(train.persist())
    scorer = logistic_scorer(model.coefficients.toArray(), model.intercept, features)
    return test.select(KEY, scorer(F.struct(*features)).alias("probability"))


def churn_logistic_grid_search(spark: SparkSession, root: str,
                               grid=(0.0, 0.01, 0.1, 1.0), folds: int = 3) -> DataFrame:
    """Mean three-fold F1 of the attrited class per L2 strength; the best one chosen."""
    train, _, _ = _prepared(spark, root)
    train = assign_folds(train, KEY, folds, salt="fold").persist()
    lr = logistic_regression(max_iter=100)
    params = ParamGridBuilder().addGrid(lr.regParam, list(grid)).build()
    evaluator = MulticlassClassificationEvaluator(metricName="fMeasureByLabel", metricLabel=1.0)
    cv = CrossValidator(estimator=lr, estimatorParamMaps=params, evaluator=evaluator,
                        foldCol="fold", numFolds=folds, parallelism=4, seed=42)
    fitted = cv.fit(train)
    rows = [(float(p[lr.regParam]), float(m)) for p, m in zip(params, fitted.avgMetrics)]
    best = min(rows, key=lambda r: (-r[1], r[0]))[0]
    return spark.createDataFrame([(r, m, r == best) for r, m in rows],
                                 "reg_param double, mean_f1 double, chosen boolean")


def churn_feature_elimination(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Recursive feature elimination with cross-validated F1 of the attrited class.

    Within each fold, logistic regression is refitted on the remaining
    features and the feature with the smallest absolute standardised
    coefficient is dropped, scoring F1 on the held-out fold at every size.
    The size with the best mean F1 is chosen, and elimination on all training
    customers decides which features are kept.  The models of all folds are
    fitted in the same passes, starting from those with one feature more.
    """
    train, _, features = _prepared(spark, root)
    train = assign_folds(train, KEY, folds, stratify="label", salt="fold").persist()

    held = [*range(folds), None]
    spread = run_all([lambda f=f: (train if f is None else train.filter(F.col("fold") != f)).agg(
        *[F.stddev_samp(c).alias(c) for c in features]).first() for f in held], folds + 1)
    stds = np.array([[row[c] or 0.0 for c in features] for row in spread])
    learner, fitted = SubsetLogistic(train, features, "label", "fold"), None
    remaining, orders, per_fold = [list(features) for _ in held], [[] for _ in held], [{} for _ in range(folds)]

    def f1(fold: int, coefficients: np.ndarray) -> float:
        margin = sum((F.col(c) * float(w) for c, w in zip(features, coefficients, strict=False)), F.lit(float(coefficients[-1])))
        scored = train.filter(F.col("fold") == fold).withColumn("prediction", (margin > 0).cast("double"))
        return classification_scores(scored, "label", "prediction").first()["f1"]

    for size in range(len(features), 0, -1):
        fitted = learner.fit(list(zip(held, remaining, strict=True)), fitted)
        for fold, score in enumerate(run_all([lambda f=f, w=fitted[f]: f1(f, w) for f in range(folds)], folds)):
            per_fold[fold][size] = score
        for own, order, weights in zip(remaining, orders, np.abs(fitted[:, :-1]) * stds, strict=True):
            weakest = min(own, key=lambda c: weights[features.index(c)])
            order.append(weakest)
            own.remove(weakest)
    order = orders[-1]
    sizes = range(1, len(features) + 1)
    mean_f1 = {n: float(np.mean([s[n] for s in per_fold])) for n in sizes}
    best_n = max(sizes, key=lambda n: (mean_f1[n], -n))
    removed = order[: len(features) - best_n]
    rank = {name: len(features) - i for i, name in enumerate(order)}  # 1 = last survivor
    rows = [(c, c not in removed, rank[c], best_n, mean_f1[best_n]) for c in features]
    return spark.createDataFrame(
        rows, "feature string, kept boolean, elimination_rank int, n_selected int, cv_f1 double")


def record_json(spark: SparkSession, job: str, payload: dict) -> str:
    """Write a small JSON summary of a job below the shared work folder; returns its path."""
    path = work_dir(spark, job) + "/summary"
    spark.createDataFrame([(json.dumps(payload),)], "summary string").write.text(path)
    return path


def churn_model_threshold_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and false-positive rate of the logistic churn model on test customers
    at each distinct predicted probability, for choosing an operating threshold."""
    from tessera.operators.metrics import threshold_curve

    train, test, _ = _prepared(spark, root)
    model = logistic_regression(max_iter=100).fit(train.persist())
    scored = positive_probability(model, test, "probability")
    return threshold_curve(scored, "label", "probability").select(
        "threshold", "tp", "fp", "precision", "recall", "fpr")
