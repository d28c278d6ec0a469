"""Tracked training jobs: a recorded forest run, nested child runs, random and adaptive
forest tuning.  Runs, parameters, metrics and models go to append-only tables below
the shared work folder."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import keyed_uniform, threshold_label
from tessera.operators.features import assemble
from tessera.operators.metrics import classification_scores, regression_scores
from tessera.operators.forests import SharedForests
from tessera.operators.models import forest_classifier, forest_regressor, logistic_regression
from tessera.operators.parallel import run_all
from tessera.operators.split import content_key, exact_split
from tessera.operators.tracking import RunStore, new_run_id
from tessera.operators.tuning import Choice, Uniform, adaptive_search, mark_best, random_trials
from tessera.plans.property import FEATURES, KEY, LABEL, trades
from tessera.session import work_dir
from tessera.sources import load

FOREST_SPACE = {
    "n_trees": Uniform(10, 300, 1),
    "max_depth": Uniform(2, 12, 1),
    "max_features": Choice(tuple(range(1, 7))),
}


def tracked_fit(store: RunStore, train: DataFrame, test: DataFrame, pipeline: Pipeline, label: str,
                experiment: str, params: dict, run_name: str | None = None,
                parent_run_id: str | None = None, kind: str = "regression") -> tuple[str, dict, PipelineModel]:
    """Fit, evaluate on ``test``, and record parameters, metrics and the model under a new run id.

    The runs row is appended last.
    """
    run_id = new_run_id()
    model = pipeline.fit(train)
    scored = model.transform(test)
    if kind == "regression":
        row = regression_scores(scored, label, "prediction").first()
        metrics = {"mse": row["mse"], "rmse": row["rmse"], "r2": row["r2"]}
    else:
        row = classification_scores(scored, label, "prediction").first()
        metrics = {"accuracy": row["accuracy"], "f1": row["weighted_f1"]}
    metrics_n = row["n"]
    store.log_params(run_id, params)
    store.log_metrics(run_id, metrics)
    path = store.model_path(run_id)
    model.write().save(path)
    store.finish_run(run_id, experiment, run_name, parent_run_id, "FINISHED", path)
    return run_id, {**metrics, "n_test": metrics_n}, model


def tracked_forest_run(spark: SparkSession, root: str) -> DataFrame:
    """A 100-tree price forest fitted on 75% of trades and recorded under a new run id."""
    df = trades(spark, root).withColumn("u", keyed_uniform(KEY))
    train, test = df.filter(F.col("u") < 0.75).persist(), df.filter(F.col("u") >= 0.75)
    store = RunStore(spark, work_dir(spark, "tracked_forest_run"))
    pipeline = Pipeline(stages=[assemble(FEATURES), forest_regressor(
        label=LABEL, trees=100, max_depth=6, max_features=3, seed=42)])
    run_id, _, _ = tracked_fit(store, train, test, pipeline, LABEL, "property_prices",
                               {"num_trees": 100, "maxdepth": 6, "max_feat": 3}, "forest")
    return store.table("metrics").filter(F.col("run_id") == run_id).select(
        "run_id", "key", "step", "value")


def wine_nested_run_comparison(spark: SparkSession, root: str) -> DataFrame:
    """A forest and a logistic model recorded as child runs of one parent; test accuracy each."""
    df = load(spark, root, "wine_samples").withColumn("good", threshold_label("quality", 7))
    features = [c for c in df.columns if c not in ("quality", "good")]
    df = exact_split(content_key(df, "row_key"), "row_key", 0.2, seed=42, salt="shuffle")
    train, test = df.filter(F.col("split") == "train").persist(), df.filter(F.col("split") == "test")
    store = RunStore(spark, work_dir(spark, "wine_nested_run_comparison"))
    parent = new_run_id()
    store.log_params(parent, {"dataset": "wine_samples"})
    children = {
        "Random Forest Run": (forest_classifier(label="good", trees=100, max_depth=5, seed=42),
                              {"n_estimators": 100, "seed": 42}),
        "Logistic Regression Run": (logistic_regression(label="good", max_iter=1000),
                                    {"max_iter": 1000}),
    }

    def child(name):
        learner, params = children[name]
        pipeline = Pipeline(stages=[assemble(features), learner])
        return tracked_fit(store, train, test, pipeline, "good", "wine_quality", params, name,
                           parent, kind="classification")

    results = run_all([lambda n=n: child(n) for n in children], 2)
    store.finish_run(parent, "wine_quality", "comparison", None, "FINISHED", None)
    rows = [(parent, run_id, name, int(m["n_test"]), float(m["accuracy"]))
            for name, (run_id, m, _) in zip(children, results)]
    return spark.createDataFrame(
        rows, "parent_run_id string, run_id string, run_name string, n_test long, accuracy double")


def _three_way(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    df = trades(spark, root).withColumn("u", keyed_uniform(KEY)).persist()
    return df.filter(F.col("u") < 0.6), df.filter((F.col("u") >= 0.6) & (F.col("u") < 0.8)), df.filter(F.col("u") >= 0.8)


_TRIALS_SCHEMA = "trial_id int, n_trees int, max_depth int, max_features int, loss double, status string"


def property_random_trials(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Twenty forest settings drawn at random and their validation MSE."""
    train, valid, _ = _three_way(spark, root)
    forests = SharedForests(train, FEATURES, LABEL, seed=42)
    checked = forests.binned(valid, 20_000)
    trials = random_trials(None, FOREST_SPACE, n, seed=42, together=lambda settings: forests.losses(settings, checked))
    rows = [(t["trial_id"], t["n_trees"], t["max_depth"], t["max_features"], t["loss"], t["status"])
            for t in trials]
    return spark.createDataFrame(rows, _TRIALS_SCHEMA)


def property_forest_tuning(spark: SparkSession, root: str, max_evals: int = 40) -> DataFrame:
    """Forty adaptive trials over tree count, depth and features per split; the best is refitted
    on train and its test MSE recorded next to the trial table."""
    train, valid, test = _three_way(spark, root)
    forests = SharedForests(train, FEATURES, LABEL, seed=42)
    checked = forests.binned(valid, 20_000)
    trials = mark_best(adaptive_search(None, FOREST_SPACE, max_evals, seed=42,
                                       together=lambda settings: forests.losses(settings, checked)))
    best = next(t for t in trials if t["is_best"])
    refitted = SharedForests(train, FEATURES, LABEL, seed=43)
    test_mse = refitted.losses([best], refitted.binned(test, 20_000))[0]
    out = work_dir(spark, "property_forest_tuning")
    table = spark.createDataFrame(
        [(t["trial_id"], t["n_trees"], t["max_depth"], t["max_features"], t["loss"], t["status"],
          t["is_best"]) for t in trials], _TRIALS_SCHEMA + ", is_best boolean")
    table.write.parquet(out + "/trials")
    spark.createDataFrame([(best["trial_id"], float(test_mse))], "trial_id int, test_mse double").write.parquet(
        out + "/best")
    return spark.read.parquet(out + "/trials")
