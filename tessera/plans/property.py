"""Property price modelling: univariate feature scores, ridge coefficients,
cross-validated least squares, and a saved and reloaded price regression."""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import keyed_uniform
from tessera.operators.linear import Moments, fit_least_squares, linear_prediction, moment_sums
from tessera.operators.metrics import regression_scores
from tessera.operators.models import fit_pipeline, linear_regression
from tessera.operators.split import assign_folds
from tessera.operators.stages import DeriveColumns
from tessera.operators.stats import f_regression
from tessera.session import work_dir
from tessera.sources import load

KEY = "trade_no"
LABEL = "y_price_per_unit_area"
FEATURES = ("x1_transaction_date", "x2_house_age", "x3_station_distance", "x4_convenience_stores",
            "x5_latitude", "x6_longitude")

_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)

PROPERTY_FEATURE_PERCENTILE_SQL = f"""
WITH p AS (SELECT * FROM property_trades WHERE {_COMPLETE_SQL}),
r AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, corr({c}, {LABEL}) AS r, count(*) AS n FROM p" for c in FEATURES)}),
f AS (SELECT feature, r * r * (n - 2) / (1 - r * r) AS f_value FROM r)
SELECT feature, f_value, f_value >= (SELECT quantile_cont(f_value, 0.95) FROM f) AS kept FROM f
"""


def trades(spark: SparkSession, root: str) -> DataFrame:
    """Property trades with every feature present."""
    df = load(spark, root, "property_trades")
    for c in FEATURES:
        df = df.filter(F.col(c).isNotNull())
    return df


def property_feature_percentile(spark: SparkSession, root: str, percentile: float = 5.0) -> DataFrame:
    """Each feature's univariate F statistic against price; the top ``percentile`` percent kept."""
    scores = f_regression(trades(spark, root), FEATURES, LABEL)
    values = [r["f_value"] for r in scores.collect()]
    cut = float(np.percentile(values, 100.0 - percentile))
    return scores.withColumn("kept", F.col("f_value") >= F.lit(cut))


def property_ridge_coefficients(spark: SparkSession, root: str, alpha: float = 1.0) -> DataFrame:
    """Ridge coefficients (L2 strength ``alpha``, unscaled features, free intercept)."""
    intercept, coefs = fit_least_squares(trades(spark, root), FEATURES, LABEL, alpha)
    rows = [(c, float(b)) for c, b in zip(FEATURES, coefs)] + [("intercept", intercept)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def property_linear_cross_validation(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """k-fold RMSE of least squares refitted on each fold's complement.

    All k fits come from one grouped aggregate of per-fold moments (a fold's
    training moments merge the other folds'), and scoring is one more pass.
    """
    df = assign_folds(trades(spark, root), KEY, k, salt="fold").persist()
    d = len(FEATURES)
    per_fold = {r["fold"]: Moments.from_row(r.asDict(), d)
                for r in moment_sums(df, FEATURES, LABEL, by=["fold"]).collect()}
    rows = []
    for fold in per_fold:
        others = [m for f, m in per_fold.items() if f != fold]
        merged = others[0]
        for m in others[1:]:
            merged = merged + m
        intercept, coefs = merged.solve()
        rows.append((fold, intercept, *[float(b) for b in coefs]))
    coef_table = spark.createDataFrame(
        rows, "fold int, intercept double, " + ", ".join(f"b{i} double" for i in range(len(FEATURES))))
    pred = F.col("intercept")
    for i, c in enumerate(FEATURES):
        pred = pred + F.col(f"b{i}") * F.col(c)
    scored = df.join(F.broadcast(coef_table), "fold").withColumn("pred", pred)
    scores = regression_scores(scored, LABEL, "pred", by=["fold"]).select(
        F.col("fold").cast("string").alias("fold"), F.col("n").alias("n_test"), "rmse")
    summary = scores.agg(F.lit("mean").alias("fold"), F.sum("n_test").alias("n_test"),
                         F.avg("rmse").alias("rmse"))
    return scores.unionByName(summary)


def property_price_regression(spark: SparkSession, root: str) -> DataFrame:
    """Train/test RMSE and R^2 of least squares fitted on 70% of trades, scored by a reloaded model."""
    df = trades(spark, root).withColumn("u", keyed_uniform(KEY))
    split = F.when(F.col("u") < 0.7, "train").otherwise("test")
    df = df.withColumn("split", split)
    model = fit_pipeline(df.filter(F.col("split") == "train"), FEATURES,
                         linear_regression("features", LABEL))
    path = work_dir(spark, "property_price_regression") + "/model"
    model.write().save(path)
    reloaded = PipelineModel.load(path)
    scored = reloaded.transform(df)
    return regression_scores(scored, LABEL, "prediction", by=["split"]).select(
        "split", F.col("n").alias("n_rows"), "rmse", "r2")


def property_derived_features(spark: SparkSession, root: str, expressions: dict[str, str] | None = None) -> DataFrame:
    """Test errors of the price model on the stored columns, and with columns from given SQL expressions.

    The expressions are a stage of the model, so a reloaded copy computes them itself.
    """
    named = expressions or {"log_distance": "ln(x3_station_distance)", "age_squared": "x2_house_age * x2_house_age"}
    derive = DeriveColumns(expressions=json.dumps(named))
    usable = derive.transform(trades(spark, root))
    for c in (*FEATURES, *named):
        usable = usable.where(F.abs(F.col(c).cast("double")) < float("inf"))
    df = usable.drop(*named).withColumn("u", keyed_uniform(KEY)).persist()
    parts = []
    for variant, added in (("stored", []), ("derived", list(named))):
        model = fit_pipeline(df.where("u < 0.7"), [*FEATURES, *added], linear_regression("features", LABEL), [derive])
        path = work_dir(spark, "property_derived_features") + "/model"
        model.write().save(path)
        scored = PipelineModel.load(path).transform(df.where("u >= 0.7"))
        parts.append(regression_scores(scored, LABEL, "prediction").select(
            F.lit(variant).alias("variant"), F.col("n").alias("n_test"), "rmse", "r2"))
    return parts[0].unionByName(parts[1])


def price_predictions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Predictions of a fitted price pipeline (used to compare saved and unsaved models)."""
    return model.transform(df).select(KEY, "prediction")


def ridge_prediction(coefficients: DataFrame) -> F.Column:
    rows = {r["term"]: r["coefficient"] for r in coefficients.collect()}
    return linear_prediction(FEATURES, [rows[c] for c in FEATURES], rows["intercept"])
