"""Generic operators checked against independent computations."""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tessera.operators.features import assemble
from tessera.operators.linear import fit_linear_per_group
from tessera.operators.metrics import classification_report, regression_scores
from tessera.operators.models import linear_regression
from tessera.operators.split import assign_folds
from tessera.operators.tuning import LogNormal, adaptive_search, cross_validate
from tessera.plans import property as pr
from tessera.plans.power_models import with_year


def test_cross_validate_equals_single_pass_moments(spark, small):
    df = assign_folds(pr.trades(spark, small), pr.KEY, 5, salt="fold").persist()
    pipeline = Pipeline(stages=[assemble(pr.FEATURES), linear_regression("features", pr.LABEL)])

    def rmse(pred):
        row = regression_scores(pred, pr.LABEL, "prediction").first()
        return row["rmse"], row["n"]

    folds = {f: (v, n) for f, v, n in cross_validate(df, pipeline, rmse, "fold", 5)}
    single = {r["fold"]: r for r in pr.property_linear_cross_validation(spark, small).collect()}
    for f, (value, n) in folds.items():
        assert single[str(f)]["n_test"] == n
        assert np.isclose(single[str(f)]["rmse"], value, rtol=1e-6)


def test_linear_per_group_matches_numpy(spark, small):
    df = spark.read.parquet(f"{small}/power_readings.parquet").withColumn("Year", F.year("Datetime"))
    feats = ["Global_active_power", "Global_intensity"]
    got = {r["Year"]: r for r in fit_linear_per_group(df, ["Year"], feats, "Voltage").collect()}
    rows = df.dropna(subset=[*feats, "Voltage"]).collect()
    for year in {r["Year"] for r in rows}:
        sel = [r for r in rows if r["Year"] == year]
        a = np.array([[1.0, r[feats[0]], r[feats[1]]] for r in sel])
        y = np.array([r["Voltage"] for r in sel])
        sol = np.linalg.lstsq(a, y, rcond=None)[0]
        assert got[year]["n"] == len(sel)
        assert np.allclose([got[year]["intercept"], got[year][f"coef_{feats[0]}"], got[year][f"coef_{feats[1]}"]],
                           sol, rtol=1e-6, atol=1e-8)


def test_report_has_a_row_for_an_empty_class(spark):
    rows = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    report = {r["row"]: r for r in classification_report(rows, "label", "prediction", {0.0: "no", 1.0: "yes"}).collect()}
    assert (report["yes"]["support"], report["yes"]["f1"], report["macro avg"]["f1"]) == (0, 0, 0.5)


def test_adaptive_search_over_log_normal_values():
    trials = adaptive_search(lambda s: abs(s["c"] - 2), {"c": LogNormal(0.0, 1.0)}, max_evals=40)
    assert all(t["c"] > 0 for t in trials) and min(t["loss"] for t in trials[10:]) < 0.3


def test_years_do_not_depend_on_the_session_time_zone(spark):
    rows = spark.sql("SELECT timestamp_ntz'2019-12-31 23:30:00' AS Datetime UNION ALL SELECT timestamp_ntz'2020-01-01 00:30:00'")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(r["Year"] for r in with_year(rows).collect()) == [2019, 2020]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
