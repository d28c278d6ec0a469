"""Tracked runs, tuning and per-year models: recorded rows and model quality."""

import numpy as np
from pyspark.sql import functions as F

from tessera.plans import power_models, tracked, wind_registry


def test_tracked_forest_run(spark, small):
    rows = {r["key"]: r for r in tracked.tracked_forest_run(spark, small).collect()}
    assert set(rows) == {"mse", "rmse", "r2"}
    assert len({r["run_id"] for r in rows.values()}) == 1
    assert np.isclose(rows["rmse"]["value"], np.sqrt(rows["mse"]["value"]))
    assert rows["r2"]["value"] > 0.3


def test_wine_nested_runs(spark, small):
    rows = tracked.wine_nested_run_comparison(spark, small).collect()
    assert {r["run_name"] for r in rows} == {"Random Forest Run", "Logistic Regression Run"}
    assert len({r["parent_run_id"] for r in rows}) == 1
    assert len({r["run_id"] for r in rows}) == 2
    n = spark.read.parquet(f"{small}/wine_samples.parquet").count()
    assert all(r["n_test"] == int(np.ceil(0.2 * n)) for r in rows)
    good = spark.read.parquet(f"{small}/wine_samples.parquet").filter("quality >= 7").count() / n
    assert all(r["accuracy"] > max(good, 1 - good) - 0.02 for r in rows)


def test_random_trials(spark, small):
    rows = tracked.property_random_trials(spark, small, n=6).collect()
    assert [r["trial_id"] for r in rows] == list(range(1, 7))
    for r in rows:
        assert 10 <= r["n_trees"] <= 300 and 2 <= r["max_depth"] <= 12 and 1 <= r["max_features"] <= 6
        assert r["status"] == "ok" and r["loss"] > 0


def test_adaptive_tuning(spark, small):
    rows = tracked.property_forest_tuning(spark, small, max_evals=12).collect()
    assert sorted(r["trial_id"] for r in rows) == list(range(1, 13))
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1 and best[0]["loss"] == min(r["loss"] for r in rows)


def test_power_models_per_year(spark, small):
    out = power_models.power_models_per_year(spark, small).persist()
    n = spark.read.parquet(f"{small}/power_readings.parquet").count()
    assert out.count() == n
    per_year = out.groupBy("Year").agg(F.countDistinct("run_id").alias("k")).collect()
    assert all(r["k"] == 1 for r in per_year)
    assert out.select("run_id").distinct().count() == len(per_year)
    stats = out.filter("Prediction IS NOT NULL AND Voltage IS NOT NULL").groupBy("Year").agg(
        F.sqrt(F.avg((F.col("Voltage") - F.col("Prediction")) ** 2)).alias("rmse"),
        F.stddev_pop("Voltage").alias("sd")).collect()
    assert all(r["rmse"] < r["sd"] for r in stats)
    assert out.filter("Global_active_power IS NULL AND Prediction IS NOT NULL").count() == 0


def test_wind_registry_forecast(spark, small):
    out = wind_registry.wind_power_registry_forecast(spark, small).collect()
    assert {r["stage"] for r in out} == {"Production", "Staging"}
    keys = [(r["farm_id"], r["day"], r["stage"]) for r in out]
    assert len(keys) == len(set(keys))
    import datetime as dt

    assert all(r["actual"] is None for r in out if r["day"] > dt.date(2019, 6, 25))
    near = wind_registry.wind_days(spark, small).filter("day BETWEEN '2019-06-20' AND '2019-06-30'").dropDuplicates(["farm_id", "day"])
    known = {(r["farm_id"], r["day"]): all(r[c] is not None for c in wind_registry.WEATHER) for r in near.collect()}
    assert len(out) == 2 * len(known)
    assert all((r["predicted"] is not None) == known[r["farm_id"], r["day"]] for r in out)
