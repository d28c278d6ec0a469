"""Promotion of wind-power models: decisions in the log, and the whole job."""

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tessera.operators.models import forest_regressor, linear_regression, most_parts
from tessera.operators.registry import current_versions
from tessera.operators.tracking import RunStore
from tessera.plans.wind import WEATHER, wind_days
from tessera.plans.wind_promotion import promote, promote_wind_model, wind_model_promotion


@pytest.mark.parametrize(("errors", "best"), [((2.0, 1.0), 2), ((1.0, 1.0), 1), ((1.0, 2.0), 1), ((None, None), 1)])
def test_lower_error_serves(spark, tmp_path, errors, best):
    store = RunStore(spark, str(tmp_path))
    for version, stage in ((1, "Production"), (2, "Staging")):
        assert store.register("m", f"r{version}") == version
        store.transition("m", version, stage)
    stages = promote(store, "m", dict(zip((1, 2), errors)))
    logged = {r.version: r.stage for r in current_versions(store.table("model_log")).collect()}
    assert logged == stages == {best: "Production", 3 - best: "Archived"}


def test_unreadable_log_is_no_empty_log(spark, tmp_path):
    (tmp_path / "model_log").mkdir()
    (tmp_path / "model_log" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet|footer|read"):
        RunStore(spark, str(tmp_path)).register("m", "r1")


def test_better_model_is_promoted_and_forecasts(spark, small, tmp_path):
    store = RunStore(spark, str(tmp_path))
    days = wind_days(spark, small).distinct()
    poor = ("constant", "Production", lambda: forest_regressor(label="power", trees=1, max_depth=0, seed=1))
    good = ("line", "Staging", lambda: linear_regression("features", "power"))
    rows = promote_wind_model(days, store, "2019-06-25", (poor, good)).collect()
    assert [(r.version, r.old_stage, r.new_stage) for r in rows] == [(1, "Production", "Archived"), (2, "Staging", "Production")]
    assert {(r.first_day, r.last_day) for r in rows} == {("2019-06-20", "2019-06-25")}
    usable = days.dropna(subset=[*WEATHER, "power"]).where("day between '2019-06-20' and '2019-06-25'")
    assert {r.n_days for r in rows} == {usable.count()} and rows[1].rmse < rows[0].rmse
    assert {r.action for r in store.table("model_log").collect()} == {"register", "describe", "transition"}
    coming = days.dropna(subset=list(WEATHER)).where("day between '2019-06-26' and '2019-06-30'")
    forecast = store.table("forecast")
    assert forecast.count() == coming.count() and forecast.where("expected_power is null").count() == 0


def test_learners_get_few_partitions(spark, small, tmp_path):
    seen = []

    class Watched(LinearRegression):
        def _fit(self, dataset):
            seen.append(dataset.rdd.getNumPartitions())
            return super()._fit(dataset)

    days = wind_days(spark, small).distinct().repartition(100)
    line = ("line", "Production", lambda: Watched(labelCol="power"))
    promote_wind_model(days, RunStore(spark, str(tmp_path)), "2019-06-25", (line,))
    assert seen == [most_parts(days)] and seen[0] < 100


def test_network_and_forest_beat_the_mean(spark, small):
    rows = wind_model_promotion(spark, small).collect()
    assert [(r.version, r.algorithm, r.old_stage) for r in rows] == [(1, "network", "Production"), (2, "forest", "Staging")]
    best = min(rows, key=lambda r: (r.rmse, r.version))
    assert {r.version: r.new_stage for r in rows} == {best.version: "Production", 3 - best.version: "Archived"}
    tested = wind_days(spark, small).distinct().dropna(subset=[*WEATHER, "power"]).where("day between '2019-06-20' and '2019-06-25'")
    n, spread = tested.agg(F.count("*"), F.stddev_pop("power")).first()
    assert n < 50 or all(r.rmse < spread for r in rows)
