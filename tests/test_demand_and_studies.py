"""Demand, outage, backtest and churn study jobs against SQL or plain NumPy."""

import numpy as np
import pytest

from tessera.functions import shift_date
from tessera.plans import power_outages, property, taxi_demand, wind_training
from tessera.plans.wind import WEATHER
from tests.conftest import assert_same, data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (taxi_demand.taxi_zone_demand_features, taxi_demand.TAXI_ZONE_DEMAND_FEATURES_SQL),
    (power_outages.power_readings_gaps, power_outages.POWER_READINGS_GAPS_SQL)], ids=["demand", "outages"])
def test_matches_sql(spark, job, sql, scale):
    assert_same(job(spark, data_root(scale)), sql, data_root(scale))


def test_duration_moments_and_search(spark, small):
    rows = taxi_demand.duration_rows(spark.read.parquet(f"{small}/taxi_trips.parquet")).persist()
    moments = taxi_demand.indicator_moments(rows)
    data = rows.toPandas()
    keys = sorted({(g, v) for g, c in enumerate(taxi_demand.GROUPS) for v in data[c].dropna()})
    x = np.column_stack([np.ones(len(data)), data["x"], *(data[taxi_demand.GROUPS[g]] == v for g, v in keys)]).astype(float)
    for part, (gram, target, squares, count) in moments.items():
        own, y = x[data["part"] == part], data["y"][data["part"] == part].to_numpy()
        assert np.allclose(gram, own.T @ own) and np.allclose(target, own.T @ y)
        assert np.isclose(squares, y @ y) and count == len(y)
    trials = taxi_demand.taxi_duration_tuning(spark, small).collect()
    assert [t.trial_id for t in trials] == list(range(1, 41)) and all(t.penalty > 0 for t in trials)
    best = [t for t in trials if t.is_best]
    mean = data["y"][data["part"] == "train"].mean()
    assert len(best) == 1 and best[0].loss == min(t.loss for t in trials)
    assert best[0].loss < np.sqrt(((data["y"][data["part"] == "validation"] - mean) ** 2).mean())


def test_backtest_matches_direct_fits(spark, small):
    days = spark.read.parquet(f"{small}/wind_days.parquet").distinct().toPandas().sort_values(["farm_id", "day"])
    found = {(r.farm_id, r.month): r for r in wind_training.wind_monthly_backtest(spark, small).collect()}
    whole = days.dropna(subset=[*WEATHER, "power"])
    months = {(f, d.replace(day=1)) for f, d in zip(whole["farm_id"], whole["day"]) if d.year >= 2018}
    assert set(found) == months
    for (farm, month), r in sorted(found.items())[::7]:
        own = whole[whole["farm_id"] == farm]
        train, test = own[own["day"] < month], own[[d.replace(day=1) == month for d in own["day"]]]
        design = lambda f: np.column_stack([np.ones(len(f)), f[list(WEATHER)]])
        weights = np.linalg.lstsq(design(train), train["power"], rcond=None)[0]
        assert (r.n_train, r.n_test) == (len(train), len(test))
        assert r.rmse == pytest.approx(np.sqrt(((test["power"] - design(test) @ weights) ** 2).mean()), rel=1e-6)


def test_network_losses(spark, small):
    rows = wind_training.wind_network_training(spark, small).collect()
    assert [r.epoch for r in rows] == list(range(1, 101))
    assert rows[-1].loss < rows[0].loss and all(np.isfinite([r.loss, r.val_loss]).all() for r in rows)
    days = spark.read.parquet(f"{small}/wind_days.parquet").distinct().where("day between '2014-01-01' and '2018-01-01'")
    data = days.dropna(subset=[*WEATHER, "power"]).toPandas().sort_values(["day", "farm_id"])
    assert min(r.val_loss for r in rows) < data["power"][int(0.8 * len(data)):].var(ddof=0)


def test_derived_features(spark, small):
    rows = {r.variant: r for r in property.property_derived_features(spark, small).collect()}
    assert rows["stored"].n_test == rows["derived"].n_test > 0 and rows["stored"].rmse != rows["derived"].rmse


def test_shift_date(spark):
    row = spark.sql("SELECT timestamp'2024-02-28 23:10:00' AS t").select(shift_date("t", 2), shift_date("t", -59, "dd.MM.yyyy")).first()
    assert tuple(row) == ("2024-03-01", "31.12.2023")
