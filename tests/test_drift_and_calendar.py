"""Yearly drift against SQL, and complete days against a plain fill of each farm."""

import datetime as dt

import numpy as np
import pytest

from tessera.plans.power_drift import POWER_YEARLY_DRIFT_SQL, distribution_drift, power_yearly_drift
from tessera.plans.wind_calendar import complete_days, wind_complete_days
from tests.conftest import assert_same, data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drift_matches_sql(spark, scale):
    assert_same(power_yearly_drift(spark, data_root(scale)), POWER_YEARLY_DRIFT_SQL, data_root(scale))


def test_drift_of_equal_and_separate_years(spark):
    rows = [("a", 2000, x) for x in (1.0, 2.0, 3.0)] + [("a", 2001, x) for x in (1.0, 2.0, 3.0) * 2] + [("a", 2002, x) for x in (8.0, 9.0)]
    rows += [("a", 2004, 1.0), ("a", 2005, None), ("a", 2006, 1.0), ("b", 2001, 5.0)]
    found = distribution_drift(spark.createDataFrame(rows, "k string, y int, v double"), ["k"], "y", "v").collect()
    assert {(r.k, r.y): r.drift for r in found} == {
        ("a", 2000): None, ("a", 2001): 0.0, ("a", 2002): 1.0, ("a", 2004): None, ("a", 2005): None, ("a", 2006): None, ("b", 2001): None}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_complete_days_match_numpy(spark, scale):
    src = spark.read.parquet(f"{data_root(scale)}/wind_days.parquet").toPandas().drop_duplicates(["farm_id", "day"])
    found = wind_complete_days(spark, data_root(scale)).toPandas().sort_values(["farm_id", "day"])
    for farm, own in found.groupby("farm_id"):
        stored = src[src["farm_id"] == farm].set_index("day")
        days = own["day"].tolist()
        assert days == [min(stored.index) + dt.timedelta(i) for i in range((max(stored.index) - min(stored.index)).days + 1)]
        assert own["stored"].tolist() == [d in stored.index for d in days]
        for c in stored.columns.drop("farm_id"):
            value = stored[c].reindex(days).to_numpy(float)
            at, known = np.arange(len(days)), ~np.isnan(value)
            if "direction" not in c:
                want = np.interp(at, at[known], value[known], left=np.nan, right=np.nan)
                assert np.allclose(own[c].to_numpy(float), want, equal_nan=True)
            else:
                assert np.array_equal(own[c].to_numpy(float)[known], value[known])


def test_directions_take_the_shorter_way(spark):
    day = lambda n: dt.date(2020, 1, n)
    rows = [(1, day(1), 350.0), (1, day(5), 30.0), (1, day(7), 210.0), (1, day(9), 30.0), (2, day(3), None), (2, day(4), 5.0)]
    df = spark.createDataFrame([*rows, rows[0]], "f int, d date, a double")
    found = {(r.f, r.d.day): r.a for r in complete_days(df, ["f"], "d", ["a"], ["a"]).collect()}
    assert found == {(1, 1): 350, (1, 2): 0, (1, 3): 10, (1, 4): 20, (1, 5): 30, (1, 6): 120, (1, 7): 210, (1, 8): 300, (1, 9): 30, (2, 3): None, (2, 4): 5}


def test_days_without_keys_and_copies(spark):
    day = lambda n: dt.date(2020, 1, n)
    rows = [(1, day(1), 1.0), (1, day(1), 1.0), (1, None, 9.0), (1, day(3), 3.0), (1, day(4), float("nan")), (None, day(1), 5.0), (None, day(2), 6.0), (2, None, 7.0)]
    df = spark.createDataFrame(rows, "f int, d date, a double")
    found = {(r.f, r.d.day): (r.stored, r.a) for r in complete_days(df, ["f"], "d", ["a"], []).collect()}
    assert found == {(1, 1): (True, 1), (1, 2): (False, 2), (1, 3): (True, 3), (1, 4): (True, None), (None, 1): (False, None), (None, 2): (False, None)}
    assert complete_days(df.limit(0), ["f"], "d", ["a"], []).collect() == []


def test_days_are_completed_in_one_shuffle(spark, small):
    plan = wind_complete_days(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert "unboundedfollowing" not in plan  # such a frame is read again for every row
