"""One model per group against fits of each group alone."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.grouped import bin_quantiles, fit_per_group, score_per_group
from tessera.plans.taxi_fares import choose_fare_models, priced_trips, taxi_zone_fare_models


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(6)
    out = []
    for g in range(40):
        for i in range(5 + 8 * g):
            a, b = rng.normal(), float(rng.integers(0, 6))
            out.append((g % 8, f"s{g // 8}", a, b, (a > 0) * (3.0 + g) + (b == 2) * 5 + 0.1 * rng.normal()))
    odd = [(None, "s0", 1.0, 1.0, 1.0), (1, "s0", None, 1.0, 1.0), (1, "s0", float("inf"), 1.0, 1.0), (1, "s0", 1.0, 1.0, float("nan")),
           (99, "new", 1.0, 1.0, None)] + [(50, "flat", 2.0, float(i), float(i)) for i in range(9)]
    return spark.createDataFrame(out + odd, "g int, s string, a double, b double, y double").repartition(5).cache()


def test_lines_match_single_fits(spark, rows):
    models = {(r.g, r.s): r for r in fit_per_group(rows, ["g", "s"], ["a", "b"], "y", "line").collect()}
    frame = rows.where("abs(a) < 1e9 and y is not null and not isnan(y) and g is not null").toPandas()
    assert (50, "flat") not in models and (99, "new") not in models and len(models) == 40
    for key, part in frame[frame["s"] != "flat"].groupby(["g", "s"]):
        x = np.column_stack([np.ones(len(part)), part["a"], part["b"]])
        best = np.linalg.lstsq(x, part["y"], rcond=None)[0]
        assert [models[key].intercept, *models[key].slopes] == pytest.approx(best.tolist(), abs=1e-8)
        assert models[key].n == len(part)


def test_trees_find_steps_and_ignore_other_groups(spark, rows):
    models = fit_per_group(rows, ["g", "s"], ["a", "b"], "y")
    scored = score_per_group(rows, models, ["g", "s"], ["a", "b"])
    assert scored.columns == [*rows.columns, "prediction"] and scored.count() == rows.count()
    odd = scored.where("g is null or a is null or abs(a) = double('inf') or g = 99").collect()
    assert len(odd) == 4 and all(r.prediction is None for r in odd)
    errors = scored.where("s in ('s2', 's3', 's4')").agg(F.sqrt(F.avg((F.col("y") - F.col("prediction"))**2)), F.stddev("y")).first()
    # The step at a = 0 lies inside a bin of a sixteenth of the rows, which mixes both of its sides.
    assert errors[0] < 0.25 * errors[1]
    alone = fit_per_group(rows.where("g = 3 and s = 's4'"), ["g", "s"], ["a", "b"], "y").first()
    among = models.where("g = 3 and s = 's4'").first()
    assert alone.edges == among.edges and np.allclose(alone.steps, among.steps) and alone.n == among.n


def test_more_groups_need_no_more_jobs(spark):
    tracker = spark.sparkContext.statusTracker()
    jobs = []
    for groups in (10, 1000):
        df = spark.range(20_000).select((F.col("id") % groups).alias("g"), F.rand(1).alias("a"), F.rand(2).alias("y"))
        name = f"fit {groups} groups"
        spark.sparkContext.setJobGroup(name, name)
        assert len(fit_per_group(df, ["g"], ["a"], "y").collect()) == groups
        jobs.append(len(tracker.getJobIdsForGroup(name)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] <= jobs[0] + 1


def test_bins_cover_both_ends():
    cuts = bin_quantiles(32)
    assert len(cuts) == 31 and cuts == sorted(set(cuts)) and 0 < cuts[0] < 0.001 and 0.999 < cuts[-1] < 1


def test_fare_models_per_zone(spark, small, tmp_path):
    trips = priced_trips(spark.read.parquet(f"{small}/taxi_trips.parquet")).cache()
    found = {r.pickup_location_id: r for r in taxi_zone_fare_models(spark, small).collect()}
    frame = trips.select("pickup_location_id", "trip_distance", "hour", "fare_amount", "trains").toPandas()
    assert set(found) == set(frame["pickup_location_id"])
    better = []
    for zone, part in frame.groupby("pickup_location_id"):
        row, train, test = found[zone], part[part["trains"]], part[~part["trains"]]
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert (row.trees_mae is None) == (len(train) == 0 or len(test) == 0)
        x = np.column_stack([np.ones(len(part)), part["trip_distance"], part["hour"]])
        fit = np.linalg.matrix_rank(x[part["trains"]]) == 3 if len(train) else False
        assert (row.line_mae is not None) == bool(fit and len(test))
        if row.line_mae is not None:
            weights = np.linalg.lstsq(x[part["trains"]], train["fare_amount"], rcond=None)[0]
            assert row.line_mae == pytest.approx(np.abs(x[~part["trains"]] @ weights - test["fare_amount"]).mean(), rel=1e-6)
        errors = {m: getattr(row, f"{m}_mae") for m in ("line", "trees") if getattr(row, f"{m}_mae") is not None}
        assert row.chosen == (min(errors, key=errors.get) if errors else None)
        if len(train) >= 100 and len(test):
            better.append(row.trees_mae < np.abs(test["fare_amount"] - train["fare_amount"].mean()).mean())
    assert np.mean(better) > 0.7
    # Any group columns, and saved models that quote each test trip.
    found = choose_fare_models(trips, ["vendor_id"], str(tmp_path / "fares"))
    quotes = spark.read.parquet(str(tmp_path / "fares/quotes"))
    assert quotes.count() == trips.where("not trains").count() and found.count() == trips.select("vendor_id").distinct().count()
    assert quotes.where("expected_fare is null").count() == quotes.where("vendor_id is null").count()
