import pytest

from tessera.plans import power, taxi, wind, wine
from tests.conftest import assert_same

CASES = [
    (power.power_year_ranges, power.POWER_YEAR_RANGES_SQL),
    (power.power_fill_missing, power.POWER_FILL_MISSING_SQL),
    (power.power_first_readings, power.POWER_FIRST_READINGS_SQL),
    (power.voltage_rule_errors, power.VOLTAGE_RULE_ERRORS_SQL),
    (power.power_line_per_year, power.POWER_LINE_PER_YEAR_SQL),
    (power.power_line_scores, power.POWER_LINE_SCORES_SQL),
    (wind.wind_last_days, wind.WIND_LAST_DAYS_SQL),
    (wind.wind_training_slice, wind.WIND_TRAINING_SLICE_SQL),
    (wind.wind_time_split, wind.WIND_TIME_SPLIT_SQL),
    (wind.wind_forecast_window, wind.WIND_FORECAST_WINDOW_SQL),
    (wine.wine_good_label, wine.WINE_GOOD_LABEL_SQL),
    (taxi.taxi_log_distance, taxi.TAXI_LOG_DISTANCE_SQL),
    (taxi.taxi_trip_minutes, taxi.TAXI_TRIP_MINUTES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, job, sql):
    assert_same(job(spark, small), sql, small)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_trip_minutes_function_equals_expression(spark, small):
    from tessera.functions.rowwise import trip_minutes_column

    df = taxi.taxi_trips(spark, small).select(
        taxi.trip_minutes_expression("pickup_datetime", "dropoff_datetime").alias("e"),
        trip_minutes_column("pickup_datetime", "dropoff_datetime").alias("f"))
    assert df.filter("NOT (e <=> f)").count() == 0


def test_approx_distinct_within_bounds(spark, small):
    from pyspark.sql import functions as F

    got = {r["pickup_location_id"]: r["approx_pickup_times"]
           for r in taxi.taxi_pickup_times_approx(spark, small).collect()}
    exact = {r[0]: r[1] for r in taxi.taxi_trips(spark, small).groupBy("pickup_location_id").agg(
        F.countDistinct("pickup_datetime")).collect()}
    assert set(got) == set(exact)
    for zone, n in exact.items():
        assert abs(got[zone] - n) <= 0.15 * n
    assert abs(sum(got.values()) - sum(exact.values())) <= 0.05 * sum(exact.values())


def test_repartition_even(spark, small):
    rows = taxi.taxi_repartition_count(spark, small).collect()
    total = taxi.taxi_trips(spark, small).count()
    assert sorted(r["partition_id"] for r in rows) == list(range(8))
    assert sum(r["n_rows"] for r in rows) == total
    assert max(r["n_rows"] for r in rows) <= 1.1 * total / 8
