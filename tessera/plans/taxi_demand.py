"""Taxi demand per zone and day, and trip durations from zones, hour and distance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import parse_datetime
from tessera.operators.tracking import RunStore, new_run_id
from tessera.operators.tuning import LogNormal, adaptive_search, mark_best
from tessera.plans.taxi import taxi_trips, trip_minutes_expression
from tessera.session import work_dir

TAXI_ZONE_DEMAND_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT * FROM taxi_trips),
t AS (SELECT pickup_location_id, try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S')::DATE AS day FROM d),
c AS (SELECT pickup_location_id, day, count(*) AS n FROM t
      WHERE pickup_location_id IS NOT NULL AND year(day) = 2023 GROUP BY pickup_location_id, day),
g AS (SELECT pickup_location_id, day::DATE AS day FROM (SELECT DISTINCT pickup_location_id FROM c),
      generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY) AS s(day)),
f AS (SELECT pickup_location_id, day, coalesce(n, 0) AS trips FROM g LEFT JOIN c USING (pickup_location_id, day))
SELECT pickup_location_id, day, trips, lag(trips, 1) OVER w AS trips_prev_day, lag(trips, 7) OVER w AS trips_prev_week,
       CASE WHEN day >= DATE '2023-01-08' THEN avg(trips) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END
         AS mean_prev_7_days
FROM f WINDOW w AS (PARTITION BY pickup_location_id ORDER BY day)
"""

GROUPS = ("pickup_location_id", "dropoff_location_id", "hour")
SUMS = ("n", "x", "xx", "y", "yy", "xy")


def taxi_zone_demand_features(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    """Trips per pickup zone and calendar day, empty days included, with the demand of the days before.

    Trips are counted before the calendar is filled in, so a window holds one zone's year at most.
    """
    trips = taxi_trips(spark, root).distinct().withColumn("day", F.to_date(parse_datetime("pickup_datetime")))
    counts = (trips.where(F.col("pickup_location_id").isNotNull() & (F.year("day") == year))
              .groupBy("pickup_location_id", "day").agg(F.count("*").alias("trips")))
    calendar = counts.select("pickup_location_id").distinct().withColumn(
        "day", F.explode(F.expr(f"sequence(date'{year}-01-01', date'{year}-12-31')")))
    filled = calendar.join(counts, ["pickup_location_id", "day"], "left").fillna(0, ["trips"])
    order = Window.partitionBy("pickup_location_id").orderBy("day")
    week_before = F.avg("trips").over(order.rowsBetween(-7, -1))
    return filled.select(
        "pickup_location_id", "day", "trips", F.lag("trips", 1).over(order).alias("trips_prev_day"),
        F.lag("trips", 7).over(order).alias("trips_prev_week"),
        F.when(F.dayofyear("day") > 7, week_before).alias("mean_prev_7_days"))


def duration_rows(trips: DataFrame) -> DataFrame:
    """Trips with a usable distance and times: part, log distance ``x``, minutes ``y``, zones and hour."""
    start = parse_datetime("pickup_datetime")
    part = F.when(start < "2023-09-01", "train").when(start < "2023-11-01", "validation").otherwise("test")
    finite = (F.col("trip_distance") > 0) & (F.col("trip_distance") < float("inf"))
    return (trips.distinct().where(finite).withColumns({
        "part": part, "hour": F.hour(start), "x": F.ln("trip_distance"),
        "y": trip_minutes_expression("pickup_datetime", "dropoff_datetime")})
        .where(start.isNotNull() & F.col("y").isNotNull()).select("part", "x", "y", *GROUPS))


def indicator_moments(rows: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, float, float]]:
    """Per part the matrix X'X, the vector X'y, y'y and the row count of a model with indicators.

    Columns of X: one, ``x``, then an indicator per value of each of GROUPS.  Two indicators meet in
    as many rows as hold both values, so sums per pair of groups are all that is needed; their number
    depends on the zones, not on the trips.
    """
    cells = rows.groupBy("part", *GROUPS).agg(
        F.count("*").alias("n"), F.sum("x").alias("x"), F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum("y").alias("y"),
        F.sum(F.col("y") * F.col("y")).alias("yy"), F.sum(F.col("x") * F.col("y")).alias("xy")).persist()
    pairs = [(0, 1), (0, 2), (1, 2)]
    tables = {p: cells.groupBy("part", *(F.col(GROUPS[g]) for g in p)).agg(*(F.sum(s).alias(s) for s in SUMS)).collect()
              for p in pairs}
    cells.unpersist()
    values = sorted({(g, r[GROUPS[g]]) for p, found in tables.items() for r in found for g in p if r[GROUPS[g]] is not None})
    place = {value: 2 + i for i, value in enumerate(values)}
    out = {}
    for part in ("train", "validation", "test"):
        gram, target = np.zeros((2 + len(values),) * 2), np.zeros(2 + len(values))
        squares = count = 0.0
        for pair, found in tables.items():
            for r in (r for r in found if r["part"] == part):
                i, j = (place.get((g, r[GROUPS[g]])) for g in pair)
                if i and j:
                    gram[i, j] += r["n"]
                    gram[j, i] += r["n"]
                # Each group's own sums are taken from one of the two tables that hold it.
                for k in [k for k, g in ((i, pair[0]), (j, pair[1])) if k and pair != (1, 2) and (g != 0 or pair == (0, 1))]:
                    gram[k, k] += r["n"]
                    gram[0, k] += r["n"]
                    gram[k, 0] += r["n"]
                    gram[1, k] += r["x"]
                    gram[k, 1] += r["x"]
                    target[k] += r["y"]
                if pair == (0, 1):
                    gram[:2, :2] += [[r["n"], r["x"]], [r["x"], r["xx"]]]
                    target[:2] += r["y"], r["xy"]
                    squares, count = squares + r["yy"], count + r["n"]
        out[part] = gram, target, squares, count
    return out


def penalised_weights(gram: np.ndarray, target: np.ndarray, penalty: float) -> np.ndarray:
    """Weights of least squares with the first column, the intercept, free of the penalty."""
    ridge = np.full(len(gram), penalty)
    ridge[0] = 0.0
    return np.linalg.lstsq(gram + np.diag(ridge), target, rcond=None)[0]


def taxi_duration_tuning(spark: SparkSession, root: str, trials: int = 40) -> DataFrame:
    """Adaptive search for the penalty of a trip-duration model; its loss is the validation RMSE.

    One pass over the trips gives all sums that fits and losses need; each trial then solves one
    small system.  The test RMSE of the best penalty is recorded as a metric of the run.
    """
    moments = indicator_moments(duration_rows(taxi_trips(spark, root)))

    def rmse(penalty: float, part: str) -> float:
        weights = penalised_weights(*moments["train"][:2], penalty)
        gram, target, squares, count = moments[part]
        return float(np.sqrt(max(squares - 2 * weights @ target + weights @ gram @ weights, 0) / max(count, 1)))

    found = mark_best(adaptive_search(lambda s: rmse(s["penalty"], "validation"), {"penalty": LogNormal(4.6, 3.0)},
                                      max_evals=trials, seed=42))
    best = next(t for t in found if t["is_best"])
    store, run_id = RunStore(spark, work_dir(spark, "taxi_duration_tuning")), new_run_id()
    store.log_params(run_id, {"penalty": best["penalty"]})
    store.log_metrics(run_id, {"validation_rmse": best["loss"], "test_rmse": rmse(best["penalty"], "test")})
    store.finish_run(run_id, "taxi_duration", "best penalty", None, "FINISHED", None)
    return spark.createDataFrame([(t["trial_id"], t["penalty"], t["loss"], t["is_best"]) for t in found],
                                 "trial_id int, penalty double, loss double, is_best boolean")
