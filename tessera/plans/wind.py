"""Wind-farm days: date slices, time splits, end-of-table rows and forecast windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.frame import date_slice, distinct_by_key, last_rows
from tessera.operators.split import time_split
from tessera.sources import load

HOURS = ("00_00", "08_00", "16_00")
WEATHER = tuple(f"{m}_{h}" for h in HOURS for m in ("wind_direction", "wind_speed", "air_temperature"))

WIND_LAST_DAYS_SQL = """
SELECT farm_id, day, power FROM wind_days ORDER BY day DESC, farm_id DESC LIMIT 5 OFFSET 5
"""

WIND_TRAINING_SLICE_SQL = """
SELECT * FROM wind_days WHERE day BETWEEN DATE '2014-01-01' AND DATE '2018-01-01'
"""

WIND_TIME_SPLIT_SQL = """
SELECT farm_id, day, power,
       CASE WHEN day < DATE '2018-01-01' THEN 'train' ELSE 'validation' END AS split
FROM wind_days WHERE day >= DATE '2014-01-01' AND day <= DATE '2019-01-01'
"""

WIND_FORECAST_WINDOW_SQL = """
WITH d AS (SELECT DISTINCT * FROM wind_days),
w AS (SELECT farm_id, count(*) FILTER (WHERE day BETWEEN DATE '2019-06-20' AND DATE '2019-06-30') AS nwin
      FROM d GROUP BY farm_id),
r AS (SELECT d.*, row_number() OVER (PARTITION BY farm_id ORDER BY day DESC) AS rn FROM d)
SELECT farm_id, day, strftime(day, '%Y-%m-%d') AS day_text,
       (coalesce(wind_speed_00_00, 0) + coalesce(wind_speed_08_00, 0) + coalesce(wind_speed_16_00, 0))
         / nullif((wind_speed_00_00 IS NOT NULL)::INT + (wind_speed_08_00 IS NOT NULL)::INT
                  + (wind_speed_16_00 IS NOT NULL)::INT, 0) AS mean_wind_speed,
       CASE WHEN nwin >= 10 THEN CASE WHEN day <= DATE '2019-06-25' THEN power END
            ELSE CASE WHEN rn > 5 THEN power END END AS actual
FROM r JOIN w USING (farm_id)
WHERE (nwin >= 10 AND day BETWEEN DATE '2019-06-20' AND DATE '2019-06-30') OR (nwin < 10 AND rn <= 10)
"""


def wind_days(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "wind_days")


def wind_last_days(spark: SparkSession, root: str) -> DataFrame:
    """Five rows from the end of the table (latest day, then farm) after skipping five."""
    df = wind_days(spark, root).select("farm_id", "day", "power")
    return last_rows(df, 5, [F.col("day").desc(), F.col("farm_id").desc()], skip=5)


def wind_training_slice(spark: SparkSession, root: str) -> DataFrame:
    """Days from 2014-01-01 to 2018-01-01, both included."""
    return date_slice(wind_days(spark, root), "day", "2014-01-01", "2018-01-01")


def wind_time_split(spark: SparkSession, root: str) -> DataFrame:
    """Training (2014-2017) and validation (2018, to 2019-01-01) days; no day in both."""
    df = wind_days(spark, root).select("farm_id", "day", "power")
    return time_split(df, "day", "2014-01-01", "2018-01-01", "2019-01-01")


def mean_of_present(cols) -> F.Column:
    """Mean of the non-null values among ``cols`` (null when all are null)."""
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in cols), F.lit(0.0))
    present = sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))
    return F.when(present > 0, total / present)


def forecast_window(df: DataFrame, date_col: str, label: str, as_of: str, days: int = 5,
                    fallback: int = 10, by: tuple[str, ...] = ("farm_id",)) -> DataFrame:
    """Per group, rows with ``date_col`` within ``as_of +- days`` and ``actual`` = label up to as_of.

    A group with fewer than ``fallback`` rows in its window gets its last
    ``fallback`` rows instead, with actuals on the first half.  Only the top
    ``fallback`` rows per group are ranked (Spark limits the window per group
    before the shuffle).
    """
    as_of_date = dt.date.fromisoformat(as_of)
    lo, hi = as_of_date - dt.timedelta(days=days), as_of_date + dt.timedelta(days=days)
    in_window = F.col(date_col).between(F.lit(lo), F.lit(hi))
    counts = df.groupBy(*by).agg(F.sum(in_window.cast("int")).alias("__n_window"))
    recent = Window.partitionBy(*by).orderBy(F.col(date_col).desc())
    near = (df.filter(in_window).join(counts.filter(F.col("__n_window") >= fallback), list(by))
            .withColumn("actual", F.when(F.col(date_col) <= F.lit(as_of_date), F.col(label))))
    tail = (df.withColumn("__rn", F.row_number().over(recent)).filter(F.col("__rn") <= fallback)
            .join(counts.filter(F.col("__n_window") < fallback), list(by))
            .withColumn("actual", F.when(F.col("__rn") > fallback // 2, F.col(label)))
            .drop("__rn"))
    return near.unionByName(tail).drop("__n_window")


def wind_forecast_window(spark: SparkSession, root: str) -> DataFrame:
    """Per farm, the days around 2019-06-25 with known power, or its last ten days."""
    df = distinct_by_key(wind_days(spark, root), ["farm_id", "day"])
    window = forecast_window(df, "day", "power", "2019-06-25", 5)
    return window.select(
        "farm_id", "day", F.date_format("day", "yyyy-MM-dd").alias("day_text"),
        mean_of_present([f"wind_speed_{h}" for h in HOURS]).alias("mean_wind_speed"), "actual")
