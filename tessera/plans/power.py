"""Meter readings: yearly ranges, gap filling, earliest readings and per-year voltage lines.

Per-year least-squares lines come from one grouped aggregate (sufficient
statistics), not from collecting a year's readings into one task: a year of
readings from few meters is a very large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import fill_missing
from tessera.operators.frame import first_rows, join_lookup, year_of
from tessera.operators.linear import fit_line
from tessera.operators.metrics import regression_scores
from tessera.operators.ordering import join_small
from tessera.sources import load

MEASURES = ("Global_active_power", "Global_reactive_power", "Voltage", "Global_intensity",
            "Sub_metering_1", "Sub_metering_2", "Sub_metering_3")

POWER_YEAR_RANGES_SQL = """
SELECT meter_id, year(Datetime)::INTEGER AS Year, count(*) AS n_readings,
       min(Datetime) AS first_reading, max(Datetime) AS last_reading,
       min(Voltage) AS min_voltage, max(Voltage) AS max_voltage
FROM power_readings GROUP BY meter_id, year(Datetime)
"""

POWER_FILL_MISSING_SQL = "SELECT meter_id, Datetime, " + ", ".join(
    f"CASE WHEN {m} IS NULL OR isnan({m}) THEN 0.0 ELSE {m} END AS {m}" for m in MEASURES
) + " FROM power_readings"

POWER_FIRST_READINGS_SQL = """
SELECT * FROM power_readings ORDER BY Datetime, meter_id LIMIT 10
"""

VOLTAGE_RULE_ERRORS_SQL = """
WITH r AS (SELECT year(Datetime)::INTEGER AS Year, Voltage AS y, 241 - 0.9 * Global_active_power AS p
           FROM power_readings WHERE Voltage IS NOT NULL AND Global_active_power IS NOT NULL)
SELECT Year, count(*) AS n, avg((y - p) ^ 2) AS mse, sqrt(avg((y - p) ^ 2)) AS rmse,
       1 - avg((y - p) ^ 2) / var_pop(y) AS r2
FROM r GROUP BY Year
"""

POWER_LINE_PER_YEAR_SQL = """
WITH r AS (SELECT year(Datetime)::INTEGER AS Year, Voltage AS y, Global_active_power AS x
           FROM power_readings WHERE Voltage IS NOT NULL AND Global_active_power IS NOT NULL),
l AS (SELECT Year, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
      FROM r GROUP BY Year)
SELECT l.Year, l.n, l.slope, l.intercept, sqrt(avg((r.y - (l.intercept + l.slope * r.x)) ^ 2)) AS rmse
FROM r JOIN l USING (Year) GROUP BY l.Year, l.n, l.slope, l.intercept
"""

POWER_LINE_SCORES_SQL = """
WITH r AS (SELECT year(Datetime)::INTEGER AS Year, Voltage AS y, Global_active_power AS x
           FROM power_readings WHERE Voltage IS NOT NULL AND Global_active_power IS NOT NULL),
l AS (SELECT Year, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM r GROUP BY Year)
SELECT p.meter_id, p.Datetime, year(p.Datetime)::INTEGER AS Year, p.Voltage,
       l.intercept + l.slope * p.Global_active_power AS Prediction
FROM power_readings p LEFT JOIN l ON l.Year = year(p.Datetime)
"""


def readings(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "power_readings")


def power_year_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Per meter and year: reading count, first and last time, voltage range."""
    df = readings(spark, root).withColumn("Year", year_of("Datetime"))
    return df.groupBy("meter_id", "Year").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("Datetime").alias("first_reading"), F.max("Datetime").alias("last_reading"),
        F.min("Voltage").alias("min_voltage"), F.max("Voltage").alias("max_voltage"))


def power_fill_missing(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with null or NaN measures replaced by 0.0."""
    return fill_missing(readings(spark, root), 0.0, MEASURES)


def power_first_readings(spark: SparkSession, root: str) -> DataFrame:
    """The ten earliest readings (ties by meter)."""
    return first_rows(readings(spark, root), 10, ["Datetime", "meter_id"])


def voltage_rule_errors(spark: SparkSession, root: str) -> DataFrame:
    """MSE, RMSE and R^2 per year of the fixed rule ``241 - 0.9 * active power``."""
    df = (readings(spark, root)
          .filter(F.col("Voltage").isNotNull() & F.col("Global_active_power").isNotNull())
          .withColumns({"Year": year_of("Datetime"),
                        "pred": F.lit(241.0) - F.lit(0.9) * F.col("Global_active_power")}))
    return regression_scores(df, "Voltage", "pred", by=["Year"])


def yearly_lines(df: DataFrame) -> DataFrame:
    """Least-squares line of Voltage on active power per calendar year."""
    with_year = df.withColumn("Year", year_of("Datetime"))
    return fit_line(with_year, "Global_active_power", "Voltage", by=["Year"])


def power_line_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year: n, slope, intercept and in-sample RMSE of the voltage line."""
    df = (readings(spark, root)
          .filter(F.col("Voltage").isNotNull() & F.col("Global_active_power").isNotNull())
          .withColumn("Year", year_of("Datetime")))
    lines = fit_line(df, "Global_active_power", "Voltage", by=["Year"])
    scored = join_lookup(df, lines.select("Year", "slope", "intercept"), "Year").withColumn(
        "pred", F.col("intercept") + F.col("slope") * F.col("Global_active_power"))
    rmse = regression_scores(scored, "Voltage", "pred", by=["Year"]).select("Year", "rmse")
    return lines.join(rmse, "Year").select("Year", "n", "slope", "intercept", "rmse")


def power_line_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every reading scored with its own year's line (null without a line or input)."""
    df = readings(spark, root)
    lines = yearly_lines(df).select("Year", "slope", "intercept")
    scored = join_small(df.withColumn("Year", year_of("Datetime")), lines, "Year", "left")
    return scored.select(
        "meter_id", "Datetime", "Year", "Voltage",
        (F.col("intercept") + F.col("slope") * F.col("Global_active_power")).alias("Prediction"))
