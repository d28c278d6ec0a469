"""Outages of meters: runs of consecutive readings without any measure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import running_total
from tessera.plans.power import MEASURES
from tessera.sources import load

POWER_READINGS_GAPS_SQL = f"""
WITH r AS (SELECT meter_id, Datetime, max(({" OR ".join(f"coalesce(NOT isnan({m}), false)" for m in MEASURES)})::INT) AS known
           FROM power_readings GROUP BY ALL),
s AS (SELECT *, sum(known) OVER (PARTITION BY meter_id ORDER BY Datetime) AS run FROM r)
SELECT meter_id, min(Datetime) AS start_time, max(Datetime) AS end_time, count(*) AS n_readings
FROM s WHERE known = 0 GROUP BY meter_id, run
"""


def power_readings_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Start, end and length of every longest run of readings in which a meter measured nothing.

    Missing readings with equally many present ones before them belong together.  That running count
    is taken in buckets of time, so a meter with very many readings is not sorted in one task.
    """
    known = reduce(lambda a, b: a | b, (F.col(m).isNotNull() & ~F.isnan(m) for m in MEASURES))
    readings = (load(spark, root, "power_readings").groupBy("meter_id", "Datetime").agg(F.max(known.cast("int")).alias("known"))
                .withColumn("at", F.expr("timestampdiff(MICROSECOND, timestamp_ntz'2000-01-01 00:00:00', Datetime)")))
    counted = running_total(readings, "at", ["known"], partition_cols=["meter_id"])
    return counted.where("known = 0").groupBy("meter_id", "cum_known").agg(
        F.min("Datetime").alias("start_time"), F.max("Datetime").alias("end_time"), F.count("*").alias("n_readings")
    ).drop("cum_known")
