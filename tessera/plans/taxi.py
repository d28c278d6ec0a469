"""Taxi trips: log distance, approximate distinct pickup times, trip minutes, repartitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import log_feature, parse_datetime
from tessera.functions.rowwise import trip_minutes_column
from tessera.sources import load, partition_counts, repartition

TAXI_LOG_DISTANCE_SQL = """
SELECT vendor_id, pickup_datetime, trip_distance,
       CASE WHEN trip_distance > 0 THEN ln(trip_distance) END AS log_distance
FROM taxi_trips
"""

TAXI_TRIP_MINUTES_SQL = """
SELECT pickup_datetime, dropoff_datetime,
       date_diff('second', try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S'),
                 try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S')) / 60.0 AS trip_minutes
FROM taxi_trips
"""


def taxi_trips(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "taxi_trips")


def taxi_log_distance(spark: SparkSession, root: str) -> DataFrame:
    """Every trip with the natural log of its distance (null at or below zero)."""
    df = taxi_trips(spark, root)
    return df.select("vendor_id", "pickup_datetime", "trip_distance",
                     log_feature("trip_distance").alias("log_distance"))


def taxi_pickup_times_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup zone: exact row count and a HyperLogLog estimate of distinct pickup times.

    The sketch is merged from partial aggregates, so a hot zone costs no more
    memory than any other.
    """
    df = taxi_trips(spark, root)
    return df.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("pickup_datetime", 0.02).alias("approx_pickup_times"))


def taxi_trip_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Trip duration in minutes from a per-row Python function (Arrow batched)."""
    df = taxi_trips(spark, root)
    return df.select("pickup_datetime", "dropoff_datetime",
                     trip_minutes_column("pickup_datetime", "dropoff_datetime").alias("trip_minutes"))


def trip_minutes_expression(pickup: str, dropoff: str) -> F.Column:
    """The same duration as a column expression (for checking the per-row function)."""
    start, end = parse_datetime(pickup), parse_datetime(dropoff)
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(60_000_000.0)


def taxi_repartition_count(spark: SparkSession, root: str) -> DataFrame:
    """Trips spread round-robin over eight partitions, and the rows in each."""
    return partition_counts(repartition(taxi_trips(spark, root), 8))
