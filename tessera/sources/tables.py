"""Named input tables stored as one Parquet file (or folder) each under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


# Declared schema of raw taxi trip files, used by readers that must not infer.
TAXI_TRIPS_SCHEMA = StructType([
    StructField("vendor_id", StringType()),
    StructField("pickup_datetime", StringType()),
    StructField("dropoff_datetime", StringType()),
    StructField("passenger_count", IntegerType()),
    StructField("trip_distance", DoubleType()),
    StructField("rate_code_id", StringType()),
    StructField("store_and_fwd_flag", StringType()),
    StructField("pickup_location_id", IntegerType()),
    StructField("dropoff_location_id", IntegerType()),
    StructField("payment_type", IntegerType()),
    StructField("fare_amount", DoubleType()),
    StructField("tip_amount", DoubleType()),
    StructField("total_amount", DoubleType()),
])

# Declared schema of meter-reading files.
POWER_READINGS_SCHEMA = StructType([
    StructField("meter_id", LongType()),
    StructField("Datetime", TimestampNTZType()),
    *[StructField(c, DoubleType()) for c in (
        "Global_active_power", "Global_reactive_power", "Voltage", "Global_intensity",
        "Sub_metering_1", "Sub_metering_2", "Sub_metering_3")],
])
