"""Raw taxi trips to a managed feature table and a compacted copy.

Features: parsed pickup time and its calendar parts, an integer rate code, a
long/short trip label and ``cum_sum``, the running count of trips with a
vendor up to each pickup time.  The running count never sorts the trips in one
task: trips are counted per distinct pickup time (combined map-side), those
counts get exact running totals from bucketed offsets, and the totals are
joined back by pickup time.  Trips without a usable pickup time all tie first;
their count is a single number, so they take it as a literal instead of
forming one hot join key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import case_label, cast_integer, date_parts, parse_datetime
from tessera.operators.ordering import running_total
from tessera.session import work_dir
from tessera.sources import compact_table, read_parquet, save_table
from tessera.sources.tables import TAXI_TRIPS_SCHEMA

TAXI_FEATURE_TABLE_SQL = """
WITH t AS (SELECT *, try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS ts FROM taxi_trips),
c AS (SELECT ts, count(vendor_id) AS n FROM t GROUP BY ts),
r AS (SELECT ts, sum(n) OVER (ORDER BY ts ASC NULLS FIRST) AS cum FROM c)
SELECT vendor_id, t.ts AS pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
       TRY_CAST(trim(rate_code_id) AS INTEGER) AS rate_code_id, store_and_fwd_flag,
       pickup_location_id, dropoff_location_id, payment_type, fare_amount, tip_amount, total_amount,
       r.cum::BIGINT AS cum_sum, year(t.ts)::INTEGER AS year, month(t.ts)::INTEGER AS month,
       day(t.ts)::INTEGER AS day, CASE WHEN trip_distance > 5 THEN 'long' ELSE 'short' END AS trip_type
FROM t LEFT JOIN r ON t.ts IS NOT DISTINCT FROM r.ts
"""


def running_trip_count(df: DataFrame, time_col: str, counted: str, out: str = "cum_sum") -> DataFrame:
    """Add ``out`` = rows with non-null ``counted`` at or before each row's time (nulls first, ties share)."""
    per_time = df.groupBy(time_col).agg(F.count(counted).alias("n"))
    null_count = per_time.filter(F.col(time_col).isNull()).agg(F.sum("n")).first()[0] or 0
    timed = per_time.filter(F.col(time_col).isNotNull())
    totals = running_total(timed, time_col, ["n"]).select(
        time_col, (F.col("cum_n") + F.lit(null_count)).cast("long").alias(out))
    with_time = df.filter(F.col(time_col).isNotNull()).join(totals, time_col, "left")
    without = df.filter(F.col(time_col).isNull()).withColumn(out, F.lit(null_count).cast("long"))
    return with_time.unionByName(without)


def taxi_features(trips: DataFrame) -> DataFrame:
    """Typed and derived trip features, one row per trip."""
    df = trips.withColumn("pickup_datetime", parse_datetime("pickup_datetime"))
    df = cast_integer(df, "rate_code_id")
    df = running_trip_count(df, "pickup_datetime", "vendor_id")
    df = date_parts(df, "pickup_datetime")
    df = df.withColumn("trip_type", case_label("trip_distance", [(F.col("trip_distance") > 5, "long")], "short"))
    return df.select(*trips.columns, "cum_sum", "year", "month", "day", "trip_type")


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return next(r["data_type"] for r in rows if r["col_name"] == "Location")


def taxi_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Features saved as a new managed table (fails if the name exists) and a compacted copy;
    partition counts before and after repartitioning are recorded; the table is read back."""
    trips = read_parquet(spark, f"{root.rstrip('/')}/taxi_trips.parquet", schema=TAXI_TRIPS_SCHEMA)
    features = taxi_features(trips)
    name = f"taxi_features_{uuid.uuid4().hex[:12]}"
    saved = save_table(features, name, mode="error")
    out = work_dir(spark, "taxi_feature_table")
    before = saved.rdd.getNumPartitions()
    compacted = compact_table(spark, table_location(spark, name), out + "/compacted", target_mb=128)
    after = compacted.rdd.getNumPartitions()
    spark.createDataFrame([(name, before, after)],
                          "table string, partitions_before int, partitions_after int").write.parquet(
        out + "/partitions")
    return spark.table(name)
