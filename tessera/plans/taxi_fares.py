"""A fare model for every pickup zone, of the learner that suits the zone better."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import parse_datetime
from tessera.operators.grouped import fit_per_group, known, score_per_group
from tessera.plans.taxi import taxi_trips
from tessera.session import cut_lineage, work_dir

LEARNERS = ("line", "trees")
FEATURES = ("trip_distance", "hour")


def priced_trips(trips: DataFrame) -> DataFrame:
    """Each trip with a usable distance, fare and pickup time once, its hour, and whether it trains."""
    start = parse_datetime("pickup_datetime")
    return trips.distinct().where(known(["trip_distance", "fare_amount"]) & start.isNotNull()).withColumns(
        {"hour": F.hour(start), "trains": start < "2023-10-01"})


def choose_fare_models(trips: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Compare both learners on each group's test trips, and save the better model of every group.

    Writes ``models`` (with a ``model_id``), ``lookup`` (from group to ``model_id``) and ``quotes`` (the
    test trips with the fare that their own group's saved model expects) below ``path``.
    """
    spark, keys = trips.sparkSession, list(keys)
    trips = cut_lineage(trips.select(*keys, *(c for c in (*FEATURES, "fare_amount", "trains") if c not in keys)))
    models, test = {}, trips.where("not trains")
    for learner in LEARNERS:
        models[learner] = cut_lineage(fit_per_group(trips.where("trains"), keys, FEATURES, "fare_amount", learner))
        test = score_per_group(test, models[learner], keys, FEATURES, learner)
    errors = test.groupBy(*keys).agg(*(F.avg(F.abs(F.col(m) - F.col("fare_amount"))).alias(f"{m}_mae") for m in LEARNERS))
    sizes = trips.groupBy(*keys).agg(F.count_if("trains").alias("n_train"), F.count_if(~F.col("trains")).alias("n_test"))
    better = F.when(F.col("trees_mae").isNotNull() & (F.col("line_mae").isNull() | (F.col("trees_mae") < F.col("line_mae"))), "trees")
    found = cut_lineage(sizes.join(errors, keys, "left").withColumn("chosen", F.when(
        F.coalesce("line_mae", "trees_mae").isNotNull(), F.coalesce(better, F.lit("line")))))

    fitted = models["line"].withColumn("learner", F.lit("line")).unionByName(models["trees"].withColumn("learner", F.lit("trees")))
    named = F.sha2(F.to_json(F.struct(*keys, "learner", "intercept", "slopes", "steps")), 256)
    chosen = fitted.join(found.select(*keys, F.col("chosen").alias("learner")), [*keys, "learner"]).withColumn("model_id", named)
    chosen.write.parquet(f"{path}/models")
    saved = spark.read.parquet(f"{path}/models")
    saved.select(*keys, "model_id").write.parquet(f"{path}/lookup")
    own = spark.read.parquet(f"{path}/lookup").join(saved.drop(*keys), "model_id")
    score_per_group(trips.where("not trains"), own, keys, FEATURES, "expected_fare", ["model_id"]).write.parquet(f"{path}/quotes")
    return found


def taxi_zone_fare_models(spark: SparkSession, root: str) -> DataFrame:
    """Test errors of a line and of boosted trees for the fares of each pickup zone, and the better one."""
    found = choose_fare_models(priced_trips(taxi_trips(spark, root)), ["pickup_location_id"], work_dir(spark, "taxi_zone_fare_models"))
    return found.select("pickup_location_id", "n_train", "n_test", "line_mae", "trees_mae", "chosen")
