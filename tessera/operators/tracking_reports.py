"""Reports over a table of logged run metrics ``(run_id, parent_run_id, experiment,
run_name, key, step, value, logged_at)``.

Every report is a grouped aggregate: "the latest value" is the maximum of a
struct ordered by (step, logged_at, value), which Spark combines map-side, so a
run that logged millions of values never needs its rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINAL_KEYS = ("mse", "rmse", "r2", "accuracy", "f1", "areaUnderROC")
LOWER_IS_BETTER = ("mse", "rmse", "loss", "val_loss")


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """Per (run_id, key): the row with the highest step, then latest logged_at, then
    greatest value (NaN greatest), and ``n_logged`` distinct rows."""
    distinct = metrics.dropDuplicates()
    chosen = F.max(F.struct("step", "logged_at", "value", "experiment", "parent_run_id", "run_name"))
    agg = distinct.groupBy("run_id", "key").agg(chosen.alias("__c"), F.count(F.lit(1)).alias("n_logged"))
    return agg.select("run_id", F.col("__c.experiment").alias("experiment"), "key",
                      F.col("__c.step").alias("step"), F.col("__c.value").alias("value"),
                      "n_logged", F.col("__c.parent_run_id").alias("parent_run_id"),
                      F.col("__c.run_name").alias("run_name"))


def parent_rollup(metrics: DataFrame, keys: Sequence[str] = FINAL_KEYS) -> DataFrame:
    """Per (parent, key): children with a non-NaN final value, min, max, mean and best child."""
    latest = latest_metrics(metrics).filter(
        F.col("parent_run_id").isNotNull() & F.col("key").isin(*keys))
    ok = ~F.isnan("value")
    lower = F.col("key").isin(*LOWER_IS_BETTER)
    rank_value = F.when(lower, F.col("value")).otherwise(-F.col("value"))
    agg = latest.groupBy("parent_run_id", "key").agg(
        F.count(F.when(ok, 1)).alias("n_children"),
        F.min(F.when(ok, F.col("value"))).alias("min_value"),
        F.max(F.when(ok, F.col("value"))).alias("max_value"),
        F.avg(F.when(ok, F.col("value"))).alias("mean_value"),
        F.min(F.when(ok, F.struct(rank_value.alias("v"), F.col("run_id").alias("r")))).alias("__best"))
    return agg.select("parent_run_id", "key", "n_children", "min_value", "max_value", "mean_value",
                      F.col("__best.r").alias("best_run_id"))


def best_run(metrics: DataFrame, preferred: Sequence[tuple[str, bool]] = (("rmse", True), ("accuracy", False))) -> DataFrame:
    """Per experiment: its main metric (the first of ``preferred`` that any run logged),
    the best run by it (ties to the smallest run_id), its value and the runs compared."""
    latest = latest_metrics(metrics).filter(F.col("key").isin(*[k for k, _ in preferred]))
    priority = F.create_map(*[x for i, (k, _) in enumerate(preferred) for x in (F.lit(k), F.lit(i))])
    chosen = latest.groupBy("experiment").agg(F.min(priority[F.col("key")]).alias("__p"))
    rows = latest.join(chosen, "experiment").filter(priority[F.col("key")] == F.col("__p"))
    ok = ~F.isnan("value")
    lower = F.create_map(*[x for k, low in preferred for x in (F.lit(k), F.lit(low))])[F.col("key")]
    rank_value = F.when(lower, F.col("value")).otherwise(-F.col("value"))
    agg = rows.groupBy("experiment", "key").agg(
        F.min(F.when(ok, F.struct(rank_value.alias("v"), F.col("run_id").alias("r"),
                                  F.col("value").alias("value")))).alias("__best"),
        F.count(F.when(ok, 1)).alias("n_runs"))
    return agg.select("experiment", F.col("key").alias("metric"), F.col("__best.r").alias("run_id"),
                      F.col("__best.value").alias("value"), "n_runs")


def loss_curves(metrics: DataFrame, loss: str = "loss", val_loss: str = "val_loss") -> DataFrame:
    """Per run that logged ``loss``: epochs, first and last loss, and the epoch with the
    lowest validation loss (ties to the earliest)."""
    per_step = (metrics.dropDuplicates().filter(F.col("key").isin(loss, val_loss))
                .groupBy("run_id", "key", "step")
                .agg(F.max(F.struct("logged_at", "value")).getField("value").alias("value")))
    curve = per_step.filter(F.col("key") == loss).groupBy("run_id").agg(
        F.countDistinct("step").alias("n_epochs"),
        F.min(F.struct("step", "value")).getField("value").alias("first_loss"),
        F.max(F.struct("step", "value")).getField("value").alias("last_loss"))
    best = (per_step.filter((F.col("key") == val_loss) & ~F.isnan("value")).groupBy("run_id")
            .agg(F.min(F.struct("value", "step")).alias("__b")))
    return curve.join(best, "run_id", "left").select(
        "run_id", "n_epochs", "first_loss", "last_loss",
        F.col("__b.step").alias("best_val_step"), F.col("__b.value").alias("best_val_loss"))
