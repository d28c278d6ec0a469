"""Wind-power models over time: monthly backtests per farm and a network's losses per epoch."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.features import assemble
from tessera.operators.frame import date_slice, distinct_by_key
from tessera.operators.linear import Moments, moment_sums
from tessera.operators.network import NetworkRegressor
from tessera.operators.ordering import running_total
from tessera.operators.tracking import RunStore, new_run_id
from tessera.plans.power_models import complete
from tessera.plans.wind import WEATHER, wind_days
from tessera.session import work_dir

LABEL = "power"


def backtest_months(months: pd.DataFrame) -> pd.DataFrame:
    """Errors per month of least squares fitted on all earlier months, from monthly moments of one farm."""
    d, rows, past = len(WEATHER), [], None
    for row in months.sort_values("month").to_dict("records"):
        now = Moments.from_row(row, d)
        rmse = None
        if past is not None and past.n > d:
            spread = np.sqrt(np.diag(past.comoment)[:d])
            scaled = past.comoment[:d, :d] / np.outer(spread, spread) if spread.all() else np.zeros((d, d))
            if np.linalg.matrix_rank(scaled, tol=1e-10, hermitian=True) == d:
                weights = np.linalg.solve(scaled, past.comoment[:d, d] / spread) / spread
                bias = now.mean[d] - past.mean[d] - (now.mean[:d] - past.mean[:d]) @ weights
                errors = np.append(-weights, 1.0)
                rmse = float(np.sqrt(max(errors @ now.comoment @ errors / now.n, 0) + bias**2))
        rows.append((row["farm_id"], row["month"], int(past.n) if past else 0, int(now.n), rmse))
        past = now if past is None else past + now
    return pd.DataFrame(rows, columns=["farm_id", "month", "n_train", "n_test", "rmse"]).astype({"rmse": float})


def wind_monthly_backtest(spark: SparkSession, root: str, first_month: str = "2018-01-01") -> DataFrame:
    """Error per farm and month of a model retrained on all earlier days, and of the previous day's power.

    One aggregate reduces the days to moments per farm and month; fits and errors need nothing else.
    """
    days = distinct_by_key(wind_days(spark, root), ["farm_id", "day"]).withColumn("month", F.trunc("day", "month"))
    usable = days.where(complete((*WEATHER, LABEL)))
    moments = moment_sums(usable, WEATHER, LABEL, by=["farm_id", "month"])
    fitted = moments.groupBy("farm_id").applyInPandas(
        backtest_months, "farm_id long, month date, n_train long, n_test long, rmse double")
    before = days.where(complete((LABEL,))).select("farm_id", F.date_add("day", 1).alias("day"), F.col(LABEL).alias("last"))
    baseline = (usable.join(before, ["farm_id", "day"]).groupBy("farm_id", "month")
                .agg(F.sqrt(F.avg((F.col(LABEL) - F.col("last")) ** 2)).alias("baseline_rmse")))
    return (fitted.where(F.col("month") >= F.lit(first_month).cast("date")).join(baseline, ["farm_id", "month"], "left")
            .select("farm_id", "month", "n_train", "n_test", F.nanvl("rmse", F.lit(None).cast("double")).alias("rmse"),
                    "baseline_rmse"))


def mark_latest(days: DataFrame, share: float = 0.2) -> DataFrame:
    """Add ``validates``: true for the last ``share`` of rows by day, then farm; one row per both."""
    per_day = days.groupBy("day").agg(F.count("*").alias("n"))
    totals = running_total(per_day, "day", ["n"]).select("day", (F.col("cum_n") - F.col("n")).alias("before"))
    first = int(days.count() * (1 - share) + 1e-9)
    place = F.col("before") + F.row_number().over(Window.partitionBy("day").orderBy("farm_id"))
    return days.join(totals, "day").withColumn("validates", place > first).drop("before")


def wind_network_training(spark: SparkSession, root: str, epochs: int = 100) -> DataFrame:
    """Training and validation loss of the wind-power network after each epoch, recorded under a run."""
    days = date_slice(distinct_by_key(wind_days(spark, root), ["farm_id", "day"]), "day", "2014-01-01", "2018-01-01")
    marked = mark_latest(days.where(complete((*WEATHER, LABEL))))
    network = NetworkRegressor(labelCol=LABEL, validationCol="validates", hidden=100, epochs=epochs, batchSize=64, seed=42)
    model = Pipeline(stages=[assemble(WEATHER), network]).fit(marked)
    store, run_id = RunStore(spark, work_dir(spark, "wind_network_training")), new_run_id()
    losses, checks = model.stages[-1].loss_history(), model.stages[-1].validation_history()
    store.log_metric_series(run_id, "loss", losses)
    store.log_metric_series(run_id, "val_loss", checks)
    model.write().save(store.model_path(run_id))
    store.finish_run(run_id, "wind_power", "network", None, "FINISHED", store.model_path(run_id))
    return spark.createDataFrame([(i + 1, *pair) for i, pair in enumerate(zip(losses, checks, strict=True))],
                                 "epoch int, loss double, val_loss double")
