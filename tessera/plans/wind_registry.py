"""Daily wind-power forecasting with versioned models chosen by registry stage.

Two versions are trained on 2014-2017 and validated on 2018: a one-hidden-layer
network and a 100-tree forest.  Both are recorded as runs, registered in a
model log seeded from the existing registry log, and moved to Production and
Staging.  The forecast resolves each stage to its model through the log and
scores each farm's days around the as-of date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.features import assemble
from tessera.operators.frame import date_slice, distinct_by_key
from tessera.operators.metrics import regression_scores
from tessera.operators.models import forest_regressor, most_parts
from tessera.operators.network import NetworkRegressor
from tessera.operators.parallel import run_all
from tessera.operators.tracking import RunStore, new_run_id
from tessera.plans.power_models import complete
from tessera.plans.wind import WEATHER, wind_days
from tessera.session import work_dir
from tessera.sources import load

MODEL_NAME = "wind-power-forecast"
LABEL = "power"


def forecast_by_stage(days: DataFrame, store: RunStore, name: str, stages, as_of: str,
                      window: int = 5) -> DataFrame:
    """Per farm, stage and day within ``as_of +- window``: predicted and actual power.

    Days that lack a weather value stay, without a prediction.
    """
    as_of_date = dt.date.fromisoformat(as_of)
    lo, hi = as_of_date - dt.timedelta(days=window), as_of_date + dt.timedelta(days=window)
    near = days.filter(F.col("day").between(F.lit(lo), F.lit(hi)))
    parts = []
    for stage in stages:
        model = PipelineModel.load(store.model_for(name, stage=stage))
        model.stages[0].setHandleInvalid("keep")
        scored = model.transform(near).withColumn("stage", F.lit(stage))
        parts.append(scored.select("farm_id", "day", "stage", F.when(complete(WEATHER), F.col("prediction")).alias("predicted"),
                                   F.when(F.col("day") <= F.lit(as_of_date), F.col(LABEL)).alias("actual")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def wind_power_registry_forecast(spark: SparkSession, root: str, as_of: str = "2019-06-25") -> DataFrame:
    """Train two versions, register them in Production and Staging, forecast per stage."""
    days = distinct_by_key(wind_days(spark, root), ["farm_id", "day"])
    usable = days.filter(complete((*WEATHER, LABEL)))
    train = date_slice(usable, "day", "2014-01-01", "2018-01-01")
    train = train.coalesce(most_parts(train)).persist()
    valid = date_slice(usable, "day", "2018-01-01", "2019-01-01").persist()
    store = RunStore(spark, work_dir(spark, "wind_power_registry_forecast"))
    store.seed_model_log(load(spark, root, "registry_log"))
    candidates = {
        "network": (NetworkRegressor(labelCol=LABEL, hidden=100, epochs=100, batchSize=64, seed=42),
                    {"hidden_units": 100, "epochs": 100, "batch_size": 64}),
        "forest": (forest_regressor(label=LABEL, trees=100, max_depth=8, max_features="onethird", seed=42),
                   {"num_trees": 100, "max_depth": 8}),
    }

    def fit(kind):
        learner, params = candidates[kind]
        run_id = new_run_id()
        model = Pipeline(stages=[assemble(WEATHER), learner]).fit(train)
        row = regression_scores(model.transform(valid), LABEL, "prediction").first()
        store.log_params(run_id, params)
        store.log_metrics(run_id, {"mse": row["mse"], "rmse": row["rmse"], "r2": row["r2"]})
        history = model.stages[-1].loss_history() if kind == "network" else []
        if history:
            store.log_metric_series(run_id, "loss", history)
        model.write().save(store.model_path(run_id))
        store.finish_run(run_id, "wind_power", kind, None, "FINISHED", store.model_path(run_id))
        return run_id

    runs = dict(zip(candidates, run_all([lambda k=k: fit(k) for k in candidates], 2)))
    for kind, stage in (("network", "Production"), ("forest", "Staging")):
        version = store.register(MODEL_NAME, runs[kind])
        store.transition(MODEL_NAME, version, stage)
    return forecast_by_stage(days, store, MODEL_NAME, ["Production", "Staging"], as_of)
