"""A new wind-power model is tested on the latest days and takes over if it is better."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import shift_date
from tessera.operators.features import assemble
from tessera.operators.frame import date_slice
from tessera.operators.metrics import regression_scores
from tessera.operators.models import forest_regressor, most_parts
from tessera.operators.network import NetworkRegressor
from tessera.operators.parallel import run_all
from tessera.operators.tracking import RunStore, new_run_id
from tessera.plans.power_models import complete
from tessera.plans.wind import WEATHER, wind_days
from tessera.session import work_dir

MODEL_NAME = "wind-power"
LABEL = "power"
#: Each version's algorithm, first stage and learner.
VERSIONS = (
    ("network", "Production", lambda: NetworkRegressor(labelCol=LABEL, hidden=100, epochs=100, batchSize=64, seed=42)),
    ("forest", "Staging", lambda: forest_regressor(label=LABEL, trees=300, max_depth=8, max_features="onethird", seed=42)),
)


def promote(store: RunStore, name: str, errors: dict[int, float | None]) -> dict[int, str]:
    """Move the version of lowest error to Production and archive the others; returns their new stages.

    ``errors`` starts with the version that is in Production, which stays where none is better.
    """
    serving = next(iter(errors))
    known = {version: error for version, error in errors.items() if error is not None}
    best = min(known, key=known.get) if serving in known else serving
    for version in errors:
        if version != best:
            store.transition(name, version, "Archived")
    if best != serving:
        store.transition(name, best, "Production")
    return {version: "Production" if version == best else "Archived" for version in errors}


def promote_wind_model(days: DataFrame, store: RunStore, as_of: str, versions=VERSIONS) -> DataFrame:
    """Fit, register, test and promote ``versions``; one row per version.

    The five days after ``as_of`` are then forecast by the version that the log has in Production, in
    the table ``forecast`` of ``store``.
    """
    spark, usable = days.sparkSession, days.where(complete((*WEATHER, LABEL)))
    first, last, ahead = spark.range(1).select(
        *(shift_date(F.lit(as_of), n) for n in (-5, 0, 5))).first()
    train = date_slice(usable, "day", "2014-01-01", "2018-01-01")
    train = train.coalesce(most_parts(train)).persist()
    test = date_slice(usable, "day", first, last).persist()

    def fit(algorithm: str, learner) -> tuple[str, int, float | None]:
        run_id, stage = new_run_id(), learner()
        model = Pipeline(stages=[assemble(WEATHER), stage]).fit(train)
        row = regression_scores(model.transform(test), LABEL, "prediction").first()
        store.log_params(run_id, {p.name: v for p, v in stage.extractParamMap().items()})
        if row["rmse"] is not None:
            store.log_metrics(run_id, {"rmse": row["rmse"]})
        model.write().save(store.model_path(run_id))
        store.finish_run(run_id, "wind_power_promotion", algorithm, None, "FINISHED", store.model_path(run_id))
        return run_id, row["n"], row["rmse"]

    fitted = run_all([lambda a=a, m=m: fit(a, m) for a, _, m in versions], len(versions))
    train.unpersist()
    test.unpersist()
    numbers = []
    for (algorithm, stage, _), (run_id, _, _) in zip(versions, fitted, strict=True):
        numbers.append(store.register(MODEL_NAME, run_id))
        store.describe(MODEL_NAME, numbers[-1], f"{algorithm} on the weather of all farms")
        store.transition(MODEL_NAME, numbers[-1], stage)
    stages = promote(store, MODEL_NAME, {v: rmse for v, (_, _, rmse) in zip(numbers, fitted, strict=True)})

    serving = PipelineModel.load(store.model_for(MODEL_NAME, stage="Production"))
    coming = date_slice(days.where(complete(WEATHER)), "day", last, ahead).where(F.col("day") > F.lit(last).cast("date"))
    serving.transform(coming).select("farm_id", "day", F.col("prediction").alias("expected_power")).write.parquet(store.path("forecast"))
    rows = [(v, algorithm, first, last, n, rmse, stage, stages[v])
            for v, (algorithm, stage, _), (_, n, rmse) in zip(numbers, versions, fitted, strict=True)]
    return spark.createDataFrame(rows, "version int, algorithm string, first_day string, last_day string, n_days long, "
                                       "rmse double, old_stage string, new_stage string")


def wind_model_promotion(spark: SparkSession, root: str, as_of: str = "2019-06-25") -> DataFrame:
    """Errors of the serving and the new wind-power model on the latest days, and which one serves from then on."""
    return promote_wind_model(wind_days(spark, root).distinct(), RunStore(spark, work_dir(spark, "wind_model_promotion")), as_of)
