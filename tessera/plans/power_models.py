"""One voltage model per calendar year of meter readings, recorded and used for scoring.

All years are fitted in the same passes, and every reading finds its own year's model in one scan:
a year of readings from few meters is a very large group, which no single task has to hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.grouped import fit_per_group, known, score_per_group
from tessera.operators.metrics import regression_scores
from tessera.operators.tracking import RunStore, new_run_id
from tessera.plans.power import readings
from tessera.session import cut_lineage, work_dir

LABEL = "Voltage"
FEATURES = ("Global_active_power", "Global_reactive_power", "Global_intensity",
            "Sub_metering_1", "Sub_metering_2", "Sub_metering_3", "Year")
SETTINGS = {"rounds": 300, "rate": 0.2, "bins": 32}


def complete(features) -> F.Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() & ~F.isnan(c) for c in features])


def with_year(df: DataFrame) -> DataFrame:
    """Readings with the calendar year of ``Datetime``, which has no time zone."""
    return df.withColumn("Year", F.year("Datetime").cast("int"))


def fit_per_year(df: DataFrame, store: RunStore, experiment: str = "voltage_per_year") -> DataFrame:
    """Fit and record boosted trees for every year; returns the (Year, run_id) lookup.

    A year without a labelled, complete reading gets no model.  Each run's model is a table in its
    own folder below ``store``'s models.
    """
    spark, rows = df.sparkSession, with_year(df)
    models = cut_lineage(fit_per_group(rows, ["Year"], FEATURES, LABEL, "trees", **SETTINGS))
    runs = {r["Year"]: new_run_id() for r in models.select("Year").orderBy("Year").collect()}
    lookup = spark.createDataFrame(list(runs.items()), "Year int, run_id string")
    models.join(F.broadcast(lookup), "Year").write.partitionBy("run_id").parquet(store.path("models"))
    trained = score_per_group(rows.where(known([*FEATURES, LABEL])), models, ["Year"], FEATURES)
    for row in regression_scores(trained, LABEL, "prediction", by=["Year"]).collect():
        run_id = runs[row["Year"]]
        store.log_params(run_id, {"year": row["Year"], **SETTINGS})
        store.log_metrics(run_id, {name: row[name] for name in ("rmse", "mse", "r2")})
        store.finish_run(run_id, experiment, f"year {row['Year']}", None, "FINISHED", f"{store.path('models')}/run_id={run_id}")
    return lookup


def load_year_models(lookup: DataFrame, store: RunStore) -> DataFrame:
    """The saved model of every year in a (Year, run_id) lookup."""
    return lookup.join(lookup.sparkSession.read.parquet(store.path("models")).drop("Year"), "run_id")


def score_with_models(df: DataFrame, models: DataFrame) -> DataFrame:
    """Every reading with its year's run id and prediction (null without complete features)."""
    return score_per_group(with_year(df), models, ["Year"], FEATURES, "Prediction", carry=["run_id"])


def power_models_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Readings scored by their own year's boosted trees, with that model's run id."""
    df = readings(spark, root)
    store = RunStore(spark, work_dir(spark, "power_models_per_year"))
    fit_per_year(df, store).write.parquet(store.path("year_models"))
    lookup = spark.read.parquet(store.path("year_models"))
    return score_with_models(df, load_year_models(lookup, store)).select(*df.columns, "Year", "run_id", "Prediction")
