"""Tracked training runs and a model registry kept as plain append-only tables.

Layout below a root folder chosen by the caller (a shared path):

* ``runs``      run_id, experiment, run_name, parent_run_id, status, model_path
* ``params``    run_id, key, value
* ``metrics``   run_id, key, step, value, logged_at
* ``model_log`` seq, event_time, name, version, action, stage, description, run_id
* ``models/<run_id>`` each run's saved model

The ``runs`` row is written last, so readers that join on ``runs`` ignore a
run that stopped half-way.  Nothing here is written from inside a task: all
writes are driver-side appends of tiny frames.  Appends assume one writer per
root (Parquet appends are not transactional).
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.registry import current_versions

RUNS_SCHEMA = ("run_id string, experiment string, run_name string, parent_run_id string, "
               "status string, model_path string")
PARAMS_SCHEMA = "run_id string, key string, value string"
METRICS_SCHEMA = "run_id string, key string, step int, value double, logged_at timestamp"
MODEL_LOG_SCHEMA = ("seq long, event_time timestamp, name string, version int, action string, "
                    "stage string, description string, run_id string")


def new_run_id() -> str:
    return uuid.uuid4().hex


class RunStore:
    """Append-only run, parameter, metric and model-log tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        # Fits run concurrently; appends to one folder must not overlap.
        self._lock = threading.Lock()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def model_path(self, run_id: str) -> str:
        return f"{self.root}/models/{run_id}"

    def _append(self, table: str, rows: list[tuple], schema: str) -> None:
        if rows:
            with self._lock:
                self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
                    self.path(table))

    def log_params(self, run_id: str, params: Mapping[str, object]) -> None:
        self._append("params", [(run_id, k, str(v)) for k, v in params.items()], PARAMS_SCHEMA)

    def log_metrics(self, run_id: str, metrics: Mapping[str, float], step: int = 0) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self._append("metrics", [(run_id, k, step, float(v), now) for k, v in metrics.items()],
                     METRICS_SCHEMA)

    def log_metric_series(self, run_id: str, key: str, values: list[float]) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self._append("metrics", [(run_id, key, i, float(v), now) for i, v in enumerate(values)],
                     METRICS_SCHEMA)

    def finish_run(self, run_id: str, experiment: str, run_name: str | None = None,
                   parent_run_id: str | None = None, status: str = "FINISHED",
                   model_path: str | None = None) -> None:
        self._append("runs", [(run_id, experiment, run_name, parent_run_id, status, model_path)],
                     RUNS_SCHEMA)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    # -- registry -------------------------------------------------------------------------

    def seed_model_log(self, log: DataFrame) -> None:
        """Start this root's model log from an existing log (same columns)."""
        cols = [c.split()[0] for c in MODEL_LOG_SCHEMA.split(", ")]
        log.select(*cols).write.mode("append").parquet(self.path("model_log"))

    def _logged(self) -> DataFrame | None:
        """The model log, or None before its first action."""
        try:
            return self.table("model_log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _next_seq(self) -> int:
        log = self._logged()
        return int((log.agg(F.max("seq")).first()[0] if log else None) or 0) + 1

    def _next_version(self, name: str) -> int:
        log = self._logged()
        return int((log.filter(F.col("name") == name).agg(F.max("version")).first()[0] if log else None) or 0) + 1

    def register(self, name: str, run_id: str, stage: str = "None") -> int:
        """Append a ``register`` action for a new version of ``name``; returns the version.
        Call from one thread: the next seq and version are read from the log."""
        version = self._next_version(name)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self._append("model_log", [(self._next_seq(), now, name, version, "register", stage, None, run_id)],
                     MODEL_LOG_SCHEMA)
        return version

    def describe(self, name: str, version: int, description: str) -> None:
        """Append a ``describe`` action for a version."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self._append("model_log", [(self._next_seq(), now, name, version, "describe", None, description, None)],
                     MODEL_LOG_SCHEMA)

    def transition(self, name: str, version: int, stage: str) -> None:
        """Append a ``transition`` of a version to ``stage``."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self._append("model_log", [(self._next_seq(), now, name, version, "transition", stage, None, None)],
                     MODEL_LOG_SCHEMA)

    def model_for(self, name: str, version: int | None = None, stage: str | None = None) -> str:
        """Saved-model path of a version, chosen by number or as the latest in a stage."""
        state = current_versions(self.table("model_log")).filter(F.col("name") == name)
        if version is not None:
            state = state.filter(F.col("version") == version)
        if stage is not None:
            state = state.filter((F.lower("stage") == stage.lower()) & F.col("is_latest_in_stage"))
        row = state.orderBy(F.col("version").desc()).first()
        if row is None:
            raise LookupError(f"no live version of {name!r} for version={version} stage={stage}")
        runs = self.table("runs").filter(F.col("run_id") == row["run_id"]).first()
        return runs["model_path"] if runs and runs["model_path"] else self.model_path(row["run_id"])
