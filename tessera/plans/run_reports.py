"""Reports over the logged metrics of tracked training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.tracking_reports import best_run, latest_metrics, loss_curves, parent_rollup
from tessera.sources import load

_LATEST_SQL = """
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, key
                                     ORDER BY step DESC, logged_at DESC, value DESC) AS rn,
               count(*) OVER (PARTITION BY run_id, key) AS n_logged
        FROM (SELECT DISTINCT * FROM run_metrics)) WHERE rn = 1)"""

RUN_LATEST_METRICS_SQL = f"""
WITH {_LATEST_SQL}
SELECT run_id, experiment, key, step, value, n_logged FROM latest
"""

PARENT_RUN_ROLLUP_SQL = f"""
WITH {_LATEST_SQL},
c AS (SELECT * FROM latest WHERE parent_run_id IS NOT NULL
      AND key IN ('mse', 'rmse', 'r2', 'accuracy', 'f1', 'areaUnderROC')),
ok AS (SELECT *, row_number() OVER (PARTITION BY parent_run_id, key ORDER BY
          CASE WHEN key IN ('mse', 'rmse') THEN value ELSE -value END, run_id) AS best_rn
       FROM c WHERE NOT isnan(value))
SELECT k.parent_run_id, k.key, count(ok.value) AS n_children, min(ok.value) AS min_value,
       max(ok.value) AS max_value, avg(ok.value) AS mean_value,
       max(ok.run_id) FILTER (WHERE ok.best_rn = 1) AS best_run_id
FROM (SELECT DISTINCT parent_run_id, key FROM c) k
LEFT JOIN ok ON ok.parent_run_id = k.parent_run_id AND ok.key = k.key
GROUP BY k.parent_run_id, k.key
"""

BEST_RUN_PER_EXPERIMENT_SQL = f"""
WITH {_LATEST_SQL},
m AS (SELECT experiment, CASE WHEN bool_or(key = 'rmse') THEN 'rmse' ELSE 'accuracy' END AS metric
      FROM latest WHERE key IN ('rmse', 'accuracy') GROUP BY experiment),
ok AS (SELECT l.experiment, l.key, l.run_id, l.value,
              row_number() OVER (PARTITION BY l.experiment ORDER BY
                 CASE WHEN l.key = 'rmse' THEN l.value ELSE -l.value END, l.run_id) AS rn
       FROM latest l JOIN m ON l.experiment = m.experiment AND l.key = m.metric
       WHERE NOT isnan(l.value))
SELECT m.experiment, m.metric, max(ok.run_id) FILTER (WHERE rn = 1) AS run_id,
       max(ok.value) FILTER (WHERE rn = 1) AS value, count(ok.value) AS n_runs
FROM m LEFT JOIN ok ON ok.experiment = m.experiment GROUP BY m.experiment, m.metric
"""

NETWORK_LOSS_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_metrics WHERE key IN ('loss', 'val_loss')),
s AS (SELECT run_id, key, step, value FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, key, step ORDER BY logged_at DESC, value DESC) AS rn
        FROM d) WHERE rn = 1),
l AS (SELECT run_id, count(DISTINCT step) AS n_epochs, arg_min(value, step) AS first_loss,
             arg_max(value, step) AS last_loss FROM s WHERE key = 'loss' GROUP BY run_id),
v AS (SELECT run_id, step, value FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY value, step) AS rn
        FROM s WHERE key = 'val_loss' AND NOT isnan(value)) WHERE rn = 1)
SELECT l.run_id, l.n_epochs, l.first_loss, l.last_loss, v.step AS best_val_step, v.value AS best_val_loss
FROM l LEFT JOIN v USING (run_id)
"""


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "run_metrics")


def run_latest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Each run's latest value of every metric key it logged."""
    return latest_metrics(run_metrics(spark, root)).select(
        "run_id", "experiment", "key", "step", "value", "n_logged")


def parent_run_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Children's final metrics rolled up to their parent run."""
    return parent_rollup(run_metrics(spark, root))


def best_run_per_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Each experiment's best run by lowest rmse, or highest accuracy without rmse."""
    return best_run(run_metrics(spark, root))


def network_loss_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per network training run: epochs, first and last loss, best validation epoch."""
    return loss_curves(run_metrics(spark, root))
