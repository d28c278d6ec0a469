"""Evaluation of a fixed churn rule: confusion counts, scores, report, curve and areas.

The rule predicts attrition for customers with fewer than 50 transactions; the
score for curves is the negated transaction count.  No model is fitted, so
these jobs isolate the metric operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.metrics import (
    classification_report,
    classification_scores,
    confusion_counts,
    curve_areas,
    threshold_curve,
)
from tessera.plans.churn import NEGATIVE_CLASS, POSITIVE_CLASS, customers, with_label

_RULED_SQL = """
ruled AS (
    SELECT CASE WHEN attrition_flag = 'Attrited Customer' THEN 1.0 ELSE 0.0 END AS label,
           CASE WHEN total_trans_ct < 50 THEN 1.0 ELSE 0.0 END AS prediction,
           -total_trans_ct::DOUBLE AS score
    FROM (SELECT DISTINCT * FROM card_holders))"""

CHURN_RULE_CONFUSION_SQL = f"""
WITH {_RULED_SQL}
SELECT label, prediction, count(*) AS n FROM ruled GROUP BY label, prediction
"""

_CLASS_STATS_SQL = f"""
WITH {_RULED_SQL},
classes AS (SELECT 0.0 AS cls UNION ALL SELECT 1.0),
stats AS (
    SELECT cls,
           (SELECT count(*) FROM ruled WHERE label = cls) AS support,
           (SELECT count(*) FROM ruled WHERE prediction = cls) AS predicted,
           (SELECT count(*) FROM ruled WHERE label = cls AND prediction = cls) AS tp
    FROM classes),
per_class AS (
    SELECT cls, support,
           CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
           CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
           CASE WHEN support + predicted = 0 THEN 0.0 ELSE 2.0 * tp / (support + predicted) END AS f1,
           tp
    FROM stats)"""

CHURN_RULE_SCORES_SQL = _CLASS_STATS_SQL + """
SELECT sum(support) AS n, sum(tp) / sum(support) AS accuracy,
       max(precision) FILTER (WHERE cls = 1.0) AS precision,
       max(recall) FILTER (WHERE cls = 1.0) AS recall,
       max(f1) FILTER (WHERE cls = 1.0) AS f1,
       sum(support * f1) / sum(support) AS weighted_f1
FROM per_class
"""

CHURN_RULE_REPORT_SQL = _CLASS_STATS_SQL + """,
shown AS (SELECT * FROM per_class WHERE support > 0)
SELECT CASE WHEN cls = 1.0 THEN 'Attrited Customer' ELSE 'Existing Customer' END AS row,
       precision, recall, f1, support FROM shown
UNION ALL SELECT 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support) FROM shown
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM shown
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support),
                 sum(recall * support) / sum(support), sum(f1 * support) / sum(support),
                 sum(support) FROM shown
"""


def _curve_sql(score: str) -> str:
    return f"""
    g_{score} AS (SELECT {score} AS t, sum(label) AS tp, sum(1 - label) AS fp FROM ruled GROUP BY {score}),
    tot_{score} AS (SELECT sum(tp) AS p, sum(fp) AS n FROM g_{score}),
    c_{score} AS (
        SELECT t, tp, fp, sum(tp) OVER (ORDER BY t DESC) AS ctp, sum(fp) OVER (ORDER BY t DESC) AS cfp
        FROM g_{score}),
    a_{score} AS (
        SELECT sum((cfp / n - (cfp - fp) / n) * (ctp / p + (ctp - tp) / p) / 2) AS roc,
               sum((ctp / p - (ctp - tp) / p)
                   * (ctp / (ctp + cfp)
                      + CASE WHEN ctp - tp + cfp - fp = 0 THEN ctp / (ctp + cfp)
                             ELSE (ctp - tp) / (ctp - tp + cfp - fp) END) / 2) AS pr
        FROM c_{score}, tot_{score})"""


CHURN_RULE_AUC_SQL = f"""
WITH {_RULED_SQL}, {_curve_sql('score')}, {_curve_sql('prediction')}
SELECT a_score.roc AS roc_auc_score, a_score.pr AS pr_auc_score,
       a_prediction.roc AS roc_auc_prediction, a_prediction.pr AS pr_auc_prediction
FROM a_score, a_prediction
"""

CHURN_RULE_THRESHOLD_CURVE_SQL = f"""
WITH {_RULED_SQL},
g AS (SELECT score AS t, sum(label) AS tp, sum(1 - label) AS fp FROM ruled GROUP BY score),
tot AS (SELECT sum(tp) AS p, sum(fp) AS n FROM g),
c AS (SELECT t, sum(tp) OVER (ORDER BY t DESC) AS ctp, sum(fp) OVER (ORDER BY t DESC) AS cfp FROM g)
SELECT t AS threshold, ctp::BIGINT AS tp, cfp::BIGINT AS fp, ctp / (ctp + cfp) AS precision,
       CASE WHEN p = 0 THEN 0.0 ELSE ctp / p END AS recall,
       CASE WHEN n = 0 THEN 0.0 ELSE cfp / n END AS fpr
FROM c, tot
"""


def ruled_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers with ``label``, the rule's ``prediction`` and the curve ``score``."""
    df = with_label(customers(spark, root))
    return df.select(
        "label",
        F.when(F.col("total_trans_ct") < 50, 1.0).otherwise(0.0).alias("prediction"),
        (-F.col("total_trans_ct")).cast("double").alias("score"))


def churn_rule_confusion(spark: SparkSession, root: str) -> DataFrame:
    return confusion_counts(ruled_customers(spark, root), "label", "prediction")


def churn_rule_scores(spark: SparkSession, root: str) -> DataFrame:
    return classification_scores(ruled_customers(spark, root), "label", "prediction", 1.0)


def churn_rule_report(spark: SparkSession, root: str) -> DataFrame:
    return classification_report(ruled_customers(spark, root), "label", "prediction",
                                 {0.0: NEGATIVE_CLASS, 1.0: POSITIVE_CLASS})


def churn_rule_threshold_curve(spark: SparkSession, root: str) -> DataFrame:
    curve = threshold_curve(ruled_customers(spark, root), "label", "score")
    return curve.select("threshold", "tp", "fp", "precision", "recall", "fpr")


def churn_rule_auc(spark: SparkSession, root: str) -> DataFrame:
    df = ruled_customers(spark, root).persist()
    by_score = curve_areas(df, "label", "score").first()
    by_prediction = curve_areas(df, "label", "prediction").first()
    df.unpersist()
    return spark.createDataFrame(
        [(by_score["roc_auc"], by_score["pr_auc"], by_prediction["roc_auc"], by_prediction["pr_auc"])],
        "roc_auc_score double, pr_auc_score double, roc_auc_prediction double, pr_auc_prediction double")
