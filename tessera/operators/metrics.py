"""Model evaluation as DataFrames.

Classification scores all derive from one small aggregate, the confusion
counts ``(label, prediction) -> n``, so a metric costs one pass over the
predictions however many scores are reported.  Curves and areas use the
bucketed running total, so no step puts all predictions in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import join_small, running_total


def _safe_div(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def confusion_counts(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per (label, prediction) pair that occurs, as ``n``."""
    return (df.groupBy(*by, F.col(label).alias("label"), F.col(pred).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def per_class_counts(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per class: ``support`` (true count), ``predicted`` and ``tp``, with precision, recall, f1."""
    actual = confusion.groupBy(*by, F.col("label").alias("cls")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"))
    predicted = confusion.groupBy(*by, F.col("prediction").alias("cls")).agg(
        F.sum("n").alias("predicted"))
    joined = actual.join(predicted, [*by, "cls"], "full_outer").fillna(
        0, subset=["support", "tp", "predicted"])
    precision = _safe_div(F.col("tp"), F.col("predicted"))
    recall = _safe_div(F.col("tp"), F.col("support"))
    return joined.withColumns({
        "precision": precision,
        "recall": recall,
        "f1": _safe_div(2 * F.col("tp"), F.col("support") + F.col("predicted")),
    })


def classification_scores(df: DataFrame, label: str, pred: str, positive: float = 1.0,
                          by: Sequence[str] = ()) -> DataFrame:
    """One row per group: n, accuracy, weighted F1 over label classes, and the
    precision, recall and F1 of the ``positive`` class (0 on empty denominators).

    Weighted F1 weighs each true class's F1 by its share of rows, as MLlib's
    ``MulticlassClassificationEvaluator(metricName="f1")`` does.
    """
    classes = per_class_counts(confusion_counts(df, label, pred, by), by)
    pos = F.col("cls") == F.lit(positive)
    agg = classes.groupBy(*by).agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("__tp_all"),
        F.sum(F.col("support") * F.col("f1")).alias("__wf1"),
        F.max(F.when(pos, F.col("precision"))).alias("precision"),
        F.max(F.when(pos, F.col("recall"))).alias("recall"),
        F.max(F.when(pos, F.col("f1"))).alias("f1"),
    )
    return agg.select(
        *by,
        F.col("n"),
        _safe_div(F.col("__tp_all"), F.col("n")).alias("accuracy"),
        F.coalesce("precision", F.lit(0.0)).alias("precision"),
        F.coalesce("recall", F.lit(0.0)).alias("recall"),
        F.coalesce("f1", F.lit(0.0)).alias("f1"),
        _safe_div(F.col("__wf1"), F.col("n")).alias("weighted_f1"),
    )


def classification_report(df: DataFrame, label: str, pred: str,
                          class_names: Mapping[float, str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted rows.

    Every class of ``class_names`` has a row, with zeros if nobody is in it.
    """
    classes = per_class_counts(confusion_counts(df, label, pred))
    named = df.sparkSession.createDataFrame([(float(k), v) for k, v in class_names.items()], "__cls double, row string")
    per_class = named.join(classes, F.col("__cls") == F.col("cls").cast("double"), "left").fillna(
        0, ["precision", "recall", "f1", "support", "tp"]).select(
        "row", "precision", "recall", "f1", F.col("support").cast("long").alias("support"), "tp")
    totals = per_class.agg(
        F.sum("support").alias("n"), F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    n = F.col("n")

    def row(name, precision, recall, f1):
        return F.struct(F.lit(name).alias("row"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        n.cast("long").alias("support"))

    summary = totals.select(F.inline(F.array(
        row("accuracy", F.lit(None), F.lit(None), _safe_div(F.col("tp"), n)),
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        row("weighted avg", _safe_div(F.col("wp"), n), _safe_div(F.col("wr"), n),
            _safe_div(F.col("wf"), n)),
    )))
    return per_class.drop("tp").unionByName(summary)


def _score_counts(df: DataFrame, label: str, score: str, positive: float,
                  by: Sequence[str] = ()) -> DataFrame:
    """One row per (group, distinct score): positives ``tp`` and negatives ``fp`` holding it."""
    is_pos = F.col(label) == F.lit(positive)
    return df.groupBy(*by, F.col(score).cast("double").alias("threshold")).agg(
        F.sum(F.when(is_pos, 1).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(is_pos, 0).otherwise(1)).cast("long").alias("fp"))


def threshold_curve(df: DataFrame, label: str, score: str, positive: float = 1.0,
                    by: Sequence[str] = ()) -> DataFrame:
    """Per (group and) distinct score t: rows with score >= t predicted positive; tp, fp,
    precision, recall and false-positive rate (0 when a class is empty)."""
    groups = list(by) or ["__all"]
    if not by:
        df = df.withColumn("__all", F.lit(0))
    counts = _score_counts(df, label, score, positive, groups).persist()
    totals = counts.groupBy(*groups).agg(F.sum("tp").alias("__p"), F.sum("fp").alias("__n"))
    cum = running_total(counts, "threshold", ["tp", "fp"], partition_cols=groups, descending=True)
    cum = join_small(cum, totals, groups)
    return cum.select(
        *by, "threshold",
        F.col("cum_tp").cast("long").alias("tp"),
        F.col("cum_fp").cast("long").alias("fp"),
        _safe_div(F.col("cum_tp"), F.col("cum_tp") + F.col("cum_fp")).alias("precision"),
        _safe_div(F.col("cum_tp"), F.col("__p")).alias("recall"),
        _safe_div(F.col("cum_fp"), F.col("__n")).alias("fpr"),
        F.col("tp").alias("step_tp"), F.col("fp").alias("step_fp"),
    )


def curve_areas(df: DataFrame, label: str, score: str, positive: float = 1.0,
                by: Sequence[str] = ()) -> DataFrame:
    """Trapezoid areas under the ROC and precision-recall curves of ``score``.

    ROC runs from (0, 0) through every threshold; PR starts at recall 0 with the
    first point's precision, as ``BinaryClassificationEvaluator(numBins=0)``.
    Each point's predecessor is its cumulative count minus its own counts, so
    the areas are one aggregate over the curve.
    """
    curve = threshold_curve(df, label, score, positive, by)
    tp, fp = F.col("tp"), F.col("fp")
    prev_tp, prev_fp = tp - F.col("step_tp"), fp - F.col("step_fp")
    recall, fpr, prec = F.col("recall"), F.col("fpr"), F.col("precision")
    # recall and fpr are linear in the counts, so the predecessor's values follow
    # from the ratio of counts.
    prev_recall = F.when(tp == 0, F.lit(0.0)).otherwise(recall * prev_tp / tp)
    prev_fpr = F.when(fp == 0, F.lit(0.0)).otherwise(fpr * prev_fp / fp)
    prev_prec = F.when(prev_tp + prev_fp == 0, prec).otherwise(prev_tp / (prev_tp + prev_fp))
    return curve.groupBy(*by).agg(
        F.sum((fpr - prev_fpr) * (recall + prev_recall) / 2).alias("roc_auc"),
        F.sum((recall - prev_recall) * (prec + prev_prec) / 2).alias("pr_auc"),
    )


def regression_scores(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """n, mse, rmse and r2 = 1 - mse / population variance of the label (may be negative)."""
    err = F.pow(F.col(label) - F.col(pred), 2)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err).alias("mse"),
        F.var_pop(label).alias("__var"))
    return agg.select(
        *by, "n", "mse", F.sqrt("mse").alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("mse"), F.col("__var"))).alias("r2"))


def silhouette(df: DataFrame, features: str, cluster: str) -> float:
    """Mean silhouette under squared Euclidean distance (MLlib's distributed evaluator)."""
    from pyspark.ml.evaluation import ClusteringEvaluator

    return ClusteringEvaluator(featuresCol=features, predictionCol=cluster,
                               distanceMeasure="squaredEuclidean").evaluate(df)
