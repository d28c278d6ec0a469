"""Boosted decision stumps fitted with one histogram aggregate per round.

Candidate thresholds per feature are approximate quantiles, and every row's bin per feature is
computed once and persisted.  In each round a task works out its rows' weights from the earlier
stumps, ``w = exp(sum_j alpha_j * missed_j)``, and sums them per feature, bin and class with NumPy.
Only these sums are shuffled.  The driver picks the split with the lowest weighted Gini impurity (a
depth-one tree); the stump's weighted error follows from the same totals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Stump:
    feature: str
    threshold: float
    left: float  # class predicted when feature < threshold
    right: float

    def predict(self) -> Column:
        return F.when(F.col(self.feature) < F.lit(self.threshold), F.lit(self.left)).otherwise(
            F.lit(self.right))


def _gini(pos: np.ndarray, neg: np.ndarray) -> np.ndarray:
    tot = pos + neg
    with np.errstate(divide="ignore", invalid="ignore"):
        p = np.where(tot > 0, pos / tot, 0.0)
    return tot * 2 * p * (1 - p)


def candidate_thresholds(df: DataFrame, features: Sequence[str], bins: int = 32) -> dict[str, list[float]]:
    """Up to ``bins - 1`` distinct approximate-quantile thresholds per feature (one pass)."""
    probs = [i / bins for i in range(1, bins)]
    qs = df.approxQuantile(list(features), probs, 1.0 / (4 * bins))
    return {f: sorted(set(q)) for f, q in zip(features, qs)}


def bin_features(df: DataFrame, features: Sequence[str], thresholds: dict[str, list[float]],
                 label: str = "label") -> DataFrame:
    """``df`` plus ``__bin_<i>`` per feature: bin j holds thresholds[j-1] <= x < thresholds[j]
    (MLlib ``Bucketizer``, a binary search per value)."""
    from pyspark.ml.feature import Bucketizer

    splits = [[-math.inf, *thresholds[f], math.inf] for f in features]
    bucketizer = Bucketizer(splitsArray=splits, inputCols=list(features),
                            outputCols=[f"__bin_{i}" for i in range(len(features))], handleInvalid="keep")
    return bucketizer.transform(df)


def class_histogram(binned: DataFrame, features: Sequence[str], thresholds: dict[str, list[float]],
                    members: Sequence[tuple[Stump, float]], label: str = "label", weight: str | None = None) -> np.ndarray:
    """Weights of the rows per feature, bin and class (0, then 1), after boosting by ``members``.

    Rows start with the weight in column ``weight``, or else with 1.
    """
    sizes = [len(thresholds[f]) + 1 for f in features]
    width = max(sizes)
    # In bins: a stump says ``left`` up to its threshold's place among the candidates.
    rules = [(features.index(s.feature), thresholds[s.feature].index(s.threshold) if s.threshold in thresholds[s.feature] else width,
              s.left, s.right, alpha) for s, alpha in members]

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(sizes), width * 2))
        for batch in batches:
            positive = batch.column(len(sizes)).to_numpy(zero_copy_only=False) == 1.0
            bins = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(len(sizes))]
            boost = np.zeros(len(positive))
            for i, place, left, right, alpha in rules:
                boost += alpha * (np.where(bins[i] <= place, left, right) != positive)
            weights = np.exp(boost) * batch.column(len(sizes) + 1).to_numpy(zero_copy_only=False)
            for i, own in enumerate(bins):
                sums[i] += np.bincount(np.minimum(own, width - 1) * 2 + positive, weights * (own < sizes[i]), width * 2)
        yield pa.RecordBatch.from_arrays([pa.array(range(sums.size), pa.int32()), pa.array(sums.ravel())], ["cell", "weight"])

    columns = [F.coalesce(F.col(f"__bin_{i}").cast("int"), F.lit(width)) for i in range(len(sizes))]
    summed = binned.select(*(c.alias(f"b{i}") for i, c in enumerate(columns)), label,
                           (F.col(weight) if weight else F.lit(1.0)).alias("w")).mapInArrow(total, "cell int, weight double")
    out = np.zeros(len(sizes) * width * 2)
    for cell, weight in summed.groupBy("cell").agg(F.sum("weight")).collect():
        out[cell] = weight
    return out.reshape(len(sizes), width, 2)


def fit_stump(histogram: np.ndarray, features: Sequence[str], thresholds: dict[str, list[float]]) -> tuple[Stump, float]:
    """The Gini-best stump under the weights of a ``class_histogram``, and its weighted error."""
    best, best_score, total_pos, total_neg = None, math.inf, 0.0, 0.0
    for i, f in enumerate(features):
        neg, pos = histogram[i].T
        total_pos, total_neg = pos.sum(), neg.sum()
        if not thresholds[f]:
            continue
        lp, ln = (np.cumsum(x)[:len(thresholds[f])] for x in (pos, neg))  # left = bins 0..j, i.e. x < thresholds[j]
        score = _gini(lp, ln) + _gini(total_pos - lp, total_neg - ln)
        j = int(np.argmin(score))
        if score[j] < best_score - 1e-12:
            left = 1.0 if lp[j] > ln[j] else 0.0
            right = 1.0 if (total_pos - lp[j]) > (total_neg - ln[j]) else 0.0
            err = ((ln[j] if left == 1.0 else lp[j]) + ((total_neg - ln[j]) if right == 1.0
                                                        else (total_pos - lp[j])))
            best_score, best = score[j], (Stump(f, thresholds[f][j], left, right), err / (total_pos + total_neg))
    if best is None:
        majority = 1.0 if total_pos > total_neg else 0.0
        total = total_pos + total_neg
        return Stump(features[0], math.inf, majority, majority), (min(total_pos, total_neg) / total if total else 0.0)
    return best


def samme(df: DataFrame, features: Sequence[str], rounds: int = 50, rate: float = 1.0,
          label: str = "label", bins: int = 32) -> tuple[list[tuple[Stump, float]], list[tuple]]:
    """Discrete SAMME for two classes with stumps: members with weights, and per-round
    ``(round, error, alpha, status)``.  Stops at zero error or error >= 0.5."""
    features = list(features)
    thresholds = candidate_thresholds(df, features, bins)
    binned = bin_features(df.select(label, *features), features, thresholds, label).persist()
    members: list[tuple[Stump, float]] = []
    history: list[tuple] = []
    for r in range(1, rounds + 1):
        stump, err = fit_stump(class_histogram(binned, features, thresholds, members, label), features, thresholds)
        if err <= 0.0:
            members.append((stump, 1.0))
            history.append((r, float(err), 1.0, "perfect"))
            break
        if err >= 0.5:
            history.append((r, float(err), 0.0, "stopped"))
            if not members:
                members.append((stump, 1.0))
            break
        alpha = rate * math.log((1.0 - err) / err)
        members.append((stump, alpha))
        history.append((r, float(err), float(alpha), "ok"))
    binned.unpersist()
    return members, history


def stump_vote(members: Sequence[tuple[Stump, float]]) -> Column:
    """Class with the larger summed member weight (ties to class 0)."""
    score = F.lit(0.0)
    for stump, alpha in members:
        score = score + F.lit(alpha) * F.when(stump.predict() == 1.0, 1.0).otherwise(-1.0)
    return F.when(score > 0, 1.0).otherwise(0.0)
