"""One regression model for every group of rows, all fitted in the same few passes.

Both learners need only sums that Spark adds up per group, so neither a large group nor a long list
of groups passes through one task or the driver, and a thousand groups take as many jobs as ten:

* ``line``: least squares with an intercept, from means and co-moments;
* ``trees``: boosted regression trees of one split each.  Features are cut into bins at quantiles of
  the group.  How often two bins occur together, and the sum of the label in each, is all that the
  boosting of such trees depends on.

A fitted model is a table row: for every feature a slope, and a step for each of its bins.  Scoring is
a join on the group columns, so each row meets the model of its own group in a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.linear import Moments, moment_sums

MODEL = "n long, intercept double, slopes array<double>, edges array<array<double>>, steps array<array<double>>"


def known(columns: Sequence[str]) -> Column:
    """Whether none of the columns is null, NaN or infinite."""
    return reduce(lambda a, b: a & b, (F.coalesce(F.abs(F.col(c).cast("double")) < float("inf"), F.lit(False)) for c in columns))


def boost_stumps(counts: np.ndarray, sums: np.ndarray, features: int, rounds: int, rate: float,
                 ridge: float = 1.0) -> tuple[float, np.ndarray]:
    """Boost one-split trees on squared error; returns the mean label and the steps of each feature.

    ``counts[a, b]`` is how many rows are in both of two bins (of any features), ``sums[a]`` the sum of
    the label in one; the bins of each feature follow one another.
    """
    own = np.diag(counts).reshape(features, -1)
    total = own[0].sum()
    mean = sums.reshape(features, -1)[0].sum() / total
    steps = np.zeros(len(sums))
    left_n = own.cumsum(1)[:, :-1]
    right_n = total - left_n
    splits = (left_n > 0) & (right_n > 0)
    if not splits.any():
        return mean, steps.reshape(features, -1)
    rest = sums - mean * np.diag(counts)
    for _ in range(rounds):
        left = rest.reshape(features, -1).cumsum(1)[:, :-1]
        right = rest.reshape(features, -1).sum(1, keepdims=True) - left
        gain = np.where(splits, left**2 / (left_n + ridge) + right**2 / (right_n + ridge), -1)
        j, cut = np.unravel_index(gain.argmax(), gain.shape)
        step = np.zeros((features, own.shape[1]))
        step[j, :cut + 1] = rate * left[j, cut] / (left_n[j, cut] + ridge)
        step[j, cut + 1:] = rate * right[j, cut] / (right_n[j, cut] + ridge)
        steps += step.ravel()
        rest -= counts @ step.ravel()
    return mean, steps.reshape(features, -1)


def _fit_lines(rows: DataFrame, keys: list[str], features: list[str], label: str) -> DataFrame:
    moments = moment_sums(rows, features, label, by=keys)
    d = len(features)
    kept = ", ".join(f"`{k}` {t}" for k, t in moments.dtypes if k in keys)

    def solve(batches):
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                sums = Moments.from_row(row, d)
                spread = np.sqrt(np.diag(sums.comoment)[:d])
                # Without enough different rows, or with features that depend on each other, no line is best.
                flat = spread <= 1e-9 * (1 + np.abs(sums.mean[:d])) * np.sqrt(sums.n)
                if flat.any() or np.linalg.eigvalsh(sums.comoment[:d, :d] / np.outer(spread, spread))[0] < 1e-10:
                    continue
                intercept, slopes = sums.solve()
                out.append([*(row[k] for k in keys), row["n"], intercept, slopes.tolist(), [[]] * d, [[0.0]] * d])
            yield pd.DataFrame(out, columns=[*keys, "n", "intercept", "slopes", "edges", "steps"])

    return moments.mapInPandas(solve, f"{kept}, {MODEL}")


def _bin(x: str | Column, edges: Column) -> Column:
    """How many edges are below a value."""
    value = (F.col(x) if isinstance(x, str) else x).cast("double")
    return F.size(F.filter(edges, lambda edge: edge < value))


def bin_quantiles(bins: int) -> list[float]:
    """Where to cut a feature: half of the cuts evenly, the others towards both ends, halving what is left.

    So a few extreme values have bins of their own and leave the steps of ordinary values alone.
    """
    even = bins // 2
    tail = [2.0**-k / even for k in range(1, (bins - even) // 2 + 1)]
    return sorted([*tail, *(i / even for i in range(1, even)), *(1 - t for t in tail)])


def _fit_trees(rows: DataFrame, keys: list[str], features: list[str], label: str, rounds: int, rate: float, bins: int) -> DataFrame:
    d, kept = len(features), ", ".join(f"`{k}` {t}" for k, t in rows.select(*keys).dtypes)
    quantiles = F.array(*map(F.lit, bin_quantiles(bins)))
    edges = rows.groupBy(*keys).agg(F.array(*(
        F.array_distinct(F.percentile_approx(F.col(c).cast("double"), quantiles, 10_000)) for c in features)).alias("edges"))
    binned = rows.join(edges, keys).select(*keys, F.col(label).cast("double").alias("_y"), *(
        (_bin(c, F.col("edges")[j]) + j * bins).alias(f"_b{j}") for j, c in enumerate(features)))
    # Rows that share all bins are one from here on.
    cells = binned.groupBy(*keys, *(f"_b{j}" for j in range(d))).agg(F.count("*").alias("_n"), F.sum("_y").alias("_y"))
    pairs = F.explode(F.array(*(F.struct(F.col(f"_b{i}").alias("a"), F.col(f"_b{j}").alias("b")) for i in range(d) for j in range(i, d))))
    together = cells.select(*keys, "_n", "_y", pairs.alias("_p")).groupBy(*keys, "_p").agg(F.sum("_n").alias("n"), F.sum("_y").alias("y")).select(
        *keys, F.col("_p.a").alias("_a"), F.col("_p.b").alias("_b"), F.col("n").alias("_n"), F.col("y").alias("_y"))

    def boost(part: pd.DataFrame) -> pd.DataFrame:
        counts, sums = np.zeros((d * bins, d * bins)), np.zeros(d * bins)
        a, b, n = (part[c].to_numpy() for c in ("_a", "_b", "_n"))
        counts[a, b] = counts[b, a] = n
        sums[a[a == b]] = part["_y"].to_numpy()[a == b]
        mean, steps = boost_stumps(counts, sums, d, rounds, rate)
        return pd.DataFrame([[*part[keys].iloc[0], int(n[a == b].sum()) // d, mean, [0.0] * d, steps.tolist()]],
                            columns=[*keys, "n", "intercept", "slopes", "steps"])

    fitted = together.groupBy(*keys).applyInPandas(boost, f"{kept}, n long, intercept double, slopes array<double>, steps array<array<double>>")
    return fitted.join(edges, keys).select(*keys, "n", "intercept", "slopes", "edges", "steps")


def fit_per_group(df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str, learner: str = "trees",
                  rounds: int = 300, rate: float = 0.2, bins: int = 32) -> DataFrame:
    """One model per group: the ``keys`` and what ``score_per_group`` needs, with ``n`` training rows.

    ``learner`` is ``trees`` or ``line``.  Rows with a null key, or an unknown or infinite feature or
    label, are left out.  A group without rows gets no model, nor does one whose line is not determined.
    Groups do not affect each other.
    """
    keys, features = list(keys), list(features)
    rows = df.where(known([*features, label])).dropna(subset=keys).select(*keys, *(c for c in (*features, label) if c not in keys))
    if learner == "line":
        return _fit_lines(rows, keys, features, label)
    if learner != "trees":
        raise ValueError(f"unknown learner {learner!r}")
    return _fit_trees(rows, keys, features, label, rounds, rate, bins)


def score_per_group(df: DataFrame, models: DataFrame, keys: Sequence[str], features: Sequence[str],
                    name: str = "prediction", carry: Sequence[str] = ()) -> DataFrame:
    """Every row with the prediction of its group's model, and the model's columns in ``carry``.

    The prediction is null without a model or with an unknown feature.
    """
    model = models.select(*keys, *carry, F.struct("intercept", "slopes", "edges", "steps").alias("_model"))
    value = F.col("_model.intercept")
    for j, c in enumerate(features):
        value = value + F.col("_model.slopes")[j] * F.col(c) + F.get(F.col("_model.steps")[j], _bin(c, F.col("_model.edges")[j]))
    return df.join(model, list(keys), "left").select(
        *(df[c] for c in df.columns if c not in keys), *keys, *carry, F.when(known(features), value).alias(name)).select(*df.columns, *carry, name)
