"""Least squares from distributed sufficient statistics.

A linear fit needs only the means and co-moments of features and label, one
aggregate pass whatever the row count; the d x d system is solved on the
driver (d is the feature count, not the data size).  Grouped moments give one
fit per group, and per-fold moments give every cross-validation fit from a
single pass (a fold's training moments merge the other folds' moments).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_line(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group: ``n``, ``slope`` and ``intercept`` of the least-squares line y = a + b x.

    Uses Spark's numerically stable covariance aggregates; rows with a null x
    or y are ignored.
    """
    both = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = both.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("__cxy"),
        F.var_pop(x).alias("__vx"),
        F.avg(x).alias("__mx"),
        F.avg(y).alias("__my"))
    slope = F.try_divide(F.col("__cxy"), F.col("__vx"))
    return agg.select(*by, "n", slope.alias("slope"),
                      (F.col("__my") - slope * F.col("__mx")).alias("intercept"))


def moment_sums(df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()) -> DataFrame:
    """One aggregate pass per group: n, means, and centred co-moments (n times the
    population covariances) of features and label.

    Spark's covariance aggregates are updated and merged with numerically
    stable formulas, so large offsets (a year such as 2013 as a feature) do not
    cost precision the way raw sums of squares would.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(label).alias("my"),
            F.var_pop(label).alias("vyy")]
    for i, a in enumerate(features):
        aggs.append(F.avg(F.col(a).cast("double")).alias(f"mx_{i}"))
        aggs.append(F.covar_pop(a, label).alias(f"cxy_{i}"))
        for j in range(i, len(features)):
            aggs.append(F.covar_pop(a, features[j]).alias(f"cxx_{i}_{j}"))
    return df.groupBy(*by).agg(*aggs)


class Moments:
    """Means and co-moments of a block of rows; blocks merge exactly (Chan et al.)."""

    def __init__(self, n: float, mean: np.ndarray, comoment: np.ndarray):
        self.n, self.mean, self.comoment = float(n), mean, comoment

    @classmethod
    def from_row(cls, row: dict, d: int) -> "Moments":
        n = row["n"]
        mean = np.array([row[f"mx_{i}"] for i in range(d)] + [row["my"]], dtype=float)
        c = np.zeros((d + 1, d + 1))
        for i in range(d):
            c[i, d] = c[d, i] = row[f"cxy_{i}"]
            for j in range(i, d):
                c[i, j] = c[j, i] = row[f"cxx_{i}_{j}"]
        c[d, d] = row["vyy"]
        return cls(n, mean, c * n)

    def __add__(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * other.n / n
        comoment = self.comoment + other.comoment + np.outer(delta, delta) * self.n * other.n / n
        return Moments(n, mean, comoment)

    def solve(self, alpha: float = 0.0) -> tuple[float, np.ndarray]:
        """Intercept and coefficients minimising SSE + alpha |b|^2 (intercept not penalised)."""
        d = len(self.mean) - 1
        sxx = self.comoment[:d, :d] + alpha * np.eye(d)
        b = np.linalg.lstsq(sxx, self.comoment[:d, d], rcond=None)[0]
        return float(self.mean[d] - self.mean[:d] @ b), b


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str,
                      alpha: float = 0.0) -> tuple[float, np.ndarray]:
    """Intercept and coefficients of (ridge) least squares over all rows of ``df``."""
    row = moment_sums(df, features, label).first().asDict()
    return Moments.from_row(row, len(features)).solve(alpha)


def linear_prediction(features: Sequence[str], coefficients, intercept: float) -> Column:
    """Column expression ``intercept + sum(coef_i * x_i)``."""
    expr = F.lit(float(intercept))
    for name, coef in zip(features, coefficients):
        expr = expr + F.lit(float(coef)) * F.col(name)
    return expr


def fit_linear_per_group(df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str,
                         alpha: float = 0.0) -> DataFrame:
    """Least-squares coefficients for every group, computed where the groups live.

    One grouped aggregate produces each group's means and co-moments; each
    group's small system is then solved by a pandas function over that table
    (``mapInPandas``), so neither the rows of a large group nor the list of
    groups passes through one task or the driver.  Returns the keys, ``n``,
    ``intercept`` and one ``coef_<feature>`` column per feature.
    """
    import pandas as pd

    d = len(features)
    moments = moment_sums(df.dropna(subset=[*features, label]), features, label, by=keys)
    kinds = dict(moments.dtypes)
    schema = ", ".join([f"`{k}` {kinds[k]}" for k in keys] + ["n long", "intercept double"]
                       + [f"`coef_{c}` double" for c in features])

    def solve(batches):
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                if row["n"] <= d:
                    coefs, intercept = [float("nan")] * d, float("nan")
                else:
                    intercept, b = Moments.from_row(row, d).solve(alpha)
                    coefs = [float(x) for x in b]
                out.append([row[k] for k in keys] + [int(row["n"]), intercept] + coefs)
            yield pd.DataFrame(out, columns=[*keys, "n", "intercept", *[f"coef_{c}" for c in features]])

    return moments.mapInPandas(solve, schema)
