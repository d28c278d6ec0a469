"""Logistic models of several subsets of rows and features, fitted side by side.

Newton's method needs few passes over the rows, and each pass serves all models: every task returns
one gradient and curvature matrix per model, whose size depends on the features alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SubsetLogistic:
    """Unpenalised binary logistic regressions on ``rows``, each without one fold and some features.

    Features are numbers without gaps, the label is 0 or 1.  Rows are read once per pass; persist them.
    """

    def __init__(self, rows: DataFrame, features: Sequence[str], label: str, fold: str):
        self.features = list(features)
        self.rows = rows.select(*(F.col(c).cast("double") for c in features), F.col(label).cast("double"), F.col(fold).cast("int"))
        ends = rows.agg(*(f(c) for f in (F.avg, F.stddev_samp) for c in features)).first()
        self.centre, spread = np.array([x or 0.0 for x in ends], float).reshape(2, -1)
        self.scale = np.where(spread > 0, spread, 1.0)

    def _sums(self, held: list[int | None], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Loss, gradient and curvature of every model at its weights."""
        centre, scale, d = self.centre, self.scale, len(self.features)

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(held), 1 + (d + 1) + (d + 1)**2))
            for batch in batches:
                values = batch.to_numpy(float)
                x = np.column_stack([(values[:, :d] - centre) / scale, np.ones(len(values))])
                for i, fold in enumerate(held):
                    own = np.ones(len(x), bool) if fold is None else values[:, d + 1] != fold
                    z, y = x[own], values[own, d]
                    margin = z @ weights[i]
                    p = 0.5 * (1 + np.tanh(margin / 2))
                    total[i, 0] += (np.logaddexp(0, margin) - y * margin).sum()
                    total[i, 1:d + 2] += z.T @ (y - p)
                    total[i, d + 2:] += ((z * (p * (1 - p))[:, None]).T @ z).ravel()
            yield pd.DataFrame({"sums": [total.ravel()]})

        total = sum(np.array(r["sums"]) for r in self.rows.mapInPandas(add, "sums array<double>").collect())
        total = np.reshape(total, (len(held), -1))
        return total[:, 0], total[:, 1:d + 2], total[:, d + 2:].reshape(-1, d + 1, d + 1)

    def fit(self, models: Sequence[tuple[int | None, Sequence[str]]], start: np.ndarray | None = None,
            max_iter: int = 100, tol: float = 1e-9) -> np.ndarray:
        """Coefficients and, last, the intercept of one model for each (fold left out, features).

        Features that a model lacks have coefficient 0.  ``start``: coefficients to begin with.
        """
        d = len(self.features)
        used = np.array([[*(c in own for c in self.features), True] for _, own in models])
        weights = np.zeros(used.shape)
        if start is not None:
            weights[:, :d], weights[:, d] = start[:, :d] * self.scale, start[:, d] + start[:, :d] @ self.centre
        weights *= used
        steps, best, open_ones = np.zeros(used.shape), np.full(len(used), np.inf), np.ones(len(used), bool)
        for _ in range(max_iter):
            loss, gradient, curvature = self._sums([f for f, _ in models], weights)
            for i in np.flatnonzero(open_ones):
                if loss[i] > best[i] * (1 + 1e-12):  # too far: back by half of the last step
                    steps[i] /= 2
                    weights[i] -= steps[i]
                    continue
                best[i], own = loss[i], used[i]
                step = np.linalg.pinv(curvature[i][np.ix_(own, own)], rcond=1e-10, hermitian=True) @ gradient[i][own]
                if gradient[i][own] @ step <= tol * max(loss[i], 1e-300):
                    open_ones[i] = False
                    continue
                steps[i] = 0
                steps[i][own] = step
                weights[i] += steps[i]
            if not open_ones.any():
                break
        raw = weights[:, :d] / self.scale
        return np.column_stack([raw, weights[:, d] - raw @ self.centre])
