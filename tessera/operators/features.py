"""Feature preparation: assembling, indexing, encoding, imputing, scaling, projecting.

Learned steps are fitted on training rows only and applied to any table.  Most
are MLlib stages (distributed fits, persistable); the helpers here choose their
settings and expose results as plain arrays or tables.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import (
    MinMaxScaler,
    OneHotEncoder,
    PCA,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
    VectorIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.stats import exact_quantile


def assemble(cols: Sequence[str], out: str = "features", invalid: str = "skip") -> VectorAssembler:
    """Concatenate numbers and vectors; ``skip`` drops rows with a missing value."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid=invalid)


def index_strings(cols: Sequence[str], suffix: str = "_idx", unseen: str = "keep",
                  order: str = "frequencyDesc") -> StringIndexer:
    """Category to index, most frequent first, ties in code-point order; with ``keep``,
    null and unseen values get the index after the last category."""
    return StringIndexer(inputCols=list(cols), outputCols=[c + suffix for c in cols],
                         handleInvalid=unseen, stringOrderType=order)


def one_hot(cols: Sequence[str], suffix: str = "_vec", drop_last: bool = True,
            invalid: str = "error") -> OneHotEncoder:
    """Index to indicator vector; ``drop_last`` leaves the last category as all zeros."""
    return OneHotEncoder(inputCols=list(cols), outputCols=[c + suffix for c in cols],
                         dropLast=drop_last, handleInvalid=invalid)


def standard_scale(col: str = "features", out: str = "scaled", center: bool = False) -> StandardScaler:
    """Unit sample variance (divisor n - 1); zero-variance features become 0.0."""
    return StandardScaler(inputCol=col, outputCol=out, withMean=center, withStd=True)


def minmax_scale(col: str = "features", out: str = "scaled") -> MinMaxScaler:
    """``(x - min) / (max - min)`` per feature, not clipped; constant features become 0.5."""
    return MinMaxScaler(inputCol=col, outputCol=out)


def index_vector(col: str = "features", out: str = "indexed", max_categories: int = 20) -> VectorIndexer:
    """Mark vector slots with at most ``max_categories`` distinct values as categorical."""
    return VectorIndexer(inputCol=col, outputCol=out, maxCategories=max_categories)


def as_array(col: str) -> Column:
    """A vector column as ``array<double>``."""
    return vector_to_array(F.col(col), "float64")


def impute_fills(train: DataFrame, cols: Sequence[str], strategy: str = "mean") -> dict[str, float | None]:
    """Training fills per column: the mean, the exact lower median, or the mode (smallest on ties)
    of the values that are neither null nor NaN."""
    if strategy == "mean":
        row = train.agg(*[F.avg(F.when(~F.isnan(c), F.col(c))).alias(c) for c in cols]).first()
        return {c: row[c] for c in cols}
    if strategy == "median":
        return {c: exact_quantile(train, c, 0.5) for c in cols}
    if strategy == "mode":
        tops = {c: train.where(F.col(c).isNotNull() & ~F.isnan(c)).groupBy(c).count()
                .orderBy(F.desc("count"), c).first() for c in cols}
        return {c: None if top is None else float(top[0]) for c, top in tops.items()}
    raise ValueError(f"unknown strategy {strategy!r}")


def fill_with(cols: Sequence[str], fills: dict[str, float | None], suffix: str = "") -> dict[str, Column]:
    """Column expressions: the value as double when present, else the fill."""
    out = {}
    for c in cols:
        x = F.col(c).cast("double")
        present = x.isNotNull() & ~F.isnan(x)
        out[c + suffix] = F.when(present, x).otherwise(F.lit(fills[c]).cast("double"))
    return out


def principal_directions(train: DataFrame, vector_col: str, k: int) -> np.ndarray:
    """The top ``k`` eigenvectors (d x k) of the sample covariance, largest entry of each positive.

    The covariance is a distributed aggregate (MLlib ``PCA``); only the d x k
    matrix reaches the driver.
    """
    pc = np.array(PCA(k=k, inputCol=vector_col, outputCol="__pca").fit(train).pc.toArray())
    for j in range(pc.shape[1]):
        if pc[np.argmax(np.abs(pc[:, j])), j] < 0:
            pc[:, j] = -pc[:, j]
    return pc


def project(cols: Sequence[str], matrix: np.ndarray) -> Column:
    """``array`` of the dot products of the raw (uncentred) features with each matrix column."""
    comps = []
    for j in range(matrix.shape[1]):
        expr = F.lit(0.0)
        for i, c in enumerate(cols):
            expr = expr + F.lit(float(matrix[i, j])) * F.col(c).cast("double")
        comps.append(expr)
    return F.array(*comps)


def expand_vector(df: DataFrame, key: str, vector_col: str, names: Sequence[str]) -> DataFrame:
    """One row per (key, slot): ``position``, the slot's ``feature`` name and its ``value``."""
    name_arr = F.array(*[F.lit(n) for n in names])
    exploded = df.select(key, F.posexplode(as_array(vector_col)).alias("position", "value"))
    return exploded.select(key, F.col("position").cast("int").alias("position"),
                           F.element_at(name_arr, F.col("position") + 1).alias("feature"), "value")
