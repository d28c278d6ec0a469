"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each group's centre and scatter come from the minimum-covariance-determinant method:
starting from medians, steps keep the share of texts that lies nearest and estimate
centre and covariance anew from those.  A text far from its group's centre is rejected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.statistics import COUNTS_SCHEMA, text_counts
from tessera.llm.tables import carries_other_columns, per_text, stored

#: Statistic vector of a text, and the deviation that is ordinary in any collection.  The latter
#: keeps the covariance of a uniform or tiny group from vanishing.
STATISTICS: dict[str, tuple[str, float]] = {
    "word_length": ("ln(word_chars / n_words)", 0.12),
    "symbols": ("sqrt(n_symbols / n_words)", 0.08),
    "duplicate_lines": ("sqrt(n_dup_lines / n_lines)", 0.3),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.3),
    "echoes": ("sqrt(n_echoes / n_words)", 0.08),
    "capitals": ("sqrt(n_upper / word_chars)", 0.08),
    "short_lines": ("sqrt(n_short_lines / n_lines) / 4", 0.08),
}


def _precision(cov: pd.DataFrame, n: pd.Series, typical: np.ndarray, weight: float) -> pd.Series:
    """Flattened inverse covariances, each drawn towards the typical deviations by ``weight`` rows."""
    d = len(typical)
    upper = np.triu_indices(d)
    full = np.zeros((len(cov), d, d))
    full[:, upper[0], upper[1]] = np.nan_to_num(cov.to_numpy(float))
    full = full + np.triu(full, 1).transpose(0, 2, 1)
    rows = n.to_numpy(float)[:, None, None]
    full = (rows * full + weight * np.diag(typical**2)) / (rows + weight) + np.diag(typical**2)
    return pd.Series(list(np.linalg.inv(full).reshape(len(cov), d * d)))


def robust_distances(frame: DataFrame, by: list[str], values: list[str], typical: list[float],
                     share: float = 0.75, steps: int = 3, weight: float = 20.0) -> DataFrame:
    """Add ``distance``: the squared Mahalanobis distance of ``values`` from the group's robust centre.

    Groups are the equal values of ``by``, nulls being equal.  Rows with a null value get a null
    distance and do not count.  share: part of a group that each estimate rests on.
    """
    deviations = np.array(typical)
    d = len(values)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    groups = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_k{i}") for i, c in enumerate(by)]
    groups += [F.col(c).isNull().alias(f"_n{i}") for i, c in enumerate(by)]
    keys = [f"_{k}{i}" for k in "kn" for i in range(len(by))]
    rows = frame.select("*", *groups)
    whole = rows.dropna(subset=values)

    @F.pandas_udf("array<double>")
    def precision(cov: pd.DataFrame, n: pd.Series) -> pd.Series:
        return _precision(cov, n, deviations, weight)

    @F.pandas_udf("double")
    def squared(x: pd.DataFrame, centre: pd.Series, inverse: pd.Series) -> pd.Series:
        known = centre.notna().to_numpy() & x.notna().all(axis=1).to_numpy()
        out = np.full(len(x), np.nan)
        if known.any():
            gap = x.to_numpy(float)[known] - np.stack(centre[known].to_list())
            out[known] = np.einsum("ni,nij,nj->n", gap, np.stack(inverse[known].to_list()).reshape(-1, d, d), gap)
        return pd.Series(out).astype("Float64").where(known)

    def measured(data: DataFrame, fitted: DataFrame) -> DataFrame:
        distance: Column = squared(F.struct(*values), F.col("_centre"), F.col("_inverse"))
        return data.join(fitted, keys, "left").withColumn("distance", distance).drop("_centre", "_inverse")

    start = np.diag(1 / (4 * deviations**2)).ravel().tolist()
    fitted = whole.groupBy(*keys).agg(
        F.array(*(F.percentile_approx(v, 0.5, 1000) for v in values)).alias("_centre"),
        F.array(*map(F.lit, start)).alias("_inverse"))
    for _ in range(steps):
        near = measured(whole, stored(fitted, "outlier-fit"))
        limits = near.groupBy(*keys).agg(F.percentile_approx("distance", share, 1000).alias("_limit"))
        kept = near.join(limits, keys).where("distance <= _limit")
        moments = kept.groupBy(*keys).agg(
            F.count("*").alias("_n"), F.array(*map(F.avg, values)).alias("_centre"),
            F.struct(*(F.covar_pop(values[i], values[j]).alias(f"c{i}_{j}") for i, j in pairs)).alias("_cov"))
        fitted = moments.select(*keys, "_centre", precision("_cov", "_n").alias("_inverse"))
    return measured(rows, stored(fitted, "outlier-fit")).drop(*keys)


@carries_other_columns("doc_id", "text", "lang", "source")
def judge_quality(documents: DataFrame, min_words: int = 20, max_repeated: int = 30,
                  max_distance: float = 40.0) -> DataFrame:
    """Counts of each text, whether it fails the fixed limits, and whether it is kept.

    documents: ``doc_id``, ``text``, ``lang``, ``source`` and any other columns, which stay but for
    ``text``.  ``base_failed`` marks texts of under ``min_words`` words (null and empty ones too) or
    with more than ``max_repeated`` percent of words in repeated 8-word windows.  The others are
    kept unless their squared robust ``distance`` exceeds ``max_distance``.  Every text with a word
    takes part in the estimates.
    """
    counted = per_text(documents, "text", COUNTS_SCHEMA, text_counts)
    for name, (statistic, _) in STATISTICS.items():
        counted = counted.withColumn(f"stat_{name}", F.when(F.col("n_words") > 0, F.expr(statistic)))
    names = [f"stat_{name}" for name in STATISTICS]
    judged = robust_distances(stored(counted, "quality-counts"), ["lang", "source"], names,
                              [typical for _, typical in STATISTICS.values()])
    failed = F.expr(f"n_words < {min_words} or 100 * n_repeat_words > {max_repeated} * n_words")
    return (judged.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance)).drop(*names))
