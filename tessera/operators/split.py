"""Reproducible splits, samples and folds keyed on a hash of the row key.

A keyed hash gives the same assignment on any partitioning and row order,
unlike ``randomSplit``.  Exact-size cuts (a holdout of exactly k rows, folds of
equal size, class balancing) need a global rank by hash; that rank comes from
``hash_rank``, which never sends all rows to one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import hash_hex8, keyed_uniform
from tessera.operators.ordering import hash_rank


def split_label(df: DataFrame, key: str, weights: Sequence[float] = (0.7, 0.3),
                names: Sequence[str] = ("train", "test"), seed: int = 42,
                u_col: str = "u", split_col: str = "split") -> DataFrame:
    """Add the key's uniform ``u`` and the name of the part whose cumulative weight it falls under."""
    total = float(sum(weights))
    df = df.withColumn(u_col, keyed_uniform(key, seed))
    expr, edge = None, 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        edge += w / total
        cond = F.col(u_col) < F.lit(edge)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    last = F.lit(names[len(weights) - 1])
    return df.withColumn(split_col, last if expr is None else expr.otherwise(last))


def random_split(df: DataFrame, key: str | None = None, weights: Sequence[float] = (0.7, 0.3),
                 seed: int = 42) -> list[DataFrame]:
    """Disjoint, exhaustive parts of approximately the given weights.

    With a key the parts depend only on the key; without one, on ``randomSplit``
    (which depends on partitioning).
    """
    if key is None:
        return df.randomSplit(list(weights), seed)
    names = [str(i) for i in range(len(weights))]
    labelled = split_label(df, key, weights, names, seed, "__u", "__part")
    return [labelled.filter(F.col("__part") == n).drop("__u", "__part") for n in names]


def sample_rows(df: DataFrame, key: str | None = None, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement; keyed samples use their own hash salt."""
    if key is None:
        return df.sample(False, fraction, seed)
    return df.filter(keyed_uniform(key, seed, "sample") < F.lit(fraction))


def exact_split(df: DataFrame, key: str, test_size: float = 0.25, seed: int = 42,
                salt: str = "holdout") -> DataFrame:
    """Add ``split``: exactly ``ceil(n * test_size)`` rows (lowest keyed hash) are 'test'."""
    n = df.count()
    n_test = math.ceil(n * test_size)
    ranked = hash_rank(df.withColumn("__h", hash_hex8(key, seed, salt)), "__h", key, name="__rank")
    return ranked.withColumn(
        "split", F.when(F.col("__rank") <= n_test, "test").otherwise("train")).drop("__h", "__rank")


def assign_folds(df: DataFrame, key: str, k: int = 5, stratify: str | None = None,
                 seed: int = 42, salt: str = "fold", fold_col: str = "fold") -> DataFrame:
    """Add ``fold`` in 0..k-1: rank by keyed hash (within each class when stratified), modulo k.

    Fold sizes (within a class) differ by at most one.
    """
    parts = [stratify] if stratify else []
    ranked = hash_rank(df.withColumn("__h", hash_hex8(key, seed, salt)), "__h", key, parts, "__rank")
    return ranked.withColumn(fold_col, ((F.col("__rank") - 1) % k).cast("int")).drop("__h", "__rank")


def undersample(df: DataFrame, label: str, key: str, ratio: float = 1.0, seed: int = 42,
                salt: str = "under") -> DataFrame:
    """Keep the smallest class whole and thin each larger class to ``ratio`` times its size.

    The rows kept from a larger class are those with the lowest keyed hash.
    Class counts are a small aggregate (one row per class).
    """
    sizes = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    if not sizes:
        return df
    m = min(sizes.values())
    keep = max(0, math.floor(ratio * m))
    ranked = hash_rank(df.withColumn("__h", hash_hex8(key, seed, salt)), "__h", key, [label], "__rank")
    limits = F.create_map(*[x for cls, size in sizes.items() if cls is not None
                            for x in (F.lit(cls), F.lit(size if size == m else min(size, keep)))])
    limit = F.coalesce(limits[F.col(label)], F.lit(sizes.get(None, 0)))
    return ranked.filter(F.col("__rank") <= limit).drop("__h", "__rank")


def time_split(df: DataFrame, col: str, start: str, cut: str, end: str,
               names: Sequence[str] = ("train", "validation")) -> DataFrame:
    """Add ``split``: the first name for ``[start, cut)``, the second for ``[cut, end]``; other rows dropped."""
    day = F.col(col) if dict(df.dtypes)[col] == "date" else F.to_date(F.col(col))
    s, c, e = (F.lit(x).cast("date") for x in (start, cut, end))
    part = F.when(day < c, names[0]).otherwise(names[1])
    # The range filter comes first so it reaches the Parquet scan.
    return df.filter((day >= s) & (day <= e)).withColumn("split", part)


def content_key(df: DataFrame, name: str = "row_key", copies_per_task: int = 100_000) -> DataFrame:
    """Add a key for tables without one: a digest of the row's values plus its ordinal
    among identical rows, so copies of a row get distinct, reproducible keys.

    Copies are counted, and written out again in ranges of ``copies_per_task`` ordinals that
    are dealt to different tasks, so a very common row does not fill one.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    ranges = counted.withColumn("__from", F.explode(F.expr(f"sequence(1L, __n, {copies_per_task}L)")))
    copies = F.explode(F.expr(f"sequence(__from, least(__n, __from + {copies_per_task - 1}L))"))
    digest = F.md5(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    return (ranges.repartition(*df.columns, "__from").withColumn("__copy", copies)
            .select(*df.columns, F.concat_ws(":", digest, F.col("__copy").cast("string")).alias(name)))
