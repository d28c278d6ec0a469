"""Ensembles of distributed learners: voting, bagging, boosting and stacking.

Members are ordinary MLlib fits over the whole training table.  Bagging weights
each row by how often a bootstrap sample takes it, so no table is copied per
member; boosting keeps row weights in a column and cuts the growing plan with
checkpoints in the shared checkpoint folder.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import hash_hex8
from tessera.operators.parallel import run_all
from tessera.session import cut_lineage


def bootstrap_counts(df: DataFrame, key: str, samples: int, seed: int = 42, bucket_rows: int = 100_000) -> DataFrame:
    """``key`` and ``times``: how often each of ``samples`` draws with replacement takes the row.

    Every sample has exactly as many rows as ``df``, whose keys must be unique.  How many rows it takes
    from each bucket of about ``bucket_rows`` keys is drawn first, from one number per bucket; a task then
    draws within its bucket.  Sample m depends on ``seed + m`` and the keys only.
    """
    buckets = max(1, -(-df.count() // bucket_rows))
    keyed = df.select(key, F.pmod(hash_hex8(key, seed, "bucket"), F.lit(buckets)).alias("_bucket"))
    sizes = keyed.groupBy("_bucket").count().orderBy("_bucket").collect()
    total = sum(r["count"] for r in sizes)
    drawn = np.array([np.random.default_rng(seed + m).multinomial(total, [r["count"] / total for r in sizes])
                      for m in range(samples)]) if sizes else np.zeros((samples, 0))
    shares = df.sparkSession.createDataFrame(
        [(r["_bucket"], [int(n) for n in drawn[:, i]]) for i, r in enumerate(sizes)], "_bucket long, _drawn array<long>")

    def draw(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(key)
        bucket, n = int(part["_bucket"].iloc[0]), len(part)
        times = [np.bincount(np.random.default_rng([seed + m, bucket]).integers(0, n, taken), minlength=n)
                 for m, taken in enumerate(part["_drawn"].iloc[0])]
        return pd.DataFrame({key: part[key], "times": list(np.stack(times, 1))})

    return keyed.join(F.broadcast(shares), "_bucket").groupBy("_bucket").applyInPandas(
        draw, f"`{key}` {dict(df.dtypes)[key]}, times array<int>")


def positive_probability(model, df: DataFrame, name: str, features: str = "features") -> DataFrame:
    """Add ``name`` = the model's probability of class 1 (other outputs dropped)."""
    m = model.copy()
    m.setFeaturesCol(features)
    m.setPredictionCol(f"__pred_{name}").setProbabilityCol(f"__prob_{name}")
    m.setRawPredictionCol(f"__raw_{name}")
    out = m.transform(df)
    return out.withColumn(name, vector_to_array(F.col(f"__prob_{name}"))[1]).drop(
        f"__pred_{name}", f"__prob_{name}", f"__raw_{name}")


def predicted_class(model, df: DataFrame, name: str, features: str = "features") -> DataFrame:
    """Add ``name`` = the model's predicted class index."""
    m = model.copy()
    m.setFeaturesCol(features).setPredictionCol(name)
    for setter in ("setProbabilityCol", "setRawPredictionCol"):
        if hasattr(m, setter):
            getattr(m, setter)(f"__{setter}_{name}")
    out = m.transform(df)
    return out.drop(*[c for c in out.columns if c.startswith(f"__set") and c.endswith(f"_{name}")])


def majority_vote(pred_cols: Sequence[str]) -> Column:
    """The most common value among the member columns; ties to the value that sorts first."""
    values = F.array(*[F.col(c) for c in pred_cols])
    counts = F.transform(values, lambda v: F.struct(
        (-F.size(F.filter(values, lambda w: w == v))).alias("neg_n"), v.alias("v")))
    return F.array_min(counts).getField("v")


def bagging(train: DataFrame, key: str, make_learner: Callable[[], object], n: int = 10,
            seed: int = 42, parallelism: int = 4) -> list:
    """Fit ``n`` members, member m on a bootstrap sample of the same size, drawn with ``seed + m``."""
    sampled = cut_lineage(train.join(bootstrap_counts(train, key, n, seed), key))

    def fit(m: int):
        weighted = sampled.withColumn("__w", F.col("times")[m].cast("double")).filter(F.col("__w") > 0)
        learner = make_learner()
        learner.setWeightCol("__w")
        return learner.fit(weighted)

    return run_all([lambda m=m: fit(m) for m in range(n)], parallelism)


def bagged_probability(models: Sequence, df: DataFrame, out: str = "probability") -> DataFrame:
    """Mean of the members' class-1 probabilities."""
    names = [f"__bag{m}" for m in range(len(models))]
    for model, name in zip(models, names):
        df = positive_probability(model, df, name)
    mean = sum((F.col(c) for c in names), F.lit(0.0)) / F.lit(float(len(names)))
    return df.withColumn(out, mean).drop(*names)


def adaboost(train: DataFrame, make_stump: Callable[[], object], rounds: int = 50, rate: float = 1.0,
             label: str = "label", checkpoint_every: int = 5) -> tuple[list, list[tuple]]:
    """Discrete SAMME for two classes.

    Each round fits a weak learner on weighted rows, measures the weighted
    error ``e`` in one aggregate, and multiplies misclassified rows' weights by
    ``exp(alpha)`` with ``alpha = rate * ln((1 - e) / e)``.  Weights are
    renormalised to mean 1 from the same aggregate.  Stops at ``e = 0`` or
    ``e >= 0.5``.  Returns the members with their weights and the per-round
    history ``(round, error, alpha, status)``.
    """
    df = train.withColumn("__w", F.lit(1.0)).persist()
    members, history = [], []
    for r in range(1, rounds + 1):
        learner = make_stump()
        learner.setWeightCol("__w")
        model = learner.fit(df)
        scored = predicted_class(model, df, "__stump")
        miss = (F.col("__stump") != F.col(label)).cast("double")
        agg = scored.agg(F.sum(F.col("__w") * miss).alias("bad"), F.sum("__w").alias("all"),
                         F.count(F.lit(1)).alias("n")).first()
        err = agg["bad"] / agg["all"]
        if err <= 0.0:
            members.append((model, 1.0))
            history.append((r, float(err), 1.0, "perfect"))
            break
        if err >= 0.5:
            history.append((r, float(err), 0.0, "stopped"))
            if not members:
                members.append((model, 1.0))
            break
        alpha = rate * math.log((1.0 - err) / err)
        members.append((model, alpha))
        history.append((r, float(err), float(alpha), "ok"))
        new_total = (agg["all"] - agg["bad"]) + agg["bad"] * math.exp(alpha)
        norm = agg["n"] / new_total
        nxt = scored.withColumn("__w", F.col("__w") * F.exp(F.lit(alpha) * miss) * F.lit(norm)).drop("__stump")
        nxt = cut_lineage(nxt) if r % checkpoint_every == 0 else nxt.persist()
        df.unpersist()
        df = nxt
    df.unpersist()
    return members, history


def boosted_vote(members: Sequence[tuple], df: DataFrame, out: str = "prediction") -> DataFrame:
    """Class with the larger summed member weight (ties to class 0)."""
    score = F.lit(0.0)
    names = []
    for i, (model, alpha) in enumerate(members):
        name = f"__ada{i}"
        df = predicted_class(model, df, name)
        names.append(name)
        score = score + F.lit(alpha) * F.when(F.col(name) == 1.0, 1.0).otherwise(-1.0)
    return df.withColumn(out, F.when(score > 0, 1.0).otherwise(0.0)).drop(*names)


def out_of_fold(train: DataFrame, fold_col: str, k: int, makers: dict[str, Callable[[], object]],
                parallelism: int = 4) -> DataFrame:
    """Each training row with every member's class-1 probability from a fit on the other folds."""
    jobs = [(f, name) for f in range(k) for name in makers]

    def fit(f, name):
        return makers[name]().fit(train.filter(F.col(fold_col) != f))

    models = run_all([lambda f=f, name=name: fit(f, name) for f, name in jobs], parallelism)
    parts = []
    for f in range(k):
        part = train.filter(F.col(fold_col) == f)
        for (ff, name), model in zip(jobs, models):
            if ff == f:
                part = positive_probability(model, part, f"oof_{name}")
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
