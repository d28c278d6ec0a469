"""A one-hidden-layer ReLU network regressor trained data-parallel on Spark.

Each synchronisation round, every partition starts from the shared weights
and runs ``sync_every`` epochs of mini-batch Adam on its own rows
(``mapInPandas``); the driver averages the returned weights by row count
(local SGD with periodic parameter averaging).  One Spark job per round; the
weights are a few thousand numbers.  A partition holds a bounded number of rows
whatever the table's size.  Inputs and the label are standardised with training
statistics inside the model.  Rows flagged for validation only measure the loss
after each epoch.  Scoring is a vectorised pandas UDF.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _init(d: int, hidden: int, seed: int) -> dict:
    rng = np.random.default_rng(seed)
    return {"w1": rng.normal(0, np.sqrt(2.0 / d), (d, hidden)), "b1": np.zeros(hidden),
            "w2": rng.normal(0, np.sqrt(1.0 / hidden), (hidden, 1)), "b2": np.zeros(1)}


def _forward(p: dict, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = np.maximum(x @ p["w1"] + p["b1"], 0.0)
    return h, (h @ p["w2"] + p["b2"])[:, 0]


def _local_epochs(p: dict, x: np.ndarray, y: np.ndarray, epochs: int, batch: int, lr: float, seed: int,
                  check_x: np.ndarray, check_y: np.ndarray) -> tuple[dict, list[float], list[float]]:
    """Weights after ``epochs``, and per epoch the squared errors summed over training and checked rows."""
    rng = np.random.default_rng(seed)
    p = {k: v.copy() for k, v in p.items()}
    m = {k: np.zeros_like(v) for k, v in p.items()}
    v2 = {k: np.zeros_like(v) for k, v in p.items()}
    t, losses, checks = 0, [], []
    for _ in range(epochs):
        order = rng.permutation(len(x))
        total = 0.0
        for s in range(0, len(x), batch):
            idx = order[s:s + batch]
            xb, yb = x[idx], y[idx]
            h, out = _forward(p, xb)
            err = out - yb
            total += float(np.sum(err ** 2))
            g_out = 2.0 * err[:, None] / len(idx)
            grads = {"w2": h.T @ g_out, "b2": g_out.sum(axis=0)}
            g_h = (g_out @ p["w2"].T) * (h > 0)
            grads["w1"] = xb.T @ g_h
            grads["b1"] = g_h.sum(axis=0)
            t += 1
            for k in p:
                m[k] = 0.9 * m[k] + 0.1 * grads[k]
                v2[k] = 0.999 * v2[k] + 0.001 * grads[k] ** 2
                mh, vh = m[k] / (1 - 0.9 ** t), v2[k] / (1 - 0.999 ** t)
                p[k] -= lr * mh / (np.sqrt(vh) + 1e-8)
        losses.append(total)
        checks.append(float(np.sum((_forward(p, check_x)[1] - check_y) ** 2)))
    return p, losses, checks


def _pack(p: dict) -> list[float]:
    return np.concatenate([p[k].ravel() for k in ("w1", "b1", "w2", "b2")]).tolist()


def _unpack(flat, d: int, hidden: int) -> dict:
    flat = np.asarray(flat, dtype=float)
    i = 0
    out = {}
    for k, shape in (("w1", (d, hidden)), ("b1", (hidden,)), ("w2", (hidden, 1)), ("b2", (1,))):
        n = int(np.prod(shape))
        out[k] = flat[i:i + n].reshape(shape)
        i += n
    return out


class NetworkRegressor(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """ReLU hidden layer, linear output, squared error, Adam."""

    featuresCol = Param(Params._dummy(), "featuresCol", "features vector", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "prediction", TypeConverters.toString)
    hidden = Param(Params._dummy(), "hidden", "hidden units", TypeConverters.toInt)
    epochs = Param(Params._dummy(), "epochs", "epochs", TypeConverters.toInt)
    batchSize = Param(Params._dummy(), "batchSize", "mini-batch size", TypeConverters.toInt)
    syncEvery = Param(Params._dummy(), "syncEvery", "epochs between averaging", TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "Adam step", TypeConverters.toFloat)
    seed = Param(Params._dummy(), "seed", "seed", TypeConverters.toInt)
    validationCol = Param(Params._dummy(), "validationCol", "true for rows that only measure the loss",
                          TypeConverters.toString)
    rowsPerTask = Param(Params._dummy(), "rowsPerTask", "rows that one task trains on, about", TypeConverters.toInt)

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", predictionCol="prediction", hidden=100,
                 epochs=100, batchSize=64, syncEvery=10, learningRate=0.001, seed=42, validationCol=None,
                 rowsPerTask=50_000):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction",
                         hidden=100, epochs=100, batchSize=64, syncEvery=10, learningRate=0.001, seed=42,
                         rowsPerTask=50_000)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "NetworkRegressionModel":
        g = self.getOrDefault
        fcol, lcol = g(self.featuresCol), g(self.labelCol)
        held = F.col(g(self.validationCol)) if self.isDefined(self.validationCol) else F.lit(False)
        rows = dataset.select(vector_to_array(F.col(fcol), "float64").alias("x"),
                              F.col(lcol).cast("double").alias("y"), held.alias("held"))
        data = rows.repartition(-(-rows.count() // g(self.rowsPerTask)) or 1).persist()
        training = data.where("not held")
        first = training.first()
        d = len(first["x"])
        stats = training.select(F.posexplode("x").alias("i", "v"), "y").groupBy("i").agg(
            F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).collect()
        mean = np.zeros(d)
        std = np.ones(d)
        for r in stats:
            mean[r["i"]] = r["m"]
            std[r["i"]] = r["s"] if r["s"] else 1.0
        ystats = training.agg(F.avg("y").alias("m"), F.stddev_pop("y").alias("s")).first()
        ym, ys = float(ystats["m"]), float(ystats["s"] or 1.0)
        params = _init(d, g(self.hidden), g(self.seed))
        hidden, batch, lr = g(self.hidden), g(self.batchSize), g(self.learningRate)
        rounds = max(1, -(-g(self.epochs) // g(self.syncEvery)))
        losses: list[float] = []
        checks: list[float] = []
        for r in range(rounds):
            epochs = min(g(self.syncEvery), g(self.epochs) - r * g(self.syncEvery))
            shared = _pack(params)
            seed = g(self.seed) + r

            def train_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                frames = list(batches)
                if not frames:
                    return
                pdf = pd.concat(frames)
                if pdf.empty:
                    return
                x = (np.vstack(pdf["x"].to_numpy()) - mean) / std
                y = (pdf["y"].to_numpy(dtype=float) - ym) / ys
                held = pdf["held"].to_numpy(dtype=bool)
                p, loss, check = _local_epochs(_unpack(shared, d, hidden), x[~held], y[~held], epochs, batch, lr,
                                               seed + len(pdf), x[held], y[held])
                yield pd.DataFrame({"w": [_pack(p)], "n": [int((~held).sum())], "loss": [loss],
                                    "n_held": [int(held.sum())], "checked": [check]})

            parts = data.mapInPandas(
                train_partition, "w array<double>, n long, loss array<double>, n_held long, checked array<double>").collect()
            total, n_held = sum(p["n"] for p in parts), sum(p["n_held"] for p in parts)
            flat = sum(np.asarray(p["w"]) * p["n"] for p in parts) / total
            params = _unpack(flat, d, hidden)
            losses += (np.sum([p["loss"] for p in parts], axis=0) / total * ys * ys).tolist()
            if n_held:
                checks += (np.sum([p["checked"] for p in parts], axis=0) / n_held * ys * ys).tolist()
        data.unpersist()
        model = NetworkRegressionModel(
            weights=json.dumps({"params": _pack(params), "d": d, "hidden": hidden, "mean": mean.tolist(),
                                "std": std.tolist(), "ym": ym, "ys": ys, "loss": losses, "checked": checks}))
        return self._copyValues(model)


class NetworkRegressionModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted ``NetworkRegressor``; weights and scaling stored as JSON in a Param."""

    featuresCol = Param(Params._dummy(), "featuresCol", "features vector", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "prediction", TypeConverters.toString)
    hidden = Param(Params._dummy(), "hidden", "hidden units", TypeConverters.toInt)
    epochs = Param(Params._dummy(), "epochs", "epochs", TypeConverters.toInt)
    batchSize = Param(Params._dummy(), "batchSize", "mini-batch size", TypeConverters.toInt)
    syncEvery = Param(Params._dummy(), "syncEvery", "epochs between averaging", TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "Adam step", TypeConverters.toFloat)
    seed = Param(Params._dummy(), "seed", "seed", TypeConverters.toInt)
    weights = Param(Params._dummy(), "weights", "JSON weights", TypeConverters.toString)

    @keyword_only
    def __init__(self, weights=None):
        super().__init__()
        self._setDefault(featuresCol="features", predictionCol="prediction")
        self._set(**self._input_kwargs)

    def loss_history(self) -> list[float]:
        """Mean squared training error during each epoch."""
        return json.loads(self.getOrDefault(self.weights)).get("loss", [])

    def validation_history(self) -> list[float]:
        """Mean squared error on the validation rows after each epoch; empty without such rows.

        Between two averagings every task measures its own weights on its own rows.
        """
        return json.loads(self.getOrDefault(self.weights)).get("checked", [])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        w = json.loads(self.getOrDefault(self.weights))
        p = _unpack(w["params"], w["d"], w["hidden"])
        mean, std, ym, ys = np.array(w["mean"]), np.array(w["std"]), w["ym"], w["ys"]

        @F.pandas_udf("double")
        def predict(x: pd.Series) -> pd.Series:
            if len(x) == 0:
                return pd.Series([], dtype=float)
            xs = (np.vstack(x.to_numpy()) - mean) / std
            return pd.Series(_forward(p, xs)[1] * ys + ym)

        arr = vector_to_array(F.col(self.getOrDefault(self.featuresCol)), "float64")
        return dataset.withColumn(self.getOrDefault(self.predictionCol), predict(arr))
