"""Random Fourier features: an explicit map whose inner products approximate an RBF kernel.

``z(x) = sqrt(2 / D) cos(W x + b)`` with ``W ~ N(0, 2 gamma I)`` and
``b ~ U(0, 2 pi)`` (Rahimi and Recht, 2007).  A linear max-margin classifier on
``z(x)`` approximates a kernel SVM while training stays a distributed linear
fit.  The map is applied by a vectorised pandas UDF (one matrix product per
Arrow batch).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fourier_weights(d: int, components: int, gamma: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(d, components))
    b = rng.uniform(0.0, 2.0 * np.pi, size=components)
    return w, b


class RandomFourierFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Map a vector column to ``components`` random Fourier features of an RBF kernel."""

    inputCol = Param(Params._dummy(), "inputCol", "input vector column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output vector column", TypeConverters.toString)
    gamma = Param(Params._dummy(), "gamma", "RBF kernel width", TypeConverters.toFloat)
    components = Param(Params._dummy(), "components", "number of features", TypeConverters.toInt)
    numInputs = Param(Params._dummy(), "numInputs", "input dimension", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "random seed", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, gamma=None, components=256, numInputs=None, seed=42):
        super().__init__()
        self._setDefault(components=256, seed=42)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        w, b = fourier_weights(self.getOrDefault(self.numInputs), self.getOrDefault(self.components),
                               self.getOrDefault(self.gamma), self.getOrDefault(self.seed))
        scale = np.sqrt(2.0 / w.shape[1])

        @F.pandas_udf("array<double>")
        def fourier(x: pd.Series) -> pd.Series:
            if len(x) == 0:
                return pd.Series([], dtype=object)
            z = scale * np.cos(np.vstack(x.to_numpy()) @ w + b)
            return pd.Series(list(z))

        arr = vector_to_array(F.col(self.getOrDefault(self.inputCol)), "float64")
        return dataset.withColumn(self.getOrDefault(self.outputCol), array_to_vector(fourier(arr)))
