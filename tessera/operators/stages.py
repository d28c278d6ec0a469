"""Custom pipeline stages that save and load like built-in ones.

Each stage keeps its settings in ``Param``s, so ``DefaultParamsWritable`` and
``DefaultParamsReadable`` persist it as JSON metadata and it composes in an
ordinary ``Pipeline``.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DropAndLabel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Drop named columns (absent names are ignored) and add a 0/1 label from a class column."""

    dropCols = Param(Params._dummy(), "dropCols", "columns to remove", TypeConverters.toListString)
    classCol = Param(Params._dummy(), "classCol", "column holding the class", TypeConverters.toString)
    positive = Param(Params._dummy(), "positive", "class value labelled 1.0", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "label column", TypeConverters.toString)

    @keyword_only
    def __init__(self, dropCols=None, classCol=None, positive=None, outputCol="label"):
        super().__init__()
        self._setDefault(dropCols=[], outputCol="label")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset.drop(*self.getOrDefault(self.dropCols))
        label = F.when(F.col(self.getOrDefault(self.classCol)) == F.lit(self.getOrDefault(self.positive)),
                       1.0).otherwise(0.0)
        return out.withColumn(self.getOrDefault(self.outputCol), label)


class CategoryImputer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fill nulls in string columns with their most frequent training value
    (ties to the smallest value).  Counting is a grouped aggregate per column."""

    inputCols = Param(Params._dummy(), "inputCols", "string columns to fill", TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "CategoryImputerModel":
        fills = {}
        for c in self.getOrDefault(self.inputCols):
            top = (dataset.filter(F.col(c).isNotNull()).groupBy(c).count()
                   .orderBy(F.col("count").desc(), F.col(c).asc()).first())
            fills[c] = None if top is None else top[0]
        model = CategoryImputerModel(fills=json.dumps(fills))
        return self._copyValues(model)


class CategoryImputerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted ``CategoryImputer``: the fill value of each column."""

    fills = Param(Params._dummy(), "fills", "JSON map column -> fill", TypeConverters.toString)

    @keyword_only
    def __init__(self, fills=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def fill_values(self) -> dict:
        return json.loads(self.getOrDefault(self.fills))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = {c: v for c, v in self.fill_values().items() if v is not None}
        return dataset.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


class ConstantFill(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replace nulls in string columns with a constant (e.g. 'missing')."""

    inputCols = Param(Params._dummy(), "inputCols", "columns", TypeConverters.toListString)
    value = Param(Params._dummy(), "value", "replacement", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, value="missing"):
        super().__init__()
        self._setDefault(value="missing")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        v = self.getOrDefault(self.value)
        return dataset.withColumns({c: F.coalesce(F.col(c), F.lit(v))
                                    for c in self.getOrDefault(self.inputCols)})


class DeriveColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Add columns computed by the caller's own SQL expressions, which are saved with the stage."""

    expressions = Param(Params._dummy(), "expressions", "JSON map column -> SQL expression", TypeConverters.toString)

    @keyword_only
    def __init__(self, expressions=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        named = json.loads(self.getOrDefault(self.expressions))
        return dataset.withColumns({name: F.expr(expression) for name, expression in named.items()})
