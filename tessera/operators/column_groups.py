"""Different preparation for different columns, fitted, saved and applied as one stage."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ColumnGroups(Estimator):
    """Fits a chain of stages for every group of columns and joins what they give to one vector.

    ``chains`` maps a name to a list of stages, and ``outputs`` the same names to those of the resulting
    columns (numbers, arrays or vectors) that go into ``outputCol``, in this order.  Every chain sees the
    columns that the frame had at first and what its own stages add, so one cannot disturb another; no
    stage may drop rows.  The fitted copy adds ``outputCol`` to the frame, which otherwise stays as it
    is, and saves and loads as one stage.
    """

    def __init__(self, chains: Mapping[str, Sequence], outputs: Mapping[str, Sequence[str]], outputCol: str = "features"):
        super().__init__()
        self.chains, self.outputs, self.outputCol = dict(chains), {k: list(v) for k, v in outputs.items()}, outputCol

    def _fit(self, dataset: DataFrame) -> ColumnGroupsModel:
        fitted = {name: Pipeline(stages=list(stages)).fit(dataset) for name, stages in self.chains.items()}
        return ColumnGroupsModel(fitted, self.outputs, self.outputCol)


class ColumnGroupsModel(Model, MLReadable, MLWritable):
    """Fitted ``ColumnGroups``."""

    def __init__(self, chains: Mapping[str, PipelineModel], outputs: Mapping[str, Sequence[str]], outputCol: str):
        super().__init__()
        self.chains, self.outputs, self.outputCol = dict(chains), dict(outputs), outputCol

    def slot_names(self) -> list[tuple[str, str | None]]:
        """What each number of the output is: a column, and its value for categories.

        Known for stages of this module; a column that another stage gives counts as one number.
        """
        names = []
        for chain, columns in self.outputs.items():
            told = [stage.slots() for stage in self.chains[chain].stages if hasattr(stage, "slots")]
            known = {column: slots for own in told for column, slots in own.items()}
            names += [slot for column in columns for slot in known.get(column, [(column, None)])]
        return names

    def _transform(self, dataset: DataFrame) -> DataFrame:
        kept = {f"_kept{i}": name for i, name in enumerate(dataset.columns) if name != self.outputCol}
        out = dataset.withColumnsRenamed({name: held for held, name in kept.items()}).drop(self.outputCol)
        for i, (chain, columns) in enumerate(self.outputs.items()):
            fresh = out.withColumns({name: F.col(held) for held, name in kept.items()})
            changed = self.chains[chain].transform(fresh)
            out = changed.select(*out.columns, F.concat(*(_array(changed, c) for c in columns)).alias(f"_part{i}"))
        joined = array_to_vector(F.concat(*(f"_part{i}" for i in range(len(self.outputs)))))
        return out.select(*(F.col(held).alias(name) for held, name in kept.items()), joined.alias(self.outputCol))

    def write(self) -> MLWriter:
        return _GroupsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _GroupsReader()


def _array(frame: DataFrame, column: str) -> Column:
    """A column of numbers, arrays or vectors as an array of doubles."""
    kind = dict(frame.dtypes)[column]
    if kind == "vector":
        return vector_to_array(column)
    return F.col(column).cast("array<double>") if kind.startswith("array") else F.array(F.col(column).cast("double"))


class _GroupsWriter(MLWriter):
    def __init__(self, model: ColumnGroupsModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        about = {"outputs": self.model.outputs, "outputCol": self.model.outputCol}
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata={"groups": about})
        for name, chain in self.model.chains.items():
            chain.write().save(f"{path}/chains/{name}")


class _GroupsReader(MLReader):
    def load(self, path: str) -> ColumnGroupsModel:
        about = DefaultParamsReader.loadMetadata(path, self.sparkSession)["groups"]
        chains = {name: PipelineModel.load(f"{path}/chains/{name}") for name in about["outputs"]}
        return ColumnGroupsModel(chains, about["outputs"], about["outputCol"])


class _Saved(DefaultParamsReadable, DefaultParamsWritable):
    """What a fitted stage has learned, as JSON in a parameter that is saved with it."""

    learned = Param(Params._dummy(), "learned", "JSON map column -> what was learned", TypeConverters.toString)

    def values(self) -> dict:
        return json.loads(self.getOrDefault(self.learned))


class CategorySlots(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """One 0/1 number for each value that a string column has in training, in code-point order.

    The output column ``<name>_slots`` is an array.  Values that are null or new give zeros only.
    """

    inputCols = Param(Params._dummy(), "inputCols", "string columns", TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CategorySlotsModel:
        names = self.getOrDefault(self.inputCols)
        found = dataset.agg(*(F.sort_array(F.collect_set(c)).alias(c) for c in names)).first().asDict()
        return CategorySlotsModel(learned=json.dumps(found))


class CategorySlotsModel(Model, _Saved):
    """Fitted ``CategorySlots``: the values of each column."""

    @keyword_only
    def __init__(self, learned=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def slots(self) -> dict[str, list[tuple[str, str | None]]]:
        return {f"{c}_slots": [(c, v) for v in values] for c, values in self.values().items()}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        one = lambda c, v: F.coalesce((F.col(c) == F.lit(v)).cast("double"), F.lit(0.0))
        return dataset.withColumns({f"{c}_slots": F.array(*(one(c, v) for v in values)).cast("array<double>")
                                    for c, values in self.values().items()})


class FillAndScale(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Missing numbers become the training mean, then all are centred and scaled to unit deviation.

    ``ddof`` is what is taken off the number of values in the divisor of the variance: 0 for the
    population's, 1 for the sample's.  The deviation is that of the filled values; a column without any
    gives 0.  Outputs are named ``<name>_scaled``.
    """

    inputCols = Param(Params._dummy(), "inputCols", "numeric columns", TypeConverters.toListString)
    ddof = Param(Params._dummy(), "ddof", "0 or 1", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, ddof=0):
        super().__init__()
        self._setDefault(ddof=0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> FillAndScaleModel:
        names, ddof = self.getOrDefault(self.inputCols), self.getOrDefault(self.ddof)
        value = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in names}
        row = dataset.agg(F.count("*").alias("_n"), *(a for i, c in enumerate(names) for a in (
            F.avg(value[c]).alias(f"m{i}"), F.var_pop(value[c]).alias(f"v{i}"), F.count(value[c]).alias(f"n{i}"),
            F.min(value[c]).alias(f"low{i}"), F.max(value[c]).alias(f"high{i}")))).first()
        learned = {}
        for i, c in enumerate(names):
            # Filled values lie on the mean and add nothing to the sum of squares.
            varies = row[f"n{i}"] and row[f"low{i}"] < row[f"high{i}"] and row["_n"] > ddof
            spread = (row[f"v{i}"] * row[f"n{i}"] / (row["_n"] - ddof))**0.5 if varies else 0.0
            learned[c] = [row[f"m{i}"] or 0.0, spread]
        return FillAndScaleModel(learned=json.dumps(learned))


class FillAndScaleModel(Model, _Saved):
    """Fitted ``FillAndScale``: mean and deviation of each column."""

    @keyword_only
    def __init__(self, learned=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def slots(self) -> dict[str, list[tuple[str, str | None]]]:
        return {f"{c}_scaled": [(c, None)] for c in self.values()}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def scaled(c: str, mean: float, spread: float) -> Column:
            x = F.col(c).cast("double")
            return F.when(x.isNull() | F.isnan(x) | F.lit(spread == 0), 0.0).otherwise((x - mean) / (spread or 1.0))

        return dataset.withColumns({f"{c}_scaled": scaled(c, *about) for c, about in self.values().items()})
