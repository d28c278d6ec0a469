"""One saved preparation of customers for churn models, learned from training customers only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import keyed_uniform
from tessera.operators.column_groups import CategorySlots, ColumnGroups, ColumnGroupsModel, FillAndScale
from tessera.operators.features import as_array
from tessera.operators.stages import CategoryImputer
from tessera.plans.churn import CATEGORY_COLUMNS, KEY, customers, numeric_features
from tessera.session import work_dir


def prepare_customers(df: DataFrame, path: str) -> DataFrame:
    """``features`` of every customer, by a preparation saved at ``path``/preparation and read again.

    What each feature is stands in ``path``/slots: its position, column and, for categories, value.
    """
    numbers, categories = numeric_features(df), list(CATEGORY_COLUMNS)
    preparation = ColumnGroups(
        chains={"categories": [CategoryImputer(inputCols=categories), CategorySlots(inputCols=categories)],
                "numbers": [FillAndScale(inputCols=numbers)]},
        outputs={"categories": [f"{c}_slots" for c in categories], "numbers": [f"{c}_scaled" for c in numbers]})
    preparation.fit(df.where(keyed_uniform(KEY) < 0.7)).write().save(f"{path}/preparation")
    saved = ColumnGroupsModel.load(f"{path}/preparation")
    slots = [(i, column, value) for i, (column, value) in enumerate(saved.slot_names())]
    df.sparkSession.createDataFrame(slots, "position int, column string, value string").coalesce(1).write.parquet(f"{path}/slots")
    return saved.transform(df)


def churn_feature_preparation(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's categories as 0/1 slots and numbers in deviations from the training mean."""
    prepared = prepare_customers(customers(spark, root), work_dir(spark, "churn_feature_preparation"))
    return prepared.select(KEY, F.transform(as_array("features"), lambda x: F.round(x, 6)).alias("features"))
