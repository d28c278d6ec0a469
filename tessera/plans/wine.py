"""Wine samples: the good-wine label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions import threshold_label
from tessera.sources import load

WINE_GOOD_LABEL_SQL = """
SELECT *, CASE WHEN quality >= 7 THEN 1.0 ELSE 0.0 END AS good FROM wine_samples
"""


def wine_good_label(spark: SparkSession, root: str) -> DataFrame:
    """Every wine with ``good`` = 1.0 when quality >= 7 (7 counts as good)."""
    return load(spark, root, "wine_samples").withColumn("good", threshold_label("quality", 7))
