"""Model-registry jobs: the current state of every live model version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.registry import current_versions
from tessera.sources import load


def registry_current_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each live version's stage, description and run, flagging the latest per stage."""
    return current_versions(load(spark, root, "registry_log"))
