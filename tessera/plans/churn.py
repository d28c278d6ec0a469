"""Shared preparation of the credit-card churn table.

The table can repeat a customer's row (the whole row), so most jobs first keep
one row per ``clientnum``.  The label is 1.0 for the attrited class.  Numeric
features are every integer or double column except the key and the two
classifier scores that leak the label.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, IntegerType

from tessera.functions import binary_label, keyed_uniform
from tessera.operators.frame import distinct_by_key
from tessera.sources import load

KEY = "clientnum"
LABEL_COLUMN = "attrition_flag"
POSITIVE_CLASS = "Attrited Customer"
NEGATIVE_CLASS = "Existing Customer"
LEAKING_COLUMNS = ("naive_bayes_score_1", "naive_bayes_score_2")
CATEGORY_COLUMNS = ("gender", "education_level", "marital_status", "income_category", "card_category")


def churn_table(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "card_holders")


def customers(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer (repeated rows are identical, so any copy will do)."""
    return distinct_by_key(churn_table(spark, root), KEY)


def numeric_features(df: DataFrame) -> list[str]:
    """Integer and double columns except the key and the leaking scores, in schema order."""
    numeric = (LongType, DoubleType, IntegerType)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, numeric) and f.name != KEY and f.name not in LEAKING_COLUMNS
            and f.name != "label"]


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", binary_label(LABEL_COLUMN, POSITIVE_CLASS))


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with no null or NaN among ``cols``."""
    ok = reduce(lambda a, b: a & b,
                [F.col(c).isNotNull() & ~F.isnan(F.col(c)) for c in cols], F.lit(True))
    return df.filter(ok)


def labelled_customers(spark: SparkSession, root: str, complete: bool = True) -> tuple[DataFrame, list[str]]:
    """Distinct customers with ``label`` and the split coordinate ``u``; with ``complete``,
    only customers with every numeric feature present.  Returns the frame and the features."""
    df = customers(spark, root)
    features = numeric_features(df)
    if complete:
        df = complete_rows(df, features)
    df = with_label(df).withColumn("u", keyed_uniform(KEY))
    return df, features


def train_test(df: DataFrame, cut: float = 0.7) -> tuple[DataFrame, DataFrame]:
    """Keyed split on ``u``: below ``cut`` is train, the rest test."""
    return df.filter(F.col("u") < cut), df.filter(F.col("u") >= cut)


# DuckDB expressions shared by the reference SQL of the churn jobs.
DISTINCT_CUSTOMERS_SQL = "(SELECT DISTINCT * FROM card_holders)"
LABEL_SQL = "CASE WHEN attrition_flag = 'Attrited Customer' THEN 1.0 ELSE 0.0 END"
NUMERIC_FEATURES = (
    "customer_age", "dependent_count", "months_on_book", "total_relationship_count",
    "months_inactive_12_mon", "contacts_count_12_mon", "credit_limit", "total_revolving_bal",
    "avg_open_to_buy", "total_amt_chng_q4_q1", "total_trans_amt", "total_trans_ct",
    "total_ct_chng_q4_q1", "avg_utilization_ratio",
)
COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}::DOUBLE)" for c in NUMERIC_FEATURES)


def uniform_sql(key: str, salt: str | None = None) -> str:
    """DuckDB form of ``keyed_uniform``."""
    prefix = "42:" if salt is None else f"42:{salt}:"
    return f"('0x' || substr(md5('{prefix}' || {key}::VARCHAR), 1, 8))::BIGINT / 4294967296.0"


def hash_sql(key: str, salt: str | None = None) -> str:
    """DuckDB form of ``hash_hex8``."""
    prefix = "42:" if salt is None else f"42:{salt}:"
    return f"('0x' || substr(md5('{prefix}' || {key}::VARCHAR), 1, 8))::BIGINT"
