"""Reproducible train/test splits, holdouts, samples, folds and class balancing of churn customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.split import assign_folds, exact_split, sample_rows, split_label, undersample
from tessera.plans.churn import (
    KEY,
    LABEL_COLUMN,
    LABEL_SQL,
    customers,
    hash_sql,
    uniform_sql,
    with_label,
)

CUSTOMER_TRAIN_TEST_SPLIT_SQL = f"""
SELECT clientnum, u, CASE WHEN u < 0.7 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT clientnum, {uniform_sql('clientnum')} AS u FROM card_holders)
"""

CUSTOMER_EXACT_HOLDOUT_SQL = f"""
WITH c AS (SELECT DISTINCT clientnum FROM card_holders),
r AS (SELECT clientnum, row_number() OVER (ORDER BY {hash_sql('clientnum', 'holdout')}, clientnum) AS rn,
             count(*) OVER () AS n FROM c)
SELECT clientnum, CASE WHEN rn <= ceil(n * 0.25) THEN 'test' ELSE 'train' END AS split FROM r
"""

CUSTOMER_SAMPLE_SQL = f"""
SELECT DISTINCT clientnum, attrition_flag FROM card_holders
WHERE {uniform_sql('clientnum', 'sample')} < 0.1
"""

CUSTOMER_STRATIFIED_FOLDS_SQL = f"""
WITH c AS (SELECT DISTINCT clientnum, {LABEL_SQL} AS label FROM card_holders)
SELECT clientnum, label,
       ((row_number() OVER (PARTITION BY label ORDER BY {hash_sql('clientnum', 'fold')}, clientnum) - 1) % 5)::INTEGER AS fold
FROM c
"""

CHURN_UNDERSAMPLE_SQL = f"""
WITH c AS (SELECT DISTINCT clientnum, {LABEL_SQL} AS label FROM card_holders),
sizes AS (SELECT label, count(*) AS size FROM c GROUP BY label),
m AS (SELECT min(size) AS m FROM sizes),
r AS (SELECT clientnum, label,
             row_number() OVER (PARTITION BY label ORDER BY {hash_sql('clientnum', 'under')}, clientnum) AS rn
      FROM c)
SELECT clientnum, r.label FROM r JOIN sizes USING (label), m
WHERE rn <= CASE WHEN size = m THEN size ELSE least(size, floor(1.0 * m)) END
"""


def customer_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's hash coordinate ``u`` and its 70/30 part."""
    return split_label(customers(spark, root).select(KEY), KEY).select(KEY, "u", "split")


def customer_exact_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Exactly a quarter of the customers (ceil) held out by seeded hash order."""
    return exact_split(customers(spark, root).select(KEY), KEY, 0.25).select(KEY, "split")


def customer_sample(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible 10% Bernoulli sample, independent of the train/test split."""
    return sample_rows(customers(spark, root), KEY, 0.1).select(KEY, LABEL_COLUMN)


def customer_stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five folds, balanced within each class."""
    df = with_label(customers(spark, root)).select(KEY, "label")
    return assign_folds(df, KEY, 5, stratify="label").select(KEY, "label", "fold")


def churn_undersample(spark: SparkSession, root: str) -> DataFrame:
    """Classes balanced by thinning the larger class to the size of the smaller."""
    df = with_label(customers(spark, root)).select(KEY, "label")
    return undersample(df, "label", KEY, 1.0).select(KEY, "label")
