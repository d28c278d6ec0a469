"""Descriptive profiles of churn customers: counts, means, sums and filters by group.

Every job counts each customer once.  Groups compare values exactly as stored
(case and blanks matter) and null forms its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.frame import (
    center_by_group,
    group_agg,
    group_count,
    group_sum,
    select_by_type,
)
from tessera.plans.churn import KEY, LABEL_COLUMN, churn_table, customers

MARITAL_STATUS_COUNTS_SQL = """
SELECT marital_status, count(*) AS count
FROM (SELECT DISTINCT * FROM card_holders) GROUP BY marital_status
"""

MARITAL_STATUS_AGE_PROFILE_SQL = """
SELECT marital_status, avg(customer_age)::DOUBLE AS avg_customer_age,
       count(customer_age) AS tot_customer_age
FROM (SELECT DISTINCT * FROM card_holders) GROUP BY marital_status
"""

DEPENDENTS_BY_GENDER_AGE_SQL = """
SELECT gender, customer_age, sum(dependent_count)::BIGINT AS sum_dependent_count
FROM (SELECT DISTINCT * FROM card_holders) GROUP BY gender, customer_age
"""

MEAN_CUSTOMER_AGE_SQL = """
SELECT avg(customer_age)::DOUBLE AS mean_customer_age, count(customer_age) AS n_ages
FROM (SELECT DISTINCT * FROM card_holders)
"""

ATTRITION_FLAG_VALUES_SQL = """
SELECT attrition_flag, count(DISTINCT clientnum) AS n_customers
FROM card_holders GROUP BY attrition_flag
"""

AGE_MINUS_EDUCATION_MEAN_SQL = """
WITH c AS (SELECT DISTINCT * FROM card_holders)
SELECT clientnum, education_level, customer_age,
       customer_age - avg(customer_age) OVER (PARTITION BY education_level) AS Age_minus_AvgAge
FROM c
"""

COLLEGE_CUSTOMERS_FILTER_SQL = """
SELECT DISTINCT clientnum, education_level, attrition_flag, customer_age
FROM card_holders WHERE education_level = 'college'
"""

CHURN_CATEGORICAL_COLUMNS_SQL = """
SELECT DISTINCT clientnum, gender, education_level, marital_status, income_category, card_category
FROM card_holders
"""


def marital_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customers per marital status (null is a group)."""
    return group_count(customers(spark, root), ["marital_status"])


def marital_status_age_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean and count of known ages per marital status."""
    return group_agg(customers(spark, root), ["marital_status"], {
        "avg_customer_age": F.avg("customer_age"),
        "tot_customer_age": F.count("customer_age"),
    })


def dependents_by_gender_age(spark: SparkSession, root: str) -> DataFrame:
    """Total dependents per (gender, age)."""
    return group_sum(customers(spark, root), ["gender", "customer_age"], "dependent_count",
                     alias="sum_dependent_count")


def mean_customer_age(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the known ages over all customers, and how many there are, as one row."""
    return customers(spark, root).agg(
        F.avg("customer_age").alias("mean_customer_age"),
        F.count("customer_age").alias("n_ages"))


def attrition_flag_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct label classes with their customer counts."""
    return group_count(customers(spark, root), [LABEL_COLUMN]).withColumnRenamed(
        "count", "n_customers")


def age_minus_education_mean(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's age minus the mean known age of their education level."""
    df = customers(spark, root).select(KEY, "education_level", "customer_age")
    return center_by_group(df, ["education_level"], "customer_age", "Age_minus_AvgAge")


def college_customers_filter(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose education level is exactly 'college' (case- and blank-sensitive).

    The filter runs before de-duplication so it is pushed into the Parquet scan.
    """
    df = churn_table(spark, root).filter(F.col("education_level") == "college")
    return df.select(KEY, "education_level", LABEL_COLUMN, "customer_age").dropDuplicates([KEY])


def churn_categorical_columns(spark: SparkSession, root: str) -> DataFrame:
    """The key and every string column except the label, chosen from the schema."""
    df = customers(spark, root)
    categorical = select_by_type(df, "categorical", exclude=[LABEL_COLUMN])
    return df.select(KEY, *categorical)
