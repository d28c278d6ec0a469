"""Nearest-neighbour jobs: imputing card-usage gaps and classifying churn customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.neighbors import nearest_neighbors
from tessera.plans.churn import KEY, LABEL_COLUMN, labelled_customers, train_test
from tessera.session import cut_lineage
from tessera.sources import load

USAGE_KEY = "CUST_ID"
USAGE_BLOCK = "TENURE"
USAGE_TARGETS = ("MINIMUM_PAYMENTS", "CREDIT_LIMIT")


def usage_coordinates(df: DataFrame) -> list[str]:
    """Every numeric column except the blocking column."""
    numeric = {"double", "bigint", "int", "float"}
    return [c for c, t in df.dtypes if t in numeric and c != USAGE_BLOCK]


def knn_impute(df: DataFrame, key: str, targets, coords, k: int = 5, block_cols=()) -> DataFrame:
    """Rows with a gap in any target column, each gap filled with the mean of that column
    over the ``k`` nearest rows of the same block that have it (the column mean if none)."""
    missing = F.lit(False)
    for t in targets:
        missing = missing | F.col(t).isNull() | F.isnan(t)
    incomplete = df.filter(missing)
    result = incomplete.select(key, *targets)
    for t in targets:
        present = F.col(t).isNotNull() & ~F.isnan(t)
        queries = df.filter(~present)
        donors = df.filter(present)
        neighbours = nearest_neighbors(queries, donors, key, coords, k, block_cols, carry=[t])
        fills = neighbours.groupBy("query_key").agg(F.avg(t).alias(f"__fill_{t}"))
        overall = df.agg(F.avg(F.when(present, F.col(t)))).first()[0]
        result = (result.join(fills, result[key] == fills["query_key"], "left").drop("query_key")
                  .withColumn(t, F.when(F.col(t).isNotNull() & ~F.isnan(t), F.col(t))
                              .otherwise(F.coalesce(F.col(f"__fill_{t}"), F.lit(overall))))
                  .drop(f"__fill_{t}"))
    return result


def card_usage_knn_impute(spark: SparkSession, root: str) -> DataFrame:
    """Minimum payments and credit limits filled from the five nearest same-tenure customers."""
    df = load(spark, root, "card_usage")
    return knn_impute(df, USAGE_KEY, USAGE_TARGETS, usage_coordinates(df), 5, [USAGE_BLOCK])


def churn_knn_classifier(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each test customer's class by majority of its five nearest training customers."""
    df, features = labelled_customers(spark, root)
    # The search reads its inputs several times; stored, they are not rid of copies anew each time.
    train, test = train_test(cut_lineage(df.select(KEY, LABEL_COLUMN, *features, "u")))
    neighbours = nearest_neighbors(test, train, KEY, features, k, carry=[LABEL_COLUMN],
                                   exclude_self=False)
    votes = neighbours.groupBy("query_key", LABEL_COLUMN).agg(F.count(F.lit(1)).alias("n"))
    winner = votes.groupBy("query_key").agg(
        F.max(F.struct("n", F.col(LABEL_COLUMN).alias("cls"))).alias("__w"))
    return test.select(KEY, LABEL_COLUMN).join(
        winner, test[KEY] == winner["query_key"]).select(
        KEY, LABEL_COLUMN, F.col("__w.cls").alias("prediction"), F.col("__w.n").cast("int").alias("n_agree"))
