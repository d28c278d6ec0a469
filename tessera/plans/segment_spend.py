"""How well does a customer's order count predict their spend, per market segment?

Orders are aggregated per customer (partial aggregation before the shuffle),
joined to customers, split 70/30 by a keyed hash, and one least-squares line of
spend on order count is fitted to the training customers from a single
aggregate.  Test customers are scored and RMSE and R^2 reported per segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import keyed_uniform
from tessera.operators.linear import fit_line
from tessera.operators.metrics import regression_scores
from tessera.sources import load

SEGMENT_SPEND_REGRESSION_SQL = """
WITH per_customer AS (
    SELECT o_custkey, count(*) AS n_orders, sum(o_totalprice) AS spend
    FROM orders GROUP BY o_custkey),
features AS (
    SELECT c.c_custkey, c.c_mktsegment, p.n_orders::DOUBLE AS x, p.spend AS y,
           ('0x' || substr(md5('42:' || c.c_custkey::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u
    FROM customer c JOIN per_customer p ON c.c_custkey = p.o_custkey),
line AS (
    SELECT regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM features WHERE u < 0.7)
SELECT c_mktsegment, count(*) AS n_test,
       sqrt(avg(power(y - (a + b * x), 2))) AS rmse,
       1 - avg(power(y - (a + b * x), 2)) / var_pop(y) AS r2
FROM features, line
WHERE u >= 0.7
GROUP BY c_mktsegment
"""


def customer_spend(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer with at least one order: segment, ``n_orders`` and ``spend``."""
    per_customer = orders.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("o_totalprice").alias("spend"))
    return customer.select("c_custkey", "c_mktsegment").join(
        per_customer, customer.c_custkey == per_customer.o_custkey, "inner").drop("o_custkey")


def segment_spend_regression(spark: SparkSession, root: str) -> DataFrame:
    """RMSE and R^2 per market segment of a spend ~ order-count line fitted on 70% of customers."""
    spend = customer_spend(load(spark, root, "customer"), load(spark, root, "orders"))
    spend = spend.withColumns({"u": keyed_uniform("c_custkey"),
                               "n_orders": F.col("n_orders").cast("double")})
    line = fit_line(spend.filter(F.col("u") < 0.7), "n_orders", "spend").first()
    scored = (spend.filter(F.col("u") >= 0.7)
              .withColumn("prediction", F.lit(line["intercept"]) + F.lit(line["slope"]) * F.col("n_orders")))
    scores = regression_scores(scored, "spend", "prediction", by=["c_mktsegment"])
    return scores.select("c_mktsegment", F.col("n").alias("n_test"), "rmse", "r2")
