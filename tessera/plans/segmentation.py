"""Customer segmentation with k-means on unscaled card-usage features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.features import assemble
from tessera.operators.metrics import silhouette
from tessera.operators.models import kmeans
from tessera.session import work_dir
from tessera.sources import load

KEY = "CUST_ID"


def usage_features(df: DataFrame) -> list[str]:
    """Every numeric column in schema order (the key is text and excluded)."""
    numeric = {"double", "bigint", "int", "float"}
    return [c for c, t in df.dtypes if t in numeric]


def cluster_centers(df: DataFrame, features: list[str], cluster: str = "cluster") -> DataFrame:
    """Mean feature vector of each cluster's members, as a table (one grouped aggregate)."""
    return df.groupBy(cluster).agg(F.count(F.lit(1)).alias("n_members"),
                                   *[F.avg(c).alias(c) for c in features])


def card_segmentation_kmeans(spark: SparkSession, root: str, k: int = 7) -> DataFrame:
    """Each fully observed customer's cluster among seven; centres and silhouette are recorded.

    k-means runs to convergence, so every customer is nearest the mean of its
    own cluster.  The centres table and the mean silhouette (squared
    Euclidean) are written below the shared work folder.
    """
    df = load(spark, root, "card_usage")
    features = usage_features(df)
    vectors = assemble(features, "features", "skip").transform(df).persist()
    model = kmeans("features", k=k, seed=42, max_iter=300).setTol(0.0).fit(vectors)
    clustered = model.transform(vectors).withColumn("cluster", F.col("cluster").cast("int"))
    out = work_dir(spark, "card_segmentation_kmeans")
    cluster_centers(clustered, features).write.parquet(out + "/centers")
    score = silhouette(clustered, "features", "cluster")
    spark.createDataFrame([(float(score), model.summary.trainingCost)],
                          "silhouette double, within_cluster_sse double").write.parquet(out + "/quality")
    return clustered.select(KEY, "cluster")
