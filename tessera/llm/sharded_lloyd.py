"""Exact k-means over integer vectors whose dimensions are dealt to column blocks.

Vectors are cut twice: into blocks of rows, and each of those into column blocks.  A task that
holds a column block needs only the same columns of the centroids.  It adds up squared differences
there; the sums of all column blocks give the exact distances, and each column block then moves its
own part of the centroids.  Between tasks only distances, labels and sums of components travel,
never the vectors.  All arithmetic is on integers, so results depend neither on the order of rows
nor on how they are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tessera.llm.tables import stored

#: Components beyond this could make a squared distance exceed 64 bits.
LARGEST = 1 << 27
RESULT = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def integer_vectors(vectors: DataFrame, key: str, vector: str, dimensions: int, scale: int) -> DataFrame:
    """``key`` and ``parts`` = floor(scale * component) of the vectors that can be clustered."""
    x = F.col(vector)
    fits = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < LARGEST / scale))
    return vectors.where((F.size(x) == dimensions) & fits).select(
        F.col(key).alias("key"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("parts"))


def first_centroids(rows: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hashes of seed and key, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    chosen = rows.select(order.alias("order"), "parts").orderBy("order", "parts").limit(clusters).collect()
    return np.array([row["parts"] for row in chosen], np.int64)


def _tiles(rows: DataFrame, block_rows: int, width: int) -> DataFrame:
    """Blocks of rows, each as one table row per column block; the first one carries the keys."""
    key = StructField("keys", ArrayType(rows.schema["key"].dataType))
    out = StructType([*StructType.fromDDL("shard int, n int, data binary").fields, key])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), block_rows):
                part = batch.slice(at, block_rows)
                values = part.column(1).flatten().to_numpy().reshape(len(part), -1).astype(np.int32)
                columns = range(0, values.shape[1], width)
                # An empty list of keys for every column block but the first.
                keys = pa.ListArray.from_arrays([0] + [len(part)] * len(columns), part.column(0))
                yield pa.RecordBatch.from_arrays([
                    pa.array(range(len(columns)), pa.int32()), pa.array([len(part)] * len(columns), pa.int32()),
                    pa.array([values[:, c:c + width].tobytes() for c in columns], pa.binary()), keys], out.names)

    # Column blocks of one block of rows leave their task one after the other.
    return rows.mapInArrow(cut, out).withColumn("block", F.monotonically_increasing_id() - F.col("shard"))


def _distances(values: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centroids over the given columns."""
    wide = values.astype(np.int64)
    return np.stack([((wide - c) ** 2).sum(1) for c in centroids], 1)


def _sums(values: np.ndarray, labels: np.ndarray, clusters: int) -> np.ndarray:
    """For each cluster its number of rows and the sums of their components."""
    out = np.zeros((clusters, values.shape[1] + 1), np.int64)
    for c in range(clusters):
        mine = values[labels == c]
        out[c, 0], out[c, 1:] = len(mine), mine.sum(0, dtype=np.int64)
    return out


def _nearest(tiles: RDD, centroids: np.ndarray, width: int, parts: int) -> RDD:
    """For each block of rows the nearest centroid of every row, and its squared distance."""
    slices = [centroids[:, c:c + width] for c in range(0, centroids.shape[1], width)]
    partial = tiles.map(lambda tile: (tile[0][0], _distances(tile[1], slices[tile[0][1]])))
    return partial.reduceByKey(np.add, parts).mapValues(lambda d: (d.argmin(1).astype(np.int32), d.min(1)))


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", dimensions: int = 64,
                    clusters: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024,
                    width: int = 32, block_rows: int = 4096) -> DataFrame:
    """The cluster of every vector after ``rounds`` rounds of Lloyd's algorithm.

    Returns ``key`` under its name, ``cluster``, ``distance`` (squared, to the cluster's centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all), and
    ``centroid_sha256`` (of the centroid's components, as decimal integers joined by commas).  Other
    columns are not read, so their names do not matter; ``key`` must not have one of the new names.

    Components become floor(scale * x).  Vectors that are null, have another number of components
    or hold a null, non-finite or huge one (``scale * x`` from 2**27 on) are left out.  Repeated rows
    each count and each return.  Equal distances go to the smaller cluster number; a cluster without
    vectors keeps its centroid.  With fewer vectors than clusters, each is a first centroid; a table
    without vectors gives an empty result.  ``width`` is the number of columns of a column block.
    """
    spark = vectors.sparkSession
    rows = integer_vectors(vectors, key, vector, dimensions, scale)
    names = StructType([StructField(key, rows.schema["key"].dataType), *StructType.fromDDL(RESULT).fields])
    centroids = first_centroids(rows, clusters, seed)
    if not len(centroids):
        return spark.createDataFrame([], names)
    clusters = len(centroids)

    table = stored(_tiles(rows, block_rows, width), "lloyd-tiles")
    tiles = table.select("block", "shard", "n", "data").rdd.map(
        lambda r: ((r["block"], r["shard"]), np.frombuffer(r["data"], np.int32).reshape(r["n"], -1))
    ).partitionBy(int(spark.conf.get("spark.sql.shuffle.partitions"))).persist(StorageLevel.MEMORY_AND_DISK)
    parts = tiles.getNumPartitions()
    shards = range(-(-dimensions // width))

    for _ in range(rounds):
        # Dealt like the vectors, so that these stay where they are and only labels travel.
        labels = _nearest(tiles, centroids, width, parts).flatMap(
            lambda found: [((found[0], s), found[1][0]) for s in shards]).partitionBy(parts)
        sums = dict(tiles.join(labels, parts).map(lambda tile: (tile[0][1], _sums(*tile[1], clusters)))
                    .reduceByKey(np.add, len(shards)).collect())
        counts = sums[0][:, :1]
        moved = np.concatenate([sums[s][:, 1:] for s in shards], 1) // np.maximum(counts, 1)
        centroids = np.where(counts > 0, moved, centroids)

    labelled = stored(spark.createDataFrame(
        _nearest(tiles, centroids, width, parts).map(lambda b: (b[0], b[1][0].tolist(), b[1][1].tolist())),
        "block long, clusters array<int>, distances array<long>"), "lloyd-labels")
    tiles.unpersist()

    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    found = table.where("shard = 0").select("block", "keys").join(labelled, "block").select(
        F.inline(F.arrays_zip("keys", "clusters", "distances"))).toDF(key, "cluster", "distance")
    within = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = {r["cluster"]: r["cluster_inertia"] for r in within.collect()}
    about = spark.createDataFrame([(c, total, sum(totals.values()), hashes[c]) for c, total in totals.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(*names.names)
