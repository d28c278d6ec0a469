"""Approximate nearest neighbours by largest inner product, with a forest of hash prefixes.

Each tree gives every vector a long string of bits, one per random hyperplane, and keeps the
strings in a sorted array.  A query goes down each array to its longest matching prefix, then up
in all arrays at once, one bit at a time, so the matching range widens.  It stops once a neighbour
as near as the k-th best found would, by the chance that a hyperplane parts two vectors of that
angle, have met the query in some tree.  Where vectors lie close that is far down; where nothing
is close it is near the root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored

BITS = 32


class PrefixForest:
    """Sorted bit strings of a block of vectors; inner products are turned into angles.

    One more coordinate brings all vectors to the length of the longest, so that the largest inner
    product is the smallest angle.  ``ids`` are ascending, so equal scores keep the smaller id.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, planes: np.ndarray):
        self.ids, self.vectors = ids, vectors
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.radius = float(np.sqrt(norms.max()))
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(self.radius**2 - norms, 0))])
        self.planes = planes
        codes = self.codes(lifted)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, 1)

    def codes(self, lifted: np.ndarray) -> np.ndarray:
        """Bit strings as numbers, one row per tree."""
        out = np.zeros((len(self.planes), len(lifted)), np.uint64)
        for t, planes in enumerate(self.planes):
            for bit in (lifted @ planes.T > 0).T:
                out[t] = (out[t] << np.uint64(1)) | bit.astype(np.uint64)
        return out

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, certainty: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its number, the ids found and their inner products, best first."""
        norms = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        codes = self.codes(np.column_stack([queries, np.zeros(len(queries))]))
        trees = len(self.planes)
        low, high = (np.zeros((BITS + 1, trees, len(queries)), np.int64) for _ in range(2))
        for length in range(BITS + 1):
            rest = np.uint64(BITS - length)
            for t in range(trees):
                start = codes[t] >> rest << rest
                low[length, t] = np.searchsorted(self.sorted[t], start)
                high[length, t] = np.searchsorted(self.sorted[t], start + (np.uint64(1) << rest))
        widths = (high - low).sum(1)
        for q, query in enumerate(queries):
            length = int(np.flatnonzero(widths[:, q] >= min(k + trees, trees * len(self.ids)))[-1])
            while True:
                near = np.full(len(self.ids), length == 0)
                for t in range(trees if length else 0):
                    near[self.order[t, low[length, t, q]:high[length, t, q]]] = True
                near &= self.ids != own[q]
                found = np.flatnonzero(near)
                dense = 4 * len(found) > len(near)
                scores = (self.vectors @ query)[found] if dense else self.vectors[found] @ query
                worst = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
                if length == 0:
                    break
                angle = np.arccos(np.clip(worst / (norms[q] * self.radius), -1, 1))
                needed = np.log(1 - (1 - certainty) ** (1 / trees)) / np.log(max(1 - angle / np.pi, 1e-9))
                if length <= needed:
                    break
                length = min(length - 1, max(int(needed), 0))
            # Equal vectors must get equal scores, which a matrix product does not promise.
            found = found[scores >= worst - 1e-9 * norms[q] * self.radius]
            scores = np.einsum("ij,j->i", self.vectors[found], query)
            best = np.argsort(-scores, kind="stable")[:k]
            yield q, self.ids[found[best]], scores[best]


def nearest(points: DataFrame, queries: DataFrame, k: int = 20, trees: int = 16, certainty: float = 0.95,
            block_rows: int = 8192, query_rows: int = 4096, seed: int = 11) -> DataFrame:
    """The k nearest points of each query, best first: ``query_id``, ``rank``, ``vec_id``, ``score``.

    points, queries: ``vec_id`` and ``embedding``.  score is the inner product in double precision;
    equal scores go by the smaller id.  A point of the query's own id is not a neighbour.  Vectors
    that are null, zero, or hold null or non-finite numbers take no part; nor do those whose length
    differs from that of the query.  Equal rows count once.  An id with several vectors is as near as
    the best of them, and as a query gets what is nearest to any of them.  certainty: the least chance to find a neighbour as near as the
    k-th best.  Points are spread over blocks, each with a forest of its own; each block meets the
    queries in groups, so a task holds one block and one group whatever the tables' sizes.
    """
    def usable(frame: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (frame.select("vec_id", vector.alias("embedding")).where("vec_id is not null").where(finite)
                .where(F.exists("embedding", lambda x: x != 0)).distinct())

    points, queries = stored(usable(points), "vectors"), stored(usable(queries), "vectors")
    n_blocks = points.count() // block_rows + 1
    n_groups = queries.count() // query_rows + 1
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spot = lambda n: F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n)).cast("int")
    size = F.size("embedding").alias("width")
    cells = points.select("vec_id", "embedding", size, spot(n_blocks).alias("block"), numbers(n_groups).alias("group"))
    asked = queries.select("vec_id", "embedding", size, spot(n_groups).alias("group"), numbers(n_blocks).alias("block"))

    def search(block: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(block) and len(group):
            block = block.sort_values("vec_id", kind="stable")
            vectors = np.stack(block["embedding"].to_list())
            planes = np.random.default_rng(seed).standard_normal((trees, BITS, vectors.shape[1] + 1))
            forest = PrefixForest(block["vec_id"].to_numpy(np.int64), vectors, planes)
            own = group["vec_id"].to_numpy(np.int64)
            wanted = k * int(block["vec_id"].value_counts().max())
            for q, ids, scores in forest.search(own, np.stack(group["embedding"].to_list()), wanted, certainty):
                rows.append(pd.DataFrame({"query_id": own[q], "vec_id": ids, "score": scores}))
        return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["width", "block", "group"]
    found = cells.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
