"""Exact global ranks and running totals without a single-partition window.

``Window.orderBy(x)`` with no partition sends every row to one task.  Both
operators here instead cut the ordering into contiguous buckets, count or sum
each bucket (a small table: one row per bucket), turn those into offsets, and
finish with a window partitioned by bucket.  The bucket table has at most
``n_buckets`` rows per partition value, so joining it back is a broadcast of
bounded size; beyond ``max_broadcast_rows`` it falls back to a shuffle join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"
_OFFSET = "__offset"


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Join a small side, broadcasting it only after checking its row count.

    The small side is persisted first, so counting it does not recompute it.
    Beyond ``max_broadcast_rows`` the join is left to Spark (sort-merge, or a
    broadcast chosen by adaptive execution from runtime sizes).
    """
    small = small.persist()
    n = small.count()
    side = F.broadcast(small) if n <= max_broadcast_rows else small
    return big.join(side, on, how)


def _bucket_offsets(bucketed: DataFrame, partition_cols: Sequence[str],
                    sums: dict[str, Column]) -> DataFrame:
    """Per (partition, bucket): the totals of all earlier buckets, named ``__offset_<k>``."""
    per_bucket = bucketed.groupBy(*partition_cols, _BUCKET).agg(
        *[expr.alias(name) for name, expr in sums.items()])
    before = (Window.partitionBy(*partition_cols).orderBy(_BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    return per_bucket.select(
        *partition_cols, _BUCKET,
        *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{_OFFSET}_{name}")
          for name in sums])


def ordered_row_number(df: DataFrame, order_cols: Sequence[str | Column], bucket: Column,
                       partition_cols: Sequence[str] = (), name: str = "rank",
                       max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Add ``name`` = 1-based row number within ``partition_cols`` by ``order_cols``.

    ``bucket`` must be a non-decreasing function of the ordering (an integer),
    e.g. the top bits of a uniform hash.  ``order_cols`` must break all ties for
    the result to be deterministic.
    """
    bucketed = df.withColumn(_BUCKET, bucket)
    offsets = _bucket_offsets(bucketed, partition_cols, {"n": F.count(F.lit(1))})
    joined = join_small(bucketed, offsets, [*partition_cols, _BUCKET],
                        max_broadcast_rows=max_broadcast_rows)
    within = Window.partitionBy(*partition_cols, _BUCKET).orderBy(*order_cols)
    return (joined.withColumn(name, F.row_number().over(within) + F.col(f"{_OFFSET}_n"))
            .drop(_BUCKET, f"{_OFFSET}_n"))


def hash_rank(df: DataFrame, hash32: str, tie_col: str, partition_cols: Sequence[str] = (),
              name: str = "rank", bits: int = 12) -> DataFrame:
    """Exact rank by a 32-bit uniform hash (ties by ``tie_col``), bucketed on its top bits."""
    bucket = F.shiftright(F.col(hash32), 32 - bits)
    return ordered_row_number(df, [F.col(hash32), F.col(tie_col)], bucket,
                              partition_cols, name)


def _order_key(col: str, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return F.unix_micros(F.col(col).cast("timestamp")).cast("double")
    if dtype == "date":
        return F.unix_date(F.col(col)).cast("double")
    return F.col(col).cast("double")


def _range_of(df: DataFrame, key: str, edges: Sequence[float]) -> DataFrame:
    """Add the number of edges at or below ``key``; -1 for null."""
    if not edges:
        return df.withColumn(_BUCKET, F.when(F.col(key).isNull(), -1).otherwise(0))
    ranges = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol=key, outputCol=_BUCKET, handleInvalid="keep")
    return ranges.transform(df).withColumn(
        _BUCKET, F.when(F.col(key).isNull(), -1).otherwise(F.col(_BUCKET).cast("int")))


def running_total(df: DataFrame, order_col: str, value_cols: Sequence[str],
                  partition_cols: Sequence[str] = (), descending: bool = False,
                  n_buckets: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Add ``<prefix><v>`` = sum of ``v`` over rows ordered at or before this one.

    Rows with equal ``order_col`` share one value (a RANGE frame); nulls sort
    first and NaN last.  Buckets are ranges between approximate quantiles of the
    ordering, so each holds a similar share of rows whatever the value
    distribution; a row finds its range by binary search.
    Pre-aggregate to one row per order value first when values repeat a lot:
    a single hot value stays within one bucket.
    """
    dtype = dict(df.dtypes)[order_col]
    key_name = "__order_key"
    # Adding zero turns -0.0, which binary search would put in another range, into 0.0.
    keyed = df.withColumn(key_name, _order_key(order_col, dtype) * (-1.0 if descending else 1.0) + 0.0)
    if n_buckets is None:
        n_buckets = max(8, 4 * df.sparkSession.sparkContext.defaultParallelism)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    edges = keyed.approxQuantile(key_name, probs, 1.0 / (4 * n_buckets))
    bucketed = _range_of(keyed, key_name, sorted({e for e in edges if math.isfinite(e)}))
    sums = {v: F.sum(v) for v in value_cols}
    offsets = _bucket_offsets(bucketed, partition_cols, sums)
    joined = join_small(bucketed, offsets, [*partition_cols, _BUCKET])
    within = (Window.partitionBy(*partition_cols, _BUCKET)
              .orderBy(F.col(key_name).asc_nulls_first())
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined.withColumns({
        f"{prefix}{v}": F.coalesce(F.sum(v).over(within), F.lit(0)) + F.col(f"{_OFFSET}_{v}")
        for v in value_cols})
    return out.drop(_BUCKET, key_name, *[f"{_OFFSET}_{v}" for v in value_cols])
