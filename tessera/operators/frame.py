"""Relational operators: projections, filters, aggregates, windows, joins, limits.

Thin, named wrappers over DataFrame calls, so jobs read as a sequence of
intentions and every step stays a Catalyst expression (pushdown and pruning
apply).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tessera.operators.ordering import join_small


def select_columns(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Projection."""
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns; names the frame does not have are ignored."""
    return df.drop(*cols)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace several columns in one projection."""
    return df.withColumns(dict(exprs))


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows where the predicate is true (null counts as false)."""
    return df.filter(predicate)


def select_by_type(df: DataFrame, kind: str, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the ``"categorical"`` (string) or ``"numeric"`` columns, in schema order."""
    excluded = set(exclude)
    wanted = StringType if kind == "categorical" else NumericType
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, wanted) and f.name not in excluded]


def distinct_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key, for tables whose repeated keys repeat the whole row."""
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))


def date_slice(df: DataFrame, col: str, start: str, end: str) -> DataFrame:
    """Rows whose day lies in ``[start, end]``, both ends included."""
    return df.filter(F.to_date(F.col(col)).between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows, as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def group_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per group; null is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def group_avg(df: DataFrame, keys: Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    """Mean of the non-null values per group."""
    return df.groupBy(*keys).agg(F.avg(col).alias(alias or f"avg_{col}"))


def group_sum(df: DataFrame, keys: Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    """Sum per (composite) key."""
    return df.groupBy(*keys).agg(F.sum(col).alias(alias or f"sum_{col}"))


def group_agg(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    """Several aliased aggregates in one pass (partial aggregation before the shuffle)."""
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])


def global_mean(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """One-row, ungrouped mean of the non-null values."""
    return df.agg(F.avg(col).alias(alias or f"mean_{col}"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The set of values of a column."""
    return df.select(col).distinct()


def column_range(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Minimum and maximum of each column, optionally per group."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(*keys).agg(*aggs)


def approx_distinct(df: DataFrame, col: str, keys: Sequence[str] = (), rsd: float = 0.02,
                    alias: str = "approx_distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values, per group; mergeable partials."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).alias(alias))


def center_by_group(df: DataFrame, keys: Sequence[str], col: str, alias: str) -> DataFrame:
    """Value minus the mean of its group.

    The group means are an aggregate joined back (size checked before any
    broadcast), so a hot group is combined map-side instead of landing whole in
    one window task.
    """
    renamed = {k: f"__key_{i}" for i, k in enumerate(keys)}
    means = df.groupBy(*keys).agg(F.avg(col).alias("__group_mean"))
    means = means.select(*[F.col(k).alias(v) for k, v in renamed.items()], "__group_mean")
    condition = [F.col(k).eqNullSafe(F.col(v)) for k, v in renamed.items()]
    joined = join_small(df, means, condition, "left")
    return joined.select(*df.columns, (F.col(col) - F.col("__group_mean")).alias(alias))


def first_rows(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-n: each task keeps only n rows)."""
    return df.orderBy(*order_by).limit(n)


def last_rows(df: DataFrame, n: int, order_by_desc: Sequence[str | Column], skip: int = 0) -> DataFrame:
    """``n`` rows from the end after skipping ``skip``, given the descending order."""
    return df.orderBy(*order_by_desc).limit(skip + n).offset(skip)


def join_lookup(df: DataFrame, lookup: DataFrame, on: str | Sequence[str],
                max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Inner equi-join that attaches a group's attributes (e.g. its model id) to each row."""
    return join_small(df, lookup, on, "inner", max_broadcast_rows)


def year_of(col: str) -> Column:
    """Calendar year of a date or timestamp column, as int."""
    return F.year(F.col(col)).cast("int")


def rank_window(partition: Sequence[str], order: Sequence[Column]):
    """Window for a per-group ``row_number`` (top-1 / top-k per key)."""
    return Window.partitionBy(*partition).orderBy(*order)
