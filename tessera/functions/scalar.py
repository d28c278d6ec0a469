"""Scalar column functions.

All of them are built from Spark SQL functions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_hex8(key: str | Column, seed: int | str = 42, salt: str | None = None) -> Column:
    """The first 8 hex digits of ``md5('<seed>:[<salt>:]<key>')`` read as an integer.

    A keyed hash makes splits, samples and folds reproducible on any
    partitioning and row order.  Distinct salts keep e.g. a 10% sample
    independent of the train/test split.
    """
    prefix = f"{seed}:" if salt is None else f"{seed}:{salt}:"
    digest = F.md5(F.concat(F.lit(prefix), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def keyed_uniform(key: str | Column, seed: int | str = 42, salt: str | None = None) -> Column:
    """A number in [0, 1) from the keyed hash: ``hash_hex8 / 2**32``."""
    return hash_hex8(key, seed, salt) / F.lit(TWO_POW_32)


def binary_label(col: str | Column, positive) -> Column:
    """1.0 when the column equals ``positive`` exactly, else 0.0 (null too)."""
    return F.when(_col(col) == F.lit(positive), 1.0).otherwise(0.0)


def threshold_label(col: str | Column, at: float = 7) -> Column:
    """1.0 when ``col >= at``, else 0.0 (``at`` itself counts as positive)."""
    return F.when(_col(col) >= F.lit(at), 1.0).otherwise(0.0)


def parse_datetime(col: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text parsed as a timestamp with an exact pattern; null when it does not parse.

    Null, empty and invalid date-times (month 13, other layouts) give null
    instead of failing the job.
    """
    return F.try_to_timestamp(_col(col), F.lit(fmt))


def cast_timestamp(df: DataFrame, col: str, strict: bool = False,
                   fmt: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Replace ``col`` by a timestamp; bad text becomes null unless ``strict``."""
    parsed = F.to_timestamp(F.col(col), fmt) if strict else parse_datetime(col, fmt)
    return df.withColumn(col, parsed)


def cast_integer(df: DataFrame, col: str, strict: bool = False) -> DataFrame:
    """Replace ``col`` by an int read from trimmed decimal text; null on failure unless ``strict``."""
    text = F.trim(F.col(col))
    value = text.cast("int") if strict else text.try_cast("int")
    return df.withColumn(col, value)


def date_parts(df: DataFrame, col: str) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` (day of month) of a date or timestamp column."""
    return df.withColumns({
        "year": F.year(col),
        "month": F.month(col),
        "day": F.dayofmonth(col),
    })


def case_label(col: str | Column, cases: Iterable[tuple[Column, str]], default: str) -> Column:
    """The label of the first true predicate; ``default`` otherwise (null input included)."""
    expr = None
    for predicate, label in cases:
        expr = F.when(predicate, label) if expr is None else expr.when(predicate, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def shift_date(col: str | Column, days: int | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Truncate to a day, add ``days`` and format as text."""
    days_col = days if isinstance(days, Column) else F.lit(days)
    return F.date_format(F.date_add(F.to_date(_col(col)), days_col), fmt)


def log_feature(col: str | Column) -> Column:
    """Natural logarithm; null at or below zero and for null input."""
    c = _col(col)
    return F.when(c > 0, F.ln(c))


def fill_missing(df: DataFrame, value=0.0, cols: Iterable[str] | None = None) -> DataFrame:
    """Replace null and NaN in the given (or all numeric) columns with a constant."""
    if cols is None:
        numeric = {"double", "float", "int", "bigint", "smallint", "tinyint"}
        cols = [n for n, t in df.dtypes if t in numeric or t.startswith("decimal")]
    cols = list(cols)
    replaced: Mapping[str, Column] = {
        c: F.when(F.col(c).isNull() | F.isnan(F.col(c)), F.lit(value).cast(df.schema[c].dataType))
        .otherwise(F.col(c))
        for c in cols
    }
    return df.withColumns(dict(replaced))
