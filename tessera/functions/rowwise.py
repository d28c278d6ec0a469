"""Per-row Python functions applied through Arrow-batched UDFs.

Row-at-a-time Python is the slow path; these exist for logic a user supplies
as a plain Python function.  ``useArrow=True`` moves rows to the Python worker
in Arrow batches instead of pickling each one.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

_DATETIME = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


def scalar_udf(fn: Callable, return_type: DataType, cols: Sequence[str | Column]) -> Column:
    """Apply a per-row Python function to columns, with Arrow batch transfer."""
    return F.udf(fn, return_type, useArrow=True)(*cols)


def parse_wall_clock(text: str | None) -> dt.datetime | None:
    """``yyyy-MM-dd HH:mm:ss`` text as a naive date-time; None when absent or invalid."""
    if text is None or not _DATETIME.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def trip_minutes(pickup: str | None, dropoff: str | None) -> float | None:
    """Minutes from pickup to dropoff, from their text; None when either is unusable."""
    start, end = parse_wall_clock(pickup), parse_wall_clock(dropoff)
    if start is None or end is None:
        return None
    return (end - start).total_seconds() / 60.0


def trip_minutes_column(pickup: str, dropoff: str) -> Column:
    """``trip_minutes`` as a column through an Arrow-batched UDF."""
    return scalar_udf(trip_minutes, DoubleType(), [pickup, dropoff])
