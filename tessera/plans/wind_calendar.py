"""Wind-farm days without gaps: missing days and values lie between the known ones around them."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.frame import distinct_by_key
from tessera.plans.wind import WEATHER, wind_days


def _between(day: str, last: Column, following: Column, circular: bool) -> Column:
    """The value known on the day, or that on the line between the nearest known ones before and after it."""
    share = F.datediff(F.col(day), last["at"]) / F.datediff(following["at"], last["at"])
    if circular:
        # The shorter way round, and upwards where both are equally long.
        turn = 180 - F.pmod(180 - (following["x"] - last["x"]), F.lit(360.0))
        filled = F.pmod(last["x"] + turn * share, F.lit(360.0))
        filled = F.when(filled < 360, filled).when(filled.isNotNull(), 0.0)
    else:
        filled = last["x"] + (following["x"] - last["x"]) * share
    return F.when(last["at"] == F.col(day), last["x"]).otherwise(filled)


def complete_days(df: DataFrame, by: list[str], day: str, values: list[str], directions: list[str]) -> DataFrame:
    """One row per group and calendar day from its first stored day to its last.

    ``stored`` tells whether the table has the day.  Null and NaN are missing; they are filled along a
    straight line between known values, for ``directions`` on the circle of degrees, and stay null
    before the first and after the last known value.  A group holds one row per day at most.  Rows
    without a day are left out.  Where a group's key is null, its days count as not stored.
    """
    # Dealt by group once, the rows need no other shuffle: each stored day makes the gap that follows it.
    once = distinct_by_key(df.where(F.col(day).isNotNull()).repartition(*by), [*by, day])
    keyed = reduce(and_, (F.col(c).isNotNull() for c in by))
    known = [F.when(keyed & F.col(c).isNotNull() & ~F.isnan(c), F.struct(F.col(day).alias("at"), F.col(c).alias("x")))
             .alias(f"_known{i}") for i, c in enumerate(values)]
    order = Window.partitionBy(*by).orderBy(day)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # first() over all later rows would read them again for every row; lead() goes through them once.
    over = f"over (partition by {', '.join(f'`{c}`' for c in by)} order by `{day}`)"
    around = once.select(*by, day, *known).select(
        *by, F.col(day).alias("_day"), F.lead(day).over(order).alias("_next_day"),
        *(F.last(f"_known{i}", ignorenulls=True).over(so_far).alias(f"_last{i}") for i in range(len(values))),
        *(F.expr(f"lead(_known{i}) ignore nulls {over}").alias(f"_following{i}") for i in range(len(values))))
    every = around.withColumn(day, F.explode(F.sequence("_day", F.coalesce(F.date_sub("_next_day", 1), "_day"))))
    return every.select(*by, day, (keyed & (F.col(day) == F.col("_day"))).alias("stored"),
                        *(_between(day, F.col(f"_last{i}"), F.col(f"_following{i}"), c in directions).alias(c)
                          for i, c in enumerate(values)))


def wind_complete_days(spark: SparkSession, root: str) -> DataFrame:
    """Weather and power of every farm on every calendar day."""
    columns = [*WEATHER, "power"]
    return complete_days(wind_days(spark, root), ["farm_id"], "day", columns, [c for c in columns if "direction" in c])
