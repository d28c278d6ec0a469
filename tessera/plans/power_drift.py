"""How far the distribution of each meter's measures moves from year to year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import running_total
from tessera.plans.power import MEASURES, readings

POWER_YEARLY_DRIFT_SQL = f"""
WITH d AS (SELECT DISTINCT ON (meter_id, Datetime) *, year(Datetime)::INT AS year FROM power_readings),
u AS ({" UNION ALL ".join(f"SELECT meter_id, '{m}' AS measure, year, CASE WHEN NOT isnan({m}) THEN {m} END AS v FROM d" for m in MEASURES)}),
c AS (SELECT meter_id, measure, year, count(*) AS n, count(v) AS k FROM u GROUP BY ALL),
p AS (SELECT meter_id, measure, year, v, 1 AS own, 0 AS before FROM u WHERE v IS NOT NULL
      UNION ALL SELECT meter_id, measure, year + 1, v, 0, 1 FROM u WHERE v IS NOT NULL),
s AS (SELECT *, sum(own) OVER w AS a, sum(before) OVER w AS b FROM p WINDOW w AS (PARTITION BY meter_id, measure, year ORDER BY v)),
f AS (SELECT s.meter_id, s.measure, s.year, max(abs(a / now.k - b / last.k)) AS drift
      FROM s JOIN c now ON (now.meter_id, now.measure, now.year) = (s.meter_id, s.measure, s.year) AND now.k > 0
      JOIN c last ON (last.meter_id, last.measure, last.year) = (s.meter_id, s.measure, s.year - 1) AND last.k > 0 GROUP BY ALL)
SELECT meter_id, measure, year, k AS n_known, 1 - k / n AS missing_share, drift FROM c LEFT JOIN f USING (meter_id, measure, year)
"""


def distribution_drift(values: DataFrame, keys: list[str], period: str, value: str) -> DataFrame:
    """Per group and period the largest gap between its distribution and that of the period before.

    The gap at a value is between the shares of known values up to it (the Kolmogorov-Smirnov distance).
    Returns the keys, the period, ``n_rows``, ``n_known`` and ``drift``, which is null where either period
    has no known value.  Equal values are counted before they are put in order, and that order is cut
    into buckets, so no task holds a whole group.
    """
    known = F.when(~F.isnan(value), F.col(value))
    sizes = values.groupBy(*keys, period).agg(F.count("*").alias("n_rows"), F.count(known).alias("n_known"))
    counts = values.where(known.isNotNull()).groupBy(*keys, period, value).count()
    # Each value counts for its own period and as the past of the next one.
    sides = F.inline(F.array(F.struct(F.col(period).alias("_p"), F.col("count").alias("own"), F.lit(0).cast("long").alias("past")),
                             F.struct((F.col(period) + 1).alias("_p"), F.lit(0).cast("long").alias("own"), F.col("count").alias("past"))))
    both = counts.select(*keys, value, sides).groupBy(*keys, "_p", value).agg(F.sum("own").alias("own"), F.sum("past").alias("past"))
    up_to = running_total(both, value, ["own", "past"], partition_cols=[*keys, "_p"]).withColumnRenamed("_p", period)
    before = sizes.select(*keys, (F.col(period) + 1).alias(period), F.col("n_known").alias("n_past"))
    gaps = (up_to.join(sizes, [*keys, period]).join(before, [*keys, period]).where("n_known > 0 and n_past > 0")
            .groupBy(*keys, period).agg(F.max(F.abs(F.col("cum_own") / F.col("n_known") - F.col("cum_past") / F.col("n_past"))).alias("drift")))
    return sizes.join(gaps, [*keys, period], "left")


def power_yearly_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of every meter's measures against the year before, to tell when its models need retraining."""
    once = readings(spark, root).dropDuplicates(["meter_id", "Datetime"])
    named = F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES)))
    found = distribution_drift(once.select("meter_id", F.year("Datetime").alias("year"), named), ["meter_id", "measure"], "year", "value")
    return found.select("meter_id", "measure", "year", "n_known", (1 - F.col("n_known") / F.col("n_rows")).alias("missing_share"), "drift")
