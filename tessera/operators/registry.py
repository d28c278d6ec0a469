"""A model registry kept as an append-only change log, reduced to current state.

Log rows: ``seq, event_time, name, version, action, stage, description, run_id``
with actions ``create``, ``describe``, ``register``, ``transition`` and
``delete``.  Actions apply in ``seq`` order.

The reduction needs no sequential replay.  A version's life starts at its
latest ``register`` and ends at a delete of that version or an effective
delete of the whole model.  A whole-model delete is effective only when no
live version is in Staging or Production at that point; that count is a
running sum, in seq order, of each version's +1/-1 changes of "active"
status, computed with the bucketed running total (no single-task window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import running_total

ACTIVE_STAGES = ("Staging", "Production")
STAGES = ("None", "Staging", "Production", "Archived")


def normalise_stage(col: str = "stage") -> F.Column:
    """Stage names compare case-insensitively; output as None, Staging, Production, Archived."""
    return F.initcap(F.lower(F.trim(F.col(col))))


def _effective_model_deletes(log: DataFrame) -> DataFrame:
    """``(name, seq)`` of whole-model deletes that found no active live version."""
    version_events = log.filter(F.col("version").isNotNull() & F.col("action").isin(
        "register", "transition", "delete"))
    per_version = Window.partitionBy("name", "version").orderBy("seq")
    upto = per_version.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_reg = F.col("action") == "register"
    is_del = F.col("action") == "delete"
    last_reg = F.max(F.when(is_reg, F.col("seq"))).over(upto)
    last_del = F.max(F.when(is_del, F.col("seq"))).over(upto)
    live = last_reg.isNotNull() & (last_del.isNull() | (last_reg > last_del))
    active = F.when(live & ~is_del & normalise_stage().isin(*ACTIVE_STAGES), 1).otherwise(0)
    # Transitions carry a stage; a delete or a dead version is inactive.
    flagged = version_events.withColumn("__active", active)
    flagged = flagged.withColumn(
        "__active",
        F.when(F.col("action").isin("register", "transition") | is_del, F.col("__active")))
    changes = flagged.withColumn(
        "delta", F.col("__active") - F.coalesce(F.lag("__active").over(per_version), F.lit(0)))
    deletes = log.filter((F.col("action") == "delete") & F.col("version").isNull()).select(
        "name", "seq", F.lit(0).alias("delta"))
    timeline = changes.select("name", "seq", "delta").unionByName(deletes)
    counted = running_total(timeline, "seq", ["delta"], partition_cols=["name"])
    # The model delete's own delta is 0, so the running count at it is the count just before.
    return (counted.join(deletes.select("name", "seq"), ["name", "seq"])
            .filter(F.col("cum_delta") == 0).select("name", F.col("seq").alias("kill_seq")))


def current_versions(log: DataFrame, positions: bool = False) -> DataFrame:
    """One row per live (name, version): stage, description, run_id, last_seq and
    ``is_latest_in_stage`` (no live version of the same model and stage is higher).

    Rows repeating a ``seq`` count once.  With ``positions``, also the seqs of
    the version's register (``reg_seq``), last stage change (``stage_seq``) and
    last description (``desc_seq``), enough to replay the state later.
    """
    log = log.dropDuplicates(["seq"]).select(
        "seq", "name", "version", "action", "stage", "description", "run_id")
    model_deletes = log.filter((F.col("action") == "delete") & F.col("version").isNull())
    if model_deletes.isEmpty():
        kills = log.sparkSession.createDataFrame([], "name string, kill_seq long")
    else:
        kills = _effective_model_deletes(log).groupBy("name").agg(F.max("kill_seq").alias("kill_seq"))
    versions = log.filter(F.col("version").isNotNull())
    lives = versions.groupBy("name", "version").agg(
        F.max(F.when(F.col("action") == "register", F.struct("seq", "run_id"))).alias("__reg"),
        F.max(F.when(F.col("action") == "delete", F.col("seq"))).alias("__del"))
    lives = lives.join(kills, "name", "left").filter(
        F.col("__reg").isNotNull()
        & (F.col("__del").isNull() | (F.col("__reg.seq") > F.col("__del")))
        & (F.col("kill_seq").isNull() | (F.col("__reg.seq") > F.col("kill_seq"))))
    lives = lives.select("name", "version", F.col("__reg.seq").alias("reg_seq"),
                         F.col("__reg.run_id").alias("run_id"))
    events = versions.drop("run_id").join(lives, ["name", "version"]).filter(F.col("seq") >= F.col("reg_seq"))
    staged = F.col("action").isin("register", "transition")
    described = (F.col("action") == "describe") & F.col("description").isNotNull()
    state = events.groupBy("name", "version", "run_id", "reg_seq").agg(
        F.max(F.when(staged, F.struct("seq", normalise_stage().alias("stage")))).alias("__stage"),
        F.max(F.when(described, F.struct("seq", "description"))).alias("__desc"),
        F.max(F.when(staged | described, F.col("seq"))).alias("last_seq"))
    state = state.select(
        "name", "version", F.col("__stage.stage").alias("stage"),
        F.col("__desc.description").alias("description"), "run_id", "last_seq", "reg_seq",
        F.col("__stage.seq").alias("stage_seq"), F.col("__desc.seq").alias("desc_seq"))
    top = state.groupBy(F.col("name").alias("__name"), F.col("stage").alias("__stage")).agg(
        F.max("version").alias("__top"))
    extra = ["reg_seq", "stage_seq", "desc_seq"] if positions else []
    same = (F.col("name") == F.col("__name")) & F.col("stage").eqNullSafe(F.col("__stage"))
    return (state.join(top, same)
            .withColumn("is_latest_in_stage", F.col("version") == F.col("__top"))
            .select("name", "version", "stage", "description", "run_id", "last_seq",
                    "is_latest_in_stage", *extra))


def state_as_events(state: DataFrame) -> DataFrame:
    """Log rows that reduce to ``state`` (from ``current_versions(..., positions=True)``):
    a register at its seq, the last stage change, and the last description."""
    cols = ["seq", "name", "version", "action", "stage", "description", "run_id"]
    reg = state.select(F.col("reg_seq").alias("seq"), "name", "version", F.lit("register").alias("action"),
                       F.when(F.col("stage_seq") == F.col("reg_seq"), F.col("stage")).otherwise(F.lit("None"))
                       .alias("stage"), F.lit(None).cast("string").alias("description"), "run_id")
    moved = state.filter(F.col("stage_seq") > F.col("reg_seq")).select(
        F.col("stage_seq").alias("seq"), "name", "version", F.lit("transition").alias("action"), "stage",
        F.lit(None).cast("string").alias("description"), F.lit(None).cast("string").alias("run_id"))
    described = state.filter(F.col("desc_seq").isNotNull()).select(
        F.col("desc_seq").alias("seq"), "name", "version", F.lit("describe").alias("action"),
        F.lit(None).cast("string").alias("stage"), "description",
        F.lit(None).cast("string").alias("run_id"))
    return reg.select(*cols).unionByName(moved.select(*cols)).unionByName(described.select(*cols))
