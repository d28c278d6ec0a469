"""Keep a current-versions table up to date by merging registry-log batches.

State is split by a hash of the model name.  A merge reads and writes only the parts that its models
are in; all others keep their files.  A marker is made once the new parts are complete: its name holds
the last merged ``seq`` and the merge that wrote each part, so a stop at any point resumes from the
last marker.  Rows at or below the recorded seq are ignored, so re-running a batch changes nothing.
Merging replays the state of the touched parts as synthetic log rows together with the new rows, which
keeps the result identical to reducing the whole log at once.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.registry import current_versions, state_as_events

STATE_COLUMNS = ["name", "version", "stage", "description", "run_id", "last_seq", "is_latest_in_stage"]
STATE = ("name string, version int, stage string, description string, run_id string, last_seq long, "
         "is_latest_in_stage boolean, reg_seq long, stage_seq long, desc_seq long")
#: Parts of the state; a marker's name has a number for each.
PARTS = 16
_LOG_COLUMNS = ["seq", "name", "version", "action", "stage", "description", "run_id"]


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


@dataclass(frozen=True)
class Commit:
    """A complete merge: its number, the last seq merged, and for each part the merge that wrote it (0: none)."""

    number: int = 0
    seq: int = 0
    parts: tuple[int, ...] = (0,) * PARTS


def last_commit(spark: SparkSession, root: str) -> Commit | None:
    """The newest complete merge, from the marker names."""
    fs, p = _hadoop_fs(spark, f"{root}/progress")
    if not fs.exists(p):
        return None
    done = []
    for status in fs.listStatus(p):
        if found := re.fullmatch(r"batch=(\d+)\.seq=(\d+)\.parts=([\d-]+)", status.getPath().getName()):
            done.append(Commit(int(found[1]), int(found[2]), tuple(map(int, found[3].split("-")))))
    return max(done, key=lambda c: c.number, default=None)


def _part_of(name: str) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(PARTS)).cast("int")


def part_paths(spark: SparkSession, root: str, commit: Commit, parts: Sequence[int] = range(PARTS)) -> list[str]:
    """The folders that hold the given parts; a part without a live version has none."""
    paths = [f"{root}/state/batch={commit.parts[p]}/part={p}" for p in parts if commit.parts[p]]
    return [path for path in paths if (found := _hadoop_fs(spark, path))[0].exists(found[1])]


def read_state(spark: SparkSession, root: str, commit: Commit | None, parts: Sequence[int] = range(PARTS)) -> DataFrame:
    """The state of the given parts after a merge, with the seqs that replaying it needs."""
    paths = part_paths(spark, root, commit, parts) if commit else []
    return spark.read.schema(STATE).parquet(*paths) if paths else spark.createDataFrame([], STATE)


def merge_batch(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge one batch of log rows into the state table under ``root``; returns the state."""
    commit = last_commit(spark, root) or Commit()
    new = batch.dropDuplicates(["seq"]).filter(F.col("seq") > commit.seq).select(*_LOG_COLUMNS).persist()
    top, touched = new.agg(F.max("seq"), F.collect_set(_part_of("name"))).first()
    if top is not None:
        target = commit.number + 1
        events = state_as_events(read_state(spark, root, commit, touched)).unionByName(new)
        (current_versions(events, positions=True).withColumn("part", _part_of("name")).repartition("part", F.pmod("version", F.lit(8)))
         .write.mode("overwrite").partitionBy("part").parquet(f"{root}/state/batch={target}"))
        commit = Commit(target, int(top), tuple(target if p in touched else old for p, old in enumerate(commit.parts)))
        # The marker is the commit point: an empty folder whose name says all.
        fs, marker = _hadoop_fs(spark, f"{root}/progress/batch={target}.seq={commit.seq}.parts={'-'.join(map(str, commit.parts))}")
        fs.mkdirs(marker)
    new.unpersist()
    return read_state(spark, root, commit).select(*STATE_COLUMNS)


def merge_in_batches(spark: SparkSession, root: str, log: DataFrame, n_batches: int = 10) -> DataFrame:
    """Backfill: merge ``log`` in ``n_batches`` consecutive seq ranges, resuming after the
    last merged seq if an earlier run stopped."""
    bounds = log.agg(F.min("seq"), F.max("seq")).first()
    if bounds[0] is None:
        return merge_batch(spark, root, log)
    lo, hi = int(bounds[0]), int(bounds[1])
    width = max(1, -(-(hi - lo + 1) // n_batches))
    state = None
    for b in range(n_batches):
        start, end = lo + b * width, lo + (b + 1) * width
        state = merge_batch(spark, root, log.filter((F.col("seq") >= start) & (F.col("seq") < end)))
    return state
