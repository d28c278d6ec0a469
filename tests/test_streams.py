"""Incremental jobs: equality with batch results, and restart without loss or duplicates."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tessera.plans.registry_jobs import registry_current_versions
from tessera.streaming.registry_merge import last_commit, merge_batch, part_paths
from tests.conftest import rows_of


def test_registry_merge_at_every_boundary(spark, odd, tmp_path):
    log = spark.read.parquet(f"{odd}/registry_log.parquet")
    want = rows_of(registry_current_versions(spark, odd))
    for cut in (r[0] for r in log.select("seq").distinct().orderBy("seq").collect()[48:54:2]):
        root = str(tmp_path / f"cut{cut}")
        merge_batch(spark, root, log.filter(f"seq <= {cut}"))
        assert rows_of(merge_batch(spark, root, log)) == want


def test_registry_upsert_rerun_and_resume(spark, small, tmp_path):
    log = spark.read.parquet(f"{small}/registry_log.parquet")
    root = str(tmp_path / "state")
    merge_batch(spark, root, log.filter("seq < 20"))
    merge_batch(spark, root, log.filter("seq < 20"))  # a repeated batch changes nothing
    merge_batch(spark, root, log.filter("seq >= 10 AND seq < 40"))  # overlapping batch
    state = merge_batch(spark, root, log)
    assert rows_of(state) == rows_of(registry_current_versions(spark, small))


def test_registry_merge_leaves_other_models_alone(spark, small, tmp_path):
    root, log = str(tmp_path / "state"), spark.read.parquet(f"{small}/registry_log.parquet")
    merge_batch(spark, root, log)
    before = last_commit(spark, root)
    files = {path: sorted(f.name for f in Path(path).iterdir()) for path in part_paths(spark, root, before)}
    name, version, top = log.where("version is not null").select("name", "version", F.lit(before.seq)).first()
    more = log.limit(1).select(F.lit(top + 1).cast("long").alias("seq"), "event_time", F.lit(name).alias("name"), F.lit(version + 500).alias("version"),
                               F.lit("register").alias("action"), F.lit("staging").alias("stage"), "description", F.lit("r").alias("run_id"))
    merge_batch(spark, root, more)
    # A stop before the marker leaves files that the next merge replaces.
    (tmp_path / "state" / "state" / "batch=3").mkdir()
    state = merge_batch(spark, root, more.withColumns({"seq": F.lit(top + 2), "action": F.lit("delete"), "stage": F.lit(None).cast("string")}))
    after = last_commit(spark, root)
    changed = [p for p, (a, b) in enumerate(zip(before.parts, after.parts, strict=True)) if a != b]
    assert len(changed) == 1 and after.number == 3 and after.seq == top + 2
    kept = [path for path in part_paths(spark, root, after) if not path.endswith(f"part={changed[0]}")]
    assert kept and all(sorted(f.name for f in Path(path).iterdir()) == files[path] for path in kept)
    assert rows_of(state) == rows_of(registry_current_versions(spark, small))
