"""Session helpers: a local session for development and the shared work folder.

Jobs that write (saved models, run tables, stream checkpoints, compacted copies)
write below the folder the cluster names in ``spark.checkpoint.dir``; that folder
is shared by every executor, unlike a machine-local temporary directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tessera",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with adaptive execution and Arrow enabled (development and tests)."""
    builder = SparkSession.builder
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    On a cluster it must be set (``spark.checkpoint.dir``): writing jobs never
    fall back to a folder that only one machine can see.  A local-mode session
    without one (all executors on this machine) gets a fresh temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        import tempfile

        path = tempfile.mkdtemp(prefix="tessera-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/tessera/{job}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return a frame reading it.

    Used where a plan grows every iteration (boosting rounds, folds), so a lost
    executor re-reads the checkpoint instead of recomputing the whole chain.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
