"""File-stream jobs: ingest taxi trips with quarantine, and score meter readings as they arrive.

Both read a folder as a stream with a declared schema (no inference), keep
progress in a checkpoint folder and write through exactly-once sinks: the
Parquet file sink commits each micro-batch in its metadata log, and the
scoring sink overwrites a folder named by batch id, so a replayed batch
replaces rather than duplicates its output.  A restart continues from the
checkpoint without loss or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions import parse_datetime


def read_file_stream(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files in ``folder`` (optionally only those matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def validate_pickups(df: DataFrame) -> DataFrame:
    """Add ``pickup_ts`` (parsed pickup time, null when unusable) and ``pickup_date``."""
    return df.withColumn("pickup_ts", parse_datetime("pickup_datetime")).withColumn(
        "pickup_date", F.to_date("pickup_ts"))


def start_taxi_ingest(stream: DataFrame, out_dir: str, quarantine_dir: str, checkpoint_dir: str,
                      available_now: bool = True):
    """Start the ingest: valid trips partitioned by pickup date, others to quarantine unchanged.

    Returns the two streaming queries.  Late rows are written like any other
    (no watermark drops rows).
    """
    checked = validate_pickups(stream)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    valid = (checked.filter(F.col("pickup_ts").isNotNull()).writeStream.format("parquet")
             .partitionBy("pickup_date").option("checkpointLocation", f"{checkpoint_dir}/valid")
             .trigger(**trigger).start(out_dir))
    bad = (checked.filter(F.col("pickup_ts").isNull()).select(*stream.columns).writeStream
           .format("parquet").option("checkpointLocation", f"{checkpoint_dir}/quarantine")
           .trigger(**trigger).start(quarantine_dir))
    return valid, bad


def start_scoring(stream: DataFrame, score_batch, out_dir: str, checkpoint_dir: str,
                  available_now: bool = True):
    """Score each micro-batch with ``score_batch(batch_df) -> DataFrame`` and write it to
    ``out_dir/batch=<id>``, overwriting on replay (idempotent)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        score_batch(batch).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger).start())
