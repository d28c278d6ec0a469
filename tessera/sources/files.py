"""File and catalog sources and sinks.

Readers accept an explicit schema so production jobs skip the extra inference
pass; inference stays available for exploratory reads.  Writers take one format
per folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, sep: str = ",", schema: StructType | None = None,
             header: bool = True) -> DataFrame:
    """Delimited text with a header line; types are inferred unless a schema is given."""
    reader = spark.read.option("header", header).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, multiline: bool = False,
              schema: StructType | None = None) -> DataFrame:
    """JSON Lines (or multi-line JSON documents) with an inferred or given schema."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Parquet scan; filters and projections are pushed into the reader by Catalyst."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_parquet_merged(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Parquet folder whose files have different columns, read with the union of them.

    Columns absent from a file read as null for that file's rows.  With
    ``recursive`` the files of sub-folders are read too (no partition inference).
    """
    return (spark.read.option("mergeSchema", True).option("recursiveFileLookup", recursive)
            .parquet(path))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Catalog table scan by name."""
    return spark.table(name)


def write_csv(df: DataFrame, path: str, compression: str = "gzip", mode: str = "overwrite",
              sep: str = ",") -> None:
    """Compressed CSV with a header line, replacing earlier output by default.

    gzip files cannot be split on read; keep them for hand-off, not for scans.
    """
    (df.write.mode(mode).option("header", True).option("sep", sep)
     .option("compression", compression).csv(path))


def write_parquet(df: DataFrame, path: str, compression: str = "snappy", mode: str = "append",
                  partition_by: tuple[str, ...] = ()) -> None:
    """Parquet output; appends by default, so a rerun adds its rows again."""
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def save_table(df: DataFrame, name: str, mode: str = "error") -> DataFrame:
    """Managed catalog table; by default fails if the name already exists."""
    df.write.mode(mode).saveAsTable(name)
    return df.sparkSession.table(name)


def _folder_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def compact_table(spark: SparkSession, src: str, dst: str, target_mb: int = 128) -> DataFrame:
    """The rows of the Parquet folder ``src`` rewritten into ``dst`` in fewer, larger files.

    The file count is the source size divided by ``target_mb``; the source is
    never overwritten, so readers of it are not disturbed.
    """
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("compaction writes to a new folder; it never overwrites its source")
    n_files = max(1, math.ceil(_folder_bytes(spark, src) / (target_mb * 1024 * 1024)))
    spark.read.parquet(src).repartition(n_files).write.mode("error").parquet(dst)
    return spark.read.parquet(dst)


def repartition(df: DataFrame, n: int) -> DataFrame:
    """The same rows spread round-robin over ``n`` partitions, regardless of content."""
    return df.repartition(n)


def partition_counts(df: DataFrame) -> DataFrame:
    """Rows per partition of ``df``: ``partition_id`` and ``n_rows``."""
    return (df.groupBy(F.spark_partition_id().alias("partition_id"))
            .agg(F.count(F.lit(1)).alias("n_rows")))
