"""File ingestion: delimited text to a gzip CSV copy and an appended Parquet folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.files import read_csv, write_csv, write_parquet


def ingest_delimited(spark: SparkSession, src: str, csv_copy: str, parquet_dir: str,
                     sep: str = ",") -> DataFrame:
    """Read delimited text with a header and inferred types; replace a gzip CSV copy and
    append the rows to a Parquet folder (one format per folder).  Returns the read rows."""
    df = read_csv(spark, src, sep=sep)
    write_csv(df, csv_copy, compression="gzip", mode="overwrite")
    write_parquet(df, parquet_dir, mode="append")
    return df
