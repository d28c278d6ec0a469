"""Reading and writing tables."""

from tessera.sources.files import (
    compact_table,
    partition_counts,
    read_csv,
    read_json,
    read_parquet,
    read_parquet_merged,
    read_table,
    repartition,
    save_table,
    write_csv,
    write_parquet,
)
from tessera.sources.tables import load
