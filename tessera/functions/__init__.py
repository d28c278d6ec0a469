"""Column expressions used across operators and jobs."""

from tessera.functions.scalar import (
    binary_label,
    case_label,
    cast_integer,
    cast_timestamp,
    date_parts,
    fill_missing,
    hash_hex8,
    keyed_uniform,
    log_feature,
    parse_datetime,
    shift_date,
    threshold_label,
)
