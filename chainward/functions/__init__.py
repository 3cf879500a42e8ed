"""Column expressions shared by the chain, script and retention jobs.

All are built from :mod:`pyspark.sql.functions`, so they run inside
whole-stage code generation on the executors.
"""

from chainward.functions.columns import (
    EPOCH_2000,
    decode_seconds_since_2000,
    device_class,
    device_label,
    encode_seconds_since_2000,
    is_null_device,
    local_time,
    quote_name,
    quote_string,
    replace_ignore_case,
    restore_type,
    trimmed_name,
)

__all__ = [
    "EPOCH_2000",
    "decode_seconds_since_2000",
    "device_class",
    "device_label",
    "encode_seconds_since_2000",
    "is_null_device",
    "local_time",
    "quote_name",
    "quote_string",
    "replace_ignore_case",
    "restore_type",
    "trimmed_name",
]
