"""Declared schemas of the catalog and retention tables.

Every reader in :mod:`chainward.sources` checks input against these, so a
job fails fast on a renamed column or a changed type instead of producing a
silently wrong restore plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

LSN = T.DecimalType(25, 0)

BACKUP_SETS = T.StructType(
    [
        T.StructField("backup_set_id", T.LongType()),
        T.StructField("media_set_id", T.LongType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("is_copy_only", T.BooleanType()),
        T.StructField("first_family_number", T.ShortType()),
        T.StructField("last_family_number", T.ShortType()),
        T.StructField("first_lsn", LSN),
        T.StructField("last_lsn", LSN),
        T.StructField("database_backup_lsn", LSN),
        T.StructField("checkpoint_lsn", LSN),
        T.StructField("backup_start_date", T.TimestampNTZType()),
        T.StructField("backup_finish_date", T.TimestampNTZType()),
        T.StructField("backup_size", T.LongType()),
        T.StructField("compressed_backup_size", T.LongType()),
        T.StructField("recovery_model", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("collected_at", T.TimestampNTZType()),
    ]
)

MEDIA_FAMILIES = T.StructType(
    [
        T.StructField("media_set_id", T.LongType()),
        T.StructField("family_sequence_number", T.ShortType()),
        T.StructField("mirror", T.ShortType()),
        T.StructField("physical_device_name", T.StringType()),
        T.StructField("device_type", T.ShortType()),
        T.StructField("media_family_id", T.StringType()),
    ]
)

PERF_COUNTER_SAMPLES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.IntegerType()),
        T.StructField("device_id", T.IntegerType()),
        T.StructField("counter_id", T.IntegerType()),
        T.StructField("instance_name", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

RESTORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("max_full_date", T.DateType()),
        T.StructField("output_mode", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("requested_by", T.StringType()),
    ]
)

PATH_REWRITES = T.StructType(
    [
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("find_text", T.StringType()),
        T.StructField("replace_text", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
    ]
)

RESTORE_STOPS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("stop_lsn", T.DecimalType(25, 0)),
        T.StructField("stop_time", T.TimestampNTZType()),
    ]
)

PURGE_CALLS = T.StructType(
    [
        T.StructField("call_id", T.IntegerType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("end_date_time", T.TimestampNTZType()),
        T.StructField("max_iterations", T.IntegerType()),
        T.StructField("batch_size", T.IntegerType()),
    ]
)

TABLES = {
    "backup_sets": BACKUP_SETS,
    "media_families": MEDIA_FAMILIES,
    "perf_counter_samples": PERF_COUNTER_SAMPLES,
    "restore_requests": RESTORE_REQUESTS,
    "restore_stops": RESTORE_STOPS,
    "path_rewrites": PATH_REWRITES,
    "purge_calls": PURGE_CALLS,
}

# Key columns whose equal values mark exact copies of one collected row.
COPY_KEYS = {
    "backup_sets": ["backup_set_id"],
    "media_families": ["media_set_id", "family_sequence_number", "mirror"],
}

# Columns a restore plan carries, in order.
PLAN_COLUMNS = [
    "server_name",
    "database_name",
    "file_no",
    "restore_order",
    "restore_type",
    "device_type",
    "physical_file_name",
    "backup_set_id",
]

# The database a chain is resolved for: one server's database, names compared exactly.
DATABASE_KEY = ["server_name", "database_name"]
