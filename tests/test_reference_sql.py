"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from chainward import jobs
from chainward.plans import reports_sql, restore_sql, retention_sql, windows_sql
from tests.conftest import data_dir, duck, normal

CASES = {
    "restore_chain": restore_sql.RESTORE_CHAIN,
    "restore_chain_as_of": restore_sql.RESTORE_CHAIN_AS_OF,
    "restore_chain_requested": restore_sql.RESTORE_CHAIN_REQUESTED,
    "restore_point_in_time": restore_sql.RESTORE_POINT_IN_TIME,
    "restore_points_per_full": restore_sql.RESTORE_POINTS_PER_FULL,
    "restore_report": restore_sql.RESTORE_REPORT,
    "restore_chain_legacy": restore_sql.RESTORE_CHAIN_LEGACY,
    "backup_files": restore_sql.BACKUP_FILES,
    "eligible_backups": restore_sql.ELIGIBLE_BACKUPS,
    "nonempty_logs": restore_sql.NONEMPTY_LOGS,
    "latest_full": restore_sql.LATEST_FULL,
    "latest_full_as_of": restore_sql.LATEST_FULL_AS_OF,
    "latest_differential": restore_sql.LATEST_DIFFERENTIAL,
    "first_log": restore_sql.FIRST_LOG,
    "base_lsn": restore_sql.BASE_LSN,
    "log_seed": restore_sql.LOG_SEED,
    "log_chain": restore_sql.LOG_CHAIN,
    "assemble_chain": restore_sql.ASSEMBLE_CHAIN,
    "restore_order": restore_sql.RESTORE_ORDER,
    "classify_backups": restore_sql.CLASSIFY_BACKUPS,
    "database_statements": restore_sql.DATABASE_STATEMENTS,
    "log_statements": restore_sql.LOG_STATEMENTS,
    "recovery_statement": restore_sql.RECOVERY_STATEMENT,
    "restore_script": restore_sql.RESTORE_SCRIPT,
    "recovery_point": restore_sql.RECOVERY_POINT,
    "restore_chain_summary": restore_sql.RESTORE_CHAIN_SUMMARY,
    "chain_break_report": restore_sql.CHAIN_BREAK_REPORT,
    "databases_without_full": restore_sql.DATABASES_WITHOUT_FULL,
    "backup_freshness": reports_sql.BACKUP_FRESHNESS,
    "deletable_backup_files": reports_sql.DELETABLE_BACKUP_FILES,
    "restore_windows": windows_sql.RESTORE_WINDOWS,
    "backup_host_loss": windows_sql.BACKUP_HOST_LOSS,
    "ineligible_backups": reports_sql.INELIGIBLE_BACKUPS,
    "missing_stripes": reports_sql.MISSING_STRIPES,
    "orphan_media": reports_sql.ORPHAN_MEDIA,
    "log_chain_forks": reports_sql.LOG_CHAIN_FORKS,
    "overlapping_log_databases": reports_sql.OVERLAPPING_LOG_DATABASES,
    "log_sequence_breaks": reports_sql.LOG_SEQUENCE_BREAKS,
    "backup_calendar": reports_sql.BACKUP_CALENDAR,
    "backup_media_mix": reports_sql.BACKUP_MEDIA_MIX,
    "shared_media_sets": reports_sql.SHARED_MEDIA_SETS,
    "request_validation": reports_sql.REQUEST_VALIDATION,
    "retention_cutoff": retention_sql.RETENTION_CUTOFF,
    "expired_rows": retention_sql.EXPIRED_ROWS,
    "purge_bounds": retention_sql.PURGE_BOUNDS,
    "purge_candidates": retention_sql.PURGE_CANDIDATES,
    "purge_batches": retention_sql.PURGE_BATCHES,
    "purge_survivors": retention_sql.PURGE_SURVIVORS,
    "purge_count": retention_sql.PURGE_COUNT,
    "purge": retention_sql.PURGE_COUNT,
    "purge_restart": retention_sql.PURGE_COUNT,
    "purge_strict": retention_sql.PURGE_STRICT,
    "purge_collateral": retention_sql.PURGE_COLLATERAL,
    "expired_rows_by_day": retention_sql.EXPIRED_ROWS_BY_DAY,
    "purge_batch_summary": retention_sql.PURGE_BATCH_SUMMARY,
    "approx_expired_count": retention_sql.APPROX_EXPIRED_COUNT,
    "purge_to_completion": retention_sql.PURGE_TO_COMPLETION,
    "purge_backup_history": retention_sql.PURGE_BACKUP_HISTORY,
    "log_backup_gaps_by_time": reports_sql.LOG_BACKUP_GAPS_BY_TIME,
    "purge_with_rollup": retention_sql.PURGE_WITH_ROLLUP,
    "purge_schedule_replay": retention_sql.PURGE_SCHEDULE_REPLAY,
}

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    got = getattr(jobs, name)(spark, folder)
    want = duck(folder).execute(CASES[name]).fetchall()
    assert len(got.columns) == len(want[0]) if want else True
    assert normal(got.collect()) == normal(want)


@pytest.mark.parametrize("name", ["latest_full_as_of", "restore_chain_as_of", "purge_backup_history", "restore_point_in_time", "deletable_backup_files"])
def test_date_bounds_on_a_long_history(spark, name):
    """The smaller tables begin after these bounds, so only the largest can tell right from wrong."""
    folder = data_dir("sf0.1")
    want = duck(folder).execute(CASES[name]).fetchall()
    assert want and want != [(0,)]
    assert normal(getattr(jobs, name)(spark, folder).collect()) == normal(want)
