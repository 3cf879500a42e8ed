"""Reference SQL (DuckDB dialect) for the catalog reports and request checks."""

from chainward.plans.restore_sql import CHAIN_STEPS

_STEPS = CHAIN_STEPS.format(full_bound="")

BACKUP_FRESHNESS = _STEPS + """
SELECT server_name, database_name, type, max(backup_finish_date) AS last_finish, CAST(count(*) AS BIGINT) AS sets
FROM sets WHERE type IN ('D', 'I', 'L') GROUP BY server_name, database_name, type
"""

INELIGIBLE_BACKUPS = """
WITH bs AS (SELECT DISTINCT * FROM backup_sets),
mf AS (SELECT DISTINCT * FROM media_families),
f AS (
  SELECT b.backup_set_id, count(m.media_set_id) AS nfiles,
         count(m.media_set_id) FILTER (WHERE upper(rtrim(m.physical_device_name)) NOT IN ('NUL', 'NUL:')) AS nreal
  FROM bs b LEFT JOIN mf m ON m.media_set_id = b.media_set_id
   AND m.family_sequence_number BETWEEN b.first_family_number AND b.last_family_number
  GROUP BY b.backup_set_id
),
r AS (
  SELECT b.backup_set_id, b.server_name, b.database_name,
         CASE WHEN b.database_name IS NULL THEN 'no_database'
              WHEN b.is_copy_only THEN 'copy_only'
              WHEN b.is_copy_only IS NULL THEN 'copy_only_unknown'
              WHEN f.nfiles = 0 THEN 'no_files'
              WHEN f.nreal = 0 THEN 'null_device' END AS reason
  FROM bs b JOIN f ON f.backup_set_id = b.backup_set_id
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

MISSING_STRIPES = """
WITH bs AS (SELECT DISTINCT * FROM backup_sets),
st AS (SELECT DISTINCT media_set_id, family_sequence_number FROM media_families),
c AS (
  SELECT b.backup_set_id,
         CAST(greatest(b.last_family_number - b.first_family_number + 1, 0) AS INTEGER) AS expected,
         CAST(count(s.media_set_id) AS INTEGER) AS present
  FROM bs b LEFT JOIN st s ON s.media_set_id = b.media_set_id
   AND s.family_sequence_number BETWEEN b.first_family_number AND b.last_family_number
  GROUP BY b.backup_set_id, b.first_family_number, b.last_family_number
)
SELECT * FROM c WHERE present < expected
"""

ORPHAN_MEDIA = """
SELECT m.media_set_id, CAST(count(DISTINCT (m.family_sequence_number, m.mirror)) AS BIGINT) AS files
FROM media_families m
WHERE NOT EXISTS (SELECT 1 FROM backup_sets b WHERE b.media_set_id = m.media_set_id)
GROUP BY m.media_set_id
"""

LOG_CHAIN_FORKS = _STEPS + """
SELECT server_name, database_name, first_lsn, CAST(count(*) AS BIGINT) AS sets,
       list(backup_set_id ORDER BY backup_set_id) AS set_ids
FROM logs GROUP BY server_name, database_name, first_lsn HAVING count(*) >= 2
"""

OVERLAPPING_LOG_DATABASES = _STEPS + """
, o AS (
  SELECT server_name, database_name, first_lsn,
         max(last_lsn) OVER (PARTITION BY server_name, database_name ORDER BY first_lsn, backup_set_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM logs
)
SELECT server_name, database_name, CAST(count(*) AS BIGINT) AS overlapping_sets
FROM o WHERE first_lsn < prior_max GROUP BY server_name, database_name
"""

LOG_SEQUENCE_BREAKS = _STEPS + """
, o AS (
  SELECT server_name, database_name, backup_set_id, first_lsn,
         lag(backup_set_id) OVER w AS prev_backup_set_id, lag(last_lsn) OVER w AS gap_from
  FROM logs
  WINDOW w AS (PARTITION BY server_name, database_name ORDER BY first_lsn, backup_set_id)
)
SELECT server_name, database_name, backup_set_id, prev_backup_set_id, gap_from, first_lsn AS gap_to
FROM o WHERE prev_backup_set_id IS NOT NULL AND first_lsn <> gap_from
"""

BACKUP_CALENDAR = """
SELECT server_name, database_name, type, CAST(backup_finish_date AS DATE) AS finish_date,
       CAST(count(*) AS BIGINT) AS sets, CAST(sum(backup_size) AS BIGINT) AS bytes
FROM (SELECT DISTINCT * FROM backup_sets)
WHERE database_name IS NOT NULL AND backup_finish_date IS NOT NULL
GROUP BY ALL
"""

BACKUP_MEDIA_MIX = _STEPS + """
SELECT server_name,
       CASE WHEN device_type IN (2, 102) THEN 'Disk' WHEN device_type IN (5, 105) THEN 'Tape' ELSE 'Other' END AS device_class,
       CAST(count(*) AS BIGINT) AS files, CAST(count(DISTINCT backup_set_id) AS BIGINT) AS sets
FROM files GROUP BY ALL
"""

SHARED_MEDIA_SETS = """
SELECT media_set_id, CAST(count(*) AS BIGINT) AS sets,
       CAST(count(DISTINCT CASE WHEN database_name IS NOT NULL THEN (server_name, database_name) END) AS BIGINT) AS databases
FROM (SELECT DISTINCT * FROM backup_sets)
GROUP BY media_set_id HAVING count(*) >= 2
"""

REQUEST_VALIDATION = """
WITH known AS (
  SELECT DISTINCT rtrim(server_name) AS s, rtrim(database_name) AS d FROM backup_sets WHERE database_name IS NOT NULL
),
r AS (
  SELECT *, min(request_id) OVER (PARTITION BY server_name, database_name, max_full_date, output_mode) AS first_id
  FROM restore_requests
)
SELECT request_id,
       CASE WHEN output_mode IS NULL OR output_mode NOT IN (1, 2, 3) THEN 'invalid_mode'
            WHEN NOT EXISTS (SELECT 1 FROM known k WHERE k.s = rtrim(r.server_name) AND k.d = rtrim(r.database_name))
              THEN 'unknown_database'
            WHEN first_id < request_id THEN 'duplicate'
            ELSE 'ok' END AS status
FROM r
"""

LOG_BACKUP_GAPS_BY_TIME = _STEPS + """
, begins AS (
  SELECT server_name, database_name, min(backup_finish_date) AS finish FROM sets s
  WHERE type = 'D' AND backup_finish_date <= TIMESTAMP '2026-01-01'
    AND EXISTS (SELECT 1 FROM sets e JOIN backup_sets b ON b.backup_set_id = e.backup_set_id
                WHERE e.server_name = s.server_name AND e.database_name = s.database_name
                  AND upper(b.recovery_model) IN ('FULL', 'BULK_LOGGED'))
  GROUP BY server_name, database_name
),
points AS (
  SELECT *, false AS still_open FROM begins
  UNION ALL SELECT server_name, database_name, TIMESTAMP '2026-01-01', true FROM begins
  UNION ALL SELECT DISTINCT l.server_name, l.database_name, l.backup_finish_date, false
  FROM sets l JOIN begins b ON b.server_name = l.server_name AND b.database_name = l.database_name
  WHERE l.type = 'L' AND l.first_lsn <= l.last_lsn AND l.backup_finish_date > b.finish AND l.backup_finish_date <= TIMESTAMP '2026-01-01'
),
stretches AS (
  SELECT server_name, database_name, lag(finish) OVER (PARTITION BY server_name, database_name ORDER BY finish, still_open) AS gap_start, finish AS gap_end, still_open
  FROM points
)
SELECT server_name, database_name, gap_start, gap_end, date_sub('second', gap_start, gap_end) AS gap_seconds, still_open
FROM stretches WHERE gap_end > gap_start + INTERVAL 1 HOUR
"""

# Backup files that no restore to a point in the 16 days before 2026-01-01 needs.
DELETABLE_BACKUP_FILES = """
WITH s AS (SELECT DISTINCT * FROM backup_sets), m AS (SELECT DISTINCT * FROM media_families),
anchor AS (
  SELECT server_name, database_name, last_lsn, backup_finish_date FROM s
  WHERE type = 'D' AND is_copy_only = false AND database_name IS NOT NULL AND last_lsn IS NOT NULL
    AND backup_start_date IS NOT NULL AND backup_finish_date <= TIMESTAMP '2025-12-16'
    AND last_family_number - first_family_number + 1 = (
      SELECT count(DISTINCT family_sequence_number) FROM m
      WHERE m.media_set_id = s.media_set_id AND family_sequence_number BETWEEN s.first_family_number AND s.last_family_number
        AND upper(rtrim(physical_device_name)) NOT IN ('NUL', 'NUL:'))
  QUALIFY row_number() OVER (PARTITION BY server_name, database_name ORDER BY backup_finish_date DESC, backup_set_id) = 1
),
rated AS (
  SELECT s.*, coalesce(s.last_lsn < a.last_lsn AND s.backup_finish_date < a.backup_finish_date, false) AS superseded
  FROM s LEFT JOIN anchor a ON a.server_name = s.server_name AND a.database_name = s.database_name
),
files AS (
  SELECT m.media_set_id, m.family_sequence_number, m.mirror, m.physical_device_name, m.device_type,
         coalesce(bool_and(r.superseded), false) AS free, arg_max(r.server_name, r.backup_set_id) AS server_name
  FROM m LEFT JOIN rated r ON r.media_set_id = m.media_set_id AND m.family_sequence_number BETWEEN r.first_family_number AND r.last_family_number
  GROUP BY ALL
)
SELECT media_set_id, family_sequence_number, mirror, server_name, physical_device_name, device_type
FROM files WHERE free AND upper(rtrim(physical_device_name)) NOT IN ('NUL', 'NUL:')
  AND lower(physical_device_name) NOT IN (SELECT lower(physical_device_name) FROM files WHERE NOT free)
"""
