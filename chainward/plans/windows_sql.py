"""Reference SQL (DuckDB dialect) for restore windows and the loss of storage hosts.

Restorable LSNs are found by a recursive walk from log to log, once for each
host that is lost ('' for none), unlike the Spark job, which merges spans.
"""

_WINDOWS = r"""
WITH RECURSIVE files AS (
  SELECT DISTINCT b.*, m.family_sequence_number AS stripe, m.mirror, m.physical_device_name AS path
  FROM backup_sets b JOIN media_families m ON m.media_set_id = b.media_set_id
   AND m.family_sequence_number BETWEEN b.first_family_number AND b.last_family_number
  WHERE b.database_name IS NOT NULL AND b.is_copy_only = false
    AND coalesce(upper(rtrim(m.physical_device_name)) NOT IN ('NUL', 'NUL:'), true)
),
named AS (
  SELECT *, CASE WHEN starts_with(path, '\\') THEN regexp_extract(path, '^..([^\\/]*)', 1)
                 WHEN contains(path, '://') THEN regexp_extract(path, '://([^\\/]*)', 1) ELSE '' END AS part FROM files
),
hosted AS (
  SELECT *, lower(CASE WHEN part IN ('', '.', '?') THEN split_part(server_name, '\', 1) ELSE part END) AS host FROM named
),
lost AS (SELECT '' AS gone {hosts}),
whole AS (
  SELECT gone, backup_set_id, server_name, database_name, type, first_lsn, last_lsn, database_backup_lsn, checkpoint_lsn,
         backup_start_date, backup_finish_date
  FROM hosted, lost WHERE host <> gone
  GROUP BY ALL HAVING count(DISTINCT stripe) = any_value(last_family_number - first_family_number + 1)
),
bases AS (
  SELECT * FROM whole d WHERE last_lsn IS NOT NULL AND (type = 'D' AND backup_start_date IS NOT NULL OR type = 'I' AND EXISTS (
    SELECT 1 FROM whole f WHERE f.gone = d.gone AND f.server_name = d.server_name AND f.database_name = d.database_name
     AND f.type = 'D' AND f.backup_start_date IS NOT NULL AND f.checkpoint_lsn = d.database_backup_lsn))
),
logs AS (SELECT * FROM whole WHERE type = 'L' AND first_lsn < last_lsn),
walk(gone, server_name, database_name, a, b) AS (
  SELECT gone, server_name, database_name, last_lsn, last_lsn FROM bases
  UNION
  SELECT w.gone, w.server_name, w.database_name, w.b, l.last_lsn
  FROM walk w JOIN logs l ON l.gone = w.gone AND l.server_name = w.server_name AND l.database_name = w.database_name
   AND w.b BETWEEN l.first_lsn AND l.last_lsn
),
reach AS (
  SELECT *, max(b) OVER (PARTITION BY gone, server_name, database_name ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM walk
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR before < a) OVER (PARTITION BY gone, server_name, database_name ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS n FROM reach
),
ranges AS (SELECT gone, server_name, database_name, min(a) AS from_lsn, max(b) AS to_lsn FROM numbered GROUP BY gone, server_name, database_name, n),
windows AS (
  SELECT r.*,
    (SELECT min(backup_finish_date) FROM bases b WHERE b.gone = r.gone AND b.server_name = r.server_name AND b.database_name = r.database_name AND b.last_lsn = r.from_lsn) AS from_time,
    (SELECT max(backup_finish_date) FROM (FROM bases UNION ALL FROM logs) b WHERE b.gone = r.gone AND b.server_name = r.server_name AND b.database_name = r.database_name AND b.last_lsn = r.to_lsn) AS to_time
  FROM ranges r
)
"""

RESTORE_WINDOWS = _WINDOWS.format(hosts="") + "SELECT server_name, database_name, from_lsn, to_lsn, from_time, to_time FROM windows"

BACKUP_HOST_LOSS = _WINDOWS.format(hosts="UNION SELECT host FROM hosted") + """,
ends AS (FROM windows QUALIFY row_number() OVER (PARTITION BY gone, server_name, database_name ORDER BY to_lsn DESC) = 1)
SELECT h.gone AS host, e.server_name, e.database_name, e.to_lsn AS end_lsn, e.to_time AS end_time, l.to_lsn AS left_lsn, l.to_time AS left_time
FROM (SELECT gone FROM lost WHERE gone <> '') h CROSS JOIN (FROM ends WHERE gone = '') e
LEFT JOIN ends l ON l.gone = h.gone AND l.server_name = e.server_name AND l.database_name = e.database_name
WHERE l.to_lsn IS NULL OR l.to_lsn < e.to_lsn
"""
