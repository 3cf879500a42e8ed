"""Reference SQL (DuckDB dialect) for the restore-planning results.

Each constant is a full query over views named like the catalog tables.  The
chain is written as a recursive walk, unlike the Spark job, so the two check
each other.  Tests run both and compare.
"""

# Eligible files, eligible sets and the per-database picks shared by the chain queries.
CHAIN_STEPS = """
WITH RECURSIVE bs AS (SELECT DISTINCT * FROM backup_sets),
mf AS (SELECT DISTINCT * FROM media_families),
all_files AS (
  SELECT b.*, m.family_sequence_number, m.mirror, m.physical_device_name, m.device_type
  FROM bs b JOIN mf m ON m.media_set_id = b.media_set_id
   AND m.family_sequence_number BETWEEN b.first_family_number AND b.last_family_number
),
files AS (
  SELECT * FROM all_files
  WHERE database_name IS NOT NULL AND is_copy_only = false
    AND upper(rtrim(physical_device_name)) NOT IN ('NUL', 'NUL:')
),
sets AS (
  SELECT DISTINCT backup_set_id, server_name, database_name, type, first_lsn, last_lsn,
         database_backup_lsn, checkpoint_lsn, backup_start_date, backup_finish_date, backup_size
  FROM files
),
full_pick AS (
  SELECT server_name, database_name, backup_set_id, last_lsn, checkpoint_lsn,
         row_number() OVER (PARTITION BY server_name, database_name
                            ORDER BY backup_finish_date DESC NULLS LAST, backup_set_id) AS rn
  FROM sets WHERE type = 'D' AND backup_start_date IS NOT NULL {full_bound}
),
fulls AS (SELECT * FROM full_pick WHERE rn = 1),
diff_pick AS (
  SELECT d.server_name, d.database_name, d.backup_set_id, d.last_lsn,
         row_number() OVER (PARTITION BY d.server_name, d.database_name
                            ORDER BY d.backup_finish_date DESC NULLS LAST, d.backup_set_id) AS rn
  FROM sets d JOIN fulls f ON d.server_name = f.server_name AND d.database_name = f.database_name
   AND d.database_backup_lsn = f.checkpoint_lsn
  WHERE d.type = 'I'
),
diffs AS (SELECT * FROM diff_pick WHERE rn = 1),
base AS (
  SELECT f.server_name, f.database_name,
         CASE WHEN d.backup_set_id IS NOT NULL THEN d.last_lsn ELSE f.last_lsn END AS base_lsn,
         d.backup_set_id IS NOT NULL AS from_differential
  FROM fulls f LEFT JOIN diffs d ON d.server_name = f.server_name AND d.database_name = f.database_name
),
fl_pick AS (
  SELECT l.server_name, l.database_name, l.backup_set_id, l.last_lsn,
         row_number() OVER (PARTITION BY l.server_name, l.database_name
                            ORDER BY l.backup_finish_date ASC NULLS FIRST, l.backup_set_id) AS rn
  FROM sets l JOIN base b ON l.server_name = b.server_name AND l.database_name = b.database_name
   AND b.base_lsn BETWEEN l.first_lsn AND l.last_lsn
  WHERE l.type = 'L'
),
first_logs AS (SELECT * FROM fl_pick WHERE rn = 1),
logs AS (SELECT * FROM sets WHERE type = 'L' AND first_lsn < last_lsn),
walk(server_name, database_name, backup_set_id, last_lsn, epoch, lvl) AS (
  SELECT l.server_name, l.database_name, l.backup_set_id, l.last_lsn, l.database_backup_lsn, 1
  FROM logs l JOIN first_logs f ON l.server_name = f.server_name AND l.database_name = f.database_name
   AND l.first_lsn = f.last_lsn
  UNION
  SELECT l.server_name, l.database_name, l.backup_set_id, l.last_lsn, l.database_backup_lsn, w.lvl + 1
  FROM walk w JOIN logs l ON l.server_name = w.server_name AND l.database_name = w.database_name
   AND l.first_lsn = w.last_lsn AND l.database_backup_lsn = w.epoch
),
chain AS (
  SELECT server_name, database_name, backup_set_id, min(lvl) AS log_level FROM walk GROUP BY ALL
),
plan_sets AS (
  SELECT server_name, database_name, backup_set_id, 1 AS stage, 0 AS log_level FROM fulls
  UNION ALL SELECT server_name, database_name, backup_set_id, 2, 0 FROM diffs
  UNION ALL SELECT server_name, database_name, backup_set_id, 3, 0 FROM first_logs
  UNION ALL SELECT server_name, database_name, backup_set_id, 4, log_level FROM chain
),
plan_files AS (
  SELECT p.stage, p.log_level, f.*
  FROM plan_sets p JOIN files f ON f.backup_set_id = p.backup_set_id
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY server_name, database_name
             ORDER BY stage, log_level, backup_set_id, family_sequence_number, mirror, physical_device_name) AS file_no
  FROM plan_files
),
plan AS (
  SELECT server_name, database_name, CAST(file_no AS INTEGER) AS file_no,
         CAST(row_number() OVER (PARTITION BY server_name, database_name, family_sequence_number
                                 ORDER BY file_no) AS INTEGER) AS restore_order,
         CASE WHEN type IN ('D', 'I') THEN 'Database' WHEN type = 'L' THEN 'Log' END AS restore_type,
         CASE WHEN device_type IN (2, 102) THEN 'Disk' WHEN device_type IN (5, 105) THEN 'Tape' END AS device_type,
         physical_device_name AS physical_file_name, backup_set_id,
         stage, log_level, type, family_sequence_number, mirror, physical_device_name,
         device_type AS device_code, last_lsn, backup_finish_date, backup_size
  FROM numbered
)
"""

PLAN_SELECT = """
SELECT server_name, database_name, file_no, restore_order, restore_type, device_type,
       physical_file_name, backup_set_id
FROM plan
"""

RESTORE_CHAIN = CHAIN_STEPS.format(full_bound="") + PLAN_SELECT

RESTORE_CHAIN_AS_OF = CHAIN_STEPS.format(full_bound="AND CAST(backup_start_date AS DATE) <= DATE '2025-12-01'") + PLAN_SELECT

FILE_COLUMNS = """backup_set_id, server_name, database_name, type, family_sequence_number, mirror,
       physical_device_name, device_type, first_lsn, last_lsn, database_backup_lsn, checkpoint_lsn,
       backup_start_date, backup_finish_date"""

PICKED_COLUMNS = """f.server_name, f.database_name, f.backup_set_id, f.family_sequence_number, f.mirror,
       f.physical_device_name, f.device_type, f.first_lsn, f.last_lsn, f.database_backup_lsn,
       f.checkpoint_lsn, f.backup_finish_date"""

_UNBOUNDED = CHAIN_STEPS.format(full_bound="")

BACKUP_FILES = _UNBOUNDED + f"SELECT {FILE_COLUMNS} FROM all_files"

ELIGIBLE_BACKUPS = _UNBOUNDED + f"SELECT {FILE_COLUMNS} FROM files"

NONEMPTY_LOGS = _UNBOUNDED + f"SELECT {FILE_COLUMNS} FROM files WHERE type = 'L' AND first_lsn < last_lsn"

# Latest full with no start-date requirement (a NULL start still competes).
LATEST_FULL = _UNBOUNDED + f"""
, any_full AS (
  SELECT server_name, database_name, backup_set_id,
         row_number() OVER (PARTITION BY server_name, database_name
                            ORDER BY backup_finish_date DESC NULLS LAST, backup_set_id) AS rn
  FROM sets WHERE type = 'D'
)
SELECT {PICKED_COLUMNS} FROM files f JOIN any_full a ON a.backup_set_id = f.backup_set_id AND a.rn = 1
"""

LATEST_FULL_AS_OF = CHAIN_STEPS.format(full_bound="AND CAST(backup_start_date AS DATE) <= DATE '2025-12-01'") + f"""
SELECT {PICKED_COLUMNS} FROM files f JOIN fulls p ON p.backup_set_id = f.backup_set_id
"""

LATEST_DIFFERENTIAL = _UNBOUNDED + f"SELECT {PICKED_COLUMNS} FROM files f JOIN diffs p ON p.backup_set_id = f.backup_set_id"

FIRST_LOG = _UNBOUNDED + f"SELECT {PICKED_COLUMNS} FROM files f JOIN first_logs p ON p.backup_set_id = f.backup_set_id"

BASE_LSN = _UNBOUNDED + "SELECT server_name, database_name, base_lsn, from_differential FROM base"

LOG_SEED = _UNBOUNDED + """
SELECT b.server_name, b.database_name, f.last_lsn AS seed_lsn
FROM base b LEFT JOIN first_logs f ON f.server_name = b.server_name AND f.database_name = b.database_name
"""

LOG_CHAIN = _UNBOUNDED + "SELECT server_name, database_name, backup_set_id, CAST(log_level AS INTEGER) AS log_level FROM chain"

ASSEMBLE_CHAIN = _UNBOUNDED + """
SELECT server_name, database_name, file_no, CAST(stage AS INTEGER) AS stage, CAST(log_level AS INTEGER) AS log_level,
       backup_set_id, family_sequence_number, mirror, type, device_code AS device_type, physical_device_name
FROM plan
"""

RESTORE_ORDER = _UNBOUNDED + "SELECT server_name, database_name, file_no, restore_order FROM plan"

CLASSIFY_BACKUPS = _UNBOUNDED + "SELECT server_name, database_name, file_no, restore_type, device_type FROM plan"

# How a restore statement writes a database name and a path.
_NAME = """CASE WHEN regexp_full_match(database_name, '[A-Za-z_][A-Za-z0-9_]*') THEN database_name
            ELSE '[' || replace(database_name, ']', ']]') || ']' END"""
_PATH = "replace(physical_file_name, '''', '''''')"
_BAK = "CASE WHEN lower(right(physical_file_name, 3)) = 'bak' THEN ' , REPLACE' ELSE '' END"

STATEMENTS = _UNBOUNDED + f"""
, lines AS (
  SELECT server_name, database_name, file_no, restore_order,
         CASE WHEN restore_type = 'Database' THEN 1 ELSE 2 END AS section,
         CASE WHEN restore_type = 'Database'
              THEN 'restore database ' || {_NAME} || ' from DISK = ''' || {_PATH} || ''' with NORECOVERY' || {_BAK}
              ELSE 'restore log ' || {_NAME} || ' from DISK = ''' || {_PATH} || ''' with NORECOVERY' END AS statement
  FROM plan WHERE restore_type IN ('Database', 'Log')
  UNION ALL
  SELECT DISTINCT server_name, database_name, 0, 0, 3, 'RESTORE DATABASE ' || {_NAME} || ' WITH RECOVERY'
  FROM plan
)
"""

DATABASE_STATEMENTS = STATEMENTS + "SELECT server_name, database_name, file_no, statement FROM lines WHERE section = 1"

LOG_STATEMENTS = STATEMENTS + "SELECT server_name, database_name, file_no, statement FROM lines WHERE section = 2"

RECOVERY_STATEMENT = STATEMENTS + "SELECT server_name, database_name, statement FROM lines WHERE section = 3"

RESTORE_SCRIPT = STATEMENTS + """
SELECT server_name, database_name,
       CAST(row_number() OVER (PARTITION BY server_name, database_name ORDER BY section, restore_order, file_no) AS INTEGER) AS line_no,
       statement
FROM lines
"""

PLAN_FACTS = _UNBOUNDED + """
, last_set AS (
  SELECT server_name, database_name, backup_set_id, last_lsn, backup_finish_date,
         row_number() OVER (PARTITION BY server_name, database_name ORDER BY file_no DESC) AS rn
  FROM plan
),
facts AS (
  SELECT server_name, database_name,
         count(DISTINCT backup_set_id) AS sets, count(*) AS files,
         count(DISTINCT CASE WHEN type = 'L' THEN backup_set_id END) AS log_sets,
         bool_or(type = 'I') AS uses_differential
  FROM plan GROUP BY server_name, database_name
),
bytes AS (
  SELECT server_name, database_name, sum(backup_size) AS restore_bytes
  FROM (SELECT DISTINCT server_name, database_name, backup_set_id, backup_size FROM plan) GROUP BY ALL
)
"""

RECOVERY_POINT = PLAN_FACTS + """
SELECT l.server_name, l.database_name, l.backup_set_id AS last_set_id, l.last_lsn AS restorable_lsn,
       l.backup_finish_date AS restorable_time, CAST(f.log_sets AS BIGINT) AS log_sets, CAST(f.files AS BIGINT) AS plan_files
FROM last_set l JOIN facts f USING (server_name, database_name) WHERE l.rn = 1
"""

RESTORE_CHAIN_SUMMARY = PLAN_FACTS + """
SELECT f.server_name, f.database_name, CAST(f.sets AS BIGINT) AS sets, CAST(f.files AS BIGINT) AS files,
       CAST(f.log_sets AS BIGINT) AS log_sets, f.uses_differential, CAST(b.restore_bytes AS BIGINT) AS restore_bytes
FROM facts f JOIN bytes b USING (server_name, database_name)
"""

CHAIN_BREAK_REPORT = PLAN_FACTS + """
, stranded AS (
  SELECT l.server_name, l.database_name, g.backup_set_id
  FROM last_set l JOIN logs g ON g.server_name = l.server_name AND g.database_name = l.database_name
   AND g.first_lsn >= l.last_lsn
  WHERE l.rn = 1
  EXCEPT
  SELECT server_name, database_name, backup_set_id FROM plan
)
SELECT l.server_name, l.database_name, l.last_lsn AS restorable_lsn,
       CAST(count(s.backup_set_id) AS BIGINT) AS stranded_logs, count(s.backup_set_id) > 0 AS broken
FROM last_set l LEFT JOIN stranded s ON s.server_name = l.server_name AND s.database_name = l.database_name
WHERE l.rn = 1
GROUP BY l.server_name, l.database_name, l.last_lsn
"""

DATABASES_WITHOUT_FULL = _UNBOUNDED + """
, named AS (
  SELECT server_name, database_name, CAST(count(*) AS BIGINT) AS sets, max(backup_finish_date) AS last_finish
  FROM bs WHERE database_name IS NOT NULL GROUP BY server_name, database_name
)
SELECT n.* FROM named n
WHERE NOT EXISTS (SELECT 1 FROM fulls f WHERE f.server_name = n.server_name AND f.database_name = n.database_name)
"""

# The chain steps keyed by a chain id, for many chains per database.  {chain_keys}
# defines (chain, server_name, database_name, ...) and {full_match} / {full_bound}
# say which eligible fulls each chain may start from.
KEYED_CHAIN_STEPS = """
WITH RECURSIVE bs AS (SELECT DISTINCT * FROM backup_sets),
mf AS (SELECT DISTINCT * FROM media_families),
files AS (
  SELECT b.*, m.family_sequence_number, m.mirror, m.physical_device_name, m.device_type
  FROM bs b JOIN mf m ON m.media_set_id = b.media_set_id
   AND m.family_sequence_number BETWEEN b.first_family_number AND b.last_family_number
  WHERE b.database_name IS NOT NULL AND b.is_copy_only = false
    AND upper(rtrim(m.physical_device_name)) NOT IN ('NUL', 'NUL:')
),
sets AS (
  SELECT DISTINCT backup_set_id, server_name, database_name, type, first_lsn, last_lsn,
         database_backup_lsn, checkpoint_lsn, backup_start_date, backup_finish_date, backup_size
  FROM files
),
chain_keys AS ({chain_keys}),
full_pick AS (
  SELECT k.chain, s.server_name, s.database_name, s.backup_set_id, s.last_lsn, s.checkpoint_lsn,
         row_number() OVER (PARTITION BY k.chain, s.server_name, s.database_name
                            ORDER BY s.backup_finish_date DESC NULLS LAST, s.backup_set_id) AS rn
  FROM sets s JOIN chain_keys k ON {full_match}
  WHERE s.type = 'D' AND s.backup_start_date IS NOT NULL {full_bound}
),
fulls AS (SELECT * FROM full_pick WHERE rn = 1),
diff_pick AS (
  SELECT f.chain, d.server_name, d.database_name, d.backup_set_id, d.last_lsn,
         row_number() OVER (PARTITION BY f.chain, d.server_name, d.database_name
                            ORDER BY d.backup_finish_date DESC NULLS LAST, d.backup_set_id) AS rn
  FROM sets d JOIN fulls f ON d.server_name = f.server_name AND d.database_name = f.database_name
   AND d.database_backup_lsn = f.checkpoint_lsn
  WHERE d.type = 'I' {diff_bound}
),
diffs AS (SELECT * FROM diff_pick WHERE rn = 1),
base AS (
  SELECT f.chain, f.server_name, f.database_name,
         CASE WHEN d.backup_set_id IS NOT NULL THEN d.last_lsn ELSE f.last_lsn END AS base_lsn
  FROM fulls f LEFT JOIN diffs d ON d.chain = f.chain AND d.server_name = f.server_name AND d.database_name = f.database_name
),
fl_pick AS (
  SELECT b.chain, l.server_name, l.database_name, l.backup_set_id, l.last_lsn,
         row_number() OVER (PARTITION BY b.chain, l.server_name, l.database_name
                            ORDER BY l.backup_finish_date ASC NULLS FIRST, l.backup_set_id) AS rn
  FROM sets l JOIN base b ON l.server_name = b.server_name AND l.database_name = b.database_name
   AND b.base_lsn BETWEEN l.first_lsn AND l.last_lsn
  WHERE l.type = 'L'
),
first_logs AS (SELECT * FROM fl_pick WHERE rn = 1),
logs AS (SELECT * FROM sets WHERE type = 'L' AND first_lsn < last_lsn),
walk(chain, server_name, database_name, backup_set_id, last_lsn, epoch, lvl) AS (
  SELECT f.chain, l.server_name, l.database_name, l.backup_set_id, l.last_lsn, l.database_backup_lsn, 1
  FROM logs l JOIN first_logs f ON l.server_name = f.server_name AND l.database_name = f.database_name
   AND l.first_lsn = f.last_lsn
  UNION
  SELECT w.chain, l.server_name, l.database_name, l.backup_set_id, l.last_lsn, l.database_backup_lsn, w.lvl + 1
  FROM walk w JOIN logs l ON l.server_name = w.server_name AND l.database_name = w.database_name
   AND l.first_lsn = w.last_lsn AND l.database_backup_lsn = w.epoch
),
chain AS (
  SELECT chain, server_name, database_name, backup_set_id, min(lvl) AS log_level FROM walk GROUP BY ALL
),
plan_sets AS (
  SELECT chain, server_name, database_name, backup_set_id, 1 AS stage, 0 AS log_level FROM fulls
  UNION ALL SELECT chain, server_name, database_name, backup_set_id, 2, 0 FROM diffs
  UNION ALL SELECT chain, server_name, database_name, backup_set_id, 3, 0 FROM first_logs
  UNION ALL SELECT chain, server_name, database_name, backup_set_id, 4, log_level FROM chain
),
plan_files AS (
  SELECT p.chain, p.stage, p.log_level, f.*
  FROM plan_sets p JOIN files f ON f.backup_set_id = p.backup_set_id
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY chain, server_name, database_name
             ORDER BY stage, log_level, backup_set_id, family_sequence_number, mirror, physical_device_name) AS file_no
  FROM plan_files
),
plan AS (
  SELECT chain, server_name, database_name, CAST(file_no AS INTEGER) AS file_no,
         CAST(row_number() OVER (PARTITION BY chain, server_name, database_name, family_sequence_number
                                 ORDER BY file_no) AS INTEGER) AS restore_order,
         CASE WHEN type IN ('D', 'I') THEN 'Database' WHEN type = 'L' THEN 'Log' END AS restore_type,
         CASE WHEN device_type IN (2, 102) THEN 'Disk' WHEN device_type IN (5, 105) THEN 'Tape' END AS device_type,
         physical_device_name AS physical_file_name, backup_set_id, last_lsn, backup_finish_date
  FROM numbered
)
"""

RESTORE_CHAIN_REQUESTED = KEYED_CHAIN_STEPS.format(
    chain_keys="SELECT request_id AS chain, server_name, database_name, max_full_date FROM restore_requests",
    full_match="rtrim(s.server_name) = rtrim(k.server_name) AND rtrim(s.database_name) = rtrim(k.database_name)",
    full_bound="AND (k.max_full_date IS NULL OR CAST(s.backup_start_date AS DATE) <= k.max_full_date)",
    diff_bound="",
) + """
SELECT chain AS request_id, server_name, database_name, file_no, restore_order, restore_type, device_type,
       physical_file_name, backup_set_id
FROM plan
"""

# A set is complete by the stop, an LSN or else a time.
_COMPLETE = "CASE WHEN {stop}.stop_lsn IS NOT NULL THEN {set}.last_lsn <= {stop}.stop_lsn ELSE {set}.backup_finish_date <= {stop}.stop_time END"

RESTORE_POINT_IN_TIME = KEYED_CHAIN_STEPS.format(
    chain_keys="""
  SELECT r.request_id AS chain, r.server_name, r.max_full_date, t.stop_lsn, t.stop_time,
         (SELECT arg_min(n.database_name, (n.database_name != r.database_name, length(n.database_name))) FROM (SELECT DISTINCT server_name, database_name FROM backup_sets) n
          WHERE n.server_name = r.server_name AND rtrim(n.database_name) = rtrim(r.database_name)) AS database_name
  FROM restore_requests r JOIN restore_stops t ON t.request_id = r.request_id""",
    full_match="s.server_name = k.server_name AND s.database_name = k.database_name",
    full_bound=f"AND (k.max_full_date IS NULL OR CAST(s.backup_start_date AS DATE) <= k.max_full_date) AND {_COMPLETE.format(stop='k', set='s')}",
    diff_bound=f"AND EXISTS (SELECT 1 FROM chain_keys k WHERE k.chain = f.chain AND {_COMPLETE.format(stop='k', set='d')})",
) + """
, covering AS (
  SELECT p.chain, p.backup_set_id, min(p.file_no) AS file_no
  FROM plan p JOIN sets s ON s.backup_set_id = p.backup_set_id JOIN chain_keys k ON k.chain = p.chain
  WHERE p.restore_type = 'Log'
    AND CASE WHEN k.stop_lsn IS NOT NULL THEN k.stop_lsn BETWEEN s.first_lsn AND s.last_lsn ELSE s.backup_start_date >= k.stop_time END
  GROUP BY ALL
),
final AS (SELECT chain, arg_min(backup_set_id, file_no) AS backup_set_id FROM covering GROUP BY chain),
ends AS (SELECT p.chain, max(p.file_no) AS file_no FROM plan p JOIN final f ON f.chain = p.chain AND f.backup_set_id = p.backup_set_id GROUP BY ALL)
SELECT p.chain AS request_id, p.server_name, p.database_name, p.file_no, p.restore_order, p.restore_type, p.device_type,
       p.physical_file_name, p.backup_set_id, p.backup_set_id = f.backup_set_id AS covers_stop
FROM plan p JOIN final f ON f.chain = p.chain JOIN ends e ON e.chain = p.chain AND p.file_no <= e.file_no
"""

RESTORE_POINTS_PER_FULL = KEYED_CHAIN_STEPS.format(
    chain_keys="SELECT backup_set_id AS chain, server_name, database_name FROM sets WHERE type = 'D' AND backup_start_date IS NOT NULL",
    full_match="s.backup_set_id = k.chain",
    full_bound="",
    diff_bound="",
) + """
, ends AS (
  SELECT chain, server_name, database_name, last_lsn, backup_finish_date,
         row_number() OVER (PARTITION BY chain ORDER BY file_no DESC) AS rn
  FROM plan
)
SELECT e.server_name, e.database_name, e.chain AS full_set_id,
       CAST((SELECT count(DISTINCT p.backup_set_id) FROM plan p WHERE p.chain = e.chain) AS BIGINT) AS sets,
       e.last_lsn AS end_lsn, e.backup_finish_date AS end_time
FROM ends e WHERE e.rn = 1
"""

# Script lines of requests asking for a script (modes 2 and 3), numbered per request.
RESTORE_REPORT = KEYED_CHAIN_STEPS.format(
    chain_keys="SELECT request_id AS chain, server_name, database_name, max_full_date FROM restore_requests WHERE output_mode IN (2, 3)",
    full_match="rtrim(s.server_name) = rtrim(k.server_name) AND rtrim(s.database_name) = rtrim(k.database_name)",
    full_bound="AND (k.max_full_date IS NULL OR CAST(s.backup_start_date AS DATE) <= k.max_full_date)",
    diff_bound="",
) + f"""
, lines AS (
  SELECT chain, server_name, database_name, file_no, restore_order,
         CASE WHEN restore_type = 'Database' THEN 1 ELSE 2 END AS section,
         CASE WHEN restore_type = 'Database'
              THEN 'restore database ' || {_NAME} || ' from DISK = ''' || {_PATH} || ''' with NORECOVERY' || {_BAK}
              ELSE 'restore log ' || {_NAME} || ' from DISK = ''' || {_PATH} || ''' with NORECOVERY' END AS statement
  FROM plan WHERE restore_type IN ('Database', 'Log')
  UNION ALL
  SELECT DISTINCT chain, server_name, database_name, 0, 0, 3, 'RESTORE DATABASE ' || {_NAME} || ' WITH RECOVERY'
  FROM plan
)
SELECT chain AS request_id, server_name, database_name,
       CAST(row_number() OVER (PARTITION BY chain ORDER BY section, restore_order, file_no) AS INTEGER) AS line_no,
       statement
FROM lines
"""

# The older, looser rules: a full without a start date competes, and empty logs
# (first_lsn = last_lsn) are followed.  An empty log continues itself, so the
# walk is bounded by the number of logs; each set keeps its lowest level.
RESTORE_CHAIN_LEGACY = (
    _UNBOUNDED.replace("WHERE type = 'D' AND backup_start_date IS NOT NULL", "WHERE type = 'D'")
    .replace("logs AS (SELECT * FROM sets WHERE type = 'L' AND first_lsn < last_lsn)", "logs AS (SELECT * FROM sets WHERE type = 'L' AND first_lsn <= last_lsn)")
    .replace(
        "AND l.first_lsn = w.last_lsn AND l.database_backup_lsn = w.epoch\n)",
        "AND l.first_lsn = w.last_lsn AND l.database_backup_lsn = w.epoch\n  WHERE w.lvl < (SELECT count(*) FROM logs)\n)",
    )
    .replace("min(lvl) AS log_level FROM walk GROUP BY ALL", "min(lvl) AS log_level FROM walk\n  WHERE backup_set_id NOT IN (SELECT backup_set_id FROM first_logs) GROUP BY ALL")
    + PLAN_SELECT
)
