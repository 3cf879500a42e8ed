"""Reference SQL (DuckDB dialect) for the retention queries.

The counter purge uses its fixed call: cutoff requested 2025-11-15 00:00,
clock 2025-12-20 00:00 (35 days apart, so the guard keeps the request),
1,000 batches of 10,000 rows.
"""

# Whole seconds from 2000-01-01 to a timestamp, fraction dropped.
_ENCODE = "CAST(date_sub('second', TIMESTAMP '2000-01-01 00:00:00', {ts}) AS INTEGER)"

# The effective cutoff of a call after the 16-day guard.
_CUTOFF = """CASE WHEN end_date_time IS NULL OR CAST(as_of AS DATE) - CAST(end_date_time AS DATE) <= 16
            THEN as_of - INTERVAL 16 DAY ELSE end_date_time END"""

RETENTION_CUTOFF = f"""
SELECT call_id, effective_cutoff, {_ENCODE.format(ts="effective_cutoff")} AS encoded_cutoff, clamped
FROM (
  SELECT call_id, {_CUTOFF} AS effective_cutoff,
         end_date_time IS NULL OR CAST(as_of AS DATE) - CAST(end_date_time AS DATE) <= 16 AS clamped
  FROM purge_calls
)
"""

_COUNTER = f"""
WITH params AS (
  SELECT {_ENCODE.format(ts="TIMESTAMP '2025-11-15 00:00:00'")} AS e, CAST(1000 AS BIGINT) * 10000 AS budget, 10000 AS batch_size
),
t AS (SELECT * FROM perf_counter_samples),
bounds AS (
  SELECT CASE WHEN max(id) FILTER (WHERE timestamp <= (SELECT e FROM params)) IS NOT NULL THEN min(id) END AS begin_id,
         max(id) FILTER (WHERE timestamp <= (SELECT e FROM params)) AS end_id
  FROM t
),
candidates AS (
  SELECT t.* FROM t, bounds b WHERE b.begin_id < b.end_id AND t.id BETWEEN b.begin_id AND b.end_id
),
ranked AS (SELECT *, row_number() OVER (ORDER BY id) AS rk FROM candidates),
removed AS (
  SELECT id, timestamp, device_id, counter_id, instance_name, value,
         CAST((rk - 1) // (SELECT batch_size FROM params) + 1 AS INTEGER) AS batch_no
  FROM ranked WHERE rk <= (SELECT budget FROM params)
),
strict_pool AS (SELECT *, row_number() OVER (ORDER BY id) AS rk FROM candidates WHERE timestamp <= (SELECT e FROM params))
"""

EXPIRED_ROWS = _COUNTER + "SELECT * FROM t WHERE timestamp <= (SELECT e FROM params)"

PURGE_BOUNDS = _COUNTER + "SELECT begin_id, end_id FROM bounds"

PURGE_CANDIDATES = _COUNTER + "SELECT * FROM candidates"

PURGE_BATCHES = _COUNTER + "SELECT * FROM removed"

PURGE_SURVIVORS = _COUNTER + "SELECT * FROM t WHERE id NOT IN (SELECT id FROM removed)"

PURGE_COUNT = _COUNTER + "SELECT CAST(count(*) AS BIGINT) AS records_deleted FROM removed"

PURGE_STRICT = _COUNTER + """
SELECT CAST(count(*) AS BIGINT) AS records_deleted FROM strict_pool WHERE rk <= (SELECT budget FROM params)
"""

PURGE_COLLATERAL = _COUNTER + """
SELECT device_id, CAST(count(*) AS BIGINT) AS collateral_rows, max(timestamp) AS newest
FROM removed WHERE timestamp IS NULL OR timestamp > (SELECT e FROM params)
GROUP BY device_id
"""

EXPIRED_ROWS_BY_DAY = _COUNTER + """
SELECT device_id, CAST(TIMESTAMP '2000-01-01 00:00:00' + to_seconds(timestamp) AS DATE) AS sample_date,
       CAST(count(*) AS BIGINT) AS rows
FROM t WHERE timestamp <= (SELECT e FROM params) GROUP BY ALL
"""

PURGE_BATCH_SUMMARY = _COUNTER + """
SELECT batch_no, CAST(count(*) AS BIGINT) AS rows, min(id) AS min_id, max(id) AS max_id,
       CAST(count(*) FILTER (WHERE timestamp <= (SELECT e FROM params)) AS BIGINT) AS expired_rows
FROM removed GROUP BY batch_no
"""

APPROX_EXPIRED_COUNT = _COUNTER + "SELECT CAST(count(*) AS BIGINT) AS expired_rows FROM t WHERE timestamp <= (SELECT e FROM params)"

# Repeating the call: all rows below the end id go; the end row stays only when left alone.
PURGE_TO_COMPLETION = _COUNTER + """
, k AS (SELECT count(*) AS k FROM t, bounds b WHERE t.id <= b.end_id)
SELECT t.* FROM t, bounds b, k, params p
WHERE b.end_id IS NULL OR t.id > b.end_id OR (t.id = b.end_id AND (k.k - 1) % p.budget = 0)
"""

PURGE_BACKUP_HISTORY = """
WITH s AS (SELECT DISTINCT * FROM backup_sets),
b AS (
  SELECT CASE WHEN max(backup_set_id) FILTER (WHERE backup_finish_date <= TIMESTAMP '2025-11-01 00:00:00') IS NOT NULL
              THEN min(backup_set_id) END AS begin_id,
         max(backup_set_id) FILTER (WHERE backup_finish_date <= TIMESTAMP '2025-11-01 00:00:00') AS end_id
  FROM s
)
SELECT CAST(least(count(*), 100 * 1000) AS BIGINT) AS records_deleted
FROM s, b WHERE b.begin_id < b.end_id AND s.backup_set_id BETWEEN b.begin_id AND b.end_id
"""

# Calls in order, each on what the previous left: remaining rows are always those ranked above `removed`.
PURGE_SCHEDULE_REPLAY = f"""
WITH RECURSIVE t AS (SELECT id, timestamp, row_number() OVER (ORDER BY id) AS rk FROM perf_counter_samples),
calls AS (
  SELECT call_id, row_number() OVER (ORDER BY call_id) AS k,
         CAST(max_iterations AS BIGINT) * batch_size AS budget,
         {_ENCODE.format(ts=_CUTOFF)} AS e
  FROM purge_calls
),
steps(k, call_id, removed, deleted) AS (
  SELECT 0, CAST(NULL AS INTEGER), CAST(0 AS BIGINT), CAST(0 AS BIGINT)
  UNION ALL
  SELECT c.k, c.call_id, s.removed + x.del, x.del
  FROM steps s JOIN calls c ON c.k = s.k + 1,
  LATERAL (
    SELECT CAST(CASE WHEN max(rk) > s.removed + 1 THEN least(max(rk) - s.removed, c.budget) ELSE 0 END AS BIGINT) AS del
    FROM t WHERE t.rk > s.removed AND t.timestamp <= c.e
  ) x
)
SELECT call_id, deleted AS records_deleted, CAST((SELECT count(*) FROM t) - removed AS BIGINT) AS rows_left
FROM steps WHERE k > 0
"""

PURGE_WITH_ROLLUP = _COUNTER + """
, samples AS (SELECT DISTINCT timestamp, device_id, counter_id, instance_name, value FROM removed)
SELECT device_id, counter_id, instance_name, CAST(TIMESTAMP '2000-01-01' + to_seconds(timestamp) AS DATE) AS sample_date,
       count(value) FILTER (WHERE NOT isnan(value)) AS samples, min(value) FILTER (WHERE NOT isnan(value)) AS min_value,
       max(value) FILTER (WHERE NOT isnan(value)) AS max_value, sum(value) FILTER (WHERE NOT isnan(value)) AS sum_value
FROM samples GROUP BY ALL
"""
