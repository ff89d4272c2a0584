"""DuckDB statements stating what the start-up-log jobs return.

Each constant is a complete query over the input tables registered as views
under their own names (``startup_log``, ...).  The test-suite runs them next to
the Spark jobs and compares the results row for row.
"""

from tidemark.plans.cdc_sql import ORDERS_CTE

# Valid start-up messages, decoded; one row per (topic, partition, offset).
VALID_STARTUPS_CTE = r"""
msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM startup_log
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(value, '^\s*\{') THEN TRY_CAST(value AS JSON) END AS j,
    epoch_us("timestamp") // 1000 AS arrival_ms
  FROM msgs
),
typed AS (
  SELECT *,
    CASE WHEN (json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT') OR json_type(j, '$.ts') = 'VARCHAR')
              AND regexp_full_match(j ->> 'ts', '[0-9]+')
         THEN TRY_CAST(j ->> 'ts' AS BIGINT) END AS ts0,
    CASE WHEN json_type(j, '$.common') = 'OBJECT' THEN j -> 'common'
         WHEN json_type(j, '$.common') = 'VARCHAR'
              AND json_type(TRY_CAST(j ->> 'common' AS JSON)) = 'OBJECT'
         THEN TRY_CAST(j ->> 'common' AS JSON) END AS c
  FROM parsed
),
fields AS (
  SELECT *,
    CASE WHEN ts0 <= 253402300799999 THEN ts0 END AS ts,
    CASE WHEN json_type(c, '$.mid') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN c ->> 'mid' END AS mid,
    CASE WHEN json_type(c, '$.uid') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN c ->> 'uid' END AS uid,
    CASE WHEN json_type(c, '$.ar') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN c ->> 'ar' END AS ar,
    CASE WHEN json_type(c, '$.ch') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN c ->> 'ch' END AS ch,
    CASE WHEN json_type(c, '$.vc') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN c ->> 'vc' END AS vc
  FROM typed
),
decoded AS (
  SELECT *,
    CASE WHEN j IS NULL THEN 'bad_json'
         WHEN ts IS NULL THEN 'bad_ts'
         WHEN c IS NULL THEN 'missing_common'
         WHEN coalesce(mid, '') = '' THEN 'missing_mid' END AS reject_reason,
    arrival_ms // 3000 AS batch_id,
    CAST(DATE '1970-01-01' + CAST(arrival_ms // 86400000 AS INTEGER) AS VARCHAR) AS proc_date
  FROM fields
),
valid AS (
  SELECT "partition", "offset", batch_id, proc_date, mid, uid, ar, ch, vc,
    CAST(DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS VARCHAR) AS dt,
    lpad(CAST((ts % 86400000) // 3600000 AS VARCHAR), 2, '0') AS hr,
    '00' AS mi, ts, "timestamp", arrival_ms
  FROM decoded WHERE reject_reason IS NULL
),
first_seen AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY batch_id, "offset", "partition") = 1
)
"""

_W = "WITH " + VALID_STARTUPS_CTE

STARTUP_ROWS_SQL = _W + """
SELECT "partition", "offset", batch_id, proc_date, mid, uid, ar, ch, vc, dt, hr, mi, ts FROM valid
"""

STARTUP_REJECTS_SQL = _W + """
SELECT "partition", "offset", reject_reason, value FROM decoded WHERE reject_reason IS NOT NULL
"""

REJECTS_PER_DAY_AND_REASON_SQL = _W + """
SELECT proc_date, reject_reason, count(*) AS messages
FROM decoded WHERE reject_reason IS NOT NULL GROUP BY ALL
"""

RESENT_PAYLOADS_SQL = _W + """
SELECT "partition", "offset", first_offset FROM (
  SELECT "partition", "offset",
    min("offset") OVER (PARTITION BY topic, "partition", value) AS first_offset
  FROM msgs WHERE value IS NOT NULL
) WHERE "offset" > first_offset
"""

FIRST_SEEN_ROWS_SQL = _W + """
SELECT "partition", "offset", batch_id, proc_date, mid, uid, ar, ch, vc, dt, hr, mi, ts FROM first_seen
"""

FIRST_SEEN_BY_EVENT_TIME_SQL = _W + """
SELECT "partition", "offset", batch_id, proc_date, mid, uid, ar, ch, vc, dt, hr, mi, ts FROM valid
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, "offset", "partition") = 1
"""

FIRST_SEEN_SHANGHAI_SQL = _W + """
SELECT "partition", "offset", batch_id, proc_date, mid, uid, ar, ch, vc,
  CAST(DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS VARCHAR) AS dt,
  lpad(CAST(((ts + 28800000) % 86400000) // 3600000 AS VARCHAR), 2, '0') AS hr, mi, ts
FROM valid
QUALIFY row_number() OVER (
  PARTITION BY CAST(DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS VARCHAR), mid
  ORDER BY batch_id, "offset", "partition") = 1
"""

SEEN_DEVICE_DAYS_SQL = _W + "SELECT DISTINCT dt, mid FROM valid"

NEW_KEYS_PER_BATCH_SQL = _W + 'SELECT batch_id, dt, mid, "partition", "offset" FROM first_seen'

DEDUP_COUNTS_SQL = _W + """
SELECT v.batch_id, v."partition", count(*) AS valid_rows,
  count(f."offset") AS first_seen_rows
FROM valid v LEFT JOIN first_seen f
  ON v."partition" = f."partition" AND v."offset" = f."offset"
GROUP BY ALL
"""

DAILY_ACTIVE_DEVICES_SQL = _W + "SELECT dt, count(DISTINCT mid) AS active_devices FROM valid GROUP BY dt"

DAILY_DEVICES_BY_CHANNEL_SQL = _W + "SELECT dt, ch, count(*) AS devices FROM first_seen GROUP BY ALL"

DAILY_DEVICES_BY_AREA_SQL = _W + "SELECT dt, ar, count(*) AS devices FROM first_seen GROUP BY ALL"

DAILY_DEVICES_BY_VERSION_SQL = _W + "SELECT dt, vc, count(*) AS devices FROM first_seen GROUP BY ALL"

NEW_DEVICES_PER_HOUR_SQL = _W + "SELECT dt, hr, count(*) AS new_devices FROM first_seen GROUP BY ALL"

HOURLY_ACTIVE_DEVICES_SQL = _W + """
SELECT dt, hr, count(DISTINCT mid) AS active_devices FROM valid GROUP BY ALL
"""

VERSION_SHARE_SQL = _W + """
SELECT v.dt, v.vc, v.devices, v.devices / d.active AS share
FROM (SELECT dt, vc, count(DISTINCT mid) AS devices FROM valid GROUP BY ALL) v
JOIN (SELECT dt, count(DISTINCT mid) AS active FROM valid GROUP BY dt) d USING (dt)
"""

TOP_DEVICES_PER_DAY_SQL = _W + """
SELECT dt, CAST(rank AS INTEGER) AS rank, mid, starts FROM (
  SELECT dt, mid, starts,
    row_number() OVER (PARTITION BY dt ORDER BY starts DESC, mid COLLATE "C" ASC) AS rank
  FROM (SELECT dt, mid, count(*) AS starts FROM valid GROUP BY ALL)
) WHERE rank <= 10
"""

LATENESS_BANDS_SQL = _W + """
SELECT proc_date,
  CASE WHEN arrival_ms - ts < 0 THEN 'early'
       WHEN arrival_ms - ts < 60000 THEN 'on_time'
       WHEN arrival_ms - ts < 3600000 THEN 'minutes'
       WHEN arrival_ms - ts < 86400000 THEN 'hours'
       ELSE 'days' END AS lateness,
  count(*) AS rows
FROM valid GROUP BY ALL
"""

ACTIVE_DEVICES_7D_SQL = _W + """
SELECT d.dt, count(DISTINCT p.mid) AS active_devices_7d
FROM (SELECT DISTINCT dt FROM valid) d
JOIN (SELECT DISTINCT dt, mid FROM valid) p
  ON CAST(p.dt AS DATE) BETWEEN CAST(d.dt AS DATE) - 6 AND CAST(d.dt AS DATE)
GROUP BY d.dt
"""

ACTIVE_30D_SHARE_SQL = _W + """
SELECT d.dt, d.active_devices, count(DISTINCT p.mid) AS active_devices_30d,
  d.active_devices / count(DISTINCT p.mid) AS stickiness
FROM (SELECT dt, count(DISTINCT mid) AS active_devices FROM valid GROUP BY dt) d
JOIN (SELECT DISTINCT dt, mid FROM valid) p
  ON CAST(p.dt AS DATE) BETWEEN CAST(d.dt AS DATE) - 29 AND CAST(d.dt AS DATE)
GROUP BY d.dt, d.active_devices
"""

NEW_AND_RETURNING_SQL = _W + """
SELECT v.dt, count(DISTINCT v.mid) AS active_devices,
  count(DISTINCT v.mid) FILTER (WHERE CAST(v.dt AS DATE) = f.first_day) AS new_devices,
  count(DISTINCT v.mid) FILTER (WHERE CAST(v.dt AS DATE) > f.first_day) AS returning_devices
FROM valid v JOIN (SELECT mid, min(CAST(dt AS DATE)) AS first_day FROM valid GROUP BY mid) f USING (mid)
GROUP BY v.dt
"""

DEVICE_ACTIVE_DAYS_SQL = _W + """
SELECT mid, count(DISTINCT dt) AS active_days, min(dt) AS first_dt, max(dt) AS last_dt,
  count(*) AS starts
FROM valid GROUP BY mid
"""

LONGEST_STREAK_SQL = _W + """
SELECT mid, CAST(length AS INTEGER) AS longest_streak, CAST(start AS VARCHAR) AS streak_start FROM (
  SELECT mid, count(*) AS length, min(d) AS start,
    row_number() OVER (PARTITION BY mid ORDER BY count(*) DESC, min(d)) AS r
  FROM (
    SELECT mid, d, d - CAST(row_number() OVER (PARTITION BY mid ORDER BY d) AS INTEGER) AS island
    FROM (SELECT DISTINCT mid, CAST(dt AS DATE) AS d FROM valid)
  ) GROUP BY mid, island
) WHERE r = 1
"""

DEVICE_USER_LINKS_SQL = _W + """
SELECT mid, uid, count(*) AS starts, min(ts) AS first_ts, max(ts) AS last_ts
FROM valid WHERE uid IS NOT NULL GROUP BY ALL
"""

RETENTION_SQL = _W + """
SELECT CAST(c.cohort AS VARCHAR) AS cohort_dt, count(*) AS cohort_devices,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM valid v WHERE v.mid = c.mid
                                 AND CAST(v.dt AS DATE) = c.cohort + 1)) AS retained_d1,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM valid v WHERE v.mid = c.mid
                                 AND CAST(v.dt AS DATE) = c.cohort + 7)) AS retained_d7
FROM (SELECT mid, min(CAST(dt AS DATE)) AS cohort FROM valid GROUP BY mid) c
GROUP BY c.cohort
"""

DAILY_DEVICES_BY_PROVINCE_SQL = _W + """
SELECT f.dt, p.id AS province_id, p.name AS province_name, count(*) AS devices
FROM first_seen f
LEFT JOIN (SELECT area_code, min(id) AS id, arg_min(name, id) AS name FROM base_province
           WHERE area_code IS NOT NULL GROUP BY area_code) p ON f.ar = p.area_code
GROUP BY ALL
"""

RELEASE_HEALTH_SQL = "WITH " + VALID_STARTUPS_CTE + r""",
starts AS (
  SELECT v.dt, v.vc, v.mid, coalesce(json_type(j, '$.err') <> 'NULL', false) AS failed,
    CASE WHEN json_type(j, '$.start.loading_time') IN ('UBIGINT', 'BIGINT')
              OR (json_type(j, '$.start.loading_time') = 'VARCHAR' AND regexp_full_match(j ->> '$.start.loading_time', '[0-9]+'))
         THEN TRY_CAST(j ->> '$.start.loading_time' AS BIGINT) END AS loading_ms
  FROM valid v JOIN decoded d USING ("partition", "offset")
),
slow AS (
  SELECT dt, vc, min(loading_ms) AS p95 FROM (
    SELECT dt, vc, loading_ms, row_number() OVER w AS place, count(*) OVER (PARTITION BY dt, vc) AS n
    FROM starts WHERE loading_ms IS NOT NULL WINDOW w AS (PARTITION BY dt, vc ORDER BY loading_ms))
  WHERE 100 * place >= 95 * n GROUP BY dt, vc
)
SELECT s.dt, s.vc, count(*) AS starts, count(*) FILTER (failed) AS failed_starts, count(DISTINCT mid) AS devices,
  count(DISTINCT mid) FILTER (failed) AS failed_devices, count(*) FILTER (failed) / count(*) AS error_rate, any_value(p95) AS p95_loading_ms
FROM starts s LEFT JOIN slow p ON s.dt = p.dt AND s.vc IS NOT DISTINCT FROM p.vc
GROUP BY s.dt, s.vc
"""

BUYERS_AMONG_ACTIVE_USERS_SQL = """
WITH active AS (
  WITH """ + VALID_STARTUPS_CTE + """
  SELECT DISTINCT dt, TRY_CAST(uid AS BIGINT) AS user_id FROM valid
  WHERE regexp_full_match(uid, '[0-9]+') AND TRY_CAST(uid AS BIGINT) IS NOT NULL
),
bought AS (
  WITH """ + ORDERS_CTE + """
  SELECT DISTINCT create_date AS dt, user_id FROM latest WHERE create_date IS NOT NULL AND user_id IS NOT NULL
)
SELECT dt, count(a.user_id) AS active_users, count(b.user_id) AS buyers,
  count(*) FILTER (a.user_id = b.user_id) AS active_buyers,
  CASE WHEN count(a.user_id) > 0 THEN count(*) FILTER (a.user_id = b.user_id) / count(a.user_id) END AS conversion
FROM (SELECT *, user_id AS u FROM active) a FULL JOIN (SELECT *, user_id AS u FROM bought) b USING (dt, u)
GROUP BY dt
"""

# Each start-up with whether it is over 24 hours behind the largest event time of earlier three-second batches.
_LATENESS_CTE = VALID_STARTUPS_CTE + """,
timed AS (
  SELECT *, coalesce(ts < max(ts) OVER (ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 86400000, false) AS late
  FROM valid
)
"""

LATE_STARTUPS_PER_DAY_SQL = "WITH " + _LATENESS_CTE + "SELECT dt, count(*) AS late_rows FROM timed WHERE late GROUP BY dt"

FIRST_DOCUMENTS_IN_TIME_SQL = "WITH " + _LATENESS_CTE + """
SELECT 'dau_info_' || dt AS index_name, mid AS doc_id, mid, uid, ar, ch, vc, dt, hr, mi, ts FROM timed WHERE NOT late
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY batch_id, "offset", "partition") = 1
"""

ORDERS_WITH_LAST_START_SQL = """
WITH starts AS (
  WITH """ + VALID_STARTUPS_CTE + """
  SELECT *, TRY_CAST(uid AS BIGINT) AS u FROM valid
  WHERE regexp_full_match(uid, '[0-9]+') AND TRY_CAST(uid AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY u, ts ORDER BY batch_id DESC, "offset" DESC, "partition" DESC) = 1
),
placed AS (
  WITH """ + ORDERS_CTE + """
  SELECT id, user_id, create_date, final_total_amount,
    CASE WHEN create_date IS NOT NULL THEN epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) END AS moment
  FROM latest
)
SELECT id, user_id, create_date, final_total_amount, mid, ch, vc, moment - ts AS gap_ms
FROM placed ASOF LEFT JOIN starts ON user_id = u AND moment >= ts
"""
