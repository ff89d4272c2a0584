"""DuckDB statements stating what the offset jobs return."""

_BOTH = """
both_logs AS (
  SELECT topic, "partition", "offset", "timestamp" FROM startup_log
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM db_changes
)"""

_LATEST = """
latest AS (
  SELECT topic, group_id, "partition", until_offset, committed_at
  FROM (SELECT DISTINCT topic, group_id, "partition", until_offset, committed_at FROM offset_commits)
  QUALIFY row_number() OVER (PARTITION BY topic, group_id, "partition"
                             ORDER BY committed_at DESC, until_offset DESC) = 1
),
log_end AS (
  SELECT 'app_startup' AS topic, "partition", max("offset") + 1 AS log_end FROM startup_log GROUP BY ALL
  UNION ALL
  SELECT 'db_binlog', "partition", max("offset") + 1 FROM db_changes GROUP BY ALL
)"""

BATCH_OFFSET_RANGES_SQL = "WITH " + _BOTH + """
SELECT (epoch_us("timestamp") // 1000) // 3000 AS batch_id, topic, "partition",
  min("offset") AS from_offset, max("offset") + 1 AS until_offset
FROM both_logs GROUP BY ALL
"""

LATEST_POSITIONS_SQL = "WITH " + _LATEST + " SELECT * FROM latest"

REPLAY_FROM_SAVED_SQL = "WITH " + _LATEST + """
SELECT DISTINCT l."partition", l."offset", l."timestamp", l.value
FROM startup_log l
LEFT JOIN latest s ON s.topic = 'app_startup' AND s.group_id = 'dau_group' AND s."partition" = l."partition"
WHERE l."offset" >= coalesce(s.until_offset, 0)
"""

CONSUMER_LAG_SQL = "WITH " + _LATEST + """
SELECT l.topic, l.group_id, l."partition", l.until_offset, e.log_end, e.log_end - l.until_offset AS lag
FROM latest l LEFT JOIN log_end e USING (topic, "partition")
WHERE l.topic IN ('app_startup', 'db_binlog')
"""

OFFSET_GAPS_SQL = "WITH " + _BOTH + """
SELECT topic, "partition", "offset" + 1 AS gap_from, next_offset AS gap_until FROM (
  SELECT topic, "partition", "offset", lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS next_offset
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM both_logs)
) WHERE next_offset > "offset" + 1
"""

COMMIT_ISSUES_SQL = "WITH " + _LATEST + """
SELECT topic, group_id, "partition", committed_at, until_offset, previous_until,
  CASE WHEN until_offset < previous_until THEN 'backward'
       WHEN until_offset > log_end THEN 'beyond_end' END AS issue
FROM (
  SELECT s.*, lag(until_offset) OVER (PARTITION BY topic, group_id, "partition"
                                      ORDER BY committed_at, until_offset) AS previous_until
  FROM (SELECT DISTINCT topic, group_id, "partition", committed_at, until_offset FROM offset_commits) s
) LEFT JOIN log_end USING (topic, "partition")
WHERE issue IS NOT NULL
"""

REDELIVERED_ROWS_SQL = "WITH " + _BOTH + """
SELECT topic, "partition", count(*) AS archived_rows, count(DISTINCT "offset") AS messages,
  count(*) - count(DISTINCT "offset") AS repeated_rows
FROM both_logs GROUP BY ALL HAVING count(*) > count(DISTINCT "offset")
"""
