"""DuckDB statements stating what the index jobs return."""

from tidemark.plans.activity_sql import VALID_STARTUPS_CTE

_DOC = "mid, uid, ar, ch, vc, dt, hr, mi, ts"
_W = "WITH " + VALID_STARTUPS_CTE

LAST_DOCUMENT_PER_EVENT_DAY_SQL = _W + f"""
SELECT 'dau_info_' || dt AS index_name, mid AS doc_id, {_DOC} FROM valid
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY batch_id DESC, "offset" DESC, "partition" DESC) = 1
"""

LAST_DOCUMENT_PER_ARRIVAL_DAY_SQL = _W + f"""
SELECT 'dau_info_' || proc_date AS index_name, mid AS doc_id, {_DOC} FROM valid
QUALIFY row_number() OVER (PARTITION BY proc_date, mid ORDER BY batch_id DESC, "offset" DESC, "partition" DESC) = 1
"""

MERGED_INDEX_SQL = _W + f""",
new_docs AS (
  SELECT 'dau_info_' || dt AS index_name, mid AS doc_id, {_DOC} FROM valid
  QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY batch_id DESC, "offset" DESC, "partition" DESC) = 1
)
SELECT * FROM new_docs
UNION ALL
SELECT index_name, doc_id, {_DOC} FROM dau_index e
WHERE NOT EXISTS (SELECT 1 FROM new_docs n WHERE n.index_name = e.index_name AND n.doc_id = e.doc_id)
"""

BACKFILLED_INDEX_SQL = _W + f"""
SELECT index_name, doc_id, {_DOC} FROM dau_index
WHERE substr(index_name, 10) NOT BETWEEN '2026-05-01' AND '2026-05-07'
UNION ALL
SELECT 'dau_info_' || dt, mid, {_DOC} FROM first_seen WHERE dt BETWEEN '2026-05-01' AND '2026-05-07'
"""

SEEN_WITH_HISTORY_SQL = _W + """
SELECT dt, mid FROM dau_index UNION SELECT dt, mid FROM valid
"""

NEW_DEVICES_WITH_HISTORY_SQL = _W + """
SELECT d.dt, count(f.mid) AS new_devices
FROM (SELECT DISTINCT dt FROM valid) d
LEFT JOIN (SELECT mid, min(dt) AS first_dt FROM (SELECT mid, dt FROM dau_index UNION ALL
                                                  SELECT mid, dt FROM valid) GROUP BY mid) f
  ON f.first_dt = d.dt
GROUP BY d.dt
"""

DOCUMENTS_SUBMITTED_SQL = _W + """
SELECT batch_id, 'dau_info_' || proc_date AS index_name, count(*) AS documents FROM valid GROUP BY ALL
"""

LATE_FILED_DOCUMENTS_SQL = _W + """
SELECT index_name, doc_id, dt, ts FROM (
  SELECT 'dau_info_' || proc_date AS index_name, mid AS doc_id, dt, ts, proc_date FROM valid
  QUALIFY row_number() OVER (PARTITION BY proc_date, mid ORDER BY batch_id DESC, "offset" DESC, "partition" DESC) = 1
) WHERE dt <> proc_date
"""
