"""DuckDB statements stating what the change-router and order jobs return.

DuckDB reads JSON numbers through doubles, so statements returning ``data``
as JSON text agree with the jobs as parsed JSON, not digit for digit; the
test-suite compares such columns after parsing.
"""

# Valid and rejected change envelopes, one row per (topic, partition, offset).
ENVELOPES_CTE = r"""
msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM db_changes
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(value, '^\s*\{') THEN TRY_CAST(value AS JSON) END AS j,
    epoch_us("timestamp") // 1000 AS arrival_ms
  FROM msgs
),
env AS (
  SELECT *,
    CASE WHEN json_type(j, '$.table') = 'VARCHAR' THEN j ->> 'table' END AS tbl,
    CASE WHEN json_type(j, '$.data') <> 'NULL' THEN j -> 'data' END AS data,
    CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN j ->> 'type' END AS change_type,
    CASE WHEN json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> 'ts' AS BIGINT) END AS change_ts,
    CASE WHEN j IS NULL THEN 'bad_json'
         WHEN json_type(j, '$.table') IS DISTINCT FROM 'VARCHAR' THEN 'missing_table' END AS reject_reason,
    arrival_ms // 3000 AS batch_id,
    CAST(DATE '1970-01-01' + CAST(arrival_ms // 86400000 AS INTEGER) AS VARCHAR) AS proc_date
  FROM parsed
),
routed AS (
  SELECT "partition", "offset", batch_id, proc_date, tbl, change_type, change_ts,
    'ODS_' || upper(tbl) AS topic, data
  FROM env WHERE reject_reason IS NULL
),
keyed AS (
  SELECT *,
    CASE WHEN json_type(data, '$.id') IN ('UBIGINT', 'BIGINT')
              OR (json_type(data, '$.id') = 'VARCHAR' AND regexp_full_match(data ->> 'id', '[0-9]+'))
         THEN TRY_CAST(data ->> 'id' AS BIGINT) END AS id
  FROM routed WHERE json_type(data) = 'OBJECT'
),
current_state AS (
  SELECT topic, id, data, change_type FROM keyed WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY batch_id DESC, "offset" DESC, "partition" DESC) = 1
)
"""

_W = "WITH " + ENVELOPES_CTE

ROUTED_MESSAGES_SQL = _W + 'SELECT "partition", "offset", topic, CAST(data AS VARCHAR) AS value FROM routed'

ROUTED_MESSAGES_WITH_KEY_SQL = _W + """
SELECT "partition", "offset", topic,
  CASE WHEN json_type(data, '$.id') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN data ->> 'id' END AS key,
  CAST(data AS VARCHAR) AS value
FROM routed
"""

UNROUTABLE_ENVELOPES_SQL = _W + """
SELECT "partition", "offset", reject_reason, value FROM env WHERE reject_reason IS NOT NULL
"""

ROUTED_PER_TOPIC_AND_DAY_SQL = _W + "SELECT topic, proc_date, count(*) AS messages FROM routed GROUP BY ALL"

CHANGES_PER_TABLE_TYPE_DAY_SQL = _W + """
SELECT tbl AS source_table, change_type,
  CAST(DATE '1970-01-01' + CAST(change_ts // 86400 AS INTEGER) AS VARCHAR) AS change_date,
  count(*) AS changes
FROM routed GROUP BY ALL
"""

MOST_CHANGED_ROWS_SQL = _W + """
SELECT topic, rank, id, changes FROM (
  SELECT topic, id, count(*) AS changes,
    CAST(row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, id) AS INTEGER) AS rank
  FROM keyed WHERE id IS NOT NULL GROUP BY topic, id
) WHERE rank <= 10
"""

CURRENT_ROW_IMAGES_SQL = _W + """
SELECT topic, id, CAST(data AS VARCHAR) AS value FROM current_state
WHERE change_type IS DISTINCT FROM 'delete'
"""

# Typed order fields of a JSON object column named data.
_ORDER_FIELDS = r"""
  CASE WHEN json_type(data, '$.id') IN ('UBIGINT', 'BIGINT') OR (json_type(data, '$.id') = 'VARCHAR' AND regexp_full_match(data ->> 'id', '[0-9]+')) THEN TRY_CAST(data ->> 'id' AS BIGINT) END AS id,
  CASE WHEN json_type(data, '$.province_id') IN ('UBIGINT', 'BIGINT') OR (json_type(data, '$.province_id') = 'VARCHAR' AND regexp_full_match(data ->> 'province_id', '[0-9]+')) THEN TRY_CAST(data ->> 'province_id' AS BIGINT) END AS province_id,
  CASE WHEN json_type(data, '$.order_status') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN data ->> 'order_status' END AS order_status,
  CASE WHEN json_type(data, '$.user_id') IN ('UBIGINT', 'BIGINT') OR (json_type(data, '$.user_id') = 'VARCHAR' AND regexp_full_match(data ->> 'user_id', '[0-9]+')) THEN TRY_CAST(data ->> 'user_id' AS BIGINT) END AS user_id,
  CASE WHEN json_type(data, '$.final_total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(data, '$.final_total_amount') = 'VARCHAR' AND regexp_full_match(data ->> 'final_total_amount', '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')) THEN TRY_CAST(trim(data ->> 'final_total_amount') AS DOUBLE) END AS final_total_amount,
  CASE WHEN json_type(data, '$.benefit_reduce_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(data, '$.benefit_reduce_amount') = 'VARCHAR' AND regexp_full_match(data ->> 'benefit_reduce_amount', '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')) THEN TRY_CAST(trim(data ->> 'benefit_reduce_amount') AS DOUBLE) END AS benefit_reduce_amount,
  CASE WHEN json_type(data, '$.original_total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(data, '$.original_total_amount') = 'VARCHAR' AND regexp_full_match(data ->> 'original_total_amount', '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')) THEN TRY_CAST(trim(data ->> 'original_total_amount') AS DOUBLE) END AS original_total_amount,
  CASE WHEN json_type(data, '$.feight_fee') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(data, '$.feight_fee') = 'VARCHAR' AND regexp_full_match(data ->> 'feight_fee', '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')) THEN TRY_CAST(trim(data ->> 'feight_fee') AS DOUBLE) END AS feight_fee,
  CASE WHEN json_type(data, '$.expire_time') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN data ->> 'expire_time' END AS expire_time,
  CASE WHEN json_type(data, '$.create_time') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN data ->> 'create_time' END AS create_time,
  CASE WHEN json_type(data, '$.operate_time') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN data ->> 'operate_time' END AS operate_time
"""

ORDERS_CTE = ENVELOPES_CTE + r""",
order_rows AS (
  SELECT "partition", "offset", """ + _ORDER_FIELDS + r"""
  FROM routed WHERE topic = 'ODS_ORDER_INFO' AND json_type(data) = 'OBJECT'
),
orders AS (
  SELECT *,
    CASE WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN substr(create_time, 1, 10) END AS create_date,
    CASE WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN substr(create_time, 12, 2) END AS create_hour
  FROM order_rows
),
firsts AS (
  SELECT user_id, id AS first_id FROM orders WHERE user_id IS NOT NULL AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY create_date IS NULL,
    CASE WHEN create_date IS NOT NULL THEN create_time END, id) = 1
),
flagged AS (
  SELECT o.*, CASE WHEN o.user_id IS NULL OR o.id IS NULL THEN NULL
                   WHEN o.id = f.first_id THEN '1' ELSE '0' END AS if_first_order
  FROM orders o LEFT JOIN firsts f USING (user_id)
),
latest_rows AS (
  SELECT """ + _ORDER_FIELDS + r"""
  FROM current_state WHERE topic = 'ODS_ORDER_INFO' AND change_type IS DISTINCT FROM 'delete'
),
latest AS (
  SELECT *,
    CASE WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN substr(create_time, 1, 10) END AS create_date
  FROM latest_rows
)
"""

_O = "WITH " + ORDERS_CTE

_AGE_GROUP = """CASE WHEN {age} IS NULL THEN NULL WHEN {age} <= 20 THEN '<=20'
  WHEN {age} <= 30 THEN '21-30' ELSE '>30' END"""
_ORDER_AGE = ("floor((CAST(replace(create_date, '-', '') AS INTEGER)"
              " - CAST(strftime(u.birthday, '%Y%m%d') AS INTEGER)) / 10000)")

DECODED_ORDERS_SQL = _O + """
SELECT "partition", "offset", id, province_id, order_status, user_id, final_total_amount,
  benefit_reduce_amount, original_total_amount, feight_fee, expire_time, create_time,
  operate_time, create_date, create_hour
FROM orders
"""

FIRST_ORDER_FLAGS_SQL = _O + 'SELECT "partition", "offset", id, user_id, if_first_order FROM flagged'

ORDER_PROVINCES_SQL = _O + """
SELECT o."partition", o."offset", o.id, o.province_id, p.name AS province_name,
  p.area_code AS province_area_code, p.iso_code AS province_iso_code,
  p.iso_3166_2 AS province_iso_3166_2
FROM orders o LEFT JOIN base_province p ON o.province_id = p.id
"""

ORDER_BUYERS_SQL = _O + """
SELECT o."partition", o."offset", o.id, o.user_id, u.gender AS user_gender,
  """ + _AGE_GROUP.format(age=_ORDER_AGE) + """ AS user_age_group
FROM orders o LEFT JOIN user_info u ON o.user_id = u.id
"""

WIDE_ORDERS_SQL = _O + """
SELECT o."partition", o."offset", o.id, o.province_id, o.order_status, o.user_id,
  o.final_total_amount, o.benefit_reduce_amount, o.original_total_amount, o.feight_fee,
  o.expire_time, o.create_time, o.operate_time, o.create_date, o.create_hour, o.if_first_order,
  p.name AS province_name, p.area_code AS province_area_code, p.iso_code AS province_iso_code,
  p.iso_3166_2 AS province_iso_3166_2,
  """ + _AGE_GROUP.format(age=_ORDER_AGE) + """ AS user_age_group, u.gender AS user_gender
FROM flagged o LEFT JOIN base_province p ON o.province_id = p.id
LEFT JOIN user_info u ON o.user_id = u.id
"""

GMV_PER_DAY_AND_PROVINCE_SQL = _O + """
SELECT create_date, province_id, count(*) AS orders,
  CAST(round(sum(CAST(final_total_amount AS DECIMAL(38, 10))), 2) AS DECIMAL(18, 2)) AS gmv
FROM latest GROUP BY ALL
"""

FIRST_ORDERS_PER_DAY_SQL = _O + """
SELECT create_date, count(DISTINCT id) AS first_orders FROM flagged
WHERE if_first_order = '1' GROUP BY ALL
"""

ORDERS_BY_AGE_AND_GENDER_SQL = _O + """
SELECT create_date, """ + _AGE_GROUP.format(age=_ORDER_AGE) + """ AS user_age_group,
  u.gender AS user_gender, count(*) AS orders,
  CAST(round(sum(CAST(final_total_amount AS DECIMAL(38, 10))), 2) AS DECIMAL(18, 2)) AS gmv
FROM latest o LEFT JOIN user_info u ON o.user_id = u.id GROUP BY ALL
"""

TOP_PROVINCES_PER_DAY_SQL = _O + """
SELECT create_date, CAST(rank AS INTEGER) AS rank, province_id, p.name AS province_name, orders
FROM (
  SELECT create_date, province_id, orders,
    row_number() OVER (PARTITION BY create_date ORDER BY orders DESC, province_id) AS rank
  FROM (SELECT create_date, province_id, count(*) AS orders FROM latest
        WHERE create_date IS NOT NULL AND province_id IS NOT NULL GROUP BY ALL)
) t LEFT JOIN base_province p ON t.province_id = p.id
WHERE rank <= 3
"""

USERS_BY_AGE_AND_GENDER_SQL = """
SELECT """ + _AGE_GROUP.format(
    age="floor((20260531 - CAST(strftime(birthday, '%Y%m%d') AS INTEGER)) / 10000)") + """ AS age_group,
  gender, count(*) AS users
FROM user_info GROUP BY ALL
"""

CURRENT_ORDERS_PER_DAY_AND_STATUS_SQL = _O + """
SELECT create_date, order_status, count(*) AS orders FROM latest GROUP BY ALL
"""

_INTEGER = "CASE WHEN json_type(data, '$.{0}') IN ('UBIGINT', 'BIGINT') OR (json_type(data, '$.{0}') = 'VARCHAR' AND regexp_full_match(data ->> '{0}', '[0-9]+')) THEN TRY_CAST(data ->> '{0}' AS BIGINT) END"
_NUMBER = r"CASE WHEN json_type(data, '$.{0}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(data, '$.{0}') = 'VARCHAR' AND regexp_full_match(data ->> '{0}', '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')) THEN TRY_CAST(trim(data ->> '{0}') AS DOUBLE) END"

WIDE_ORDER_ITEMS_SQL = _O + """,
places AS (
  SELECT id AS order_id, "partition", "offset" FROM (
    SELECT id, "partition", "offset", change_type FROM keyed WHERE id IS NOT NULL AND topic = 'ODS_ORDER_INFO'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, "offset" DESC, "partition" DESC) = 1
  ) WHERE change_type IS DISTINCT FROM 'delete'
),
wide AS (
  SELECT l.order_id, o.order_status, o.user_id, o.province_id, o.create_date, o.if_first_order, p.name AS province_name,
    u.gender AS user_gender, """ + _AGE_GROUP.format(age=_ORDER_AGE) + """ AS user_age_group
  FROM places l JOIN flagged o USING ("partition", "offset")
  LEFT JOIN base_province p ON o.province_id = p.id LEFT JOIN user_info u ON o.user_id = u.id
),
items AS (
  SELECT id, """ + _INTEGER.format("order_id") + " AS order_id, " + _INTEGER.format("sku_id") + """ AS sku_id,
    CASE WHEN json_type(data, '$.sku_name') = 'VARCHAR' THEN data ->> 'sku_name' END AS sku_name,
    """ + _NUMBER.format("order_price") + " AS order_price, " + _INTEGER.format("sku_num") + """ AS sku_num
  FROM current_state WHERE topic = 'ODS_ORDER_DETAIL' AND change_type IS DISTINCT FROM 'delete'
)
SELECT i.id, i.order_id, sku_id, sku_name, order_price, sku_num, order_status, user_id, province_id, create_date,
  if_first_order, province_name, user_gender, user_age_group
FROM items i LEFT JOIN wide USING (order_id)
"""

PAYMENT_ISSUES_SQL = _O + """,
paid AS (
  SELECT order_id, count(*) AS payments, sum(CAST(round(CAST(amount AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2))) AS paid_amount FROM (
    SELECT """ + _INTEGER.format("order_id") + " AS order_id, " + _NUMBER.format("total_amount") + """ AS amount
    FROM current_state WHERE topic = 'ODS_PAYMENT_INFO' AND change_type IS DISTINCT FROM 'delete')
  GROUP BY order_id
),
due AS (
  SELECT id, order_status, CAST(round(CAST(final_total_amount AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS order_amount FROM latest
)
SELECT coalesce(order_id, id) AS order_id, order_status, order_amount, coalesce(payments, 0) AS payments,
  CAST(paid_amount AS DECIMAL(18, 2)) AS paid_amount,
  CASE WHEN id IS NULL THEN 'unknown_order'
       WHEN payments IS NULL AND order_status IN ('1002', '1004', '1005', '1006') THEN 'missing_payment'
       WHEN payments > 0 AND order_status IN ('1001', '1003') THEN 'unexpected_payment'
       WHEN payments > 0 AND (paid_amount = order_amount) IS NOT TRUE THEN 'amount_differs' END AS issue
FROM due FULL JOIN paid ON id = order_id
"""



def _moment(column: str) -> str:
    """A 'yyyy-MM-dd HH:mm:ss' text as a moment in UTC; null for any other."""
    return (f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
            f" THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END")


ORDER_LIFECYCLES_SQL = _O + """,
moves AS (SELECT o.*, r.batch_id, r.change_type FROM orders o JOIN routed r USING ("partition", "offset") WHERE o.id IS NOT NULL)
SELECT id, min(""" + _moment("create_time") + ") AS created_at, " + ", ".join(
    f"min({_moment('operate_time')}) FILTER (order_status = '{status}') AS {name}" for name, status in
    [("paid_at", 1002), ("shipped_at", 1004), ("received_at", 1005), ("cancelled_at", 1003), ("refunded_at", 1006)]) + """,
  arg_max(struct_pack(s := order_status), (batch_id, "offset", "partition")).s AS order_status,
  arg_max(coalesce(change_type, '') = 'delete', (batch_id, "offset", "partition")) AS deleted
FROM moves GROUP BY id
"""

# DuckDB reads integers of over 20 digits as DOUBLE, so these would count as decimal here.
MEMBER_TYPES_SQL = "WITH " + ENVELOPES_CTE.replace("data\n  FROM env", "data, \"timestamp\"\n  FROM env") + """,
members AS (
  SELECT topic, "timestamp", data, unnest(json_keys(data)) AS member FROM routed WHERE json_type(data) = 'OBJECT'
),
typed AS (
  SELECT topic, member, "timestamp", json_type(json_extract(data, '$."' || member || '"')) AS t FROM members
)
SELECT topic, member, CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer'
    WHEN 'DOUBLE' THEN 'decimal' ELSE lower(t) END AS json_type,
  count(*) AS messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM typed GROUP BY ALL
"""
