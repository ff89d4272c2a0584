"""DuckDB statements stating what the store jobs return."""

USER_DOCUMENTS_SQL = """
SELECT id, CAST(json_object(
  'id', id, 'login_name', login_name, 'nick_name', nick_name, 'name', name,
  'birthday', strftime(birthday, '%Y-%m-%d'), 'gender', gender, 'user_level', user_level,
  'create_time', epoch_us(create_time) // 1000, 'operate_time', epoch_us(operate_time) // 1000
) AS VARCHAR) AS doc
FROM user_info
"""

USER_ROWS_SQL = """
SELECT id, login_name, nick_name, name, birthday, gender, user_level, create_time, operate_time
FROM user_info
"""
