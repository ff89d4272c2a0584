"""Row-multiset comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["startup_log", "db_changes", "user_info", "base_province", "dau_index",
          "offset_commits"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if hasattr(v, "tzinfo") and hasattr(v, "timestamp"):
        return round(v.timestamp(), 3)
    return v


def canonical_json(text):
    """JSON text as a canonical string: sorted keys, numbers as floats."""
    if text is None:
        return None
    return json.dumps(json.loads(text, parse_float=float, parse_int=float), sort_keys=True,
                      ensure_ascii=False)


def normalize(rows, digits: int = 9, json_positions=()) -> Counter:
    out = Counter()
    for row in rows:
        vals = list(row)
        for i in json_positions:
            vals[i] = canonical_json(vals[i])
        out[tuple(_norm(v, digits) for v in vals)] += 1
    return out


def assert_same(spark_df, sql: str, tables_dir: str, digits: int = 9, json_columns=()) -> None:
    cols, expected = duckdb_rows(sql, tables_dir)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    pos = [cols.index(c) for c in json_columns]
    got = normalize(spark_df.collect(), digits, pos)
    want = normalize(expected, digits, pos)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
