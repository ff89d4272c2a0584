"""Store scans against DuckDB statements."""

import os

import pytest

from compare import assert_same
from tidemark.plans import store_jobs, store_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_user_documents(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(store_jobs.jdbc_table_scan(spark, tables), store_sql.USER_DOCUMENTS_SQL, tables,
                json_columns=["doc"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_rows(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(store_jobs.jdbc_query_scan(spark, tables), store_sql.USER_ROWS_SQL, tables)


def test_repeated_column_names_are_refused(spark):
    from tidemark.sources.jdbc import query_records
    with pytest.raises(ValueError):
        query_records(spark, "SELECT 1 AS a, 2 AS A")
