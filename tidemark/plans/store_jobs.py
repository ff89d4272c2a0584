"""Jobs reading the relational store.

On a cluster these read the store over JDBC (``tidemark.sources.jdbc``).
Given a folder of exported tables instead, the tables are registered in the
session under their own names and the same SQL and document conversion run
on Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import prepare_session
from tidemark.sources.archive import read_table
from tidemark.sources.jdbc import as_documents, query_records

STORE_TABLES = ("user_info", "base_province")

# The store's daily demo query: every user with their attributes.
DEFAULT_QUERY = ("SELECT id, login_name, nick_name, name, birthday, gender, user_level, "
                 "create_time, operate_time FROM user_info")


def register_store(spark: SparkSession, tables_dir: str) -> None:
    prepare_session(spark)
    for name in STORE_TABLES:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def jdbc_query_scan(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_QUERY) -> DataFrame:
    """Rows of a caller-supplied SQL query over the store's tables."""
    register_store(spark, tables_dir)
    return query_records(spark, sql)


def jdbc_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user row as a JSON document keyed by id, read in parallel."""
    prepare_session(spark)
    users = read_table(spark, tables_dir, "user_info")
    return as_documents(users, "id")
