"""Relational-store scans over JDBC.

``query_records`` sends any SQL to the store and returns every row;
``scan_table`` reads a whole table in parallel, one range of a numeric key
per task.  Without a JDBC URL the same calls run against tables registered
in the Spark session, which is how the jobs run on exported copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def query_records(spark: SparkSession, sql: str, url: str | None = None,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Rows of ``sql`` run by the store at ``url``, or by Spark over registered tables.

    Result columns must have distinct names; a row keyed by column name
    would otherwise lose values.
    """
    if url:
        df = spark.read.format("jdbc").options(url=url, query=sql, **(properties or {})).load()
    else:
        df = spark.sql(sql)
    names = [c.lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"query returns repeated column names: {df.columns}")
    return df


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest value of ``column``, read with one small query."""
    row = query_records(spark, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}",
                        url, properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def scan_table(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
               properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read all of ``table``, split into ``num_partitions`` ranges of ``column``.

    Rows outside the measured bounds still go to the first or last range, so
    no row is skipped if the table grows during the scan.
    """
    lo, hi = key_bounds(spark, url, table, column, properties)
    opts = dict(properties or {})
    opts.update(url=url, dbtable=table, partitionColumn=column, lowerBound=str(lo),
                upperBound=str(hi + 1), numPartitions=str(num_partitions), fetchsize=str(fetch_size))
    return spark.read.format("jdbc").options(**opts).load()


def as_documents(rows: DataFrame, key: str) -> DataFrame:
    """Each row as ``(key, doc)``: a JSON object with one member per column.

    Timestamps become integer epoch milliseconds, dates ``yyyy-MM-dd`` text,
    and null values stay as null members.
    """
    fields = []
    for f in rows.schema.fields:
        name = f.dataType.typeName()
        col = F.col(f"`{f.name}`")
        if name in ("timestamp", "timestamp_ntz"):
            col = F.unix_millis(col.cast("timestamp"))
        elif name == "date":
            col = F.date_format(col, "yyyy-MM-dd")
        fields.append(col.alias(f.name))
    doc = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return rows.select(F.col(key), doc.alias("doc"))
