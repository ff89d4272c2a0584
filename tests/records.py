"""Builders of small topic-record tables for tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tidemark.schemas import RECORD_SCHEMA

UTC = dt.timezone.utc


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def records(spark, rows, topic="app_startup"):
    """rows: (partition, offset, timestamp, value) tuples."""
    data = [(None, v, topic, p, o, ts, 0) for p, o, ts, v in rows]
    return spark.createDataFrame(data, RECORD_SCHEMA)


_ARROW = pa.schema([("key", pa.string()), ("value", pa.string()), ("topic", pa.string()),
                    ("partition", pa.int32()), ("offset", pa.int64()),
                    ("timestamp", pa.timestamp("us", tz="UTC")), ("timestamp_type", pa.int32())])


def stage_batches(folder: str, batches, topic="app_startup", first_mtime=1_700_000_000):
    """Write each batch of (partition, offset, timestamp, value) as one Parquet file.

    Files get increasing modification times, which is the order a file
    stream reads them in.
    """
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        table = pa.table({
            "key": [None] * len(rows), "value": [r[3] for r in rows], "topic": [topic] * len(rows),
            "partition": [r[0] for r in rows], "offset": [r[1] for r in rows],
            "timestamp": [r[2] for r in rows], "timestamp_type": [0] * len(rows)}, schema=_ARROW)
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (first_mtime + i * 10, first_mtime + i * 10))
