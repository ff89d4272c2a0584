"""First and last row per key, as aggregations.

Picking one row per key with ``min``/``max`` of a struct is an aggregate, so
Spark combines rows map-side before the shuffle: a key holding a third of all
rows still reaches the reducer as one row per map task, unlike a window that
sorts every row of the key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], last: bool,
          columns: Sequence[str] | None) -> DataFrame:
    columns = list(columns or df.columns)
    payload = [c for c in columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in payload])
    agg = F.max(packed) if last else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_row"))
    out = {k: F.col(k) for k in keys}
    out.update({c: F.col(f"_row._o{i}").alias(c) for i, c in enumerate(order)})
    out.update({c: F.col(f"_row.{c}").alias(c) for c in payload})
    return picked.select(*[out[c] for c in columns])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row smallest by ``order`` (ties: any equal row)."""
    return _pick(df, keys, order, False, columns)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row largest by ``order``."""
    return _pick(df, keys, order, True, columns)


MESSAGE_KEY = ("topic", "partition", "offset")


def distinct_messages(df: DataFrame) -> DataFrame:
    """Collapse repeated archive rows of one message.

    ``df`` holds the message key and columns derived from the record only.
    A (topic, partition, offset) names one broker record, so its archived
    copies agree in every such column, and a distinct over whole rows keeps
    exactly one row per message.  That is a hash aggregation with no buffer,
    combined map-side; dropping duplicates by key instead keeps the first of
    every other column, which Spark aggregates by sorting.
    """
    missing = [k for k in MESSAGE_KEY if k not in df.columns]
    if missing:
        raise ValueError(f"message key columns missing: {missing}")
    return df.distinct()
