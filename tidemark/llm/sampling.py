"""Bounded, repeatable samples of labelled rows for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def hashed_sample(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """About ``size`` rows (all, if there are no more), chosen by a hash of ``key``.

    The same rows come out however the table is split, and their number does
    not grow with the table.
    """
    total = rows.count()
    if total <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_BUCKETS)) < int(_BUCKETS * size / total))
