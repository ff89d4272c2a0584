"""Calendar fields from epoch milliseconds, by exact integer arithmetic.

No function here reads the session time zone, so results are the same on
every executor and in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MAX_EPOCH_MS = 253_402_300_799_999  # 9999-12-31 23:59:59.999 UTC


def floor_div(value: Column, divisor: int) -> Column:
    """Exact floor division of a BIGINT column by a positive constant."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP column."""
    return F.unix_millis(ts)


def utc_date(ms: Column) -> Column:
    """'yyyy-MM-dd' UTC date of epoch milliseconds."""
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY)).cast("string")


def utc_hour(ms: Column) -> Column:
    """'HH' UTC hour of epoch milliseconds."""
    return F.lpad(floor_div(F.pmod(ms, F.lit(MS_PER_DAY)), MS_PER_HOUR).cast("string"), 2, "0")


def local_ms(ms: Column, tz: str) -> Column:
    """Epoch milliseconds shifted by the offset of zone ``tz`` at that instant."""
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms), tz))


def batch_of(ms: Column, interval_ms: int) -> Column:
    """Index of the fixed-length micro-batch window holding ``ms``."""
    return floor_div(ms, interval_ms)
