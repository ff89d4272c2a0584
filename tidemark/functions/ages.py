"""Age in completed years and age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default age bands: (label, inclusive upper bound); the last band is open.
DEFAULT_AGE_BANDS = (("<=20", 20), ("21-30", 30), (">30", None))


def yyyymmdd(date_col: Column) -> Column:
    """A DATE as the integer yyyyMMdd."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def yyyymmdd_of_text(date_text: Column) -> Column:
    """A 'yyyy-MM-dd' text as the integer yyyyMMdd."""
    return F.regexp_replace(date_text, "-", "").try_cast("int")


def completed_years(birth: Column, on: Column) -> Column:
    """Completed years between two yyyyMMdd integers (negative when birth is later)."""
    return F.floor((on - birth) / F.lit(10000)).cast("int")


def age_group(age: Column, bands=DEFAULT_AGE_BANDS) -> Column:
    """Band label of an age; null age gives null."""
    expr = None
    for label, upper in bands:
        cond = F.lit(True) if upper is None else age <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(age.isNotNull(), expr)
