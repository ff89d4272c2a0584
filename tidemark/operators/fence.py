"""An evaluation fence for expensive derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` with every column evaluated once per row before later operators.

    The optimizer pushes a filter below the projections that define its
    columns by substituting their expressions; for decoded JSON that copies
    the whole parse into the filter.  A one-row generator stops the push, so
    a filter on a decoded column reads the value computed here.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
