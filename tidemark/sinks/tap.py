"""A debugging tap that counts rows flowing through a plan without changing them.

Instead of printing every record, the tap attaches named metrics with
``DataFrame.observe``: the count of rows (and of rows matching an optional
condition) is collected as a side result of whatever action or streaming
batch runs the plan, at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def tap(df: DataFrame, name: str, flagged: Column | None = None) -> tuple[DataFrame, Observation | str]:
    """Return ``df`` unchanged plus a handle to its row counts.

    For a batch DataFrame the handle is an ``Observation`` whose ``get``
    returns ``{"rows": n, "flagged": m}`` after the first action.  For a
    streaming DataFrame the handle is ``name``: the counts appear under that
    name in each batch's ``StreamingQueryProgress.observedMetrics``.
    """
    metrics = [F.count(F.lit(1)).alias("rows")]
    if flagged is not None:
        metrics.append(F.count(F.when(flagged, 1)).alias("flagged"))
    if df.isStreaming:
        return df.observe(name, *metrics), name
    observation = Observation(name)
    return df.observe(observation, *metrics), observation
