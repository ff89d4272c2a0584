"""Daily-active documents and the index built from them.

A document is a decoded start-up row filed in index ``dau_info_<date>`` under
its device id.  Two filings exist: by event date (the row's own ``dt``) and
by processing date (the day the row arrived), the latter letting a late event
land in a later day's index.  Upserts replace whole documents: the last row
of a key in arrival order wins, null fields included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import INDEX_PREFIX
from tidemark.operators.activity import ARRIVAL_ORDER
from tidemark.operators.keyed import first_per_key, last_per_key
from tidemark.schemas import DOC_COLUMNS

DOC_FIELDS = DOC_COLUMNS[2:]


def as_documents(rows: DataFrame, date_col: str = "dt", prefix: str = INDEX_PREFIX,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows as documents of index ``prefix + date_col`` keyed by ``mid``."""
    return rows.select(F.concat(F.lit(prefix), F.col(date_col)).alias("index_name"),
                       F.col("mid").alias("doc_id"), *DOC_FIELDS, *keep)


def upserted(valid: DataFrame, date_col: str = "dt", prefix: str = INDEX_PREFIX) -> DataFrame:
    """The document each key holds after upserting every row in arrival order."""
    docs = as_documents(valid, date_col, prefix, keep=ARRIVAL_ORDER)
    return last_per_key(docs, ["index_name", "doc_id"], list(ARRIVAL_ORDER),
                        [*DOC_COLUMNS, *ARRIVAL_ORDER]).select(*DOC_COLUMNS)


def first_documents(valid: DataFrame, prefix: str = INDEX_PREFIX) -> DataFrame:
    """One document per (dt, mid): its first row in arrival order."""
    docs = as_documents(valid, "dt", prefix, keep=ARRIVAL_ORDER)
    return first_per_key(docs, ["index_name", "doc_id"], list(ARRIVAL_ORDER),
                         [*DOC_COLUMNS, *ARRIVAL_ORDER]).select(*DOC_COLUMNS)


def merge(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` documents into ``existing``: a new document replaces the old one.

    Both sides are tagged with a priority and reduced by one aggregation per
    key, so a merge needs a single shuffle and keys untouched by ``new`` pass
    through unchanged.
    """
    tagged = (existing.select(*DOC_COLUMNS, F.lit(0).alias("_prio"))
              .unionByName(new.select(*DOC_COLUMNS, F.lit(1).alias("_prio"))))
    return last_per_key(tagged, ["index_name", "doc_id"], ["_prio"], [*DOC_COLUMNS, "_prio"]) \
        .select(*DOC_COLUMNS)


def index_date(prefix: str = INDEX_PREFIX):
    return F.substr(F.col("index_name"), F.lit(len(prefix) + 1))


def backfill(existing: DataFrame, first_rows: DataFrame, start_dt: str, end_dt: str,
             prefix: str = INDEX_PREFIX) -> DataFrame:
    """The index after rebuilding the indexes dated ``start_dt``..``end_dt``.

    Indexes inside the range are replaced as a whole by the first-seen
    documents of their date; all others are kept unchanged.
    """
    day = index_date(prefix)
    kept = existing.where(~day.between(start_dt, end_dt) | day.isNull()).select(*DOC_COLUMNS)
    rebuilt = first_rows.where(F.col("dt").between(start_dt, end_dt))
    return kept.unionByName(as_documents(rebuilt, "dt", prefix))


def seen_union(existing: DataFrame, valid: DataFrame) -> DataFrame:
    """Distinct (dt, mid) from stored documents and from the log."""
    return existing.select("dt", "mid").unionByName(valid.select("dt", "mid")).distinct()


def new_devices_daily(existing: DataFrame, valid: DataFrame) -> DataFrame:
    """Devices whose first date ever (index history included) is each log date.

    History and log pairs are tagged by origin and reduced to distinct
    (mid, dt); a window over each device's dates (one row per date) marks its
    first, and one aggregation per date counts first dates and keeps the
    dates the log has.
    """
    tagged = (existing.select("mid", "dt", F.lit(0).alias("in_log"))
              .unionByName(valid.select("mid", "dt", F.lit(1).alias("in_log"))))
    pairs = tagged.groupBy("mid", "dt").agg(F.max("in_log").alias("in_log"))
    first = F.min("dt").over(Window.partitionBy("mid"))
    per_day = (pairs.select("dt", "in_log", (F.col("dt") == first).alias("is_first"))
               .groupBy("dt").agg(F.count(F.when(F.col("is_first"), 1)).alias("new_devices"),
                                  F.max("in_log").alias("in_log")))
    return per_day.where(F.col("in_log") == 1).select("dt", F.col("new_devices").cast("bigint"))


def write_counts(valid: DataFrame, prefix: str = INDEX_PREFIX) -> DataFrame:
    """Documents submitted per (batch, processing-date index): every valid row."""
    return (valid.groupBy("batch_id", F.concat(F.lit(prefix), F.col("proc_date")).alias("index_name"))
            .agg(F.count(F.lit(1)).alias("documents")))


def date_mismatches(docs: DataFrame, prefix: str = INDEX_PREFIX) -> DataFrame:
    """Documents whose event date differs from the date of their index."""
    return docs.where(F.col("dt") != index_date(prefix)).select("index_name", "doc_id", "dt", "ts")
