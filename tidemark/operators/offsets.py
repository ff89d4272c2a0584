"""Consumer positions and archive audits.

Offsets are per (topic, partition).  A consumer group's saved position is the
next offset it will read.  Audits here run over whole archives with
aggregations keyed by (topic, partition, offset) or coarser, so no topic
partition is ever sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import BATCH_INTERVAL_MS
from tidemark.functions import timefmt as T
from tidemark.operators.keyed import distinct_messages, last_per_key

# Archive table holding each topic's log.
TOPIC_LOGS = {"app_startup": "startup_log", "db_binlog": "db_changes"}


def batch_ranges(records: DataFrame, interval_ms: int = BATCH_INTERVAL_MS) -> DataFrame:
    """[from, until) offsets read per (batch, topic, partition); copies do not matter."""
    batch = T.batch_of(T.epoch_ms(F.col("timestamp")), interval_ms)
    return (records.groupBy(batch.alias("batch_id"), "topic", "partition")
            .agg(F.min("offset").alias("from_offset"),
                 (F.max("offset") + 1).alias("until_offset")))


def latest_positions(commits: DataFrame) -> DataFrame:
    """The save with the latest commit time per (topic, group, partition)."""
    saves = commits.select("topic", "group_id", "partition", "until_offset", "committed_at").distinct()
    return last_per_key(saves, ["topic", "group_id", "partition"], ["committed_at", "until_offset"],
                        ["topic", "group_id", "partition", "until_offset", "committed_at"])


def replay_from(log: DataFrame, commits: DataFrame, topic: str, group_id: str) -> DataFrame:
    """Messages at or after the group's saved position in their partition.

    The log is filtered by position before archive copies are removed, so
    only the rows that are left reach the shuffle.
    """
    rows = unread(log.select("topic", "partition", "offset", "timestamp", "value"), saved_positions(commits, topic, group_id))
    return distinct_messages(rows).select("partition", "offset", "timestamp", "value")


def saved_positions(commits: DataFrame, topic: str, group_id: str) -> DataFrame:
    """(partition, until_offset): where a consumer group reads on in each partition of a topic."""
    return (latest_positions(commits).where((F.col("topic") == topic) & (F.col("group_id") == group_id))
            .select("partition", "until_offset"))


def unread(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Rows of a batch or stream at or past the position of their partition; without a position, all of them."""
    starts = positions.select("partition", F.col("until_offset").alias("_start"))
    return (log.join(starts, "partition", "left").where(F.col("offset") >= F.coalesce("_start", F.lit(0)))
            .select(*log.columns))


def positions_after(positions: DataFrame, rows: DataFrame) -> DataFrame:
    """``positions`` once ``rows`` are read; partitions without new rows keep theirs."""
    read = rows.groupBy("partition").agg((F.max("offset") + 1).alias("until_offset"))
    return positions.unionByName(read).groupBy("partition").agg(F.max("until_offset").alias("until_offset"))


def log_ends(logs: dict[str, DataFrame]) -> DataFrame:
    """Largest archived offset + 1 per (topic, partition), one log per topic."""
    ends = None
    for topic, log in logs.items():
        end = log.groupBy("partition").agg((F.max("offset") + 1).alias("log_end")) \
            .select(F.lit(topic).alias("topic"), "partition", "log_end")
        ends = end if ends is None else ends.unionByName(end)
    return ends


def consumer_lag(commits: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    latest = latest_positions(commits).where(F.col("topic").isin(*logs.keys()))
    return (latest.join(log_ends(logs), ["topic", "partition"], "left")
            .select("topic", "group_id", "partition", "until_offset", "log_end",
                    (F.col("log_end") - F.col("until_offset")).alias("lag")))


def commit_issues(commits: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    """Saves that move backwards, or else point past the end of the log.

    The window is per consumer partition over its saves, which are few per
    batch interval; it never touches the message log.
    """
    saves = commits.select("topic", "group_id", "partition", "committed_at", "until_offset").distinct()
    w = Window.partitionBy("topic", "group_id", "partition").orderBy("committed_at", "until_offset")
    prev = F.lag("until_offset").over(w)
    issue = (F.when(F.col("until_offset") < F.col("previous_until"), "backward")
             .when(F.col("until_offset") > F.col("log_end"), "beyond_end"))
    return (saves.withColumn("previous_until", prev)
            .join(log_ends(logs), ["topic", "partition"], "left")
            .withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("topic", "group_id", "partition", "committed_at", "until_offset",
                    "previous_until", "issue"))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Maximal runs of missing offsets inside each (topic, partition).

    Each archived offset votes for itself and its two neighbours; one
    aggregation per (topic, partition, offset) then says whether the offset is
    present and whether its neighbours are.  Only run boundaries (the last
    offset before a gap and the first after it) reach the window that pairs
    them, so its size follows the number of gaps, not the number of messages.
    """
    k = ["topic", "partition"]
    o = F.col("offset")

    def vote(offset, here, prev, nxt):
        return F.struct(offset.alias("offset"), F.lit(here).alias("here"), F.lit(prev).alias("prev"),
                        F.lit(nxt).alias("next"))

    # One generator emits all three votes of a row, and the aggregation is
    # combined map-side, so repeated archive rows and neighbouring votes
    # collapse before the one shuffle.
    votes = records.select(*k, F.inline(F.array(vote(o, 1, 0, 0), vote(o + 1, 0, 1, 0),
                                                vote(o - 1, 0, 0, 1))))
    flags = votes.groupBy(*k, "offset").agg(F.max("here").alias("here"), F.max("prev").alias("prev"),
                                            F.max("next").alias("next")).where(F.col("here") == 1)
    edges = flags.where((F.col("prev") == 0) | (F.col("next") == 0)).select(
        *k, "offset", (F.col("prev") == 0).alias("run_start"), (F.col("next") == 0).alias("run_end"))
    w = Window.partitionBy(*k).orderBy("offset")
    return (edges.withColumn("next_start", F.lead("offset").over(w))
            .where(F.col("run_end") & F.col("next_start").isNotNull())
            .select(*k, (F.col("offset") + 1).alias("gap_from"), F.col("next_start").alias("gap_until")))


def redeliveries(records: DataFrame) -> DataFrame:
    """Archived rows repeating an already archived message, per (topic, partition)."""
    return (records.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("archived_rows"), F.count_distinct("offset").alias("messages"))
            .withColumn("repeated_rows", F.col("archived_rows") - F.col("messages"))
            .where(F.col("repeated_rows") > 0))
