"""Jobs that go on where a consumer group stopped.

Given a ``root``, a job keeps its results and positions there, and the next run
with the same root continues them.  Without one it starts a new folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import prepare_session, run_dir
from tidemark.operators import documents as D
from tidemark.operators import offsets as O
from tidemark.operators.startup import decode_startups
from tidemark.schemas import DOC_COLUMNS
from tidemark.sinks.index import INDEX_SCHEMA
from tidemark.sinks.lasting import LastingTable
from tidemark.sinks.topics import publish
from tidemark.sources.archive import read_archive, read_table, stream_table
from tidemark.streaming.cdc import ChangeRouterJob
from tidemark.streaming.dau import MOST_NAMED_INDEXES, write_rejects

DOCUMENT_SCHEMA = type(INDEX_SCHEMA)([INDEX_SCHEMA[c] for c in DOC_COLUMNS])


def add_new_devices(index: LastingTable, log: DataFrame, quarantine_path: str) -> None:
    """Read ``log`` on from the index's positions and add a document for each device and day that the index lacks.

    Rejected messages go to the quarantine first, under the number of the
    version to come, so a run that is repeated writes them over.  They are
    decoded by themselves, as decoded messages are too large to be held.
    """
    rows = O.unread(log, index.positions())
    write_rejects(decode_startups(rows, fields=()), quarantine_path, index.version + 1)
    firsts = D.first_documents(decode_startups(rows, with_value=False).where(F.col("reject_reason").isNull())).persist()
    try:
        names = [r.index_name for r in firsts.select("index_name").distinct().limit(MOST_NAMED_INDEXES + 1).collect()]
        held = index.rows(names if len(names) <= MOST_NAMED_INDEXES else None).select("index_name", "doc_id")
        index.append(firsts.join(held, ["index_name", "doc_id"], "left_anti"),
                     O.positions_after(index.positions(), rows.select("partition", "offset")))
    finally:
        firsts.unpersist()


def dau_resume_run(spark: SparkSession, tables_dir: str, group_id: str = "dau_group", root: str | None = None) -> DataFrame:
    """Add the devices of each day that are new since the group's saved positions to the lasting daily index.

    The first run starts from the stored index and the saved positions in
    ``tables_dir``; later ones from what the run before left under ``root``.
    """
    prepare_session(spark)
    root = root or run_dir(spark, "dau_resume")
    index = LastingTable(spark, f"{root}/index", DOCUMENT_SCHEMA, "index_name")
    if not index.version:
        saved = O.saved_positions(read_table(spark, tables_dir, "offset_commits"), "app_startup", group_id)
        index.append(read_table(spark, tables_dir, "dau_index"), saved)
    add_new_devices(index, read_archive(spark, tables_dir, "startup_log"), f"{root}/quarantine")
    return index.rows()


def router_resume_run(spark: SparkSession, tables_dir: str, group_id: str = "db_router_group", root: str | None = None,
                      bootstrap_servers: str | None = None) -> DataFrame:
    """Publish the rows changed since the group's saved positions to their tables' topics; returns the routed messages.

    With ``bootstrap_servers`` they go to that broker's topics, and the result
    is empty.  A stopped run goes on from its checkpoint under ``root``.
    """
    prepare_session(spark)
    job = ChangeRouterJob(root or run_dir(spark, "router_resume"), group_id,
                          partial(publish, bootstrap_servers=bootstrap_servers) if bootstrap_servers else None)
    job.run(resumed_changes(spark, tables_dir, group_id))
    return job.messages(spark)


def resumed_changes(spark: SparkSession, tables_dir: str, group_id: str) -> DataFrame:
    """The change log as a stream, from the group's saved positions on."""
    saved = O.saved_positions(read_table(spark, tables_dir, "offset_commits"), "db_binlog", group_id)
    return O.unread(stream_table(spark, tables_dir, "db_changes"), saved)
