"""tidemark: app-activity and change-capture ingestion on Spark.

The library turns archived message-topic records (start-up logs and database
change envelopes) into daily-active-device tables and counts, per-table change
topics, keyed daily indexes with replay-safe upserts, offset audits and an
enriched wide order table.  Every operator is a DataFrame -> DataFrame function,
so the same code serves batch backfills and Structured Streaming micro-batches.
"""

__all__ = ["config", "schemas"]
