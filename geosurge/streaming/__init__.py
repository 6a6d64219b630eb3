"""Structured Streaming runners.

Two forms:

* **Per micro-batch** (``foreachBatch``): each batch is one table for the
  batch pipelines, like a scheduled job every few seconds.  Results depend on
  where batches are cut.
* **Event-time, resumable**: records are deduplicated with streaming state,
  aggregated per event-time window and upserted into a keyed table; the final
  table equals the batch result over all records, however they were cut.
"""
