"""geosurge: ride-hailing supply and demand analytics on Spark.

Ride requests and driver reports arrive as text messages on two topics.  The
library parses them into typed location events, assigns each to a geohash-6
cell, and derives surge multipliers, customer behaviour lookups, trip speed
indexes and congestion classes, plus a word count over a free-text topic.

Layout:

* ``functions`` - column expressions (parsing, geohash, distance, time buckets,
  tokens).  Pure built-ins, so they stay inside whole-stage codegen.
* ``operators`` - ``DataFrame -> DataFrame`` steps that batch jobs and
  streaming ``foreachBatch`` callbacks share.
* ``sources`` - readers and writers: Parquet tables, text files, JDBC, Kafka,
  ORC, CSV and console.
* ``plans`` - end-to-end jobs that read stored tables from a folder and return
  the result DataFrame.
* ``streaming`` - Structured Streaming runners (per-batch pipelines and
  resumable event-time aggregates).
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
