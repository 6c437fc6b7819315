"""Event and metric analytics on Spark.

The package turns a raw event log, metric samples, page views and an ingest request
log into the reports an analytics service answers: trailing-window summaries, time
series, top-N lists, rollups, live counters and latency statistics, alert evaluation
and history, sessions and funnels, plus the table jobs that keep stored data tidy
(partitioned writes, retention, compaction, rollup refresh) and Structured Streaming
versions of the live views.

Layout:

* ``functions`` - column expressions shared by everything else (time buckets, JSON
  member tests, latency helpers).
* ``sources`` - explicit schemas and readers for the stored tables, and the
  date-partitioned table writer and range scan.
* ``operators`` - ``DataFrame -> DataFrame`` operators, batch only.
* ``streaming`` - Structured Streaming jobs built from the same expressions.
* ``plans`` - runnable jobs: each takes ``(spark, base)`` where ``base`` is a folder
  holding the tables as ``<name>.parquet`` and returns the result DataFrame.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
