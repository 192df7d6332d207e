"""rillet: batch and streaming record analytics on Spark DataFrames.

The library validates raw CSV lines and JSON messages (sending rejects to
dead-letter tables), summarises store sales, aggregates events over tumbling
and sliding event-time windows with watermarks and late panes, counts words,
filters rows against dataset-wide means, and fingerprints tables.

Layout:

* ``rillet.functions``  column expressions (number syntax, JSON checks, times)
* ``rillet.sources``    readers and writers for text, tables and message topics
* ``rillet.operators``  DataFrame -> DataFrame operators (ingest, windows, ...)
* ``rillet.streaming``  Structured Streaming jobs and stateful operators
* ``rillet.plans``      end-to-end jobs and named reports over the input tables
"""

__version__ = "0.1.0"
