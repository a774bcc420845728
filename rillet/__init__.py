"""rillet: log and stream analytics on Spark DataFrames.

The package turns raw access logs, text files, agent events, topic records,
offset-ledger writes and keyed-store commands into answers: hits per area via
an IP range join, word counts (batch, per micro-batch, running and sliding),
exactly-once topic consumption driven by an offset ledger, and bulk keyed-table
maintenance.  Everything is expressed as DataFrame plans so that Catalyst can
prune, push down and pick join strategies.

Layout:

* ``functions``  column expressions (tokenizing, IPv4 parsing, JSON fields, ...)
* ``operators``  DataFrame -> DataFrame building blocks (range join, top-n,
  sketches, keyed-table operations, offset arithmetic)
* ``sources`` / ``sinks``  readers and writers for tables, text, CSV, JSON, JDBC
* ``plans``      batch jobs that read named tables from a folder
* ``streaming``  Structured Streaming jobs with checkpointed state
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
