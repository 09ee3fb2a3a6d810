"""hostgraph: Spark jobs over host-to-host connection logs.

A connection is ``(time, source, dest)``: at ``time`` (epoch milliseconds, UTC)
host ``source`` opened a connection to host ``dest``.  The package ingests such
records from spool files or a message topic, keeps an hourly partitioned
Parquet archive, answers "which hosts connected to this host between two
instants?" requests, and builds hourly reports of watched hosts' inbound and
outbound peers together with the hour's busiest host.

Everything is expressed with DataFrames and Structured Streaming so that
Catalyst plans the scans, joins and aggregations:

* ``hostgraph.functions`` - column expressions (hour arithmetic, line and
  JSON validation).
* ``hostgraph.sources`` - readers and writers: archive, spool lines, topic
  messages, message-shaped sinks.
* ``hostgraph.operators`` - the relational building blocks (filters,
  orientation, peer sets, busiest hosts, range joins, graph traversals,
  audits).
* ``hostgraph.plans`` - end-to-end batch jobs built from the operators.
* ``hostgraph.streaming`` - the long-running forms of those jobs.
"""

__version__ = "0.1.0"
