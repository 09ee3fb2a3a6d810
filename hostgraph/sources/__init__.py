"""Readers and writers: the hourly archive, spool files, topic messages and
message-shaped sinks."""
