"""Per-row reshaping of connections: hour keys, tumbling windows, orientation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostgraph.functions.hours import hour_start, hour_window

#: Connections that one task aggregates or joins, and the tasks up to which that makes no difference.
ROWS_PER_TASK = 1_000_000
FEW_TASKS = 4


def with_hour(connections: DataFrame, time_col: str = "time") -> DataFrame:
    """Add ``windowStart``: the epoch-aligned hour (ms) of ``time_col``."""
    return connections.withColumn("windowStart", hour_start(time_col))


def tumbling_hour_window(connections: DataFrame, time_col: str = "time") -> DataFrame:
    """Each row with its half-open hour ``[window_start, window_end)`` as instants.

    Windows are aligned to the epoch, not to the session time zone; a time on
    an hour boundary opens the window starting there.
    """
    w = hour_window(time_col)
    return connections.select(
        "time",
        "source",
        "dest",
        w["start"].alias("window_start"),
        w["end"].alias("window_end"),
    )


def tasks_for(connections: DataFrame) -> int:
    """How many tasks to deal ``connections`` out to.  Counting an archive reads no rows."""
    return -(-connections.count() // ROWS_PER_TASK)


def spread(rows: DataFrame, connections: DataFrame, *keys: str, sides: int = 1) -> DataFrame:
    """``rows``, made from ``connections``, dealt out by ``keys`` if they are many.

    Aggregates and joins by those keys hold most rows of a task in memory, and the session
    has a fixed number of tasks for them.  More rows take more tasks instead, and so do rows
    that a task turns into one for each of several ``sides``.
    """
    tasks = sides * tasks_for(connections)
    return rows.repartition(tasks, *keys) if tasks > FEW_TASKS else rows


def orient_connections(connections: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Re-key each row twice: ``(host=dest, direction='in', peer=source)`` and
    ``(host=source, direction='out', peer=dest)``, in one pass over the input.

    A self-connection yields both rows with ``host = peer``.  ``extra`` columns
    (e.g. ``windowStart``) are carried along.
    """
    sides = F.array(
        F.struct(
            F.col("dest").alias("host"),
            F.lit("in").alias("direction"),
            F.col("source").alias("peer"),
        ),
        F.struct(
            F.col("source").alias("host"),
            F.lit("out").alias("direction"),
            F.col("dest").alias("peer"),
        ),
    )
    return connections.select("time", *extra, F.inline(sides))
