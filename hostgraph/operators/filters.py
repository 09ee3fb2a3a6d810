"""Row filters on connections: hour partitions, closed time ranges, destination."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostgraph.schemas import MAX_CALENDAR_MS, MIN_CALENDAR_MS


HOUR_TEXT_MIN_MS = MIN_CALENDAR_MS
HOUR_TEXT_MAX_MS = MAX_CALENDAR_MS


def hour_text_of(t: int) -> str:
    """The UTC hour text ``yyyy-MM-dd-HH`` of epoch millis ``t`` (years 1 to 9999)."""
    moment = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=t)
    return f"{moment.year:04d}-{moment.month:02d}-{moment.day:02d}-{moment.hour:02d}"


def beyond_calendar(date: Column) -> Column:
    """True for partitions of hours outside years 1 to 9999: rows from broken clocks.

    Their text is missing or starts with a sign, so it does not sort by time.
    """
    return date.isNull() | ~date.between(hour_text_of(HOUR_TEXT_MIN_MS), hour_text_of(HOUR_TEXT_MAX_MS))


def filter_hour_partitions(archive: DataFrame, start: int, end: int) -> DataFrame:
    """Keep the ``date`` partitions from the hour of ``start`` to the hour of ``end``.

    A partition filter only: rows of those hours outside ``[start, end]`` are
    kept.  The bounds are folded to string literals on the driver, so the
    filter reaches the scan as partition pruning (or Parquet row-group
    skipping).  A range that reaches beyond the years the hour text can express
    also keeps all partitions beyond them; ``start > end`` keeps nothing.
    """
    condition = F.lit(False)
    if start <= end and start <= HOUR_TEXT_MAX_MS and end >= HOUR_TEXT_MIN_MS:
        first, last = max(start, HOUR_TEXT_MIN_MS), min(end, HOUR_TEXT_MAX_MS)
        condition = F.col("date").between(hour_text_of(first), hour_text_of(last))
    if start <= end and (start < HOUR_TEXT_MIN_MS or end > HOUR_TEXT_MAX_MS):
        condition = condition | beyond_calendar(F.col("date"))
    return archive.where(condition)


def filter_time_range(connections: DataFrame, start: int, end: int) -> DataFrame:
    """Keep rows with ``start <= time <= end`` (both ends inclusive).

    On the archive the matching ``date`` range is added, so only the hours the
    range touches are read.  A reversed range keeps nothing.
    """
    if start > end:
        return connections.where(F.lit(False))
    if "date" in connections.columns:
        connections = filter_hour_partitions(connections, start, end)
    return connections.where(F.col("time").between(F.lit(start), F.lit(end)))


def filter_destination(connections: DataFrame, host: str) -> DataFrame:
    """Keep rows received by ``host``, matched exactly (case- and form-sensitive)."""
    return connections.where(F.col("dest") == F.lit(host))
