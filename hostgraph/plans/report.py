"""Batch forms of the hourly report on watched hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostgraph.functions.hours import as_instants, epoch_millis
from hostgraph.operators.connections import with_hour
from hostgraph.operators.watch import build_report, names_in_hours, report_from_edges, watch_keys, watched_hours
from hostgraph.session import written_once
from hostgraph.sources.messages import read_log_messages
from hostgraph.sources.sinks import hourly_report_messages
from hostgraph.sources.spool import log_records, watch_request_records


def hourly_report(connections: DataFrame, watch_requests: DataFrame) -> DataFrame:
    """One report row per distinct watched ``(hour of requestTime, hostname)``."""
    return build_report(watch_keys(watch_requests), connections)


def hourly_report_static_watchlist(connections: DataFrame, watch_requests: DataFrame) -> DataFrame:
    """Every watched name in every hour that has traffic, request times ignored.

    The output is (hours with traffic) x (watchlist) by definition.  The hour
    list is bounded by the time span the connections cover (one entry per hour,
    not per row), so it is gathered once and expanded next to each distinct
    watched name; the names themselves stay distributed.
    """
    hours = watched_hours(with_hour(connections))
    names = watch_requests.select("hostname").distinct()
    keys = names_in_hours(names, hours)
    return build_report(keys, connections, hours=hours, names=names)


def hourly_report_arrival_clock(messages: DataFrame, watch_requests: DataFrame) -> DataFrame:
    """The report windowed on arrival time, as a stream job without a timestamp
    extractor windows: a message's hour comes from its topic timestamp and a
    request's from its own timestamp."""
    connections = read_log_messages(messages).select(
        epoch_millis("timestamp").alias("time"), "source", "dest"
    )
    requests = as_instants(watch_requests).select(
        epoch_millis("timestamp").alias("requestTime"), "hostname"
    )
    return build_report(watch_keys(requests), connections)


def hourly_report_from_files(classified: DataFrame) -> DataFrame:
    """The report straight from lines of spool files, as
    :func:`hostgraph.sources.spool.classify_lines` returns them: good log lines are the
    connections, good watch lines (timed by file modification) the requests."""
    connections = log_records(classified).select("time", "source", "dest")
    return build_report(watch_keys(watch_request_records(classified)), connections)


def publish_hourly_reports(connections: DataFrame, watch_requests: DataFrame) -> DataFrame:
    """The hourly report shaped as report-topic messages."""
    return hourly_report_messages(hourly_report(connections, watch_requests))


def corrected_reports(valid_messages: DataFrame, late_messages: DataFrame, watch_requests: DataFrame) -> DataFrame:
    """Reports that late messages change, as they should have been.

    ``late_messages`` (``partition, offset, windowStart``) missed the reports sent after
    their hour had closed.  Only hours with such messages are looked at: both reports are
    built from the same counts, with and without the late ones, and those that differ are
    returned with the values of the full one.
    """
    hours = late_messages.select("windowStart").distinct()
    keys = watch_keys(watch_requests).join(hours, "windowStart", "left_semi")
    late = late_messages.select("partition", "offset", F.lit(1).alias("late"))
    messages = with_hour(valid_messages).join(hours, "windowStart", "left_semi")
    edges = written_once(
        messages.join(late, ["partition", "offset"], "left")
        .groupBy("windowStart", "source", "dest")
        .agg(F.count("*").alias("connections"), F.count_if(F.col("late").isNull()).alias("sent"))
    )
    full = report_from_edges(keys, edges.drop("sent"))
    sent = report_from_edges(keys, edges.where("sent > 0").select("windowStart", "source", "dest", F.col("sent").alias("connections")))
    named = ["windowStart", "hostnameRequest"]
    values = F.struct(*(c for c in full.columns if c not in named))
    before = sent.select(*named, values.alias("before"))
    return full.join(before, named).where(values != F.col("before")).drop("before")
