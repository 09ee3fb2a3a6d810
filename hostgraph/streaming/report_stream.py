"""Hourly peer sets and reports as Structured Streaming queries.

Hours stay open as files below the checkpoint: one small row per hour, source and destination
with the number of connections.  Each micro-batch adds its own rows to those of the hours
still open and writes them to a folder of its own.  Hours that are then over are reported
from there with batch operators, and the next batch leaves them out.  So an open hour takes
up no memory, and no host's set of peers is ever one value in a state store.

* :func:`hourly_report_final` - one report per watch request's host and hour;
* :func:`hourly_report_watchlist` - reports on a standing list of hosts, in every hour;
* :func:`hourly_peer_sets_stream` - the peer sets of every host;
* :func:`hourly_report_updates` - a changelog instead: every trigger emits the reports
  that changed.

Log messages and watch requests share one stream time, the latest time among both, so an idle
request topic never holds hours open.  Hours are aligned to the epoch and taken from each
row's own time, or from its arrival (``clock="arrival"``).  An hour is over when stream time
reaches its end plus the grace period; messages that come in a later batch are dropped, and
watch requests are still answered in the next one.  Outputs and open hours replace those of
an earlier attempt at the same micro-batch, so a restart neither loses nor repeats anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostgraph.functions.hours import epoch_millis
from hostgraph.operators.watch import (
    empty_names,
    names_in_hours,
    no_count,
    peer_sets_from_edges,
    report_from_edges,
    watched_hours,
)
from hostgraph.schemas import GRACE_MS, HOUR_MS, REPORT_TOPIC
from hostgraph.sources.messages import read_log_messages
from hostgraph.sources.sinks import batch_sink

_OPEN_HOURS = (
    "windowStart BIGINT, source STRING, dest STRING, hostname STRING, connections BIGINT, newest BIGINT, fresh BOOLEAN"
)
_SMALLEST = -(2**63)


def _timed(rows: DataFrame, time: str, clock: str, window_ms: int) -> DataFrame:
    """Adds ``newest``, the time that counts, and ``windowStart``, exact for any whole number."""
    time = epoch_millis("timestamp") if clock == "arrival" else F.col(time)
    return rows.withColumn("newest", time).withColumn(
        "windowStart", F.try_subtract(time, F.pmod(time, F.lit(window_ms)))
    )


def hourly_rows(
    log_messages: DataFrame,
    watch_requests: DataFrame | None = None,
    clock: str = "event",
    window_ms: int = HOUR_MS,
) -> DataFrame:
    """A stream of ``windowStart, source, dest, hostname, newest``: each connection and each
    requested host (``hostname``) with its hour and time."""
    nothing = F.lit(None).cast("string")
    rows = _timed(read_log_messages(log_messages), "time", clock, window_ms)
    rows = rows.select("windowStart", "source", "dest", nothing.alias("hostname"), "newest")
    if watch_requests is not None:
        requests = _timed(watch_requests, "requestTime", clock, window_ms)
        rows = rows.unionByName(
            requests.select("windowStart", nothing.alias("source"), nothing.alias("dest"), "hostname", "newest")
        )
    return rows


def _last_over(hours: DataFrame, reach: int) -> int | None:
    """The last start of an hour that is over at the latest time in ``hours``; ``reach`` is
    the length of an hour and its grace period."""
    newest = hours.agg(F.max("newest")).first()[0]
    return None if newest is None else max(newest - reach, _SMALLEST)


def _over(last: int | None) -> Column:
    """Whether an hour starts by ``last``; those too early to be numbers do as well."""
    return F.lit(False) if last is None else F.coalesce(F.col("windowStart") <= F.lit(last), F.lit(True))


def _with_late_requests(hours: DataFrame, before: DataFrame, last: int | None) -> DataFrame:
    """``hours`` with the connections that late requests in it ask for.

    These requests are for hours by ``last``, reported by the batch ``before``, which still
    has their connections.  Requests that were answered then are left out."""
    late = hours.where(_over(last))
    if late.isEmpty():
        return hours
    reported, key = before.where(_over(last)).withColumn("fresh", F.lit(False)), ["windowStart", "hostname"]
    late = late.join(reported.select(*key), key, "left_anti")
    asked = reported.where("hostname is null").join(late.select("windowStart"), "windowStart", "left_semi")
    return hours.where(~_over(last)).unionByName(late).unionByName(asked)


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _with_messages(reports: DataFrame) -> DataFrame:
    return reports.select(
        "*",
        F.lit(REPORT_TOPIC).alias("topic"),
        F.to_json(F.struct("hostnameRequest", "windowStart")).alias("key"),
        F.to_json(
            F.struct("hostnameRequest", "hostConnected", "hostReceived", "hostWithMostConnections")
        ).alias("value"),
    )


def _start(
    rows: DataFrame,
    results: Callable[[DataFrame], DataFrame],
    output_path: str | None,
    checkpoint: str,
    trigger: dict | None,
    name: str | None,
    reach: int,
    output_kafka: dict[str, str] | None = None,
    closed: bool = True,
) -> StreamingQuery:
    """Publishes ``results`` of the hours that are over after each micro-batch, or else of all
    that were open in it, where ``fresh`` marks what the batch has added."""
    spark, publish = rows.sparkSession, batch_sink(output_path, output_kafka)
    root = f"{checkpoint.rstrip('/')}/open_hours"
    keep, made = batch_sink(root), set()
    folder = lambda batch_id: f"{root}/batch_id={batch_id}"
    read = lambda batch_id: spark.read.schema(_OPEN_HOURS).parquet(folder(batch_id))

    def add(batch: DataFrame, batch_id: int) -> None:
        last, earlier = (_last_over(read(i), reach) if i >= 0 else None for i in (batch_id - 1, batch_id - 2))
        in_time = ~_over(last) | (F.col("hostname").isNotNull() & ~_over(earlier))
        added = batch.where(in_time).select("*", F.lit(1).cast("long").alias("connections"), F.lit(True).alias("fresh"))
        if batch_id > 0:
            added = added.unionByName(read(batch_id - 1).where(~_over(last)).withColumn("fresh", F.lit(False)))
        keep(
            added.groupBy("windowStart", "source", "dest", "hostname").agg(
                F.sum("connections").alias("connections"), F.max("newest").alias("newest"), F.bool_or("fresh").alias("fresh")
            ),
            batch_id,
        )
        made.add(batch_id)
        hours = read(batch_id)
        over = _over(_last_over(hours, reach)) if closed else F.lit(True)
        if batch_id > 0:
            hours = _with_late_requests(hours, read(batch_id - 1), last)
        publish(results(hours.where(over)), batch_id)
        # To repeat this batch or run the next one takes the two before it.
        if batch_id - 3 in made:
            _remove(spark, folder(batch_id - 3))
            made.remove(batch_id - 3)

    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.queryName(name) if name else writer
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.foreachBatch(add).start()


def hourly_report_final(
    log_messages: DataFrame,
    watch_requests: DataFrame,
    output_path: str | None,
    checkpoint: str,
    trigger: dict | None = None,
    window_ms: int = HOUR_MS,
    grace_ms: int = GRACE_MS,
    name: str | None = None,
    output_kafka: dict[str, str] | None = None,
    clock: str = "event",
) -> StreamingQuery:
    """One final report per requested host and hour, after the hour has closed.

    An hour is reported from all of its rows at once, so the busiest host is exact for the
    rows that the stream kept.  With ``clock="arrival"`` hours are those in which
    messages and requests arrive; requests then need no time of their own, and nothing is
    late.  With ``output_kafka`` the messages go to the report topic.
    """

    def reports(closed: DataFrame) -> DataFrame:
        keys = closed.where("hostname is not null").select("windowStart", "hostname")
        return _with_messages(report_from_edges(keys, closed.where("hostname is null")))

    rows = hourly_rows(log_messages, watch_requests, clock, window_ms)
    return _start(rows, reports, output_path, checkpoint, trigger, name, window_ms + grace_ms, output_kafka)


def hourly_report_watchlist(
    log_messages: DataFrame,
    watchlist: DataFrame,
    output_path: str | None,
    checkpoint: str,
    trigger: dict | None = None,
    window_ms: int = HOUR_MS,
    grace_ms: int = GRACE_MS,
    name: str | None = None,
    output_kafka: dict[str, str] | None = None,
) -> StreamingQuery:
    """One final report per host of a standing ``watchlist`` (``hostname``, not a stream)
    and hour with traffic, after the hour has closed; idle hosts get one too.

    The list is read again for every micro-batch, so changes take effect with the next
    hour that closes.
    """

    def reports(closed: DataFrame) -> DataFrame:
        # Only the hours that close together reach the driver.
        return _with_messages(report_from_edges(names_in_hours(watchlist, watched_hours(closed)), closed))

    rows = hourly_rows(log_messages, window_ms=window_ms)
    return _start(rows, reports, output_path, checkpoint, trigger, name, window_ms + grace_ms, output_kafka)


def hourly_peer_sets_stream(
    log_messages: DataFrame,
    output_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    window_ms: int = HOUR_MS,
    grace_ms: int = GRACE_MS,
    name: str | None = None,
) -> StreamingQuery:
    """Final inbound and outbound peer sets of every host and hour with traffic."""

    def sets(closed: DataFrame) -> DataFrame:
        return peer_sets_from_edges(closed).withColumnRenamed("hostname", "host")

    rows = hourly_rows(log_messages, window_ms=window_ms)
    return _start(rows, sets, output_path, checkpoint, trigger, name, window_ms + grace_ms)


def hourly_report_updates(
    log_messages: DataFrame,
    watch_requests: DataFrame,
    output_path: str | None,
    checkpoint: str,
    trigger: dict | None = None,
    window_ms: int = HOUR_MS,
    grace_ms: int = GRACE_MS,
    name: str | None = None,
    output_kafka: dict[str, str] | None = None,
) -> StreamingQuery:
    """Changelog of watched hosts' reports, coalesced per trigger.

    Each trigger writes the changed reports of watched keys (with report-topic
    ``topic, key, value`` columns) to ``<output_path>/batch_id=<n>``.  The last
    update per key is the current report; see :func:`latest_updates`.  The busiest host is
    left open.  With ``output_kafka`` the messages go to the report topic instead.
    """

    def changed(hours: DataFrame) -> DataFrame:
        keys = hours.where("hostname is not null").select("windowStart", "hostname", F.col("fresh").alias("asked"))
        sets = peer_sets_from_edges(hours.where("hostname is null"), keys, F.bool_or("fresh").alias("met"))
        reports = keys.join(sets, ["windowStart", "hostname"], "left").where("asked or met")
        return _with_messages(reports.select(
            "windowStart", F.col("hostname").alias("hostnameRequest"),
            F.coalesce("inbound", empty_names()).alias("hostConnected"),
            F.coalesce("outbound", empty_names()).alias("hostReceived"),
            no_count().alias("hostWithMostConnections"),
        ))

    rows = hourly_rows(log_messages, watch_requests, "event", window_ms)
    return _start(
        rows, changed, output_path, checkpoint, trigger, name, window_ms + grace_ms, output_kafka, closed=False
    )


def latest_updates(changelog: DataFrame, keys: tuple[str, ...] = ("windowStart", "hostnameRequest")) -> DataFrame:
    """The last update per key of a changelog written by the batch writers
    (highest ``batch_id`` wins; there is one row per key and batch)."""
    value_cols = [c for c in changelog.columns if c not in keys and c != "batch_id"]
    last = F.max_by(F.struct(*value_cols), F.col("batch_id"))
    return changelog.groupBy(*keys).agg(last.alias("u")).select(
        *keys, *[F.col(f"u.{c}").alias(c) for c in value_cols]
    )
