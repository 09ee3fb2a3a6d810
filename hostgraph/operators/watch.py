"""Watch requests and the hourly report assembled around them.

A watch request asks for a report on one host for the hour of its
``requestTime``.  Keys are ``(windowStart, hostname)`` with names compared
exactly.  Peer sets are computed only for watched keys: the connections are
first semi-joined to the watched keys, so unwatched hosts never reach the
peer-set shuffle, and only watched hours are scanned (the watched hours are
a short list, one entry per hour, turned into a partition filter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostgraph.functions.hours import hour_start
from hostgraph.operators.busiest import busiest_of, host_counts
from hostgraph.operators.connections import orient_connections, spread, with_hour
from hostgraph.operators.filters import HOUR_TEXT_MAX_MS, HOUR_TEXT_MIN_MS, beyond_calendar, hour_text_of
from hostgraph.operators.peers import collect_sorted
from hostgraph.schemas import NO_COUNT_HOSTNAME


def empty_names() -> Column:
    """A typed, empty ``ARRAY<STRING>``."""
    return F.array().cast("array<string>")


def no_count() -> Column:
    """The busiest-host sentinel ``('noHostnameCount', 0)``."""
    return F.struct(
        F.lit(NO_COUNT_HOSTNAME).alias("hostname"), F.lit(0).cast("long").alias("count")
    )


def watch_keys(watch_requests: DataFrame, time_col: str = "requestTime") -> DataFrame:
    """Distinct ``(windowStart, hostname)`` of the requests, hour taken from ``time_col``."""
    return watch_requests.select(
        hour_start(time_col).alias("windowStart"), "hostname"
    ).distinct()


def dedupe_watch_requests(watch_requests: DataFrame) -> DataFrame:
    """One row per host and hour: ``windowStart, hostname, first_offset, requests``."""
    return (
        watch_requests.select(hour_start("requestTime").alias("windowStart"), "hostname", "offset")
        .groupBy("windowStart", "hostname")
        .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("requests"))
    )


def default_report(keys: DataFrame) -> DataFrame:
    """The report every watched key starts from: no peers and the sentinel."""
    return keys.select(
        "windowStart",
        F.col("hostname").alias("hostnameRequest"),
        empty_names().alias("hostConnected"),
        empty_names().alias("hostReceived"),
        no_count().alias("hostWithMostConnections"),
    )


def watched_hours(keys: DataFrame) -> list[int]:
    """The distinct hour starts of ``keys``: one entry per hour, so the list is
    bounded by the time span the requests cover, not by their number."""
    hours = keys.select("windowStart").where("windowStart is not null").distinct()
    return sorted(int(r[0]) for r in hours.collect())


def restrict_to_hours(connections: DataFrame, hours: list[int]) -> DataFrame:
    """Connections whose hour is one of ``hours``.

    On the archive the filter is an ``IN`` list on the partition column
    ``date``: partition pruning on a partitioned archive, row-group skipping
    on a single file.  Elsewhere it is the same test on the hour of ``time``.
    """
    if "date" in connections.columns:
        texts = [hour_text_of(h) for h in hours if HOUR_TEXT_MIN_MS <= h <= HOUR_TEXT_MAX_MS]
        wanted = F.col("date").isin(texts)
        if len(texts) < len(hours):
            far = [h for h in hours if not HOUR_TEXT_MIN_MS <= h <= HOUR_TEXT_MAX_MS]
            wanted = wanted | (beyond_calendar(F.col("date")) & hour_start("time").isin(far))
        return connections.where(wanted)
    return connections.where(hour_start("time").isin(hours))


def watched_peer_sets(
    connections: DataFrame,
    keys: DataFrame,
    hours: list[int] | None = None,
    names: DataFrame | None = None,
) -> DataFrame:
    """``windowStart, host, inbound, outbound`` for watched keys with traffic.

    One pass orients every row both ways; a semi join keeps watched
    ``(hour, host)`` pairs; distinct peers are found before collecting.  When
    every name is watched in every one of ``hours`` (a standing watchlist),
    pass the distinct ``names`` instead: the semi join then runs on the host
    alone against that much smaller list.
    """
    oriented = orient_connections(
        with_hour(restrict_to_hours(connections, hours or watched_hours(keys))),
        extra=("windowStart",),
    )
    if names is not None:
        watched = names.select(F.col("hostname").alias("host"))
        on = ["host"]
    else:
        watched = keys.select("windowStart", F.col("hostname").alias("host"))
        on = ["windowStart", "host"]
    pairs = (
        oriented.join(watched, on, "left_semi")
        .select("windowStart", "host", "direction", "peer")
        .distinct()
    )
    return pairs.groupBy("windowStart", "host").agg(
        F.sort_array(F.collect_list(F.when(F.col("direction") == "in", F.col("peer")))).alias(
            "inbound"
        ),
        F.sort_array(F.collect_list(F.when(F.col("direction") == "out", F.col("peer")))).alias(
            "outbound"
        ),
    )


def attach_peers(keys: DataFrame, connections: DataFrame, direction: str) -> DataFrame:
    """Left-join watched keys to their hour's peer set of one direction.

    Returns ``windowStart, hostnameRequest`` and ``hostConnected`` (inbound) or
    ``hostReceived`` (outbound); ``[]`` where the host had no such traffic.
    """
    host, peer, alias = {"in": ("dest", "source", "hostConnected"), "out": ("source", "dest", "hostReceived")}[direction]
    key = ["windowStart", "hostname"]
    rows = with_hour(restrict_to_hours(connections, watched_hours(keys)))
    rows = rows.select("windowStart", F.col(host).alias("hostname"), F.col(peer).alias("peer"))
    sets = collect_sorted(rows.join(keys, key, "left_semi"), key, "peer", alias)
    return keys.join(sets, key, "left").select(
        "windowStart", F.col("hostname").alias("hostnameRequest"), F.coalesce(alias, empty_names()).alias(alias)
    )


def attach_inbound(keys: DataFrame, connections: DataFrame) -> DataFrame:
    """``windowStart, hostnameRequest, hostConnected`` (sources that connected to it)."""
    return attach_peers(keys, connections, "in")


def attach_outbound(keys: DataFrame, connections: DataFrame) -> DataFrame:
    """``windowStart, hostnameRequest, hostReceived`` (hosts it connected to)."""
    return attach_peers(keys, connections, "out")


def build_report(
    keys: DataFrame,
    connections: DataFrame,
    busiest_direction: str | None = "out",
    hours: list[int] | None = None,
    names: DataFrame | None = None,
) -> DataFrame:
    """The hourly report for ``keys`` (``windowStart, hostname``).

    ``hostConnected``: sources that connected to the host in the hour;
    ``hostReceived``: hosts it connected to; ``hostWithMostConnections``: the
    hour's busiest host over *all* hosts (``busiest_direction`` as in
    :func:`hostgraph.operators.busiest.host_counts`), or the sentinel when the
    hour has no traffic or ``busiest_direction`` is ``None``.  Unwatched hosts
    get no row; watched idle or unknown hosts do.  ``hours`` and ``names``
    may be passed when ``keys`` is the product of both (a standing watchlist).
    """
    hours = hours if hours is not None else watched_hours(keys)
    sets = watched_peer_sets(connections, keys, hours, names).withColumnRenamed(
        "host", "hostname"
    )
    report = keys.join(sets, ["windowStart", "hostname"], "left")
    if busiest_direction is not None:
        hour_rows = restrict_to_hours(connections, hours)
        busiest = busiest_of(host_counts(hour_rows, busiest_direction)).select(
            "windowStart",
            F.struct(F.col("hostname"), F.col("count")).alias("busiest"),
        )
        report = report.join(busiest, "windowStart", "left")
    else:
        report = report.withColumn("busiest", F.lit(None).cast("struct<hostname:string,count:bigint>"))
    return report.select(
        "windowStart",
        F.col("hostname").alias("hostnameRequest"),
        F.coalesce(F.col("inbound"), empty_names()).alias("hostConnected"),
        F.coalesce(F.col("outbound"), empty_names()).alias("hostReceived"),
        F.coalesce(F.col("busiest"), no_count()).alias("hostWithMostConnections"),
    )


def peer_sets_from_edges(edges: DataFrame, keys: DataFrame | None = None, *more: Column) -> DataFrame:
    """``windowStart, hostname, inbound, outbound`` from the hour's distinct edges, for all
    hosts or for ``keys`` (``windowStart, hostname``) only.  ``more`` aggregates, of other
    columns of the edges too, may follow."""
    others = [c for c in edges.columns if c not in ("time", "source", "dest", "hostname")]
    oriented = orient_connections(edges.withColumn("time", F.col("windowStart")), extra=tuple(others))
    oriented = oriented.withColumnRenamed("host", "hostname")
    if keys is not None:
        # Streams do this for every batch of hours, so the keys must not be broadcast each time.
        oriented = oriented.join(keys.hint("shuffle_hash"), ["windowStart", "hostname"], "left_semi")
    peers = lambda direction: F.sort_array(F.collect_list(F.when(F.col("direction") == direction, F.col("peer"))))
    return oriented.groupBy("windowStart", "hostname").agg(
        peers("in").alias("inbound"), peers("out").alias("outbound"), *more
    )


def report_from_edges(keys: DataFrame, edges: DataFrame) -> DataFrame:
    """The hourly report for ``keys`` (``windowStart, hostname``) from the hour's distinct
    edges with their number of connections: ``windowStart, source, dest, connections``."""
    sets = peer_sets_from_edges(edges, keys)
    counts = edges.groupBy("windowStart", F.col("source").alias("hostname")).agg(F.sum("connections").alias("count"))
    busiest = busiest_of(counts).select("windowStart", F.struct("hostname", "count").alias("busiest"))
    report = keys.join(sets, ["windowStart", "hostname"], "left").join(busiest, "windowStart", "left")
    return report.select(
        "windowStart",
        F.col("hostname").alias("hostnameRequest"),
        F.coalesce("inbound", empty_names()).alias("hostConnected"),
        F.coalesce("outbound", empty_names()).alias("hostReceived"),
        F.coalesce("busiest", no_count()).alias("hostWithMostConnections"),
    )


def names_in_hours(names: DataFrame, hours: list[int]) -> DataFrame:
    """Every distinct ``hostname`` of a standing watchlist in each of ``hours``:
    ``windowStart, hostname``.

    That is the size of the report asked for.  A short list of names lies in one task, so its
    rows are spread again once they are many."""
    listed = F.array(*(F.lit(h).cast("long") for h in hours)).cast("array<bigint>")
    keys = names.select("hostname").distinct().select(F.explode(listed).alias("windowStart"), "hostname")
    return keys.repartition("windowStart", "hostname")


def idle_watched_hosts(keys: DataFrame, connections: DataFrame) -> DataFrame:
    """Watched keys without any traffic in their hour:
    ``windowStart, hostnameRequest, ever_seen``.

    ``ever_seen`` tells whether the name appears as source or dest anywhere in
    ``connections``, which separates idle hosts from misspelt or unknown ones.
    """
    # Active watched keys first (a semi join that can build on the small key
    # list), so the anti join never shuffles every active host of the hours.
    key = ["windowStart", "hostname"]
    hosts = orient_connections(
        with_hour(restrict_to_hours(connections, watched_hours(keys))), extra=("windowStart",)
    ).select("windowStart", F.col("host").alias("hostname"))
    active = (
        spread(hosts, connections, *key)
        .join(keys, key, "left_semi")
        .distinct()
    )
    idle = keys.join(active, key, "left_anti")
    # Every name once before the join, so that it never gathers all rows of a busy host.
    names = keys.select("hostname").distinct()
    seen = (
        orient_connections(connections)
        .select(F.col("host").alias("hostname"))
        .distinct()
        .join(names, "hostname", "left_semi")
        .withColumn("ever_seen", F.lit(True))
    )
    return idle.join(seen, "hostname", "left").select(
        "windowStart",
        F.col("hostname").alias("hostnameRequest"),
        F.coalesce(F.col("ever_seen"), F.lit(False)).alias("ever_seen"),
    )
