"""Peer sets and hourly traffic aggregates.

Distinct peers are always computed in two phases: first the distinct
``(key, peer)`` pairs (partially aggregated on the map side and shuffled on the
full pair, so a hub host's rows spread over every task), then a second
aggregation per key that only sees already-distinct peers.  No task ever merges
duplicate partial sets of a hub host, and counts never materialise a set.
Arrays are sorted in binary (code point) order and never null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostgraph.operators.connections import orient_connections, spread, with_hour


def collect_sorted(pairs: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """Sorted distinct ``value`` per ``keys``: dedupe on the pair, then collect."""
    return (
        pairs.select(*keys, value)
        .distinct()
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(value)).alias(alias))
    )


def distinct_sources(connections: DataFrame) -> DataFrame:
    """``dest, sources``: every host that ever connected to each receiving host."""
    return collect_sorted(connections, ["dest"], "source", "sources")


def hourly_peers(connections: DataFrame, direction: str) -> DataFrame:
    """``windowStart, host, peers`` per host and hour.

    ``direction='in'``: peers are the sources that connected to ``host``;
    ``'out'``: the destinations ``host`` connected to.
    """
    if direction == "in":
        host, peer = "dest", "source"
    elif direction == "out":
        host, peer = "source", "dest"
    else:
        raise ValueError("direction must be 'in' or 'out'")
    rows = with_hour(connections).select(
        "windowStart", F.col(host).alias("host"), F.col(peer).alias("peer")
    )
    key = ["windowStart", "host"]
    return collect_sorted(spread(rows, connections, *key), key, "peer", "peers")


def hourly_edge_counts(connections: DataFrame) -> DataFrame:
    """The hourly graph as weighted edges:
    ``windowStart, source, dest, connections, first_time, last_time``."""
    edge = ["windowStart", "source", "dest"]
    return (
        spread(with_hour(connections).select(*edge, "time"), connections, *edge)
        .groupBy(*edge)
        .agg(
            F.count(F.lit(1)).alias("connections"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def _oriented_pair_counts(connections: DataFrame) -> DataFrame:
    """Rows ``n`` per ``(windowStart, host, direction, peer)``: the first phase.

    Connections are counted per sender and receiver first, and each count then goes to both
    hosts.  So a task holds a pair once, not once for each direction.
    """
    edge = ["windowStart", "source", "dest"]
    rows = spread(with_hour(connections).select(*edge, "time"), connections, *edge, sides=2)
    edges = rows.groupBy(*edge).agg(F.min("time").alias("time"), F.count(F.lit(1)).alias("n"))
    return orient_connections(edges, extra=("windowStart", "n"))


def host_hourly_activity(connections: DataFrame) -> DataFrame:
    """Per host and hour: ``out_count, in_count`` (rows) and ``out_peers,
    in_peers`` (distinct peers); a self-connection counts both ways."""
    is_out = F.col("direction") == "out"
    is_in = F.col("direction") == "in"
    return (
        _oriented_pair_counts(connections)
        .groupBy("windowStart", "host")
        .agg(
            F.sum(F.when(is_out, F.col("n")).otherwise(0)).cast("long").alias("out_count"),
            F.sum(F.when(is_in, F.col("n")).otherwise(0)).cast("long").alias("in_count"),
            F.count_if(is_out).alias("out_peers"),
            F.count_if(is_in).alias("in_peers"),
        )
    )


def approx_distinct_peers_hourly(connections: DataFrame, rsd: float | None = None) -> DataFrame:
    """``windowStart, host, approx_in_peers, approx_out_peers``.

    By default the counts come from the two-phase distinct aggregation, which
    holds no per-host set in memory and is exact, so it meets any error bound.
    With ``rsd`` the counts are HyperLogLog++ sketches
    (``approx_count_distinct``) of that relative standard deviation: one pass,
    fixed memory per group, no shuffle of individual peers.
    """
    if rsd is None:
        return host_hourly_activity(connections).select(
            "windowStart",
            "host",
            F.col("in_peers").alias("approx_in_peers"),
            F.col("out_peers").alias("approx_out_peers"),
        )
    oriented = orient_connections(with_hour(connections), extra=("windowStart",))
    return oriented.groupBy("windowStart", "host").agg(
        F.approx_count_distinct(
            F.when(F.col("direction") == "in", F.col("peer")), rsd
        ).alias("approx_in_peers"),
        F.approx_count_distinct(
            F.when(F.col("direction") == "out", F.col("peer")), rsd
        ).alias("approx_out_peers"),
    )


def hourly_traffic_volume(connections: DataFrame) -> DataFrame:
    """Per hour: ``connections`` (rows), ``distinct_sources``, ``distinct_dests``
    and ``distinct_pairs``.

    One scan: rows are first reduced to the hour's weighted edges (one row
    per distinct pair, partially aggregated map-side), then a single
    aggregate per hour sums the weights, counts the pairs and counts distinct
    senders and receivers among them.
    """
    edges = hourly_edge_counts(connections)
    return edges.groupBy("windowStart").agg(
        F.sum("connections").cast("long").alias("connections"),
        F.count_distinct("source").alias("distinct_sources"),
        F.count_distinct("dest").alias("distinct_dests"),
        F.count(F.lit(1)).alias("distinct_pairs"),
    )
