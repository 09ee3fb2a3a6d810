"""Busiest hosts per hour.

Counts per ``(hour, host)`` are aggregated map-side first, so a host that opens
a third of all connections costs one partial count per task, not a hot shuffle
partition.  The winner of each hour is then an ordinary aggregate,
``min(struct(-count, host))``: the largest count, ties to the smallest name in
binary order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostgraph.operators.connections import orient_connections, with_hour


def host_counts(connections: DataFrame, direction: str = "out") -> DataFrame:
    """Rows per ``(windowStart, hostname)``.

    ``direction``: ``'out'`` counts rows by source, ``'in'`` by dest, ``'both'``
    counts both (a self-connection counts twice).
    """
    if direction == "out":
        rows = with_hour(connections).select("windowStart", F.col("source").alias("hostname"))
    elif direction == "in":
        rows = with_hour(connections).select("windowStart", F.col("dest").alias("hostname"))
    elif direction == "both":
        rows = orient_connections(with_hour(connections), extra=("windowStart",)).select(
            "windowStart", F.col("host").alias("hostname")
        )
    else:
        raise ValueError("direction must be 'out', 'in' or 'both'")
    return rows.groupBy("windowStart", "hostname").agg(F.count(F.lit(1)).alias("count"))


def busiest_of(counts: DataFrame) -> DataFrame:
    """Per ``windowStart`` the row of ``counts`` with the largest count, ties to
    the smallest hostname."""
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col("hostname")))
    return counts.groupBy("windowStart").agg(best.alias("b")).select(
        "windowStart",
        F.col("b.hostname").alias("hostname"),
        (-F.col("b.neg")).alias("count"),
    )


def hourly_busiest_host(connections: DataFrame, direction: str = "out") -> DataFrame:
    """``windowStart, hostname, count`` for every hour with traffic."""
    return busiest_of(host_counts(connections, direction))


def top_hosts_per_hour(connections: DataFrame, k: int = 10, direction: str = "out") -> DataFrame:
    """``windowStart, rank, hostname, count``: the ``k`` busiest hosts of each hour.

    Ranked by count descending, then name ascending.  The ``rank <= k`` filter
    on ``row_number`` lets Spark apply a per-task group limit before the
    shuffle, so each task sends at most ``k`` candidates per hour.
    """
    w = Window.partitionBy("windowStart").orderBy(F.col("count").desc(), F.col("hostname"))
    return (
        host_counts(connections, direction)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("windowStart", F.col("rank").cast("int").alias("rank"), "hostname", "count")
    )
