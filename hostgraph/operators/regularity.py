"""How regular the connections of each pair of hosts are: beacons repeat at a fixed interval.

A pair may hold a large share of all connections, so its times are put in order day by day,
and its gaps are counted before they are compared.  The distinct gaps of a pair are few: n
of them take at least n * n / 2 milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostgraph.functions.hours import floor_div
from hostgraph.schemas import DAY_MS

PAIR = ["source", "dest"]


def gap_counts(connections: DataFrame) -> DataFrame:
    """``source, dest, gap, n``: how often each gap occurs between neighbouring distinct
    times of a pair."""
    day = floor_div("time", DAY_MS).alias("day")
    # Both branches below group by these columns, so they read one shuffle of the connections.
    times = connections.select(*PAIR, "time", day).repartition(*PAIR, "day")
    within = Window.partitionBy(*PAIR, "day").orderBy("time")
    # Copies of a connection follow each other without a gap.
    inside = times.select(*PAIR, (F.col("time") - F.lag("time").over(within)).alias("gap")).where("gap > 0")
    days = times.groupBy(*PAIR, "day").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    before = F.lag("last").over(Window.partitionBy(*PAIR).orderBy("first"))
    between = days.select(*PAIR, F.try_subtract("first", before).alias("gap")).where("gap is not null")
    return inside.unionByName(between).groupBy(*PAIR, "gap").agg(F.count("*").alias("n"))


def regular_connections(connections: DataFrame, fewest: int = 10) -> DataFrame:
    """``source, dest, connections, typicalGap, regularity`` of each pair with at least
    ``fewest`` distinct times.

    ``connections`` counts distinct times; ``typicalGap`` is the median gap between
    neighbours in milliseconds (of two middle ones, the smaller); ``regularity`` is the
    share of gaps that differ from it by at most a tenth of it.
    """
    ordered = Window.partitionBy(*PAIR).orderBy("gap")
    whole = Window.partitionBy(*PAIR)
    counted = (
        gap_counts(connections)
        .withColumn("gaps", F.sum("n").over(whole))
        .where(F.col("gaps") >= fewest - 1)
        .withColumn("upTo", F.sum("n").over(ordered))
    )
    middle = F.min(F.when(2 * F.col("upTo") >= F.col("gaps"), F.col("gap"))).over(whole)
    near = 10 * F.abs(F.col("gap") - F.col("typicalGap")) <= F.col("typicalGap")
    return (
        counted.withColumn("typicalGap", middle)
        .groupBy(*PAIR, "typicalGap", "gaps")
        .agg(F.sum(F.when(near, F.col("n")).otherwise(0)).alias("near"))
        .select(*PAIR, (F.col("gaps") + 1).alias("connections"), "typicalGap", (F.col("near") / F.col("gaps")).alias("regularity"))
    )
