"""Audits of the at-least-once inputs and of host naming."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from hostgraph.functions.hours import floor_div
from hostgraph.operators.connections import spread
from hostgraph.schemas import GRACE_MS, HOUR_MS


def repeated_archive_rows(archive: DataFrame) -> DataFrame:
    """Records stored two or more times: ``time, source, dest, date, copies``.

    ``date`` is a function of ``time``, so grouping by it as well changes no
    group and keeps the hour at hand.  The archive is not modified.
    """
    record = ["time", "source", "dest", "date"]
    return (
        spread(archive, archive, *record)
        .groupBy(*record)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def redelivered_log_messages(valid_messages: DataFrame) -> DataFrame:
    """Records delivered more than once:
    ``time, source, dest, copies, first_partition, first_offset``.

    The first delivery is the earliest by ``(timestamp, partition, offset)``,
    found with ``min`` over that struct inside the same aggregate.
    """
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (
        valid_messages.groupBy("time", "source", "dest")
        .agg(F.count(F.lit(1)).alias("copies"), first.alias("f"))
        .where(F.col("copies") >= 2)
        .select(
            "time",
            "source",
            "dest",
            "copies",
            F.col("f.partition").alias("first_partition"),
            F.col("f.offset").alias("first_offset"),
        )
    )


def late_log_messages(
    valid_messages: DataFrame,
    block_size: int = 1_000_000,
    window_ms: int = HOUR_MS,
    grace_ms: int = GRACE_MS,
) -> DataFrame:
    """Messages that arrive after their window closed plus the grace period.

    Stream time before a message is the largest event time among earlier
    valid messages of its topic partition (offset order).  A message is late
    when that reaches ``windowStart + window_ms + grace_ms``.  Returns
    ``partition, offset, time, windowStart, lateness``.

    The running maximum is computed as a two-level scan so that no task has
    to sort a whole topic partition: offsets are cut into blocks of
    ``block_size``; each block's maximum is aggregated, a prefix maximum runs
    over the (few) block rows of a partition, and the within-block running
    maximum runs per block.
    """
    rows = valid_messages.select(
        "partition",
        "offset",
        "time",
        floor_div("offset", block_size).alias("block"),
    )
    block_max = rows.groupBy("partition", "block").agg(F.max("time").alias("bmax"))
    before_block = Window.partitionBy("partition").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = block_max.select(
        "partition", "block", F.max("bmax").over(before_block).alias("carry")
    )
    within = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    window_start = F.try_subtract(F.col("time"), F.pmod(F.col("time"), F.lit(window_ms)))
    scanned = (
        rows.withColumn("local", F.max("time").over(within))
        .join(carried, ["partition", "block"])
        .withColumn("stream_time", F.greatest("local", "carry"))
        .withColumn("windowStart", window_start)
    )
    # Windows that end after the largest BIGINT are never over.
    window_end = F.try_add(F.col("windowStart"), F.lit(window_ms))
    return scanned.where(F.col("stream_time") >= F.try_add(window_end, F.lit(grace_ms))).select(
        "partition",
        "offset",
        "time",
        "windowStart",
        F.try_subtract(F.col("stream_time"), window_end).alias("lateness"),
    )


@pandas_udf(T.StringType())
def fold_host_name(names: pd.Series) -> pd.Series:
    """Unicode NFC normalization followed by default (full) lower-casing."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower())


def host_name_variants(connections: DataFrame) -> DataFrame:
    """Names that differ only in letter case or Unicode form:
    ``folded, variants, occurrences``.

    Occurrences are counted per distinct name in the JVM first, so the Python
    folding runs once per distinct name, never per row.
    """
    names = (
        connections.select(F.explode(F.array("source", "dest")).alias("name"))
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    folded = names.withColumn("folded", fold_host_name("name"))
    return (
        folded.groupBy("folded")
        .agg(
            F.sort_array(F.collect_list("name")).alias("variants"),
            F.sum("n").cast("long").alias("occurrences"),
        )
        .where(F.size("variants") >= 2)
    )
