"""Conversation turns in order, however long one conversation is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostgraph.session import written_once

#: ``monotonically_increasing_id`` keeps the number of the partition above these bits.
PLACE_BITS = 33


def in_order(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` in order, within partitions and from one to the next.

    Turns without a number come first; rows equal in ``conv_id`` and ``turn`` are ordered
    by role and text.  Null roles and texts become empty.  A conversation longer than a
    partition continues in the next one.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = conversations.select("conv_id", "turn", text("role"), text("text"))
    # Bounds of partitions are sampled, so they hold no more than the start of a text.
    ranges = rows.repartitionByRange("conv_id", "turn", F.substring("role", 1, 16), F.substring("text", 1, 16))
    return ranges.sortWithinPartitions("conv_id", "turn", "role", "text")


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """What tells turns apart, without their texts: ``conv_id, depth, said, chars``.

    ``depth`` counts the turns of a conversation from 1, in the order of :func:`in_order`;
    ``said`` is a digest of role and text, ``chars`` the length of the text.
    """
    said = F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"), 256))
    rows = in_order(conversations).select(
        "conv_id", said.alias("said"), F.length("text").cast("long").alias("chars"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = written_once(rows).withColumn("part", F.shiftright("row", PLACE_BITS))
    # One number per partition: how many rows lie in those before it.
    sizes = rows.groupBy("part").count().orderBy("part").collect()
    before, total = [], 0
    for part, count in sizes:
        before.append((part, total - (part << PLACE_BITS)))
        total += count
    before = conversations.sparkSession.createDataFrame(before, "part long, shift long")
    rows = rows.join(F.broadcast(before), "part").withColumn("place", F.col("row") + F.col("shift"))
    starts = rows.groupBy("conv_id").agg(F.min("place").alias("first"))
    depth = F.col("place") - F.col("first") + 1
    return rows.join(starts, "conv_id").select("conv_id", depth.alias("depth"), "said", "chars")
