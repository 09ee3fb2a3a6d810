"""Shards of nearly equal size by minimax contiguous partition.

Equal texts stay together.  Texts are gathered by hash into a fixed number of atomic
groups per shard, and the ordered groups are cut into contiguous shards.  A binary
search finds the smallest capacity for which shards filled one after the other are
enough.  The groups are cut there, with the spare capacity spread over all shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostgraph.session import written_once

#: Atomic groups for each shard: their sizes fit into one row however many texts there are.
GROUPS_PER_SHARD = 400
#: Halvings of the search range, enough for any number of bytes.
HALVINGS = 63


def _shards_needed(sizes: Column, capacity: Column) -> Column:
    """Shards filled one after the other; a group above the capacity has one to itself."""
    state = lambda shards, fill: F.struct(shards.alias("shards"), fill.alias("fill"))
    return F.aggregate(
        sizes,
        state(F.lit(1), F.lit(0).cast("long")),
        lambda s, x: F.when((s.fill == 0) | (s.fill + x <= capacity), state(s.shards, s.fill + x)).otherwise(
            state(s.shards + 1, x)
        ),
        lambda s: s.shards,
    )


def smallest_capacity(sizes: Column, shards: int) -> Column:
    """The smallest capacity for which ``shards`` shards hold all groups, in order."""
    state = lambda low, high: F.struct(low.alias("low"), high.alias("high"))
    middle = lambda s: s.low + F.floor((s.high - s.low) / 2)
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, x: a + x)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(HALVINGS)),
        state(F.lit(0).cast("long"), total),
        lambda s, _: F.when(s.low >= s.high, s)
        .when(_shards_needed(sizes, middle(s)) <= shards, state(s.low, middle(s)))
        .otherwise(state(middle(s) + 1, s.high)),
        lambda s: s.high,
    )


def _cuts(groups: Column, capacity: Column, even: Column | None = None, shards: int = 0) -> Column:
    """The first group of every shard but the first.

    Shards are filled up to ``capacity``.  With ``even``, the cuts of the same groups
    in reverse, they are filled up to an even share of what is left instead, as far as
    the remaining shards can then hold the rest.
    """
    state = lambda cuts, fill, rest: F.struct(cuts.alias("cuts"), fill.alias("fill"), rest.alias("rest"))
    total = F.aggregate(groups, F.lit(0).cast("long"), lambda a, g: a + g["size"])

    def step(s: Column, g: Column) -> Column:
        full = s.fill + g["size"] > capacity
        if even is not None:
            left = shards - 1 - F.size(s.cuts)
            share = (s.fill + s.rest) / (left + 1)
            enough = (left > F.size(even)) | (g["group"] > F.try_element_at(even, F.greatest(left, F.lit(1))))
            full |= (left > 0) & enough & (s.fill + g["size"] / 2 > share)
        rest = s.rest - g["size"]
        return F.when((s.fill == 0) | ~full, state(s.cuts, s.fill + g["size"], rest)).otherwise(
            state(F.array_append(s.cuts, g["group"]), g["size"], rest)
        )

    start = state(F.array().cast("array<long>"), F.lit(0).cast("long"), total)
    return F.aggregate(groups, start, step, lambda s: s.cuts)


def shard_documents(
    docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus 16; shards are 0 to ``shards - 1``, and
    ``slot`` counts each one's documents from 0 without gaps.  A group of equal texts
    larger than an even share has a shard of its own, and the others stay even.

    A null text counts as empty.  Repeated rows are documents of their own, null ids
    stay null, other columns are ignored, and an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = written_once(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + F.lit(16).cast("long")).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(shards * GROUPS_PER_SHARD)).alias("group"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    plan = (
        groups.agg(F.array_sort(F.collect_list(F.struct("group", "size"))).alias("groups"))
        .withColumn("capacity", smallest_capacity(F.col("groups.size"), shards))
        .withColumn("reverse", _cuts(F.reverse("groups"), F.col("capacity")))
        .select(_cuts(F.col("groups"), F.col("capacity"), F.col("reverse"), shards).alias("cuts"))
    )
    cuts = F.array(*(F.lit(c) for c in plan.first().cuts)).cast("array<long>")
    placed = rows.withColumn("shard", F.size(F.filter(cuts, lambda c: c <= F.col("group"))))
    # Slots run through the parts of the table in turn, so no task numbers a whole shard.
    counts = placed.groupBy("shard", "part").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("place")) - 1
    return placed.join(counts.select("shard", "part", before.alias("before")), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + within).alias("slot")
    )
