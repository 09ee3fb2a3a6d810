"""The prefix trie of conversations: what they share from their first turn on.

A node stands for one sequence of turns that some conversation starts with, and is named
by the smallest id among these conversations and by its depth.  Totals over all subtrees
come from parallel tree contraction.  Each round first rakes: leaves hand their totals to
their parents and go.  Then it compresses: of nodes with a single child left, those whose
depth differs from the depth above in one chosen bit are taken out, so that chains halve.
Once only the root is left, the rounds are undone in reverse, and every node taken out of
a chain gets its total from the child that took its place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostgraph.session import written_once

#: Turns of one conversation whose digests are combined by one task at a time.
STRETCH = 4096
NAME, UP = ["conv_id", "depth"], ["up_conv", "up_depth"]
PREFIX = ["depth", "p", "q"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """Turns with two digests, ``p`` and ``q``, of everything said up to each, and with
    those of everything before it (``up_p``, ``up_q``).

    The digest of a sequence is the exclusive or of a hash of each turn and its depth,
    so stretches of a very long conversation are digested apart.
    """
    turns = turns.select(
        "conv_id", "depth", "chars", ((F.col("depth") - 1) / STRETCH).cast("long").alias("stretch"),
        F.xxhash64("depth", "said").alias("h"), F.xxhash64("said", "depth").alias("k"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = turns.groupBy("conv_id", "stretch").agg(F.bit_xor("h").alias("h"), F.bit_xor("k").alias("k"))
    stretches = stretches.select(
        "conv_id", "stretch", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"from_{c}") for c in "hk")
    )
    inside = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    p, q = (F.bit_xor(c).over(inside) for c in "hk")
    return (
        turns.withColumn("p", p).withColumn("q", q)
        .join(stretches, ["conv_id", "stretch"])
        .withColumn("p", F.col("p").bitwiseXOR(F.col("from_h")))
        .withColumn("q", F.col("q").bitwiseXOR(F.col("from_k")))
        .select(
            "conv_id", *PREFIX, "chars",
            F.col("p").bitwiseXOR(F.col("h")).alias("up_p"), F.col("q").bitwiseXOR(F.col("k")).alias("up_q"),
        )
    )


def conversation_trie(turns: DataFrame, members: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns``, as :func:`hostgraph.llm.turns.numbered_turns` returns them.

    ``members`` lists the ids of all conversations (``conv_id``), also of those without
    turns; by default, all that have turns.  Returns two tables:

    * the nodes, the root (depth 0) included: ``conv_id, depth, parent_conv_id, n_convs``
      (conversations that start with it), ``n_children``, ``n_leaves`` (in its subtree)
      and ``saved_chars``: characters that its subtree would hold again if conversations
      shared nothing;
    * where conversations end: ``member, conv_id, depth``.

    Equal conversations end at one node.  Turns without a ``conv_id`` are left out,
    repeated ids in ``members`` count once, other columns are ignored, and without any
    conversation both tables are empty.
    """
    turns = turns.where("conv_id is not null")
    members = (turns if members is None else members).select("conv_id").where("conv_id is not null").distinct()
    zero = F.lit(0).cast("long")
    rows = written_once(_prefixes(turns).unionByName(members.select(
        "conv_id", *(zero.alias(c) for c in (*PREFIX, "chars", "up_p", "up_q"))
    )))
    nodes = written_once(rows.groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs"), F.first("chars").alias("chars"),
        F.first("up_p").alias("up_p"), F.first("up_q").alias("up_q"),
    ))
    above = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("p").alias("up_p"), F.col("q").alias("up_q"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    named = nodes.where("depth > 0").join(above, ["depth", "up_p", "up_q"]).unionByName(
        nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast(nodes.schema["conv_id"].dataType))
    )
    children = named.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children")
    )
    named = written_once(named.join(children, NAME, "left").select(
        *NAME, "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("own_chars"),
    ))
    totals = subtree_totals(named.select(
        *NAME, F.col("parent_conv_id").alias("up_conv"), (F.col("depth") - 1).alias("up_depth"), "n_children",
        F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
        F.col("own_chars").alias("saved_chars"),
    ), ["n_leaves", "saved_chars"])
    last = rows.groupBy("conv_id").agg(F.max(F.struct(*PREFIX)).alias("last"))
    ends = last.select(F.col("conv_id").alias("member"), "last.*").join(nodes.select("conv_id", *PREFIX), PREFIX)
    return named.drop("own_chars").join(totals, NAME), ends.select("member", *NAME)


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``conv_id, depth`` and the sums of ``values`` over each node's subtree, itself included.

    ``nodes`` holds one tree: ``conv_id, depth``; those of the parent, ``up_conv`` and
    ``up_depth``; ``n_children``; and ``values``.  Rounds grow with the logarithm of the
    tree's size, and each is written once, so a lost executor repeats no earlier one.
    """
    added = [f"{v}_between" for v in values]  # of nodes taken out between a node and its parent
    taken = ["out_conv", "out_depth", *(f"{v}_out" for v in values)]
    # What is left of the depths after one bit for each round: all rounds run the same code.
    levels = ["level", "up_level"]
    zero = F.lit(0).cast("long")
    whole = [F.col(d).alias(level) for d, level in zip(("depth", "up_depth"), levels)]
    live = nodes.select(*NAME, *UP, *whole, "n_children", *values, *(zero.alias(a) for a in added))
    rounds = [written_once(live)]
    while True:
        live = rounds[-1]
        left, highest = live.agg(F.count("*"), F.max("level")).first()
        if left <= 1:
            break
        if not highest:
            live = live.drop(*levels).select("*", *whole)
        leaf = (F.col("n_children") == 0) & (F.col("depth") > 0)
        gains = live.where(leaf).groupBy(*(F.col(u).alias(n) for u, n in zip(UP, NAME))).agg(
            F.count("*").alias("raked"), *(F.sum(F.col(v) + F.col(a)).alias(f"{v}_gain") for v, a in zip(values, added))
        )
        raked = live.where(~leaf).join(gains, NAME, "left").select(
            *NAME, *UP, *levels, (F.col("n_children") - F.coalesce("raked", zero)).alias("n_children"),
            *((F.col(v) + F.coalesce(f"{v}_gain", zero)).alias(v) for v in values), *added,
        )
        odd = lambda c: F.col(c).bitwiseAND(F.lit(1)) != 0
        # Of two neighbours in a chain, only the lower one can be chosen.
        chosen = (F.col("n_children") == 1) & (F.col("depth") > 0) & odd("level") & ~odd("up_level")
        out = raked.where(chosen).select(
            *(F.col(n).alias(u) for n, u in zip(NAME, UP)), *(F.col(u).alias(f"new_{u}") for u in (*UP, "up_level")),
            *((F.col(v)).alias(f"{v}_own") for v in values), *(F.col(a).alias(f"{a}_own") for a in added),
        )
        found = F.col("new_up_depth").isNotNull()
        rounds.append(written_once(raked.where(~chosen).join(out, UP, "left").select(
            *NAME, *(F.when(found, F.col(f"new_{u}")).otherwise(F.col(u)).alias(u) for u in UP),
            F.shiftright("level", 1).alias("level"),
            F.shiftright(F.when(found, F.col("new_up_level")).otherwise(F.col("up_level")), 1).alias("up_level"),
            "n_children", *values,
            *(F.when(found, F.col(a) + F.col(f"{v}_own") + F.col(f"{a}_own")).otherwise(F.col(a)).alias(a)
              for v, a in zip(values, added)),
            *(F.when(found, F.col(u)).alias(t) for u, t in zip(UP, taken)),
            *(F.when(found, F.col(a) + F.col(f"{v}_own")).alias(f"{v}_out") for v, a in zip(values, added)),
        )))
    known = []
    for live in reversed(rounds):
        # Leaves, and the root that is left in the end, hold their whole totals.
        known.append(live.where("n_children = 0").select(*NAME, *values))
        if "out_depth" in live.columns:
            expanded = live.where("out_depth is not null").select(*NAME, *taken)
            below = reduce(DataFrame.unionByName, known)
            known.append(written_once(expanded.join(below, NAME).select(
                F.col("out_conv").alias("conv_id"), F.col("out_depth").alias("depth"),
                *((F.col(v) + F.col(f"{v}_out")).alias(v) for v in values),
            )))
    return reduce(DataFrame.unionByName, known)
