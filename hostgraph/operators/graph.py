"""Multi-hop questions on the connection graph, as iterated joins.

Both traversals loop on the driver over *iterations* only; every iteration is
a distributed join plus aggregate.  Iteration results are cached, and every
few rounds cut from their lineage with ``checkpoint()`` into the session's
checkpoint folder (``spark.checkpoint.dir``) when one is configured, so a lost
executor never replays the whole loop.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostgraph.operators.filters import filter_time_range
from hostgraph.session import checkpoint_dir, written_once

CHECKPOINT_EVERY = 4
#: Rounds of scoring between two writes of the scores.
ROUNDS_AT_ONCE = 5


class _Rounds:
    """Keeps iteration results cached and cuts their lineage every few rounds.

    Each round's result is persisted (memory and disk) and computed once; every
    ``every``-th round it is written with ``checkpoint()`` to the session's
    checkpoint folder instead, when one is configured, so a lost executor
    replays at most a few rounds.  Results of earlier rounds are released.
    """

    def __init__(self, every: int = CHECKPOINT_EVERY):
        self.every = every
        self.count = 0
        self.held: list[DataFrame] = []

    def keep(self, df: DataFrame, flag: str | None = None) -> tuple[DataFrame, int]:
        """Materialize ``df``; returns it with the number of rows where the
        boolean column ``flag`` is true (the row count when ``flag`` is None),
        counted by the same job that fills the cache."""
        self.count += 1
        tally = F.count_if(F.col(flag)) if flag else F.count(F.lit(1))
        if self.count % self.every == 0 and checkpoint_dir(df.sparkSession):
            kept = df.checkpoint(eager=True)
        else:
            kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        counted = kept.agg(tally).first()[0]
        self.held.append(kept)
        return kept, counted

    def release_before(self, keep: list[DataFrame]) -> None:
        live = {id(k) for k in keep}
        for df in self.held:
            if id(df) not in live:
                df.unpersist()
        self.held = [df for df in self.held if id(df) in live]


def directed_edges(connections: DataFrame, start: int, end: int) -> DataFrame:
    """Distinct ``(source, dest)`` pairs with ``start <= time <= end``, without
    self-connections."""
    return (
        filter_time_range(connections, start, end)
        .where(F.col("source") != F.col("dest"))
        .select("source", "dest")
        .distinct()
    )


def upstream_hosts_within_hops(
    connections: DataFrame, target: str, start: int, end: int, k: int = 3
) -> DataFrame:
    """Hosts that reach ``target`` through at most ``k`` connections in the range:
    ``host, hops`` (the smallest number of hops).

    Breadth-first over reversed edges: each round joins the frontier to the
    edges that end in it and keeps sources not reached before (anti join).
    Time order along a chain is ignored; repeats change nothing.
    """
    spark = connections.sparkSession
    rounds = _Rounds()
    edges, _ = rounds.keep(directed_edges(connections, start, end))
    reached = spark.createDataFrame([(target, 0)], "host string, hops int")
    frontier = reached.select("host")
    for hop in range(1, k + 1):
        step = (
            edges.join(frontier.withColumnRenamed("host", "dest"), "dest", "left_semi")
            .select(F.col("source").alias("host"))
            .distinct()
            .join(reached, "host", "left_anti")
        )
        step, found = rounds.keep(step)
        reached, _ = rounds.keep(reached.unionByName(step.withColumn("hops", F.lit(hop))))
        frontier = step
        rounds.release_before([edges, step, reached])
        if found == 0:
            break
    return reached.where(F.col("hops") >= 1)


def spread_from_host(connections: DataFrame, origin: str, start: int, end: int) -> DataFrame:
    """Hosts that something starting at ``origin`` can have reached, and when at the earliest:
    ``host, reachedAt``.

    It moves along connections from ``start`` to ``end``, each not earlier than the one
    before, through any number of hosts.  Every round follows the connections of the hosts
    whose earliest arrival has just improved, and stops when none does; rounds are as many
    as the longest chain needed has connections.
    """
    edges = filter_time_range(connections, start, end).where((F.col("source") != F.col("dest")) & (F.col("dest") != origin))
    edges = written_once(edges.select("source", "dest", "time").distinct())
    reached = connections.sparkSession.createDataFrame([], "host string, reachedAt long")
    improved = connections.sparkSession.createDataFrame([(origin, start)], reached.schema)
    while True:
        arrivals = (
            edges.join(improved.withColumnRenamed("host", "source"), "source")
            .where(F.col("time") >= F.col("reachedAt"))
            .groupBy(F.col("dest").alias("host"))
            .agg(F.min("time").alias("arrival"))
        )
        known = arrivals.join(reached, "host", "left")
        earlier = F.col("reachedAt").isNull() | (F.col("arrival") < F.col("reachedAt"))
        improved = written_once(known.where(earlier).select("host", F.col("arrival").alias("reachedAt")))
        if improved.isEmpty():
            return reached
        reached = reached.unionByName(improved).groupBy("host").agg(F.min("reachedAt").alias("reachedAt"))
        reached = written_once(reached)


def host_importance(connections: DataFrame, damping: float = 0.85, tolerance: float = 2e-3) -> DataFrame:
    """Hosts scored by how many hosts connect to them and how important those are:
    ``host, importance``.

    ``damping`` of a host's score is shared evenly among the hosts that it connects to, or
    among all hosts if there are none; the rest is the same for every host.  Scores add up
    to 1.  Repeats and self-connections count for nothing.

    What all hosts get alike only scales the scores, so every host starts with 1, what it
    receives is added until all later rounds together would add less than ``tolerance`` of
    any score, and the scores are scaled to 1 in the end.
    """
    pairs = written_once(connections.select("source", "dest").distinct())
    names = pairs.select(F.explode(F.array("source", "dest")).alias("host")).distinct()
    # Rounds exchange short numbers, not names.
    names = written_once(names.withColumn("id", F.monotonically_increasing_id()))
    number = lambda end: names.select(F.col("host").alias(end), F.col("id").alias(f"{end}_id"))
    links = pairs.where(F.col("source") != F.col("dest")).join(number("source"), "source").join(number("dest"), "dest")
    share = damping / F.count("*").over(Window.partitionBy("source_id"))
    links = written_once(links.select("source_id", "dest_id", share.alias("share")))
    everyone = names.select("id", F.lit(1.0).alias("score"))
    scores = everyone
    while True:
        known = scores
        for _ in range(ROUNDS_AT_ONCE):
            given = links.join(known.select(F.col("id").alias("source_id"), "score"), "source_id").select(
                F.col("dest_id").alias("id"), (F.col("score") * F.col("share")).alias("score")
            )
            known = given.unionByName(everyone).groupBy("id").agg(F.sum("score").alias("score"))
        scores = written_once(known.join(scores.select("id", F.col("score").alias("before")), "id"))
        total, change = scores.agg(F.sum("score"), F.max(1 - F.col("before") / F.col("score"))).first()
        # Each round adds at most ``damping`` times what the one before added.
        later = damping**ROUNDS_AT_ONCE
        if change is None or change * later / (1 - later) <= tolerance:
            return scores.join(names, "id").select("host", (F.col("score") / F.lit(total)).alias("importance"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as edges ``a, b`` of
    any one comparable type: ``node, component``, the component being named by
    its smallest node.

    Only nodes with an edge to another node are returned; self-edges, repeats
    and edges with a null end change nothing.

    Alternates two steps that re-hang edges until every component is a star
    around its smallest node.  *Large-star* links each node's larger neighbours
    to the smallest node it knows; *small-star* does the same for its smaller
    neighbours.  Chains halve each round, so the number of rounds grows with the
    logarithm of the longest one and needs no limit.  The number of edges never
    grows, and each round is a distributed join and aggregate whose result is
    written once to the checkpoint folder.
    """
    a, b = F.col("a"), F.col("b")
    links = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links = written_once(links.distinct())
    shape = _fingerprint(links)
    while True:
        around = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = around.groupBy("u").agg(F.min("v").alias("m"))
        lowest = lowest.select("u", F.least("u", "m").alias("m"))
        large = (
            around.where(F.col("v") > F.col("u"))
            .join(lowest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(lowest, "u")
            .where(F.col("v") != F.col("m"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
        )
        links = written_once(small.unionByName(lowest.withColumnRenamed("m", "v")).distinct())
        before, shape = shape, _fingerprint(links)
        if shape == before:
            break
    hubs = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(hubs)


def _fingerprint(links: DataFrame) -> tuple:
    """Number and combined hash of the edges: equal when a round changed nothing."""
    return tuple(links.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_groups(connections: DataFrame, start: int, end: int) -> DataFrame:
    """Connected components of the undirected graph of connections in the range:
    ``host, component, component_size``.

    ``component`` is the smallest host name (binary order) of the component.
    Every host seen in the range is a node, including hosts seen only in
    self-connections (a component of size 1).
    """
    rows = filter_time_range(connections, start, end)
    pairs = rows.select(F.col("source").alias("a"), F.col("dest").alias("b")).distinct()
    pairs = written_once(pairs)
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.join(connected_components(pairs), "node", "left").select(
        F.col("node").alias("host"), F.coalesce("component", "node").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("host", "component", "component_size")
