"""Small hand-worked inputs with their expected answers, plus laws between jobs."""

import json
import random

from collections import defaultdict

from pyspark.sql import functions as F

from hostgraph.operators import busiest, graph, peers, watch
from hostgraph.plans import report
from hostgraph.sources.archive import with_date
from hostgraph.sources.sinks import hourly_report_messages

T = 1704067200000  # 2024-01-01 00:00 UTC
H = 3600000

# A repeated pair, a self-connection, a name differing only in case, rows on
# both sides of an hour boundary and a tie for the busiest host.
LOG = [
    (1704067200000, "ant", "bee"),
    (1704067260000, "ant", "bee"),
    (1704067320000, "cat", "bee"),
    (1704067380000, "bee", "dog"),
    (1704067440000, "bee", "bee"),
    (1704067500000, "dog", "Bee"),
    (1704070799999, "elk", "bee"),
    (1704070800000, "fox", "bee"),
    (1704070860000, "cat", "ant"),
    (1704070920000, "cat", "dog"),
]

REQUESTS = [
    (0, 1704067200000, 1704070799999, "bee", ["ant", "bee", "cat", "elk"]),
    (1, 1704067320000, 1704070800000, "bee", ["bee", "cat", "elk", "fox"]),
    (2, 1704067200000, 1704067200000, "bee", ["ant"]),
    (3, 1704067200000, 1704067200000, "bee", ["ant"]),
    (4, 1704070800000, 1704067200000, "bee", []),
    (5, 1704067200000, 1704074400000, "yak", []),
    (6, -(2**62), 2**62, "bee", ["ant", "bee", "cat", "elk", "fox"]),
    (7, 1704067200000, 1704074400000, "Bee", ["dog"]),
]


def _log(spark):
    return with_date(spark.createDataFrame(LOG, "time long, source string, dest string"))


def _requests(spark):
    rows = [r[:4] for r in REQUESTS]
    return spark.createDataFrame(rows, "offset long, initDatetime long, endDatetime long, hostname string")


def test_hourly_report_hand_case(spark):
    watches = spark.createDataFrame(
        [
            (0, 1704067201000, "bee"),
            (1, 1704067202000, "bee"),
            (2, 1704067203000, "yak"),
            (3, 1704074399999, "cat"),
            (4, 1704074400000, "bee"),
        ],
        "offset long, requestTime long, hostname string",
    )
    rows = report.hourly_report(_log(spark), watches).collect()
    got = {
        (r["windowStart"], r["hostnameRequest"]): (
            list(r["hostConnected"]),
            list(r["hostReceived"]),
            tuple(r["hostWithMostConnections"]),
        )
        for r in rows
    }
    assert got == {
        (T, "bee"): (["ant", "bee", "cat", "elk"], ["bee", "dog"], ("ant", 2)),
        (T, "yak"): ([], [], ("ant", 2)),
        (T + H, "cat"): ([], ["ant", "dog"], ("cat", 2)),
        (T + 2 * H, "bee"): ([], [], ("noHostnameCount", 0)),
    }


def test_report_messages_round_trip(spark):
    watches = spark.createDataFrame([(0, T + 5, "bee")], "offset long, requestTime long, hostname string")
    reports = report.hourly_report(_log(spark), watches)
    msg = hourly_report_messages(reports).collect()[0]
    assert json.loads(msg["key"]) == {"hostnameRequest": "bee", "windowStart": T}
    assert json.loads(msg["value"]) == {
        "hostnameRequest": "bee",
        "hostConnected": ["ant", "bee", "cat", "elk"],
        "hostReceived": ["bee", "dog"],
        "hostWithMostConnections": {"hostname": "ant", "count": 2},
    }


def test_inbound_outbound_law(spark):
    log = _log(spark).drop("date")
    inbound = {
        (r["windowStart"], r["host"], p)
        for r in peers.hourly_peers(log, "in").collect()
        for p in r["peers"]
    }
    outbound = {
        (r["windowStart"], p, r["host"])
        for r in peers.hourly_peers(log, "out").collect()
        for p in r["peers"]
    }
    assert inbound == outbound


def test_top_rank_one_is_busiest(spark):
    log = _log(spark).drop("date")
    top = {
        r["windowStart"]: (r["hostname"], r["count"])
        for r in busiest.top_hosts_per_hour(log, 10).where("rank = 1").collect()
    }
    best = {
        r["windowStart"]: (r["hostname"], r["count"])
        for r in busiest.hourly_busiest_host(log, "out").collect()
    }
    assert top == best == {T: ("ant", 2), T + H: ("cat", 2)}


def test_busiest_both_counts_self_connection_twice(spark):
    log = _log(spark).drop("date")
    best = {
        r["windowStart"]: (r["hostname"], r["count"])
        for r in busiest.hourly_busiest_host(log, "both").collect()
    }
    # bee: 4 inbound rows + 2 outbound rows in the first hour, the self-connection in both.
    assert best[T] == ("bee", 7)


def test_report_with_request_hours_beyond_year_9999(spark):
    watches = spark.createDataFrame(
        [(0, T + 5, "bee"), (1, 2**62, "bee"), (2, -(2**62), "ant")],
        "offset long, requestTime long, hostname string",
    )
    rows = {(r["windowStart"], r["hostnameRequest"]): list(r["hostConnected"])
            for r in report.hourly_report(_log(spark), watches).collect()}
    assert rows[(T, "bee")] == ["ant", "bee", "cat", "elk"]
    assert len(rows) == 3 and sum(len(v) for v in rows.values()) == 4


def test_idle_watched_hosts(spark):
    watches = spark.createDataFrame(
        [(0, T + 1, "yak"), (1, T + 2 * H, "bee"), (2, T + 3, "bee")],
        "offset long, requestTime long, hostname string",
    )
    keys = watch.watch_keys(watches)
    got = {tuple(r) for r in watch.idle_watched_hosts(keys, _log(spark)).collect()}
    assert got == {(T, "yak", False), (T + 2 * H, "bee", True)}


def _components_brute_force(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_connected_groups_against_union_find(spark):
    # A chain, a star, a self-connection-only host, case variants and a row
    # outside the range that must not link anything.
    rows = [
        (10, "a", "b"), (11, "b", "c"), (12, "c", "d"), (13, "d", "e"),
        (14, "hub", "x1"), (15, "x2", "hub"), (16, "x3", "hub"),
        (17, "solo", "solo"), (18, "E", "e"), (19, "z", "y"),
        (500, "a", "hub"),
    ]
    log = spark.createDataFrame(rows, "time long, source string, dest string")
    got = {
        r["host"]: (r["component"], r["component_size"])
        for r in graph.connected_groups(log, 0, 100).collect()
    }
    inside = [r for r in rows if r[0] <= 100]
    nodes = {n for _, s, d in inside for n in (s, d)}
    expected = _components_brute_force([(s, d) for _, s, d in inside if s != d], nodes)
    assert got == expected


def test_upstream_hops_against_breadth_first(spark):
    rows = [
        (1, "a", "t"), (2, "b", "a"), (3, "c", "b"), (4, "d", "c"),
        (5, "b", "t"), (6, "t", "t"), (7, "t", "q"), (8, "e", "e"), (900, "z", "t"),
    ]
    log = spark.createDataFrame(rows, "time long, source string, dest string")
    got = {r["host"]: r["hops"] for r in graph.upstream_hosts_within_hops(log, "t", 0, 100, 3).collect()}
    assert got == {"a": 1, "b": 1, "c": 2, "d": 3}


def test_watch_dedupe_keeps_first_offset(spark):
    watches = spark.createDataFrame(
        [(5, T + 10, "bee"), (3, T + 20, "bee"), (9, T + H - 1, "bee"), (1, T + H, "bee")],
        "offset long, requestTime long, hostname string",
    )
    got = {tuple(r) for r in watch.dedupe_watch_requests(watches).collect()}
    assert got == {(T, "bee", 3, 3), (T + H, "bee", 1, 1)}


def test_default_report_shape(spark):
    watches = spark.createDataFrame([(0, T + 10, "bee")], "offset long, requestTime long, hostname string")
    row = watch.default_report(watch.watch_keys(watches)).collect()[0]
    assert list(row["hostConnected"]) == [] and list(row["hostReceived"]) == []
    assert tuple(row["hostWithMostConnections"]) == ("noHostnameCount", 0)


def test_hll_option_stays_close(spark):
    rows = [(T + i, f"s{i % 500}", "hub") for i in range(3000)]
    log = spark.createDataFrame(rows, "time long, source string, dest string")
    row = peers.approx_distinct_peers_hourly(log, rsd=0.01).where(F.col("host") == "hub").collect()[0]
    assert abs(row["approx_in_peers"] - 500) <= 25


def test_late_mask_against_a_loop():
    import numpy as np

    from hostgraph.streaming.grace import late_mask

    rng = np.random.default_rng(7)
    for _ in range(50):
        times = rng.integers(-3 * H, 10 * H, size=rng.integers(1, 40)).astype(np.int64)
        prior = None if rng.random() < 0.5 else int(rng.integers(-3 * H, 10 * H))
        late, newest = late_mask(times, prior, H, 300000)
        stream = prior
        for i, t in enumerate(times):
            start = int(t) - int(t) % H
            expected = stream is not None and stream >= start + H + 300000
            assert bool(late[i]) == expected
            stream = int(t) if stream is None else max(stream, int(t))
        assert newest == stream


def test_long_chain_is_one_component(spark):
    names = [f"h{i:04d}" for i in range(300)]
    random.Random(3).shuffle(names)
    edges = spark.createDataFrame(
        [*zip(names, names[1:]), ("x", "x"), ("y", None), ("q", "p"), ("p", "q")], "a string, b string"
    )
    found = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert found == {**dict.fromkeys(names, "h0000"), "p": "p", "q": "p"}


def test_rows_of_a_short_watchlist_are_spread_over_tasks(spark):
    from hostgraph.operators.watch import names_in_hours

    names = spark.range(10_000).select(F.concat(F.lit("host"), "id").alias("hostname")).coalesce(1)
    rows = names_in_hours(names, [h * 3_600_000 for h in range(60)])
    per_task = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 600_000 and max(per_task) < 400_000
