"""More connections are dealt out to more tasks, with the same results."""

import pytest
from compare import diff, spark_rows

from hostgraph.functions.payloads import with_connection_payload
from hostgraph.operators import audit, connections, peers, watch

HOUR = 3_600_000


def _watched(rows):
    names = rows.sparkSession.createDataFrame([(0, "a0"), (HOUR, "nobody"), (5 * HOUR, "a1")], "windowStart long, hostname string")
    return watch.idle_watched_hosts(names, rows)


CASES = {
    "edges": peers.hourly_edge_counts,
    "inbound": lambda rows: peers.hourly_peers(rows, "in"),
    "outbound": lambda rows: peers.hourly_peers(rows, "out"),
    "repeated": audit.repeated_archive_rows,
    "idle": _watched,
}


@pytest.mark.parametrize("case", CASES)
def test_tasks_grow_with_connections(spark, monkeypatch, case):
    hours = [(h * HOUR, f"a{i % 3}", f"b{i % 4}", f"1970-01-01-0{h}") for h in range(3) for i in range(20)]
    rows = spark.createDataFrame(hours, "time long, source string, dest string, date string")
    expected = spark_rows(CASES[case](rows))
    assert expected
    monkeypatch.setattr(connections, "ROWS_PER_TASK", 5)
    result = CASES[case](rows)
    assert ", 12), REPARTITION_BY_NUM" in result._jdf.queryExecution().executedPlan().toString()
    assert diff(expected, spark_rows(result)) == ""


def test_host_activity_counts_each_pair_once_in_more_tasks(spark, monkeypatch):
    """With repeated rows, nulls and connections of a host to itself."""
    rows = [(h * HOUR + i, f"a{i % 3}", f"b{i % 4}") for h in range(2) for i in range(20)]
    rows += [(5, "a0", "a0"), (5, "a0", "a0"), (7, None, "a0"), (8, "a1", None), (None, "a0", "b0")]
    expected = {}
    for time, source, dest in rows:
        hour = None if time is None else time // HOUR * HOUR
        for side, (host, peer) in enumerate([(source, dest), (dest, source)]):
            expected.setdefault((hour, host), ([], []))[side].append(peer)
    expected = [(*key, len(out), len(into), len(set(out)), len(set(into))) for key, (out, into) in expected.items()]
    connected = spark.createDataFrame(rows, "time long, source string, dest string")
    assert diff(expected, spark_rows(peers.host_hourly_activity(connected))) == ""
    monkeypatch.setattr(connections, "ROWS_PER_TASK", 5)
    result = peers.host_hourly_activity(connected)
    assert diff(expected, spark_rows(result)) == ""
    assert "hashpartitioning(windowStart" in (plan := result._jdf.queryExecution().executedPlan().toString())
    assert ", 18), REPARTITION_BY_NUM" in plan and "direction" not in plan.split("REPARTITION_BY_NUM")[-1]


def test_watched_hosts_are_not_broadcast(spark):
    edges = spark.createDataFrame([(0, "a", "b"), (0, "b", "c"), (HOUR, "a", "c")], "windowStart long, source string, dest string")
    keys = spark.createDataFrame([(0, "b"), (HOUR, "b")], "windowStart long, hostname string")
    sets = watch.peer_sets_from_edges(edges, keys)
    assert [tuple(r) for r in sets.collect()] == [(0, "b", ["a"], ["c"])]
    assert "Broadcast" not in sets._jdf.queryExecution().executedPlan().toString()


def test_payloads_are_parsed_once(spark):
    # Made up for the test.
    messages = spark.createDataFrame([('{"time": 1, "source": "a", "dest": "b"}',), ('{"time": 1} {}',)], "value string")
    plan = with_connection_payload(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") == 1
