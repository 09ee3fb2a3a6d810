"""Tracing, scoring, repairing and correcting, against plain loops over small inputs."""

import json
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from hostgraph import jobs
from hostgraph.operators.graph import host_importance, spread_from_host
from hostgraph.operators.regularity import regular_connections
from hostgraph.operators.watch import build_report, watch_keys
from hostgraph.schemas import RANGE_REQUEST_TOPIC, WATCH_TOPIC
from hostgraph.sources.archive import rebuild_archive, with_date, write_archive
from hostgraph.sources.messages import parse_request_messages

SCHEMA = "time long, source string, dest string"


def random_log(seed, hosts=25, rows=120, span=60):
    rng = random.Random(seed)
    name = lambda: rng.choice([f"h{i}" for i in range(hosts)])
    return [(rng.randrange(span), name(), name()) for _ in range(rows)]


@pytest.mark.parametrize("seed", range(3))
def test_spread_equals_plain_search(spark, seed):
    log = random_log(seed)
    # A chain that must be followed to its end, with equal times on the way.
    log += [(50 + i // 3, "h0" if i == 0 else f"c{i}", f"c{i + 1}") for i in range(12)] + [(40, "c5", "too early")]
    expected = {"h0": 5}
    changed = True
    while changed:
        changed = False
        for time, source, dest in log:
            if 5 <= time <= 55 and source in expected and expected[source] <= time < expected.get(dest, 99) and dest != "h0":
                expected[dest] = time
                changed = True
    del expected["h0"]
    found = spread_from_host(with_date(spark.createDataFrame(log, SCHEMA)), "h0", 5, 55).collect()
    assert {r.host: r.reachedAt for r in found} == expected and len(found) == len(expected)
    assert spread_from_host(with_date(spark.createDataFrame(log, SCHEMA)), "nobody", 5, 55).collect() == []


def test_importance_equals_solved_equations(spark):
    log = random_log(7, hosts=30, rows=90) + [(1, "alone", "alone"), (2, "h1", "hub"), (2, "h2", "hub")]
    hosts = sorted({h for _, *pair in log for h in pair})
    links = {(s, d) for _, s, d in log if s != d}
    out = defaultdict(list)
    for s, d in links:
        out[s].append(d)
    n = len(hosts)
    move = np.full((n, n), 0.0)
    for i, h in enumerate(hosts):
        for j, g in enumerate(hosts):
            move[j, i] = (g in out[h]) / len(out[h]) if out[h] else 1 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))
    found = {r.host: r.importance for r in host_importance(spark.createDataFrame(log, SCHEMA)).collect()}
    assert sorted(found) == hosts
    assert np.allclose([found[h] for h in hosts], exact, rtol=0.002)
    assert host_importance(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_repaired_archive_holds_everything_once(spark, data_root, scratch_dir, dataset):
    tables = f"{data_root}/{dataset}"
    known = [jobs.archive(spark, tables), jobs.read_log_messages(spark, tables), jobs.parsed_log_lines(spark, tables)]
    expected = {tuple(r) for k in known for r in k.select("time", "source", "dest").collect()}
    repaired = jobs.repair_archive(spark, tables, output_root=scratch_dir)
    rows = [tuple(r) for r in repaired.select("time", "source", "dest").collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    again = rebuild_archive(spark, [repaired, *known[1:]], f"{scratch_dir}/again")
    assert sorted(again.collect()) == sorted(repaired.collect())
    assert again.where(F.col("date") != F.date_format(F.timestamp_millis("time"), "yyyy-MM-dd-HH")).isEmpty()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_corrections_complete_the_sent_reports(spark, data_root, scratch_dir, dataset):
    tables = f"{data_root}/{dataset}"
    valid = jobs.read_log_messages(spark, tables)
    late = jobs.late_log_messages(spark, tables).select("partition", "offset")
    keys = watch_keys(jobs.table(spark, tables, "watch_requests"))
    report = lambda rows: {r[:2]: r for r in spark_rows(build_report(keys, rows.select("time", "source", "dest")))}
    sent, full = report(valid.join(late, ["partition", "offset"], "left_anti")), report(valid)
    corrected = {r[:2]: r for r in spark_rows(jobs.correct_hourly_reports(spark, tables, output_root=scratch_dir))}
    assert corrected == {k: r for k, r in full.items() if r != sent[k]} and corrected
    assert sent | corrected == full


REQUESTS = [
    ('{"hostname": "a", "initDatetime": 5, "endDatetime": 1}', True, True),
    ('{"hostname": "", "initDatetime": 1, "endDatetime": 2, "more": null}', True, True),
    ('{"hostname": "a"}', False, True),
    ('{"hostname": "a", "initDatetime": "1", "endDatetime": 2}', False, True),
    ('{"hostname": "a", "initDatetime": 1, "endDatetime": 2.5}', False, True),
    ('{"hostname": null, "initDatetime": 1, "endDatetime": 2}', False, False),
    ('{"hostname": 7, "initDatetime": 1, "endDatetime": 2}', False, False),
    ('{"hostname": "a", "initDatetime": 1, "endDatetime": 2} {}', False, False),
    ('{"hostname": "a"', False, False),
    ('["a"]', False, False),
    ("", False, False),
    (None, False, False),
]


def test_request_messages_are_checked(spark):
    rows = [(i, value, topic) for i, (value, *_) in enumerate(REQUESTS) for topic in (RANGE_REQUEST_TOPIC, WATCH_TOPIC)]
    found = parse_request_messages(spark.createDataFrame(rows, "offset long, value string, topic string")).collect()
    assert len(found) == len(rows)
    for r in found:
        value, ranged, watched = REQUESTS[r.offset]
        assert r.valid == (ranged if r.topic == RANGE_REQUEST_TOPIC else watched), (value, r.topic)
        assert (r.reason is None) == r.valid
        assert not r.valid or r.hostname == json.loads(value)["hostname"]


def test_regular_connections_are_shuffled_once_by_pair_and_day(spark):
    """With copies, nulls, times before 1970 and gaps of several days."""
    rng, hour = random.Random(5), 3_600_000
    log = [(hour * k, "a", "beacon") for k in range(-30, 30)] + [(k * k * hour, "a", "b") for k in range(12)]
    log += [(rng.randrange(-10**9, 10**9), rng.choice(["a", None]), rng.choice(["c", "d", None])) for _ in range(80)]
    log += [(hour * k, "few", "times") for k in range(9)] * 2 + [(None, "a", "b"), (None, "few", "times")]
    pairs = defaultdict(set)
    for time, *pair in log + log[:50]:
        if time is not None:
            pairs[tuple(pair)].add(time)
    expected = set()
    for pair, times in pairs.items():
        ordered = sorted(times)
        gaps = sorted(b - a for a, b in zip(ordered, ordered[1:]))
        if len(times) >= 10:
            typical = gaps[(len(gaps) - 1) // 2]
            near = sum(10 * abs(gap - typical) <= typical for gap in gaps)
            expected.add((*pair, len(times), typical, round(near / len(gaps), 9)))
    found = regular_connections(spark.createDataFrame(log + log[:50], SCHEMA))
    rows = spark_rows(found)
    assert set(rows) == expected and len(rows) == len(expected)
    assert ("a", "beacon", 60, hour, 1.0) in expected
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
