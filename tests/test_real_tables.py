"""Jobs without reference SQL, checked on the small real table sets."""

import json
from collections import defaultdict

import pytest

from hostgraph import jobs

DAY_START, DAY_END = 1749081600000, 1749167999999


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_connected_groups_match_union_find(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    rows = [
        (r["source"], r["dest"])
        for r in jobs.archive(spark, tables)
        .where(f"time BETWEEN {DAY_START} AND {DAY_END}")
        .select("source", "dest")
        .collect()
    ]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in rows:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {n: (min(g), len(g)) for g in members.values() for n in g}
    got = {
        r["host"]: (r["component"], r["component_size"])
        for r in jobs.host_connected_groups(spark, tables, start=DAY_START, end=DAY_END).collect()
    }
    assert got == expected


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_published_messages_decode_to_the_rows(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    answers = {
        r["offset"]: (r["initDatetime"], r["endDatetime"], r["hostname"], list(r["hostconnected"]))
        for r in jobs.answer_range_requests(spark, tables).collect()
    }
    for m in jobs.publish_range_results(spark, tables).collect():
        key, value = json.loads(m["key"]), json.loads(m["value"])
        assert m["topic"] == "hostname-connections-by-time-result"
        assert (key["initDatetime"], key["endDatetime"], key["hostname"], value["hostconnected"]) == answers[m["offset"]]
    assert len(answers) == jobs.publish_range_results(spark, tables).count()

    reports = {
        (r["windowStart"], r["hostnameRequest"]): r for r in jobs.hourly_report(spark, tables).collect()
    }
    published = jobs.publish_hourly_reports(spark, tables).collect()
    assert len(published) == len(reports)
    for m in published:
        r = reports[(m["windowStart"], m["hostnameRequest"])]
        assert json.loads(m["key"]) == {"hostnameRequest": r["hostnameRequest"], "windowStart": r["windowStart"]}
        assert json.loads(m["value"]) == {
            "hostnameRequest": r["hostnameRequest"],
            "hostConnected": list(r["hostConnected"]),
            "hostReceived": list(r["hostReceived"]),
            "hostWithMostConnections": {
                "hostname": r["hostWithMostConnections"]["hostname"],
                "count": r["hostWithMostConnections"]["count"],
            },
        }

    logs = {(r["path"], r["line_no"]): r for r in jobs.parsed_log_lines(spark, tables).collect()}
    ranges = {(r["path"], r["line_no"]): r for r in jobs.ingest_range_request_files(spark, tables).collect()}
    watches = {(r["path"], r["line_no"]): r for r in jobs.ingest_watch_request_files(spark, tables).collect()}
    spooled = jobs.publish_spool_records(spark, tables).collect()
    assert len(spooled) == len(logs) + len(ranges) + len(watches)
    for m in spooled:
        key = (m["path"], m["line_no"])
        value = json.loads(m["value"])
        assert m["key"] is None
        if m["topic"] == "input-log-avro":
            r = logs[key]
            assert value == {"time": r["time"], "source": r["source"], "dest": r["dest"]}
        elif m["topic"] == "hostname-connections-by-time":
            r = ranges[key]
            assert value == {"initDatetime": r["initDatetime"], "endDatetime": r["endDatetime"], "hostname": r["hostname"]}
        else:
            assert m["topic"] == "hostname-aggregations-by-hour"
            r = watches[key]
            assert value == {"hostname": r["hostname"], "requestTime": r["requestTime"]}
