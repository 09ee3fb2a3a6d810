"""Physical plans: pruning reaches the scan, no nested loops, no Python in hot paths."""

import re

import pytest

from hostgraph import jobs
from hostgraph.operators import busiest, peers
from hostgraph.plans import report
from hostgraph.sources.archive import scan_archive, write_archive

START, END = 1749040200000, 1749130200000


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df.write.format("noop").mode("overwrite").save()
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture(scope="module")
def partitioned(spark, data_root, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archive") / "archive")
    write_archive(jobs.archive(spark, f"{data_root}/sf0.001"), path)
    return path


def test_report_reads_only_watched_hours(spark, partitioned, data_root):
    watches = jobs.table(spark, f"{data_root}/sf0.001", "watch_requests")
    plan = _plan(report.hourly_report(scan_archive(spark, partitioned), watches))
    assert re.search(r"PartitionFilters: \[[^\]]*date#\d+ (IN|INSET) ", plan)
    assert "EvalPython" not in plan and "NestedLoop" not in plan


def test_hourly_aggregates_stay_in_the_jvm(spark, data_root):
    conns = jobs.archive(spark, f"{data_root}/sf0.001").select("time", "source", "dest")
    for df in (
        peers.hourly_peers(conns, "in"),
        peers.host_hourly_activity(conns),
        busiest.hourly_busiest_host(conns, "both"),
        busiest.top_hosts_per_hour(conns, 10),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "NestedLoop" not in plan


def test_top_k_limits_each_group_before_the_shuffle(spark, data_root):
    conns = jobs.archive(spark, f"{data_root}/sf0.001").select("time", "source", "dest")
    plan = _plan(busiest.top_hosts_per_hour(conns, 10))
    assert "WindowGroupLimit" in plan
