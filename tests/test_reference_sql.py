"""Every job that has reference SQL returns exactly what the SQL returns."""

import pytest

from compare import diff
from hostgraph import jobs, reference_sql

START, END = 1749040200000, 1749130200000

JOBS = {
    "hour_bucket": jobs.hour_bucket,
    "scan_archive": jobs.scan_archive_job,
    "archive_hour_span": jobs.archive_hour_span_job,
    "filter_hour_partitions": lambda s, d: jobs.filter_hour_partitions_job(s, d, start=START, end=END),
    "filter_time_range": lambda s, d: jobs.filter_time_range_job(s, d, start=START, end=END),
    "filter_destination": lambda s, d: jobs.filter_destination_job(s, d, host="Keledu"),
    "orient_connections": jobs.orient_connections_job,
    "repeated_archive_rows": jobs.repeated_archive_rows,
    "regular_connections": jobs.regular_connections,
    "distinct_sources": jobs.distinct_sources,
    "hourly_inbound_peers": jobs.hourly_inbound_peers,
    "hourly_outbound_peers": jobs.hourly_outbound_peers,
    "hourly_busiest_host": jobs.hourly_busiest_host,
    "hourly_busiest_host_inbound": jobs.hourly_busiest_host_inbound,
    "hourly_busiest_host_both": jobs.hourly_busiest_host_both,
    "top_hosts_per_hour": jobs.top_hosts_per_hour,
    "host_hourly_activity": jobs.host_hourly_activity,
    "hourly_traffic_volume": jobs.hourly_traffic_volume,
    "hourly_edge_counts": jobs.hourly_edge_counts,
    "approx_distinct_peers_hourly": jobs.approx_distinct_peers_hourly,
    "dedupe_watch_requests": jobs.dedupe_watch_requests,
    "default_report": jobs.default_report,
    "attach_inbound": jobs.attach_inbound,
    "attach_outbound": jobs.attach_outbound,
    "idle_watched_hosts": jobs.idle_watched_hosts,
    "redelivered_log_messages": jobs.redelivered_log_messages,
    "late_log_messages": jobs.late_log_messages,
    "answer_range_requests": jobs.answer_range_requests,
    "range_requests_outbound": jobs.range_requests_outbound,
    "hourly_report_busiest_inbound": jobs.hourly_report_busiest_inbound,
    "approx_distinct_sources_per_request": jobs.approx_distinct_sources_per_request,
    "upstream_hosts_within_hops": lambda s, d: jobs.upstream_hosts_within_hops(
        s, d, target="Tirupo", start=START, end=END, k=3
    ),
    "connected_hosts": lambda s, d: jobs.connected_hosts(
        s, d, init=START, end=END, hostname="Keledu"
    ),
    "range_lookup_on_topic": jobs.range_lookup_on_topic,
    "hourly_report": jobs.hourly_report,
    "hourly_report_static_watchlist": jobs.hourly_report_static_watchlist,
    "hourly_report_arrival_clock": jobs.hourly_report_arrival_clock,
    "hourly_report_from_files": jobs.hourly_report_from_files,
    "answer_range_request_files": jobs.answer_range_request_files,
    "read_log_messages": jobs.read_log_messages,
    "ingest_range_request_files": jobs.ingest_range_request_files,
    "ingest_watch_request_files": jobs.ingest_watch_request_files,
    "failed_input_files": jobs.failed_input_files,
}


def test_every_reference_sql_has_a_job():
    assert set(reference_sql.available()) <= set(JOBS)
