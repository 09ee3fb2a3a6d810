"""Batch jobs over a folder of input tables, one function per job.

Each job takes ``(spark, tables_dir)`` and reads the tables it needs from
``<tables_dir>/<name>.parquet``:

* ``conn_archive`` - the hourly archive (``time, source, dest, date``); a
  ``date``-partitioned folder or a single file holding ``date`` as a column.
* ``log_messages`` - the connection-log topic as message rows.
* ``spool_lines`` - lines of the files dropped in the spool folders.
* ``range_requests`` / ``watch_requests`` - the request topics, typed.

Jobs return DataFrames; nothing is collected.  Jobs that publish messages or set bad
input aside write files into a new folder per run, below ``output_root`` or else the
session's shared scratch folder.  Jobs with parameters (a host,
a time range) take them as keyword arguments after ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostgraph.functions.hours import as_instants, hour_start, hour_text
from hostgraph.operators import audit, busiest, graph, peers, regularity, watch
from hostgraph.operators.connections import orient_connections, tumbling_hour_window
from hostgraph.operators.filters import (
    filter_destination,
    filter_hour_partitions,
    filter_time_range,
)
from hostgraph.operators.range_join import answer_range_requests as answer_range_requests_op
from hostgraph.operators.range_join import count_range_request_sources
from hostgraph.plans import lookup, report
from hostgraph.sources import messages as msg
from hostgraph.sources import spool
from hostgraph.sources.archive import archive_hour_span, rebuild_archive, scan_archive
from hostgraph.schemas import LOG_TOPIC, RANGE_REQUEST_TOPIC, WATCH_TOPIC
from hostgraph.session import run_folder, written_once
from hostgraph.sources.sinks import (
    hourly_report_messages,
    published,
    range_result_messages,
    spool_record_messages,
    with_result_message,
    write_messages,
)

# Where the three input folders live below the spool root.
DEFAULT_SPOOL_ROOT = "/spool"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; naive timestamps are read as UTC instants."""
    return as_instants(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"))


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with its fixed schema."""
    return scan_archive(spark, f"{tables_dir.rstrip('/')}/conn_archive.parquet")


def _connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive(spark, tables_dir).select("time", "source", "dest")


def _layout(spool_root: str) -> spool.SpoolLayout:
    return spool.SpoolLayout.under(spool_root)


# --- archive -----------------------------------------------------------------


def scan_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive row as stored."""
    return archive(spark, tables_dir)


def hour_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct archive time: its UTC hour text and hour start."""
    times = archive(spark, tables_dir).select("time").distinct()
    return times.select(
        "time", hour_text("time").alias("hour_text"), hour_start("time").alias("windowStart")
    )


def archive_hour_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and first/last time per archive hour."""
    return archive_hour_span(archive(spark, tables_dir))


def filter_hour_partitions_job(
    spark: SparkSession, tables_dir: str, *, start: int, end: int
) -> DataFrame:
    """Archive rows of the hours from ``start``'s to ``end``'s."""
    return filter_hour_partitions(archive(spark, tables_dir), start, end)


def filter_time_range_job(
    spark: SparkSession, tables_dir: str, *, start: int, end: int
) -> DataFrame:
    """Archive rows with ``start <= time <= end``."""
    return filter_time_range(archive(spark, tables_dir), start, end)


def filter_destination_job(spark: SparkSession, tables_dir: str, *, host: str) -> DataFrame:
    """Archive rows received by ``host``."""
    return filter_destination(archive(spark, tables_dir), host)


def tumbling_hour_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive row with its one-hour window."""
    return tumbling_hour_window(_connections(spark, tables_dir))


def orient_connections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive row keyed both ways."""
    return orient_connections(_connections(spark, tables_dir))


def repeated_archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the archive stores more than once."""
    return audit.repeated_archive_rows(archive(spark, tables_dir))


def host_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names differing only in case or Unicode form."""
    return audit.host_name_variants(_connections(spark, tables_dir))


# --- lookups -----------------------------------------------------------------


def connected_hosts(
    spark: SparkSession, tables_dir: str, *, init: int, end: int, hostname: str
) -> DataFrame:
    """One range lookup against the archive."""
    return lookup.connected_hosts(archive(spark, tables_dir), init, end, hostname)


def answer_range_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every range request answered against the archive."""
    requests = table(spark, tables_dir, "range_requests")
    return lookup.answer_request_batch(requests, archive(spark, tables_dir))


def range_requests_outbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every range request answered the other way round: the distinct hosts
    ``hostname`` connected to within the range."""
    requests = table(spark, tables_dir, "range_requests")
    return answer_range_requests_op(
        requests, archive(spark, tables_dir), carry=("offset",), direction="out"
    ).withColumnRenamed("hostconnected", "hostreached")


def publish_range_results(
    spark: SparkSession, tables_dir: str, output_root: str | None = None
) -> DataFrame:
    """Range answers published as result-topic messages, read back from the files."""
    messages = range_result_messages(answer_range_requests(spark, tables_dir))
    return published(messages, run_folder(spark, "range-results", output_root))


def approx_distinct_sources_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per range request the number of distinct connecting hosts, without arrays."""
    requests = table(spark, tables_dir, "range_requests")
    counts = count_range_request_sources(requests, archive(spark, tables_dir), carry=("offset",))
    return counts.select("offset", "hostname", F.col("sources").alias("approx_sources"))


def range_lookup_on_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range requests answered from the log topic instead of the archive."""
    return lookup.range_lookup_on_topic(
        table(spark, tables_dir, "range_requests"), table(spark, tables_dir, "log_messages")
    )


def distinct_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every host that ever connected to each receiving host."""
    return peers.distinct_sources(_connections(spark, tables_dir))


# --- hourly aggregates ---------------------------------------------------------


def hourly_inbound_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and hour, the distinct hosts that connected to it."""
    return peers.hourly_peers(_connections(spark, tables_dir), "in")


def hourly_outbound_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and hour, the distinct hosts it connected to."""
    return peers.hourly_peers(_connections(spark, tables_dir), "out")


def hourly_busiest_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour with traffic, the host that opened the most connections."""
    return busiest.hourly_busiest_host(_connections(spark, tables_dir), "out")


def hourly_busiest_host_inbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour with traffic, the host that received the most connections."""
    return busiest.hourly_busiest_host(_connections(spark, tables_dir), "in")


def hourly_busiest_host_both(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour with traffic, the host in the most connections either way."""
    return busiest.hourly_busiest_host(_connections(spark, tables_dir), "both")


def top_hosts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the ten hosts that opened the most connections, ranked."""
    return busiest.top_hosts_per_hour(_connections(spark, tables_dir), 10)


def host_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and hour, connections and distinct peers each way."""
    return peers.host_hourly_activity(_connections(spark, tables_dir))


def hourly_traffic_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, connections and distinct senders, receivers and pairs."""
    return peers.hourly_traffic_volume(_connections(spark, tables_dir))


def hourly_edge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly connection graph as weighted edges."""
    return peers.hourly_edge_counts(_connections(spark, tables_dir))


def approx_distinct_peers_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and hour, distinct peer counts each way without building sets."""
    return peers.approx_distinct_peers_hourly(_connections(spark, tables_dir))


# --- watch requests and reports -----------------------------------------------


def _watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "watch_requests")


def dedupe_watch_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch requests reduced to one per host and hour."""
    return watch.dedupe_watch_requests(_watch(spark, tables_dir))


def default_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The empty report each watched host and hour starts from."""
    return watch.default_report(watch.watch_keys(_watch(spark, tables_dir)))


def attach_inbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched keys with their hour's inbound peers."""
    keys = watch.watch_keys(_watch(spark, tables_dir))
    return watch.attach_inbound(keys, archive(spark, tables_dir))


def attach_outbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched keys with their hour's outbound peers."""
    keys = watch.watch_keys(_watch(spark, tables_dir))
    return watch.attach_outbound(keys, archive(spark, tables_dir))


def hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly report of every watched host and hour."""
    return report.hourly_report(archive(spark, tables_dir), _watch(spark, tables_dir))


def hourly_report_busiest_inbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly report with the busiest host ranked by connections received."""
    keys = watch.watch_keys(_watch(spark, tables_dir))
    return watch.build_report(keys, archive(spark, tables_dir), busiest_direction="in")


def hourly_report_static_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly report of every watched name in every hour with traffic."""
    return report.hourly_report_static_watchlist(
        archive(spark, tables_dir), _watch(spark, tables_dir)
    )


def hourly_report_arrival_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly report with hours taken from arrival times."""
    return report.hourly_report_arrival_clock(
        table(spark, tables_dir, "log_messages"), _watch(spark, tables_dir)
    )


def publish_hourly_reports(
    spark: SparkSession, tables_dir: str, output_root: str | None = None
) -> DataFrame:
    """The hourly report published as report-topic messages, read back from the files."""
    messages = report.publish_hourly_reports(archive(spark, tables_dir), _watch(spark, tables_dir))
    return published(messages, run_folder(spark, "hourly-reports", output_root))


def correct_hourly_reports(
    spark: SparkSession, tables_dir: str, output_root: str | None = None
) -> DataFrame:
    """Reports that missed late messages, corrected and published to the report topic."""
    valid = written_once(_log_messages(spark, tables_dir))
    corrected = report.corrected_reports(valid, audit.late_log_messages(valid), _watch(spark, tables_dir))
    corrected = written_once(corrected)
    write_messages(hourly_report_messages(corrected), run_folder(spark, "corrected-reports", output_root))
    return corrected


def idle_watched_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched keys without traffic in their hour, and whether the name exists."""
    keys = watch.watch_keys(_watch(spark, tables_dir))
    return watch.idle_watched_hosts(keys, archive(spark, tables_dir))


# --- topic messages ------------------------------------------------------------


def _log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.read_log_messages(table(spark, tables_dir, "log_messages"))


def read_log_messages(
    spark: SparkSession, tables_dir: str, output_root: str | None = None
) -> DataFrame:
    """Valid connection messages of the log topic; invalid ones are set aside.  Payloads
    are checked once."""
    parsed = written_once(msg.parse_log_messages(table(spark, tables_dir, "log_messages")))
    msg.bad_messages(parsed).write.parquet(run_folder(spark, "bad-messages", output_root))
    return msg.good_messages(parsed)


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-topic messages whose payload is not a valid connection."""
    return msg.quarantine_bad_messages(table(spark, tables_dir, "log_messages"))


def redelivered_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connection records the topic delivered more than once."""
    return audit.redelivered_log_messages(_log_messages(spark, tables_dir))


def late_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-topic messages that arrived after their hour closed plus grace."""
    return audit.late_log_messages(_log_messages(spark, tables_dir))


# --- spool files ---------------------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "spool_lines")


def parsed_log_lines(
    spark: SparkSession, tables_dir: str, spool_root: str = DEFAULT_SPOOL_ROOT
) -> DataFrame:
    """Good log lines with their archive hour (what ingestion appends)."""
    return spool.log_records(spool.classify_lines(_lines(spark, tables_dir), _layout(spool_root)))


def _classified(
    spark: SparkSession, tables_dir: str, spool_root: str, output_root: str | None, *topics: str
) -> DataFrame:
    """Lines of the folders of ``topics``, or of all three, read and classified once; the
    bad ones among them are written into error folders."""
    lines = spool.classify_lines(_lines(spark, tables_dir), _layout(spool_root))
    lines = written_once(lines.where(F.col("topic").isin(*topics)) if topics else lines)
    spool.write_quarantine(spool.bad_lines(lines), run_folder(spark, "bad-lines", output_root))
    return lines


def ingest_range_request_files(
    spark: SparkSession,
    tables_dir: str,
    spool_root: str = DEFAULT_SPOOL_ROOT,
    output_root: str | None = None,
) -> DataFrame:
    """Good lines of the range-request spool folder; bad ones are set aside."""
    lines = _classified(spark, tables_dir, spool_root, output_root, RANGE_REQUEST_TOPIC)
    return spool.range_request_records(lines)


def ingest_watch_request_files(
    spark: SparkSession,
    tables_dir: str,
    spool_root: str = DEFAULT_SPOOL_ROOT,
    output_root: str | None = None,
) -> DataFrame:
    """Good lines of the watch-request spool folder, timed by file; bad ones are set aside."""
    return spool.watch_request_records(_classified(spark, tables_dir, spool_root, output_root, WATCH_TOPIC))


def quarantine_bad_lines(
    spark: SparkSession,
    tables_dir: str,
    spool_root: str = DEFAULT_SPOOL_ROOT,
    output_root: str | None = None,
) -> DataFrame:
    """Bad lines of the three spool folders with a reason, read back from the error
    folders that they are written to."""
    path = run_folder(spark, "bad-lines", output_root)
    classified = spool.classify_lines(_lines(spark, tables_dir), _layout(spool_root))
    spool.write_quarantine(spool.bad_lines(classified), path)
    return spool.read_quarantine(spark, path)


def failed_input_files(
    spark: SparkSession, tables_dir: str, spool_root: str = DEFAULT_SPOOL_ROOT
) -> DataFrame:
    """Spool files holding at least one bad line."""
    return spool.failed_input_files(spool.classify_lines(_lines(spark, tables_dir), _layout(spool_root)))


def publish_spool_records(
    spark: SparkSession,
    tables_dir: str,
    spool_root: str = DEFAULT_SPOOL_ROOT,
    output_root: str | None = None,
) -> DataFrame:
    """Good spool records published as topic messages, read back from the files; bad
    lines are set aside."""
    messages = spool_record_messages(_classified(spark, tables_dir, spool_root, output_root))
    return published(messages, run_folder(spark, "spool-records", output_root))


def hourly_report_from_files(
    spark: SparkSession,
    tables_dir: str,
    spool_root: str = DEFAULT_SPOOL_ROOT,
    output_root: str | None = None,
) -> DataFrame:
    """The hourly report straight from spool files; bad lines are set aside."""
    return report.hourly_report_from_files(
        _classified(spark, tables_dir, spool_root, output_root, LOG_TOPIC, WATCH_TOPIC)
    )


def answer_range_request_files(
    spark: SparkSession,
    tables_dir: str,
    spool_root: str = DEFAULT_SPOOL_ROOT,
    output_root: str | None = None,
) -> DataFrame:
    """Range-request spool lines answered against the archive.  Answers are published
    as messages keyed by the request and read back; bad lines are set aside."""
    lines = _classified(spark, tables_dir, spool_root, output_root, RANGE_REQUEST_TOPIC)
    answers = lookup.answer_range_request_files(lines, archive(spark, tables_dir))
    messages = with_result_message(answers)
    return published(messages, run_folder(spark, "range-results", output_root)).select(*answers.columns)


def repair_archive(
    spark: SparkSession,
    tables_dir: str,
    spool_root: str = DEFAULT_SPOOL_ROOT,
    output_root: str | None = None,
) -> DataFrame:
    """A new archive with every connection that the old one, the log topic or the log files
    know, once; bad messages and bad lines are set aside."""
    sources = [
        archive(spark, tables_dir),
        read_log_messages(spark, tables_dir, output_root),
        spool.log_records(_classified(spark, tables_dir, spool_root, output_root, LOG_TOPIC)),
    ]
    return rebuild_archive(spark, sources, run_folder(spark, "repaired-archive", output_root))


# --- graph -------------------------------------------------------------------


def upstream_hosts_within_hops(
    spark: SparkSession, tables_dir: str, *, target: str, start: int, end: int, k: int = 3
) -> DataFrame:
    """Hosts reaching ``target`` through at most ``k`` connections in the range."""
    return graph.upstream_hosts_within_hops(archive(spark, tables_dir), target, start, end, k)


def host_connected_groups(
    spark: SparkSession, tables_dir: str, *, start: int, end: int
) -> DataFrame:
    """Connected groups of hosts linked by connections in the range."""
    return graph.connected_groups(archive(spark, tables_dir), start, end)


def spread_from_host(
    spark: SparkSession, tables_dir: str, *, origin: str, start: int, end: int
) -> DataFrame:
    """Hosts reachable from ``origin`` along successive connections, with the earliest time."""
    return graph.spread_from_host(archive(spark, tables_dir), origin, start, end)


def host_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every host's importance by who connects to it."""
    return graph.host_importance(archive(spark, tables_dir))


def regular_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How regular the intervals between the connections of frequent pairs are."""
    return regularity.regular_connections(archive(spark, tables_dir))
