"""Entry points of the long-running jobs, with every setting as an argument.

Each function subscribes to its topics (Kafka when ``kafka_options`` are given,
otherwise message-shaped Parquet files under ``topics_path``) or watches the spool
folders, wires the job and starts it, returning the running query.  Results go to files
below ``output_path``, or to their topic when ``output_kafka`` names the brokers.  Topic
names default to the names the producers use; window, grace and trigger are settings, and
every query gets its own checkpoint folder so that a restart resumes offsets and state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostgraph.schemas import GRACE_MS, HOUR_MS, LOG_TOPIC, RANGE_REQUEST_TOPIC, WATCH_TOPIC
from hostgraph.sources.messages import read_range_request_messages, read_topic, read_watch_messages
from hostgraph.sources.spool import SpoolLayout, read_lines
from hostgraph.streaming import alerts, ingest_stream, range_service, report_stream, spool_stream

DEFAULT_TRIGGER = {"processingTime": "100 seconds"}


def _subscribe(
    spark: SparkSession,
    topics: list[str],
    kafka_options: dict[str, str] | None,
    topics_path: str | None,
    max_per_trigger: int | None,
) -> DataFrame:
    return read_topic(
        spark,
        ",".join(topics),
        kafka_options=kafka_options,
        path=topics_path,
        streaming=True,
        max_per_trigger=max_per_trigger,
    )


def start_hourly_reports(
    spark: SparkSession,
    output_path: str | None,
    checkpoint: str,
    final: bool = False,
    clock: str = "event",
    watchlist: DataFrame | None = None,
    kafka_options: dict[str, str] | None = None,
    topics_path: str | None = None,
    log_topic: str = LOG_TOPIC,
    watch_topic: str = WATCH_TOPIC,
    window_ms: int = HOUR_MS,
    grace_ms: int = GRACE_MS,
    trigger: dict | None = None,
    max_per_trigger: int | None = None,
    output_kafka: dict[str, str] | None = None,
) -> StreamingQuery:
    """The hourly report job: a changelog of watched hosts' reports (``final=False``), or one
    final report per watched host and hour.

    Final reports can take hours from arrival times (``clock="arrival"``), so that watch
    requests need no time, or cover a standing ``watchlist`` (``hostname``) instead of the
    hosts and hours of the watch topic."""
    settings = dict(
        trigger=trigger or DEFAULT_TRIGGER, window_ms=window_ms, grace_ms=grace_ms, output_kafka=output_kafka
    )
    if watchlist is not None:
        logs = _subscribe(spark, [log_topic], kafka_options, topics_path, max_per_trigger)
        job = report_stream.hourly_report_watchlist
        return job(logs, watchlist, output_path, checkpoint, name="hourly_report_watchlist", **settings)
    stream = _subscribe(spark, [log_topic, watch_topic], kafka_options, topics_path, max_per_trigger)
    logs = stream.where(F.col("topic") == log_topic)
    watches = read_watch_messages(stream.where(F.col("topic") == watch_topic))
    if final:
        job, settings = report_stream.hourly_report_final, settings | dict(clock=clock)
    else:
        job = report_stream.hourly_report_updates
    return job(logs, watches, output_path, checkpoint, name=job.__name__, **settings)


def start_range_lookup_service(
    spark: SparkSession,
    archive_path: str,
    output_path: str | None,
    checkpoint: str,
    kafka_options: dict[str, str] | None = None,
    topics_path: str | None = None,
    request_topic: str = RANGE_REQUEST_TOPIC,
    trigger: dict | None = None,
    max_per_trigger: int | None = None,
    output_kafka: dict[str, str] | None = None,
    log_topic: str | None = None,
) -> StreamingQuery:
    """The range-lookup service: answers each request against the archive at
    ``archive_path`` as it is when the request's micro-batch runs, and with ``log_topic``
    also from messages that are not archived yet."""
    stream = _subscribe(spark, [request_topic], kafka_options, topics_path, max_per_trigger)
    requests = read_range_request_messages(stream)
    logs = _subscribe(spark, [log_topic], kafka_options, topics_path, None) if log_topic else None
    return range_service.range_lookup_service(
        spark,
        requests,
        archive_path,
        output_path,
        checkpoint,
        trigger=trigger or DEFAULT_TRIGGER,
        output_kafka=output_kafka,
        log_messages=logs,
    )


def start_topic_archiver(
    spark: SparkSession,
    archive_path: str,
    quarantine_path: str,
    checkpoint: str,
    kafka_options: dict[str, str] | None = None,
    topics_path: str | None = None,
    log_topic: str = LOG_TOPIC,
    trigger: dict | None = None,
    max_per_trigger: int | None = None,
    files_per_hour: int = 8,
) -> ingest_stream.IngestQueries:
    """The archiving job: every valid log message into its hour of the archive,
    invalid ones into the quarantine."""
    stream = _subscribe(spark, [log_topic], kafka_options, topics_path, max_per_trigger)
    return ingest_stream.archive_log_topic(
        stream,
        archive_path,
        quarantine_path,
        checkpoint,
        trigger=trigger or DEFAULT_TRIGGER,
        files_per_hour=files_per_hour,
    )


def start_file_archiver(
    spark: SparkSession,
    log_folder: str,
    archive_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Appends good lines of the log files dropped in ``log_folder`` to the archive."""
    lines = read_lines(spark, log_folder, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return spool_stream.ingest_log_files_stream(
        lines, archive_path, quarantine_path, checkpoint, trigger=trigger or DEFAULT_TRIGGER
    )


def start_spool_publisher(
    spark: SparkSession,
    spool_root: str,
    output_path: str | None,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    output_kafka: dict[str, str] | None = None,
) -> StreamingQuery:
    """Publishes good lines of files dropped in the three folders below ``spool_root`` to
    the log topic and the two request topics."""
    layout = SpoolLayout.under(spool_root)
    # One pattern: a stream reads a single path.
    folders = f"{spool_root.rstrip('/')}/{{logs,hostnameByTime,hostnameAggByHour}}/in"
    lines = read_lines(spark, folders, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return spool_stream.publish_spool_stream(
        lines, layout, output_path, quarantine_path, checkpoint,
        trigger=trigger or DEFAULT_TRIGGER, output_kafka=output_kafka,
    )


def start_alerts(
    spark: SparkSession,
    archive: DataFrame,
    output_path: str,
    checkpoint: str,
    kafka_options: dict[str, str] | None = None,
    topics_path: str | None = None,
    log_topic: str = LOG_TOPIC,
    silence: str = "24 hours",
    trigger: dict | None = None,
    max_per_trigger: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Alerts on pairs of hosts that neither ``archive`` nor earlier messages know, below
    ``first_contacts``, and on hosts that fall silent, below ``silences``."""
    logs = _subscribe(spark, [log_topic], kafka_options, topics_path, max_per_trigger)
    trigger = trigger or DEFAULT_TRIGGER
    at = lambda root, name: f"{root.rstrip('/')}/{name}"
    return (
        alerts.first_contact_alerts(
            logs, archive, at(output_path, "first_contacts"), at(checkpoint, "first_contacts"), trigger, "first_contacts"
        ),
        alerts.silent_host_alerts(
            logs, at(output_path, "silences"), at(checkpoint, "silences"), trigger, silence, "silences"
        ),
    )
