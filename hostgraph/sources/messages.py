"""The connection-log topic and the request topics, as message rows.

Messages have the shape of Spark's Kafka source rows (``partition, offset,
timestamp, key, value``).  :func:`read_topic` subscribes to a Kafka topic when
Kafka options are given, or reads message-shaped Parquet files (a file-based
stand-in for a topic, e.g. a mirror of it) from a folder; both work in batch
and streaming mode.  Everything downstream only sees DataFrames of that shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostgraph.functions.hours import as_instants, epoch_millis
from hostgraph.functions.payloads import with_connection_payload, with_request_payload
from hostgraph.schemas import MESSAGE_FILE, RANGE_REQUEST_TOPIC


def read_topic(
    spark: SparkSession,
    topics: str | None = None,
    kafka_options: dict[str, str] | None = None,
    path: str | None = None,
    streaming: bool = False,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one or more topics (comma-separated) from the earliest offset.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers``) the Kafka
    source is used and ``key``/``value`` are cast to strings.  With ``path``
    message-shaped Parquet files are read instead; in streaming mode they are
    taken in file order, ``max_per_trigger`` files per micro-batch.  Rows are
    ``partition, offset, timestamp, key, value, topic``; subscribing to several
    topics through one source keeps their common arrival order.
    """
    if kafka_options is not None:
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").options(**kafka_options)
        reader = reader.option("subscribe", topics).option("startingOffsets", "earliest")
        if streaming and max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load().select(
            "partition",
            "offset",
            "timestamp",
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "topic",
        )
    if path is None:
        raise ValueError("read_topic needs kafka_options or path")
    if streaming:
        reader = spark.readStream.schema(MESSAGE_FILE)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        rows = reader.parquet(path)
    else:
        rows = spark.read.schema(MESSAGE_FILE).parquet(path)
    if topics is not None:
        wanted = [t.strip() for t in topics.split(",")]
        rows = rows.where(F.col("topic").isin(wanted) | F.col("topic").isNull())
    return rows


def parse_log_messages(messages: DataFrame) -> DataFrame:
    """Messages with their payload checked: adds ``valid, reason, time, source, dest``."""
    return with_connection_payload(as_instants(messages), "value", "p").select(
        *[c for c in messages.columns],
        F.col("p.valid").alias("valid"),
        F.col("p.reason").alias("reason"),
        F.col("p.time").alias("time"),
        F.col("p.source").alias("source"),
        F.col("p.dest").alias("dest"),
    )


def good_messages(parsed: DataFrame) -> DataFrame:
    """The valid ones of :func:`parse_log_messages`:
    ``partition, offset, timestamp, time, source, dest``."""
    return parsed.where(F.col("valid")).select("partition", "offset", "timestamp", "time", "source", "dest")


def bad_messages(parsed: DataFrame) -> DataFrame:
    """The invalid ones of :func:`parse_log_messages`, tombstones included:
    ``partition, offset, timestamp, value, reason``."""
    return parsed.where(~F.col("valid")).select("partition", "offset", "timestamp", "value", "reason")


def read_log_messages(messages: DataFrame) -> DataFrame:
    """Valid connection messages: ``partition, offset, timestamp, time, source, dest``.

    Redeliveries are kept (each is its own message); names are decoded from
    JSON and otherwise untouched.
    """
    return good_messages(parse_log_messages(messages))


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Invalid messages, tombstones included: ``partition, offset, timestamp, value, reason``.

    Together with :func:`read_log_messages` this holds every message once.
    """
    return bad_messages(parse_log_messages(messages))


def read_watch_messages(messages: DataFrame) -> DataFrame:
    """Typed watch requests from their topic: ``offset, timestamp, requestTime,
    hostname`` (payload ``{"hostname": ..., "requestTime": ...}``).

    A request without a time is for the hour in which it arrived.  Payloads without
    a hostname, or with a time that is no number, are left out."""
    p = F.from_json(F.col("value"), "hostname STRING, requestTime BIGINT")
    untimed = F.get_json_object("value", "$.requestTime").isNull()
    return (
        as_instants(messages)
        .select("offset", "timestamp", p.alias("p"), untimed.alias("untimed"))
        .select(
            "offset",
            "timestamp",
            F.when(F.col("untimed"), epoch_millis("timestamp")).otherwise(F.col("p.requestTime")).alias("requestTime"),
            "p.hostname",
        )
        .where("hostname is not null and requestTime is not null")
    )


def parse_request_messages(messages: DataFrame) -> DataFrame:
    """Messages of the two request topics with their payload checked: adds ``valid, reason,
    initDatetime, endDatetime, hostname``.

    Valid ones are typed requests; the others can be set aside with a reason, so that none
    stops a service or vanishes."""
    ranged = F.col("topic") == RANGE_REQUEST_TOPIC
    return with_request_payload(as_instants(messages), ranged).select(*messages.columns, "p.*")


def read_range_request_messages(messages: DataFrame) -> DataFrame:
    """Typed range requests from their topic: ``offset, timestamp,
    initDatetime, endDatetime, hostname``; invalid payloads are left out, see
    :func:`parse_request_messages`."""
    parsed = parse_request_messages(messages.withColumn("topic", F.lit(RANGE_REQUEST_TOPIC)))
    return parsed.where("valid").select("offset", "timestamp", "initDatetime", "endDatetime", "hostname")
