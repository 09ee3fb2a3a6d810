"""Message-shaped outputs: ``topic, key, value`` rows with JSON payloads.

The same projections feed a Kafka sink (``write_messages`` with Kafka options)
or message-shaped Parquet files; payload field names follow the topics'
record schemas.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostgraph.schemas import (
    LOG_TOPIC,
    RANGE_REQUEST_TOPIC,
    RANGE_RESULT_TOPIC,
    REPORT_TOPIC,
)

def spool_record_messages(classified: DataFrame) -> DataFrame:
    """Good records of :func:`hostgraph.sources.spool.classify_lines` as messages:
    ``path, line_no, topic, key, value`` with a null key.  Bad lines are not
    published (they go to the quarantine)."""
    value = (
        F.when(F.col("topic") == LOG_TOPIC, F.to_json(F.struct("time", "source", "dest")))
        .when(F.col("topic") == RANGE_REQUEST_TOPIC, F.to_json(F.struct("initDatetime", "endDatetime", "hostname")))
        .otherwise(F.to_json(F.struct("hostname", "requestTime")))
    )
    return classified.where(F.col("reason").isNull()).select(
        "path", "line_no", "topic", F.lit(None).cast("string").alias("key"), value.alias("value")
    )


def with_result_message(results: DataFrame) -> DataFrame:
    """Adds each answered request's message: the key is the whole request, the
    value ``{"hostconnected": [...]}``."""
    return results.select(
        "*",
        F.lit(RANGE_RESULT_TOPIC).alias("topic"),
        F.to_json(F.struct("initDatetime", "endDatetime", "hostname")).alias("key"),
        F.to_json(F.struct("hostconnected")).alias("value"),
    )


def range_result_messages(results: DataFrame) -> DataFrame:
    """One result message per answered request: ``offset, topic, key, value``."""
    return with_result_message(results).select("offset", "topic", "key", "value")


def hourly_report_messages(reports: DataFrame) -> DataFrame:
    """One message per report row, keyed by ``(hostnameRequest, windowStart)``."""
    return reports.select(
        "windowStart",
        "hostnameRequest",
        F.lit(REPORT_TOPIC).alias("topic"),
        F.to_json(F.struct("hostnameRequest", "windowStart")).alias("key"),
        F.to_json(
            F.struct(
                "hostnameRequest", "hostConnected", "hostReceived", "hostWithMostConnections"
            )
        ).alias("value"),
    )


def write_messages(
    messages: DataFrame,
    path: str | None = None,
    kafka_options: dict[str, str] | None = None,
    mode: str = "append",
) -> None:
    """Write ``topic, key, value`` rows to Kafka (when ``kafka_options`` are
    given) or as message-shaped Parquet files partitioned by topic.  Files keep all
    other columns too; with ``partition``, ``offset`` and ``timestamp`` among them
    :func:`hostgraph.sources.messages.read_topic` reads the messages back whole."""
    if kafka_options is not None:
        messages.select("topic", "key", "value").write.format("kafka").options(
            **kafka_options
        ).save()
        return
    if path is None:
        raise ValueError("write_messages needs kafka_options or path")
    messages.write.mode(mode).partitionBy("topic").parquet(path)


def published(messages: DataFrame, path: str) -> DataFrame:
    """Write ``messages`` as files to the new folder ``path``; returns them read back."""
    write_messages(messages, path, mode="errorifexists")
    files = messages.sparkSession.read.schema(messages.schema).parquet(path)
    return files.select(*messages.columns)


def batch_sink(
    path: str | None, kafka_options: dict[str, str] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that publishes each micro-batch.

    With ``kafka_options`` the ``topic, key, value`` columns go to Kafka, where a
    replayed batch is delivered again.  Otherwise all columns go to files in
    ``<path>/batch_id=<n>``, which replace those of an earlier attempt.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if kafka_options is not None:
            write_messages(batch, kafka_options=kafka_options)
        else:
            batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write
