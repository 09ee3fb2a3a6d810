"""Fixed schemas, topic names and constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
# Epoch millis of 0001-01-01 00:00 and 9999-12-31 23:59:59.999 UTC: the instants
# that have a four-digit hour text and can be turned into timestamps.
MIN_CALENDAR_MS = -62135596800000
MAX_CALENDAR_MS = 253402300799999

# Late rows are accepted until stream time passes window end plus this grace.
GRACE_MS = 300_000

# Busiest-host placeholder used when an hour has no traffic.
NO_COUNT_HOSTNAME = "noHostnameCount"

# Topic names of the message bus, as the producers and consumers agree on them.
LOG_TOPIC = "input-log-avro"
RANGE_REQUEST_TOPIC = "hostname-connections-by-time"
RANGE_RESULT_TOPIC = "hostname-connections-by-time-result"
WATCH_TOPIC = "hostname-aggregations-by-hour"
REPORT_TOPIC = "hostname-aggregations-by-hour-result"

CONNECTION = T.StructType(
    [
        T.StructField("time", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("dest", T.StringType()),
    ]
)

# The archive: connections plus the UTC hour partition ``yyyy-MM-dd-HH``.
ARCHIVE = T.StructType(CONNECTION.fields + [T.StructField("date", T.StringType())])
ARCHIVE_DDL = "time BIGINT, source STRING, dest STRING, date STRING"

# Rows of a message topic, shaped like Spark's Kafka source.
MESSAGE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Message rows as mirrored to Parquet files: the Kafka columns plus the topic.
MESSAGE_FILE = T.StructType(MESSAGE.fields + [T.StructField("topic", T.StringType())])

# A spool line: one line of a text file dropped in an input folder.
SPOOL_LINE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("file_time", T.TimestampType()),
    ]
)

RANGE_REQUEST = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("initDatetime", T.LongType()),
        T.StructField("endDatetime", T.LongType()),
        T.StructField("hostname", T.StringType()),
    ]
)

WATCH_REQUEST = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("requestTime", T.LongType()),
        T.StructField("hostname", T.StringType()),
    ]
)

HOST_COUNT = T.StructType(
    [T.StructField("hostname", T.StringType()), T.StructField("count", T.LongType())]
)

HOURLY_REPORT = T.StructType(
    [
        T.StructField("windowStart", T.LongType()),
        T.StructField("hostnameRequest", T.StringType()),
        T.StructField("hostConnected", T.ArrayType(T.StringType(), False)),
        T.StructField("hostReceived", T.ArrayType(T.StringType(), False)),
        T.StructField("hostWithMostConnections", HOST_COUNT),
    ]
)
