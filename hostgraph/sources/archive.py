"""The hourly Parquet archive of connections.

Layout: Parquet files partitioned by ``date`` (the UTC hour of each row's own
``time`` as ``yyyy-MM-dd-HH``) with columns ``time, source, dest``.  Readers
always pass the fixed schema, so nothing is inferred and a filter on ``date``
becomes partition pruning (or row-group skipping when the archive is a single
file that carries ``date`` as a column, grouped by hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostgraph.functions.hours import hour_text
from hostgraph.schemas import ARCHIVE_DDL


def scan_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive at ``path`` with the fixed schema.

    Every call lists the files again, so files appended after an earlier read
    are seen by the next one.  Repeated rows are kept as stored.
    """
    return spark.read.schema(ARCHIVE_DDL).parquet(path).select("time", "source", "dest", "date")


def with_date(connections: DataFrame) -> DataFrame:
    """Add the archive partition column ``date`` derived from ``time``."""
    return connections.withColumn("date", hour_text("time"))


def write_archive(
    connections: DataFrame,
    path: str,
    max_records_per_file: int = 5_000_000,
    mode: str = "append",
    extra: tuple[str, ...] = (),
) -> None:
    """Append ``connections`` (time, source, dest[, date]) to the archive at ``path``,
    with the ``extra`` columns that tell where rows came from.

    The ``rebalance`` hint shuffles rows by hour and lets adaptive execution
    merge small hours and split a busy one across several tasks, so each hour
    gets a few large files per write rather than one small file per input
    task or one giant task for the hottest hour.  ``max_records_per_file``
    caps file size.  No row is dropped or deduplicated: the archive is
    append-only and keeps old rows in their own hour.
    """
    if "date" not in connections.columns:
        connections = with_date(connections)
    rows = connections.select("time", "source", "dest", *extra, "date").hint("rebalance", "date")
    (
        rows.write.mode(mode)
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("date")
        .parquet(path)
    )


def archive_hour_span(archive: DataFrame) -> DataFrame:
    """Inventory by hour partition: ``date, row_count, min_time, max_time``.

    Reads only ``date`` and ``time``; partial aggregation happens before the
    shuffle, so the shuffle carries one row per hour and map task.
    """
    return archive.groupBy("date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
    )


def compact_archive(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    max_records_per_file: int = 5_000_000,
) -> DataFrame:
    """Rewrite every hour of the archive at ``source_path`` into a few larger files.

    The compacted copy is written to ``target_path`` (which must not exist yet),
    never in place: readers of the old archive keep seeing all of its files
    and readers of the new one see only complete hours, so no hour is ever
    visible twice or missing.  Pointing readers at the new location is a
    single switch made by the caller once this returns.  Returns the new
    archive, read back.
    """
    rows = scan_archive(spark, source_path)
    write_archive(rows, target_path, max_records_per_file, mode="errorifexists")
    return scan_archive(spark, target_path)


def rebuild_archive(spark: SparkSession, sources: list[DataFrame], target_path: str) -> DataFrame:
    """A new archive at ``target_path`` that stores every connection of ``sources`` once.

    Two connections are the same when ``time, source, dest`` are equal; names are compared
    exactly.  The archive in use may be among the sources and is only read: as with
    :func:`compact_archive`, readers switch over once this returns.  Rebuilding the new
    archive from the same sources changes nothing.
    """
    columns = ["time", "source", "dest"]
    connections = sources[0].select(*columns)
    for source in sources[1:]:
        connections = connections.unionByName(source.select(*columns))
    write_archive(connections.distinct(), target_path, mode="errorifexists")
    return scan_archive(spark, target_path)
