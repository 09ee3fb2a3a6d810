"""Long-running jobs on files dropped in the spool folders.

Every micro-batch holds whole files.  Their lines are numbered and classified once; good
records and bad lines are both taken from that result.  Whatever a batch writes replaces
what an earlier attempt at the same batch wrote, so together with the checkpoint no line is
lost or handled twice after a restart.  Input files stay in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostgraph.sources.sinks import batch_sink, spool_record_messages
from hostgraph.sources.spool import SpoolLayout, bad_lines, classify_lines, log_records, numbered


def _start(
    lines: DataFrame,
    layout: SpoolLayout | None,
    publish: Callable[[DataFrame, int], None],
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None,
    name: str | None,
) -> StreamingQuery:
    """Starts a query that gives each batch of classified lines to ``publish`` and sets bad
    ones aside."""
    set_aside = batch_sink(quarantine_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(numbered(batch), layout).persist()
        try:
            publish(classified, batch_id)
            set_aside(bad_lines(classified), batch_id)
        finally:
            classified.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.queryName(name) if name else writer
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.foreachBatch(handle).start()


def ingest_log_files_stream(
    lines: DataFrame,
    archive_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = "ingest_log_files",
    files_per_hour: int = 8,
) -> StreamingQuery:
    """Append good lines of log files to the archive, partitioned by ``date``.

    ``lines`` comes from :func:`hostgraph.sources.spool.read_lines` in streaming mode over
    the log folder.  Every row keeps its file ``path`` and ``line_no``; a file arriving
    hours late still lands each row in the hour of its own time.  Within its hour, each
    batch has a folder of its own (``batch_id``), with up to ``files_per_hour`` files.
    Bad lines go to the quarantine with their path, line number, text and reason.
    """

    def append(classified: DataFrame, batch_id: int) -> None:
        rows = log_records(classified).withColumn("batch_id", F.lit(batch_id).cast("long"))
        bucket = F.pmod(F.xxhash64("path", "line_no"), F.lit(files_per_hour))
        writer = rows.repartition("date", bucket).write.mode("overwrite")
        # Only folders of this batch are replaced.
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch_id").parquet(archive_path)

    return _start(lines, None, append, quarantine_path, checkpoint, trigger, name)


def publish_spool_stream(
    lines: DataFrame,
    layout: SpoolLayout,
    output_path: str | None,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = "publish_spool",
    output_kafka: dict[str, str] | None = None,
) -> StreamingQuery:
    """Publish each good line of the three spool folders as a message to its folder's topic.

    ``lines`` comes from :func:`hostgraph.sources.spool.read_lines` in streaming mode over
    all three folders.  Messages go to files, or with ``output_kafka`` to their topics,
    where a batch that is repeated after a failure is delivered again.
    """
    write = batch_sink(output_path, output_kafka)

    def publish(classified: DataFrame, batch_id: int) -> None:
        write(spool_record_messages(classified), batch_id)

    return _start(lines, layout, publish, quarantine_path, checkpoint, trigger, name)
