"""Round trips through real files: spool folders, the archive, message files."""

import json
import os
from hostgraph.sources.archive import archive_hour_span, compact_archive, scan_archive, write_archive
from hostgraph.sources.messages import read_log_messages

T = 1704067200000
H = 3600000


def test_archive_write_scan_span_and_compaction(spark, scratch_dir):
    rows = [(T + i * 1000, f"s{i % 3}", "d", None) for i in range(10)]
    rows += [(T + H, "s0", "d", None), (T + H, "s0", "d", None), (5, "old", "clock", None)]
    df = spark.createDataFrame(rows, "time long, source string, dest string, date string").drop("date")
    path = os.path.join(scratch_dir, "archive")
    write_archive(df, path)
    write_archive(df.limit(2), path)
    archive = scan_archive(spark, path)
    assert archive.count() == len(rows) + 2
    span = {r["date"]: (r["row_count"], r["min_time"], r["max_time"]) for r in archive_hour_span(archive).collect()}
    assert span["2024-01-01-00"][0] == 12 and span["2024-01-01-01"] == (2, T + H, T + H)
    assert span["1970-01-01-00"] == (1, 5, 5)
    compacted = compact_archive(spark, path, os.path.join(scratch_dir, "compacted"))
    before = sorted(tuple(r) for r in archive.collect())
    assert sorted(tuple(r) for r in compacted.collect()) == before
