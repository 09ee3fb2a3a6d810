"""What jobs write beside the rows that they return: messages and error folders."""

import glob
import json
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hostgraph import jobs
from hostgraph.sources.archive import compact_archive, write_archive
from hostgraph.sources.messages import read_watch_messages
from hostgraph.sources.sinks import batch_sink

T = 1704067200000
LOGS, RANGES, WATCHES = (f"/spool/{d}/in/" for d in ("logs", "hostnameByTime", "hostnameAggByHour"))


@pytest.fixture()
def tables(spark, scratch_dir):
    """Made-up spool lines, two of them bad in each folder, and an archive of two rows."""
    lines = [
        (LOGS + "a.txt", 1, f"{T} ant bee"),
        (LOGS + "a.txt", 2, "broken"),
        (LOGS + "a.txt", 3, "x y z"),
        (RANGES + "r.txt", 1, f"{T} {T + 5} bee"),
        (RANGES + "r.txt", 2, "1 2"),
        (RANGES + "r.txt", 3, "1 b c"),
        (WATCHES + "w.txt", 1, "bee"),
        (WATCHES + "w.txt", 2, "two names"),
        (WATCHES + "w.txt", 3, '""'),
    ]
    spark.createDataFrame(lines, "path string, line_no int, line string").withColumn(
        "file_time", F.timestamp_millis(F.lit(T + 7))
    ).write.parquet(f"{scratch_dir}/spool_lines.parquet")
    spark.createDataFrame(
        [(T, "ant", "bee", "2024-01-01-00"), (T + 6, "cat", "bee", "2024-01-01-00")],
        "time long, source string, dest string, date string",
    ).write.parquet(f"{scratch_dir}/conn_archive.parquet")
    return scratch_dir


def written(spark, root, label):
    (folder,) = glob.glob(f"{root}/{label}-*")
    return spark.read.parquet(folder)


@pytest.mark.parametrize(
    "job, folders",
    [
        (jobs.quarantine_bad_lines, {LOGS, RANGES, WATCHES}),
        (jobs.publish_spool_records, {LOGS, RANGES, WATCHES}),
        (jobs.hourly_report_from_files, {LOGS, WATCHES}),
        (jobs.ingest_range_request_files, {RANGES}),
        (jobs.ingest_watch_request_files, {WATCHES}),
        (jobs.answer_range_request_files, {RANGES}),
    ],
)
def test_bad_lines_of_the_job_s_folders_are_set_aside_once(spark, tables, job, folders):
    out = f"{tables}/out"
    job(spark, tables, output_root=out)
    bad = [(os.path.dirname(r.path) + "/", r.line_no) for r in written(spark, out, "bad-lines").collect()]
    assert sorted(bad) == sorted((f, n) for f in folders for n in (2, 3))


def test_answers_to_request_files_are_published_by_request(spark, tables):
    out = f"{tables}/out"
    (answer,) = jobs.answer_range_request_files(spark, tables, output_root=out).collect()
    (message,) = written(spark, out, "range-results").collect()
    assert (answer.line_no, answer.hostconnected) == (1, ["ant"])
    assert json.loads(message.key) == {"initDatetime": T, "endDatetime": T + 5, "hostname": "bee"}
    assert json.loads(message.value) == {"hostconnected": ["ant"]}


def test_spool_records_are_published_to_three_topics(spark, tables):
    out = f"{tables}/out"
    returned = jobs.publish_spool_records(spark, tables, output_root=out)
    files = written(spark, out, "spool-records").select(*returned.columns)
    assert sorted(map(tuple, returned.collect()), key=str) == sorted(map(tuple, files.collect()), key=str)
    assert returned.select("topic").distinct().count() == returned.count() == 3


def test_nothing_bad_leaves_an_empty_quarantine(spark, scratch_dir):
    spark.createDataFrame([], "path string, line_no int, line string, file_time timestamp").write.parquet(
        f"{scratch_dir}/spool_lines.parquet"
    )
    bad = jobs.quarantine_bad_lines(spark, scratch_dir)
    assert bad.columns == ["path", "line_no", "line", "reason"] and bad.collect() == []
    assert jobs.publish_spool_records(spark, scratch_dir).collect() == []


def test_invalid_messages_are_set_aside(spark, scratch_dir):
    good, bad = f'{{"time": {T}, "source": "a", "dest": "b"}}', "{}"
    spark.createDataFrame(
        [(0, 1, None, good), (0, 2, None, bad), (0, 3, None, None)],
        "partition int, offset long, key string, value string",
    ).withColumn("timestamp", F.timestamp_millis(F.lit(T))).write.parquet(f"{scratch_dir}/log_messages.parquet")
    out = f"{scratch_dir}/out"
    assert [r.offset for r in jobs.read_log_messages(spark, scratch_dir, output_root=out).collect()] == [1]
    assert sorted(r.offset for r in written(spark, out, "bad-messages").collect()) == [2, 3]


def test_watch_requests_without_a_time_are_for_their_arrival(spark):
    values = ['{"hostname": "a"}', '{"hostname": "b", "requestTime": 5}', '{"hostname": "c", "requestTime": "soon"}', "{}"]
    messages = spark.createDataFrame(list(enumerate(values)), "offset long, value string").withColumn(
        "timestamp", F.timestamp_millis(F.lit(T))
    )
    found = {(r.hostname, r.requestTime) for r in read_watch_messages(messages).collect()}
    assert found == {("a", T), ("b", 5)}


def test_a_repeated_batch_replaces_its_files(spark, scratch_dir):
    publish = batch_sink(scratch_dir)
    for _ in range(2):
        publish(spark.createDataFrame([("t", "k", "v")], "topic string, key string, value string"), 4)
    assert spark.read.parquet(scratch_dir).collect() == [("t", "k", "v", 4)]


def test_compaction_refuses_a_target_that_exists(spark, scratch_dir):
    source, target = f"{scratch_dir}/archive", f"{scratch_dir}/compacted"
    write_archive(spark.createDataFrame([(T, "a", "b")], "time long, source string, dest string"), source)
    assert compact_archive(spark, source, target).count() == 1
    with pytest.raises(AnalysisException):
        compact_archive(spark, source, target)
    assert spark.read.parquet(target).count() == 1
