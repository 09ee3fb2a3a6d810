"""Input validation: hour text, spool lines and topic payloads."""

import json
import unicodedata

import pytest

from hostgraph.functions.hours import hour_start, hour_text
from hostgraph.operators.audit import host_name_variants
from hostgraph.sources import messages


def test_hour_text_edges_and_zone_independence(spark):
    times = [0, -1, 1704067200000, -62135596800000, 253402300799999, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([(t,) for t in times], "time long")
    expected = [
        "1970-01-01-00",
        "1969-12-31-23",
        "2024-01-01-00",
        "0001-01-01-00",
        "9999-12-31-23",
        None,
        None,
    ]
    for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = [r[0] for r in df.select(hour_text("time")).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == expected, zone
    starts = [r[0] for r in df.select(hour_start("time")).collect()]
    assert starts[:3] == [0, -3600000, 1704067200000]
    assert starts[-1] is None


def _lines(spark, folder, texts):
    rows = [(f"/spool/{folder}/in/f.txt", i + 1, t, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "path string, line_no int, line string, file_time timestamp"
    )


# Each line with whether it is a good connection line ('skip' for empty lines).
LOG_LINES = [
    ("host1 host2", False),
    ("2 a", False),
    ("3 a b c", False),
    ("4  a b", False),
    ("6 a b ", False),
    ("x a b", False),
    ("99999999999999999999 a b", False),
    ("7 a ", False),
    ("", "skip"),
    ('5 "a b" c', True),
    ("9 a b\r", True),
    ("9 a b\r\r", True),
    ("\r", "skip"),
    ("1\ta\tb", False),
    ("+8 a b", True),
    ("-8 a b", True),
    ("1.5 a b", False),
    ('10 "" b', False),
    ("time source dest", False),
    ("9223372036854775807 a b", True),
    ("9223372036854775808 a b", False),
]


PAYLOADS = [
    ('{"time":1,"source":"a","dest":"b"}', True),
    ('{"dest":"b", "extra":[1,{"x":null}], "source":"", "time":-5}', True),
    ('{"time":"1","source":"a","dest":"b"}', False),
    ('{"time":1.7e3,"source":"a","dest":"b"}', False),
    ('{"time":1.0,"source":"a","dest":"b"}', False),
    ('{"time":9223372036854775808,"source":"a","dest":"b"}', False),
    ('{"time":9223372036854775807,"source":"a","dest":"b"}', True),
    ('{"time":1,"source":null,"dest":"b"}', False),
    ('{"time":1,"source":"a"}', False),
    ('{"time":1,"source":2,"dest":"b"}', False),
    ('{"time":1,"source":"\\u00e9","dest":"b"}', True),
    ('{"time":1,"source":"a","dest":"b"', False),
    ("1 a b", False),
    (None, False),
    ("[1]", False),
    ('{"time":1,"source":"a","dest":"b"} x', False),
]


def test_payload_validation(spark):
    rows = [(0, i, None, None, v) for i, (v, _) in enumerate(PAYLOADS)]
    df = spark.createDataFrame(
        rows, "partition int, offset long, timestamp timestamp, key string, value string"
    )
    valid = {r["offset"] for r in messages.read_log_messages(df).collect()}
    bad = {r["offset"] for r in messages.quarantine_bad_messages(df).collect()}
    assert valid | bad == set(range(len(PAYLOADS))) and not valid & bad
    for i, (value, ok) in enumerate(PAYLOADS):
        assert (i in valid) == ok, value
    decoded = {r["offset"]: r["source"] for r in messages.read_log_messages(df).collect()}
    assert decoded[10] == "é"


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_payload_validation_matches_python_json(spark, data_root, dataset):
    df = spark.read.parquet(f"{data_root}/{dataset}/log_messages.parquet")

    def is_valid(value):
        if value is None:
            return False
        try:
            obj = json.loads(value)
        except ValueError:
            return False
        if not isinstance(obj, dict):
            return False
        t, s, d = obj.get("time"), obj.get("source"), obj.get("dest")
        return (
            type(t) is int
            and -(2**63) <= t < 2**63
            and isinstance(s, str)
            and isinstance(d, str)
        )

    expected = {(r["partition"], r["offset"]) for r in df.collect() if is_valid(r["value"])}
    got = {(r["partition"], r["offset"]) for r in messages.read_log_messages(df).collect()}
    assert got == expected


def test_host_name_variants_against_python(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/conn_archive.parquet")
    counts = {}
    for r in df.select("source", "dest").collect():
        for name in r:
            counts[name] = counts.get(name, 0) + 1
    groups = {}
    for name, n in counts.items():
        key = unicodedata.normalize("NFC", name).lower()
        groups.setdefault(key, []).append((name, n))
    expected = {
        k: (sorted(n for n, _ in v), sum(c for _, c in v)) for k, v in groups.items() if len(v) > 1
    }
    got = {
        r["folded"]: (list(r["variants"]), r["occurrences"])
        for r in host_name_variants(df).collect()
    }
    assert got == expected
