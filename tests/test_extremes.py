"""Times at both ends of BIGINT, broken clocks and odd payloads; all rows are made up."""

import pytest
from hostgraph.functions.payloads import with_connection_payload
from hostgraph.operators.filters import filter_time_range
from hostgraph.operators.watch import watched_hours

LOW, HIGH = -(2**63), 2**63 - 1
NOW = 1_749_040_200_000
ROWS = [
    (LOW, "first", "hub"),
    (NOW, "a", "hub"),
    (NOW + 90_000_000, "b", "hub"),
    (NOW + 200_000_000, "c", "hub"),
    (NOW * 1000, "micro", "hub"),
    (HIGH, "last", "hub"),
    (HIGH, "other", "else"),
]
RANGES = [
    (LOW, HIGH),
    (LOW, LOW),
    (HIGH, HIGH),
    (LOW, NOW),
    (NOW, HIGH),
    (NOW + 1, NOW + 200_000_000),
    (NOW * 1000, NOW * 1000 + 1),
    (NOW * 1000 + 1, HIGH - 1),
    (HIGH, LOW),
]


def test_hours_that_cannot_be_expressed_are_left_out(spark):
    assert watched_hours(spark.createDataFrame([(None,), (3_600_000,)], "windowStart long")) == [3_600_000]


def test_payload_is_one_object(spark):
    good = '{"time": 1, "source": "a", "dest": "b"}'
    cases = {
        good: True,
        f"\n\t{good}\r\n ": True,
        good + good: False,
        f"{good},{good}": False,
        f"{good} junk }}": False,
        f"{good}],[{good}": False,
        f"[{good}]": False,
        "": False,
    }
    payloads = spark.createDataFrame([(v,) for v in cases], "value string")
    found = with_connection_payload(payloads).select("value", "p.valid").collect()
    assert {r.value: r.valid for r in found} == cases
