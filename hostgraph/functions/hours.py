"""Hour arithmetic on epoch milliseconds, independent of the session time zone.

All expressions use exact integer arithmetic on BIGINT columns.  Values whose
result cannot be represented (hour starts below the smallest BIGINT, days
outside the DATE range) become NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostgraph.schemas import DAY_MS, HOUR_MS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: str | Column, divisor: int) -> Column:
    """Exact BIGINT division rounding towards negative infinity."""
    c = _col(c)
    d = F.lit(divisor)
    truncated = F.call_function("div", c, d)
    return truncated - F.when((c % d) < 0, F.lit(1)).otherwise(F.lit(0)).cast("long")


def hour_start(c: str | Column) -> Column:
    """``floor(t / 3600000) * 3600000``: start of the epoch-aligned hour of ``t``."""
    c = _col(c)
    return F.try_subtract(c, F.pmod(c, F.lit(HOUR_MS)))


def hour_text(c: str | Column) -> Column:
    """UTC calendar hour of epoch millis ``t`` as ``yyyy-MM-dd-HH``.

    Text order equals time order for years 1 to 9999, the archive's partition
    format.  Built from day numbers so that it never consults the session zone.
    """
    c = _col(c)
    day = floor_div(c, DAY_MS).try_cast("int")
    hour_of_day = F.call_function("div", F.pmod(c, F.lit(DAY_MS)), F.lit(HOUR_MS))
    return F.concat(
        F.date_from_unix_date(day).cast("string"),
        F.lit("-"),
        F.lpad(hour_of_day.cast("string"), 2, "0"),
    )


def epoch_millis(ts: str | Column) -> Column:
    """A TIMESTAMP as epoch milliseconds, sub-millisecond digits truncated (floored)."""
    return floor_div(F.unix_micros(_col(ts)), 1000)


def hour_window(c: str | Column) -> Column:
    """The half-open hour ``[start, start + 1h)`` of epoch millis as a struct of instants."""
    start = hour_start(_col(c))
    return F.struct(
        F.timestamp_millis(start).alias("start"),
        F.timestamp_millis(start + F.lit(HOUR_MS)).alias("end"),
    )


def as_instants(df: DataFrame) -> DataFrame:
    """Turn every ``TIMESTAMP_NTZ`` column into a ``TIMESTAMP`` instant, reading
    the stored wall clock as UTC whatever the session zone.

    Files written without a zone marker hold UTC instants as naive
    timestamps; this makes them comparable with Spark's own instants.
    """
    out = df
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            micros = F.expr(
                "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', "
                f"`{field.name}`)"
            )
            out = out.withColumn(field.name, F.timestamp_micros(micros))
    return out
