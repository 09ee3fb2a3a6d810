"""Strict validation of connection payloads carried as JSON text.

A payload is valid when it is one JSON object whose ``time`` is a JSON integer
(no fraction, exponent or quotes) within BIGINT range and whose ``source`` and
``dest`` are JSON strings (empty allowed, null not).  Other fields are ignored.

The check runs in the JVM: the text is parsed once into a VARIANT and the
type of each field is read from it, so no Python touches the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostgraph.functions.once import evaluated_once

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _field_type(v: Column, name: str) -> Column:
    # A missing field is SQL NULL, a JSON null is VOID; both count as absent.
    return F.coalesce(F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant")), F.lit("VOID"))


def _with_only_value(df: DataFrame, value: str) -> DataFrame:
    """Adds ``_v``, the JSON text as a VARIANT; null if it is malformed or anything follows the value.

    The parser stops after the first value.  So the text is parsed as the first of two
    array elements, and the second, a hash of the text, must follow it directly.  The pair is
    a column of its own, as an expression used twice would be parsed twice.
    """
    mark = F.xxhash64(value)
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit(","), mark.cast("string"), F.lit("]")))
    only = F.when(F.try_variant_get("_pair", "$[1]", "bigint") == mark, F.variant_get("_pair", "$[0]", "variant"))
    return df.withColumn("_pair", pair).select(*df.columns, only.alias("_v"))


def with_connection_payload(df: DataFrame, value: str = "value", alias: str = "p") -> DataFrame:
    """Add ``alias`` = ``struct(valid, reason, time, source, dest)`` read from ``value``.

    ``reason`` is NULL for valid payloads and a short text otherwise.

    The JSON text is parsed into a VARIANT once, the field types and values
    are read from it once each, and only then is the reason derived, so no
    parse or type probe is repeated per row.
    """
    parsed = _with_only_value(df, value)
    probed = parsed.select(
        "*",
        _field_type(F.col("_v"), "time").alias("_tt"),
        _field_type(F.col("_v"), "source").alias("_st"),
        _field_type(F.col("_v"), "dest").alias("_dt"),
        F.try_variant_get(F.col("_v"), "$.time", "bigint").alias("_time"),
        F.try_variant_get(F.col("_v"), "$.source", "string").alias("_source"),
        F.try_variant_get(F.col("_v"), "$.dest", "string").alias("_dest"),
        F.col("_v").isNull().alias("_unparsed"),
    )
    reason = _reason(F.col(value), F.col("_unparsed"), F.col("_tt"), F.col("_st"), F.col("_dt"))
    checked = F.struct(
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.col("_time").alias("time"),
        F.col("_source").alias("source"),
        F.col("_dest").alias("dest"),
    )
    # A later filter on ``valid`` must not re-run the parse and probes.
    return evaluated_once(probed, df.columns, {alias: checked})


def _reason(value: Column, unparsed: Column, time_t: Column, source_t: Column, dest_t: Column) -> Column:
    return (
        F.when(value.isNull(), F.lit("null payload"))
        .when(
            unparsed | ~value.rlike(r"^[ \t\r\n]*\{"),
            F.lit("not a single JSON object"),
        )
        .when(time_t == "VOID", F.lit("time missing or null"))
        .when(~time_t.isin(_INTEGER_TYPES), F.concat(F.lit("time is "), time_t))
        .when(source_t == "VOID", F.lit("source missing or null"))
        .when(source_t != "STRING", F.concat(F.lit("source is "), source_t))
        .when(dest_t == "VOID", F.lit("dest missing or null"))
        .when(dest_t != "STRING", F.concat(F.lit("dest is "), dest_t))
    )


def with_request_payload(df: DataFrame, ranged: Column, value: str = "value", alias: str = "p") -> DataFrame:
    """Add ``alias`` = ``struct(valid, reason, initDatetime, endDatetime, hostname)``.

    A request is one JSON object whose ``hostname`` is a string (empty allowed) and, where
    ``ranged`` is true, whose ``initDatetime`` and ``endDatetime`` are integers within BIGINT
    range.  Other fields are ignored, and reversed ranges are valid.
    """
    v = F.col("_v")
    parsed = _with_only_value(df, value).withColumn("_ranged", ranged)
    probed = parsed.select("*", *(_field_type(v, n).alias(f"_{n}") for n in ("initDatetime", "endDatetime", "hostname")))
    is_object = F.col(value).rlike(r"^[ \t\r\n]*\{")
    reason = (
        F.when(F.col(value).isNull(), F.lit("null payload"))
        .when(v.isNull() | ~is_object, F.lit("not a single JSON object"))
        .when(F.col("_hostname") != "STRING", F.lit("hostname is no text"))
    )
    for name in ("initDatetime", "endDatetime"):
        reason = reason.when(F.col("_ranged") & ~F.col(f"_{name}").isin(_INTEGER_TYPES), F.lit(f"{name} is no integer"))
    checked = F.struct(
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        *(F.when(F.col("_ranged"), F.try_variant_get(v, f"$.{n}", "bigint")).alias(n) for n in ("initDatetime", "endDatetime")),
        F.try_variant_get(v, "$.hostname", "string").alias("hostname"),
    )
    return evaluated_once(probed, df.columns, {alias: checked})
