"""Classify every fetch by transport outcome and body shape.

Each payload gets exactly one status, the first that applies:

- its transport status when that is not ``ok``;
- ``invalid_json``: the body is not exactly one JSON value;
- ``missing_hourly``: the value is not an object, or ``hourly`` is absent,
  NULL or not an object;
- ``empty_series``: ``hourly.time`` is absent, NULL, not an array or empty;
- ``ragged``: a requested variable is an array whose length differs from time's;
- ``bad_time``: a time element is NULL or not a valid calendar time;
- ``ok`` otherwise.

A bad payload only ever affects itself. ``fetched`` tells whether a usable
response arrived (true from ``empty_series`` on), and ``hours`` is the length
of the time array, 0 when there is none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlake.functions import payload_json, readings

REPORT_COLUMNS = ("payload_id", "run_id", "city_name", "status", "fetched", "hours")
NOT_FETCHED_BODY_STATUSES = ("invalid_json", "missing_hourly")
BODY_STATUSES = ("invalid_json", "missing_hourly", "empty_series", "ragged", "bad_time")


def _parsed(body: Column, variables: Sequence[str]) -> Column:
    """Parse each body once, reading hourly numbers straight into doubles.

    The parse result feeds several checks. Emitting it through a one-row
    generator keeps it an attribute of its own: the optimizer cannot substitute
    the parse into each check or push a status filter below it, which would
    parse the same body once per reference.
    """
    doc = payload_json.parse_document(body, variables, T.DoubleType())

    def fields(d: Column) -> Column:
        value = F.try_element_at(d, F.lit(1))
        return F.struct(
            d.isNull().alias("doc_null"),
            payload_json.is_whole(d).alias("whole"),
            value.isNull().alias("value_null"),
            value["hourly"].alias("hourly"),
            payload_json.whole_offset(value["utc_offset_seconds"]).alias("utc_offset_seconds"),
        )

    return F.inline_outer(F.transform(F.array(doc), fields))


def _needs_text(variables: Sequence[str]) -> Column:
    """True when the number parse cannot stand alone: some variable array is
    NULL (absent, not an array, or holding text, JSON null or another non-number)
    or holds a NULL element. Those payloads are re-read with text elements."""
    hourly = F.col("hourly")
    out = F.lit(False)
    for v in variables:
        arr = hourly[v]
        out = out | arr.isNull() | F.exists(arr, lambda x: x.isNull())
    return hourly.isNotNull() & out


def _text_parsed(body: Column, needs_text: Column, variables: Sequence[str]) -> Column:
    """The text-element parse, evaluated only for payloads that need it."""
    doc = payload_json.parse_document(body, variables)
    hourly = F.when(needs_text, F.try_element_at(doc, F.lit(1))["hourly"])
    return F.inline_outer(F.array(F.struct(hourly.alias("hourly_text"))))


def _status(variables: Sequence[str]) -> Column:
    hourly = F.col("hourly")
    text = F.col("hourly_text")
    time = hourly["time"]
    n = F.size(time)
    ragged = F.lit(False)
    for v in variables:
        if v == "time":
            continue
        arr = F.coalesce(text[v].cast("array<string>"), hourly[v].cast("array<string>"))
        ragged = ragged | F.coalesce(arr.isNotNull() & (F.size(arr) != n), F.lit(False))
    bad_time = F.exists(time, lambda t: ~readings.is_valid_time(t))
    return (
        F.when(F.col("transport_status") != F.lit("ok"), F.col("transport_status"))
        .when(F.col("doc_null") & ~payload_json.is_single_json_value(F.col("body")),
              F.lit("invalid_json"))
        .when(~F.col("doc_null") & ~F.col("whole"), F.lit("invalid_json"))
        .when(F.col("unknown_numbers"), F.lit("invalid_json"))
        .when(F.col("doc_null") | F.col("value_null") | hourly.isNull(), F.lit("missing_hourly"))
        .when(time.isNull() | (n == 0), F.lit("empty_series"))
        .when(ragged, F.lit("ragged"))
        .when(bad_time, F.lit("bad_time"))
        .otherwise(F.lit("ok"))
    )


def decode(payloads: DataFrame, variables: Sequence[str]) -> DataFrame:
    """All payload columns, with the transport's status as ``transport_status``, plus ``status``,
    ``fetched``, ``hours``, ``utc_offset_seconds`` and, for accepted payloads, ``series``: the
    time texts and each variable's elements as doubles (NULL where unreadable, NaN and
    infinities kept for the caller to drop)."""
    cols = [c for c in payloads.columns if c != "status"]
    parsed = payloads.select(*cols, F.col("status").alias("transport_status"),
                             payload_json.has_unknown_numbers(F.col("body")).alias("unknown_numbers"),
                             _parsed(F.col("body"), variables))
    parsed = parsed.select("*", _text_parsed(F.col("body"), _needs_text(variables), variables))
    time = F.col("hourly")["time"]
    hours = F.when(time.isNotNull() & F.col("whole") & ~F.col("unknown_numbers"), F.size(time)).otherwise(F.lit(0)).cast("long")
    judged = parsed.select("*", _status(variables).alias("status"), hours.alias("hours"))
    fetched = ((F.col("transport_status") == F.lit("ok"))
               & ~F.col("status").isin(*NOT_FETCHED_BODY_STATUSES))
    series = F.struct(time.alias("time"), *[c.alias(v) for v, c in _typed_arrays(variables).items()])
    return judged.select(*cols, "transport_status", "status", "hours", fetched.alias("fetched"), "utc_offset_seconds",
                         F.when(F.col("status") == F.lit("ok"), series).alias("series"))


def _typed_arrays(variables: Sequence[str]) -> dict[str, Column]:
    """Per variable, its elements as doubles: straight from the number parse, or read
    from text for payloads that needed the text parse."""
    out = {}
    for v in variables:
        from_text = F.transform(F.col("hourly_text")[v], lambda x: readings.decimal_value(x))
        out[v] = F.when(F.col("hourly_text").isNotNull(), from_text).otherwise(F.col("hourly")[v])
    return out


def decode_payloads(payloads: DataFrame, variables: Sequence[str]) -> DataFrame:
    """The classification report: one row per payload of the input."""
    return decode(payloads, variables).select(*REPORT_COLUMNS)


def accepted(decoded: DataFrame) -> DataFrame:
    """Payloads whose hourly arrays can be flattened."""
    return decoded.filter(F.col("status") == F.lit("ok"))


def rejects(decoded: DataFrame) -> DataFrame:
    """Quarantine rows: every payload the hourly table skips, with the reason."""
    return decoded.filter(F.col("status") != F.lit("ok")).select(
        "payload_id", "run_id", "city_name", F.col("status").alias("reason"), "http_status", "body")
