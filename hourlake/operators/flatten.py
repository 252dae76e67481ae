"""Explode parallel hourly arrays into rows, then type them.

A payload's arrays are zipped by position, so each output row is built from
one element of each array and nothing is copied per row. An absent variable
becomes an array of NULLs of the time array's length first, since zipping a
NULL array would lose the payload. Ragged payloads never reach this step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake import schemas
from hourlake.functions import payload_json, readings


def _zip_hourly(time: Column, arrays: dict[str, Column], element: str):
    n = F.size(time)
    nulls = F.array_repeat(F.lit(None).cast(element), n)
    zipped = [F.sequence(F.lit(1), n).alias("position"), time.alias("time_text")]
    zipped += [F.coalesce(arr, nulls).alias(v) for v, arr in arrays.items()]
    return F.inline(F.arrays_zip(*zipped))


def explode_values(accepted: DataFrame, variables: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per hour position of each accepted payload, elements as doubles
    (NULL where unreadable; NaN and infinities still present)."""
    arrays = {v: F.col("series")[v] for v in variables}
    return accepted.select(*keep, _zip_hourly(F.col("series.time"), arrays, "double"))


def _text_hourly(variables: Sequence[str]) -> Column:
    """Text-element arrays for every payload, parsed once through a generator."""
    doc = payload_json.parse_document(payload_json.with_quoted_numbers(F.col("body")), variables)
    hourly = F.try_element_at(doc, F.lit(1))["hourly"]
    return F.inline_outer(F.array(F.struct(hourly.alias("_text"))))


def flatten_hourly(accepted: DataFrame, variables: Sequence[str]) -> DataFrame:
    """The raw flattened rows: payload_id, position, city_name, time_text and
    one text column per requested variable, as written."""
    texts = accepted.select("payload_id", "city_name", _text_hourly(variables))
    arrays = {v: F.col("_text")[v] for v in variables}
    rows = texts.select("payload_id", "city_name", _zip_hourly(F.col("_text.time"), arrays, "string"))
    return rows.select("payload_id", "position", "city_name", "time_text", *variables)


def type_rows(flat: DataFrame, variables: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Timestamp, date and hour from the time text; finite measures; whole codes.

    ``flat`` holds one double per variable, as explode_values produces."""
    text = F.col("time_text")
    stamps = [
        readings.parse_local_time(text).alias("timestamp"),
        readings.local_date(text).alias("date"),
        readings.local_hour(text).alias("hour"),
    ]
    columns = schemas.MEASURE_COLUMNS + schemas.CODE_COLUMNS
    values = [(F.col(n) if n in variables else F.lit(None).cast("double")).alias(n) for n in columns]
    doubles = flat.select(*keep, *stamps, *values)
    finite = doubles.select(*keep, "timestamp", "date", "hour",
                            *[readings.finite(F.col(n)).alias(n) for n in columns])
    return finite.select(*keep, "timestamp", "date", "hour",
                         *[F.col(n) for n in schemas.MEASURE_COLUMNS],
                         *[readings.whole(F.col(n)).alias(n) for n in schemas.CODE_COLUMNS])
