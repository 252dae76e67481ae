"""The typed hourly table: one row per hour of every accepted payload.

Readings are located first: a payload contributes only when its city_name
equals a configured location exactly, which supplies the coordinates. The join
runs at payload level, before the explode, so it moves one row per payload; a
small location table is broadcast by the planner's size check, a large one is
shuffle-joined with runtime skew splitting.

The daily deviation needs each (location, date)'s mean temperature. It is an
aggregate joined back, not a window: the aggregate combines map-side, so a
location holding a large share of all rows never lands whole in one task, and
the joined-back side is one row per location-day. A table that is written by date
moves its rows anyway; there, whole location-days go to one task, which needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlake import schemas
from hourlake.functions import numbers, readings
from hourlake.operators.decode import accepted
from hourlake.operators.flatten import explode_values, type_rows

LOCATION_COLUMNS = ("city_name", "latitude", "longitude")
LINEAGE_COLUMNS = ("payload_id", "run_id", "requested_at", "received_at", "landed_at")


def located(decoded: DataFrame, locations: DataFrame) -> DataFrame:
    """Accepted payloads whose city_name matches a configured location exactly."""
    return accepted(decoded).join(locations.select(*LOCATION_COLUMNS), "city_name", "inner")


def hourly_readings(decoded: DataFrame, locations: DataFrame, variables: Sequence[str], more: Sequence[str] = ()) -> DataFrame:
    """Typed rows before derived columns, each tied to its payload and position, with ``more`` of the payload's columns."""
    keep = [*LOCATION_COLUMNS, *LINEAGE_COLUMNS, *more]
    flat = explode_values(located(decoded, locations), variables, keep)
    return type_rows(flat, variables, [*keep, "position"])


def with_heat_and_severity(rows: DataFrame) -> DataFrame:
    return rows.withColumns({
        "heat_index": readings.heat_index(F.col("temperature_2m"), F.col("relative_humidity_2m")),
        "is_severe_weather": readings.severe_flag(F.col("weather_code")),
    })


def daily_temperature_totals(rows: DataFrame) -> DataFrame:
    """Per (city_name, date): exact sum of temperatures in millionths and their count."""
    return rows.groupBy("city_name", "date").agg(
        *numbers.total_aggregates("temperature_2m", "t"))


def with_daily_deviation(rows: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Add temp_deviation_from_daily_mean: the temperature minus the mean of
    the non-NULL temperatures of the same location and date, rounded half to
    even to two places."""
    if totals is None:
        totals = daily_temperature_totals(rows)
    # Hashing the totals, one row per location-day, spares every task a sort of its hourly rows.
    joined = rows.join(totals.hint("shuffle_hash"), ["city_name", "date"], "left")
    out = numbers.with_deviation(joined, "temp_deviation_from_daily_mean", "temperature_2m", "t")
    return out.drop("_t_sum", "_t_n", "_t_wide", "_t_double")


def deviation_by_date(rows: DataFrame, tasks: int, dates: int) -> DataFrame:
    """with_daily_deviation for a table that is then written by date: rows move once, for both.

    Each task gets whole location-days of few dates, so it writes few files. A date's locations
    are dealt in shares, as many as ``tasks`` and the number of ``dates`` ask for.
    """
    shares = -(-4 * tasks // max(1, dates))
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64("city_name"), F.lit(shares))).repartition(tasks, "date", "_share")
    day = Window.partitionBy("date", "_share", "city_name")
    out = numbers.with_deviation(dealt.select("*", *numbers.total_aggregates("temperature_2m", "t", day)),
                                 "temp_deviation_from_daily_mean", "temperature_2m", "t")
    return out.drop("_share", "_t_sum", "_t_n", "_t_wide", "_t_double")


def run_instant(at: datetime | None = None) -> Column:
    """One instant for every row of a run, captured once on the driver so that
    recomputing a partition never changes it."""
    at = at or datetime.now(timezone.utc)
    return F.lit(at).cast("timestamp")


def conform(df: DataFrame, names: Sequence[str] = schemas.HOURLY_TABLE_NAMES) -> DataFrame:
    """Bind the declared columns, in stored order, with their declared types."""
    types = {f.name: f.dataType for f in schemas.HOURLY_TABLE.fields}
    return df.select(*[F.col(n).cast(types[n]).alias(n) for n in names])


def hourly_table(rows: DataFrame, fetched_at: Column) -> DataFrame:
    """The 19-column table from typed rows; repeated rows stay."""
    derived = with_daily_deviation(with_heat_and_severity(rows))
    return conform(derived.withColumn("fetched_at", fetched_at))


def hourly_table_by_date(rows: DataFrame, fetched_at: Column, tasks: int, dates: int) -> DataFrame:
    """The same table, its rows dealt to tasks for writing by date."""
    derived = with_heat_and_severity(deviation_by_date(rows, tasks, dates))
    return conform(derived.withColumn("fetched_at", fetched_at))
