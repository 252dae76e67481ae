"""Requests the fetch sends: one per configured location.

The requested variable list is configuration, known when the plan is built, so
it enters as a literal and no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake import config


def request_table(locations: DataFrame, variables: Sequence[str],
                  past_days: int = config.PAST_DAYS, forecast_days: int = config.FORECAST_DAYS,
                  timezone: str = config.TIMEZONE) -> DataFrame:
    """Per location: coordinates, comma-joined variables, history and forecast days, time zone."""
    return locations.select(
        "city_name", "latitude", "longitude",
        F.lit(",".join(variables)).alias("hourly"),
        F.lit(past_days).cast("int").alias("past_days"),
        F.lit(forecast_days).cast("int").alias("forecast_days"),
        F.lit(timezone).alias("timezone"))


def backfill_requests(locations: DataFrame, variables: Sequence[str], start_date: date,
                      end_date: date, timezone: str = config.TIMEZONE) -> DataFrame:
    """Per location: a historical request over [start_date, end_date]; empty if start > end."""
    out = locations.select(
        "city_name", "latitude", "longitude",
        F.lit(start_date).cast("date").alias("start_date"),
        F.lit(end_date).cast("date").alias("end_date"),
        F.lit(",".join(variables)).alias("hourly"),
        F.lit(timezone).alias("timezone"))
    return out.filter(F.col("start_date") <= F.col("end_date"))


def gap_request_table(gaps: DataFrame, locations: DataFrame, variables: Sequence[str], timezone: str = config.TIMEZONE) -> DataFrame:
    """One historical request per row of ``gaps`` (city_name, first_date, last_date)."""
    return gaps.join(locations.select("city_name", "latitude", "longitude"), "city_name").select(
        "city_name", "latitude", "longitude", F.col("first_date").alias("start_date"), F.col("last_date").alias("end_date"),
        F.lit(",".join(variables)).alias("hourly"), F.lit(timezone).alias("timezone"))
