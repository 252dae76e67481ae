"""One job's view of a landing area: its lasting tables, and stages built lazily on them.

Each stage is a DataFrame defined on the stored payloads or readings, so a job only pays
for the columns, dates and stages it uses.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake import schemas
from hourlake.operators import decode as decode_ops
from hourlake.operators import flatten as flatten_ops
from hourlake.operators import hourly as hourly_ops
from hourlake.plans.area import LandingArea
from hourlake.plans.stores import CurrentReadingsStore


def in_dates(rows: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Rows from ``start`` to ``end``, both included; None leaves a side open."""
    for bound, keep in ((start, F.col("date") >= F.lit(start)), (end, F.col("date") <= F.lit(end))):
        rows = rows if bound is None else rows.where(keep)
    return rows


class WeatherRun:
    """Stages of the ingestion job over one folder of raw tables."""

    def __init__(self, spark: SparkSession, folder: str, fetched_at: datetime | None = None, run_id: int | None = None):
        """``run_id`` restricts payloads and readings to one run's."""
        self.spark = spark
        self.area = LandingArea(spark, folder)
        self.folder, self.inputs = folder, self.area.inputs
        self.fetched_at = fetched_at
        self.run_id = run_id

    @property
    def variables(self) -> tuple[str, ...]:
        return self.area.variables

    def _of_run(self, rows: DataFrame) -> DataFrame:
        return rows if self.run_id is None else rows.where(F.col("run_id") == F.lit(self.run_id))

    @cached_property
    def decoded(self) -> DataFrame:
        """Each payload once, with its status and typed series."""
        return self._of_run(self.area.payloads)

    @cached_property
    def landed(self) -> DataFrame:
        """Each payload once, as it was delivered."""
        return self.decoded.withColumn("status", F.col("transport_status")).select(*schemas.PAYLOADS.fieldNames())

    @cached_property
    def flat(self) -> DataFrame:
        return flatten_ops.flatten_hourly(decode_ops.accepted(self.decoded), self.variables)

    @cached_property
    def readings(self) -> DataFrame:
        """Typed, located rows with payload lineage, heat index and severe flag (no daily deviation)."""
        return self._of_run(self.area.readings)

    @cached_property
    def hourly_table(self) -> DataFrame:
        return hourly_ops.hourly_table(self.readings, hourly_ops.run_instant(self.fetched_at))

    @cached_property
    def store(self) -> CurrentReadingsStore:
        """The lasting current readings, with all landed payloads merged."""
        store = CurrentReadingsStore(self.spark, f"{self.area.home}/current")
        store.load(self.area.payloads, self.area.unsorted_readings)
        return store

    @cached_property
    def current(self) -> DataFrame:
        """Current readings: the newest fetch of every location-hour, with derived columns."""
        return self.store.stored()
