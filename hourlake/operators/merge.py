"""Merging overlapping fetches into one current reading per location and hour.

Consecutive fetches overlap, so one location-hour arrives many times. The
current reading is the one from the newest fetch: latest requested_at, ties to
the larger payload_id, and within a payload that repeats the hour, the last
position. This is an aggregate (max by a sort key), so it combines map-side:
however many copies of a hot location-hour exist, each task forwards at most
one candidate per key. Applying the same payloads again, in any order or in
any batches, picks the same winners, which makes the merge an idempotent upsert.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from hourlake import schemas
from hourlake.operators import hourly as hourly_ops

KEY = ("city_name", "timestamp")
SOURCE_ORDER = ("requested_at", "payload_id", "position")
# What rows are dealt to tasks by when all deliveries of an hour must meet. A payload's hours of one
# day stay side by side, so they compress as well among many tasks as among few.
DAY = ("city_name", "date")
_CARRIED = ("latitude", "longitude", "date", "hour", *schemas.READING_COLUMNS,
            "received_at", *SOURCE_ORDER)


def newest_per_hour(rows: DataFrame) -> DataFrame:
    """Keep one row per (city_name, timestamp): the newest source wins."""
    order = F.struct(*[F.col(c) for c in SOURCE_ORDER])
    value = F.struct(*[F.col(c) for c in _CARRIED])
    merged = rows.groupBy(*KEY).agg(F.max_by(value, order).alias("_v"))
    return merged.select(*KEY, *[F.col("_v")[c].alias(c) for c in _CARRIED])


def by_day(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Deal rows to tasks by location-day; ``tasks`` is left to Spark if None."""
    return rows.repartition(*DAY) if tasks is None else rows.repartition(tasks, *DAY)


def merge_steps(rows: DataFrame, stored: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """What each step of loading does to every location-hour.

    ``rows`` carry the number of the ``step`` that brings them; ``stored`` rows were there
    before. Per location-hour and step: whether the hour is ``added`` or its measures are
    ``changed``, and after its last step the ``current`` reading. All steps are worked out at
    once: the reading after a step is the newest source among all rows up to it. One
    location-hour is only ordered against its own steps. Rows move to other tasks once, by
    location-day, which serves both the newest row of a step and the order of the steps.
    """
    order = F.struct(*SOURCE_ORDER, *[c for c in _CARRIED if c not in (*SOURCE_ORDER, "date", "hour")])
    brought = rows.select(*KEY, "date", "step", order.alias("_best"))
    if stored is not None:
        brought = brought.unionByName(stored.select(*KEY, "date", F.lit(None).cast("int").alias("step"), order.alias("_best")))
    brought = by_day(brought, tasks).groupBy(*KEY, "date", "step").agg(F.max("_best").alias("_best"))
    steps = Window.partitionBy(*KEY, "date").orderBy(F.col("step").asc_nulls_first())
    after = F.max("_best").over(steps.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.max("_best").over(steps.rowsBetween(Window.unboundedPreceding, -1))
    known = brought.select(*KEY, "date", "step", after.alias("_after"), before.alias("_before"), F.lead(F.lit(True)).over(steps).isNull().alias("_last"))
    same = [F.col("_after")[c].eqNullSafe(F.col("_before")[c]) for c in schemas.READING_COLUMNS]
    return known.select(
        *KEY, "date", "step", F.col("_before").isNull().alias("added"),
        (F.col("_before").isNotNull() & ~reduce(and_, same)).alias("changed"), F.when(F.col("_last"), F.col("_after")).alias("current"))


def current_table(current: DataFrame, tasks: int, dates: int) -> DataFrame:
    """The 19 hourly-table columns over current rows, derived columns recomputed.

    fetched_at is the winning payload's received_at. Keeps the source order
    columns so later upserts can compare against the stored winner. Rows are dealt to
    ``tasks`` for writing by date.
    """
    derived = hourly_ops.with_heat_and_severity(hourly_ops.deviation_by_date(current, tasks, dates))
    return derived.withColumn("fetched_at", F.col("received_at"))


def reading_history(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every set of measures a location-hour has had, and from when to when.

    Fetches that repeat the measures of the one before them extend its version; measures
    that return after a change start a new one. The newest version has no ``valid_to``.
    One location-hour is only ordered against its own fetches. Rows move to other tasks once.
    """
    measures = F.struct(*schemas.READING_COLUMNS)
    needed = rows.select(*KEY, "date", "payload_id", "position", "requested_at", *schemas.READING_COLUMNS)
    states = by_day(needed, tasks).groupBy(*KEY, "date", "payload_id").agg(
        F.max_by(measures, "position").alias("_measures"), F.max("requested_at").alias("valid_from"))
    fetches = Window.partitionBy(*KEY, "date").orderBy("valid_from", "payload_id")
    before = F.lag(F.struct("_measures")).over(fetches)
    changed = states.withColumn("_changed", before.isNull() | ~before["_measures"].eqNullSafe(F.col("_measures"))).where("_changed")
    return changed.select(*KEY, F.row_number().over(fetches).cast("long").alias("version"), "valid_from",
                          F.lead("valid_from").over(fetches).alias("valid_to"), "_measures.*")


def watermark_marks(rows: DataFrame, start_marks: DataFrame | None = None) -> DataFrame:
    """Per payload, the location's high-water mark as it stood before it.

    Payloads are taken in order of requested_at, then payload_id. A payload
    appends its hours above the mark, and the mark becomes the largest hour
    appended; so the mark before a payload is the running maximum of the
    largest hours of all earlier payloads of the location (or the stored mark).
    The running maximum is computed in two levels, within each location and
    hour of request and then across those hours, so no location's whole
    history is ordered in one task.
    """
    per_payload = (rows.groupBy("city_name", "payload_id", "requested_at")
                   .agg(F.max("timestamp").alias("_max_ts"))
                   .withColumn("_day", F.date_trunc("hour", "requested_at")))
    earlier = Window.partitionBy("city_name", "_day").orderBy("requested_at", "payload_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    within_day = per_payload.withColumn("_mark_day", F.max("_max_ts").over(earlier))
    day_max = per_payload.groupBy("city_name", "_day").agg(F.max("_max_ts").alias("_day_max"))
    earlier_days = Window.partitionBy("city_name").orderBy("_day") \
        .rowsBetween(Window.unboundedPreceding, -1)
    before_day = day_max.withColumn("_mark_prev", F.max("_day_max").over(earlier_days)) \
        .select("city_name", "_day", "_mark_prev")
    marks = within_day.join(before_day, ["city_name", "_day"], "left")
    mark = F.greatest(F.col("_mark_day"), F.col("_mark_prev"))
    if start_marks is not None:
        marks = marks.join(start_marks.select("city_name", F.col("mark").alias("_stored")),
                           "city_name", "left")
        mark = F.greatest(mark, F.col("_stored"))
    return marks.select("payload_id", mark.alias("mark_before"))


def watermark_append(rows: DataFrame, start_marks: DataFrame | None = None) -> DataFrame:
    """Rows a high-water-mark append would add, in the appended table's shape."""
    marks = watermark_marks(rows, start_marks)
    kept = rows.join(marks, "payload_id", "inner").filter(
        F.col("mark_before").isNull() | (F.col("timestamp") > F.col("mark_before")))
    return kept.select("payload_id", "position", "city_name", "timestamp", "date", "hour",
                       *schemas.HOURLY_TABLE_NAMES[6:15])


def updated_marks(appended: DataFrame, start_marks: DataFrame | None = None) -> DataFrame:
    """Per location, the high-water mark after an append."""
    new = appended.groupBy("city_name").agg(F.max("timestamp").alias("mark"))
    if start_marks is None:
        return new
    both = start_marks.select("city_name", "mark").unionByName(new)
    return both.groupBy("city_name").agg(F.max("mark").alias("mark"))
