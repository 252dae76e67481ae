"""Entry points: one function per query, each taking (spark, folder).

``folder`` holds the raw tables (payloads, locations, hourly_variables,
fetch_runs) as Parquet. Every function reads them with declared schemas, runs
its job on Spark and returns the result as a DataFrame; jobs that must store
something write it below the session's shared checkpoint folder first and
return what they stored, read back.
"""

from __future__ import annotations

import hashlib
import logging
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake import schemas, session
from hourlake.operators import decode as decode_ops
from hourlake.operators import hourly as hourly_ops
from hourlake.operators import merge, monitoring, quality, repair, reports, series
from hourlake.plans import refresh as refresh_ops
from hourlake.plans.area import LandingArea
from hourlake.plans.context import WeatherRun, in_dates
from hourlake.plans.publish import VersionedTable
from hourlake.plans.stores import CurrentReadingsStore, HighWaterMarkStore
from hourlake.sources import requests
from hourlake.functions import payload_json

log = logging.getLogger(__name__)


def _run(spark: SparkSession, folder: str) -> WeatherRun:
    return WeatherRun(spark, folder)


def _read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


# Landing and decoding -------------------------------------------------------

def dedupe_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The lasting landed table: every payload once, as delivered."""
    return _run(spark, folder).landed


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).decoded.select(*decode_ops.REPORT_COLUMNS)


def flatten_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).flat


def payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    path = session.new_work_dir(spark, "quarantine")
    decode_ops.rejects(run.decoded).write.parquet(path)
    return _read_back(spark, path)


def request_table(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return requests.request_table(run.inputs.locations, run.variables)


def backfill_requests(spark: SparkSession, folder: str, start_date: date | None = None,
                      end_date: date | None = None) -> DataFrame:
    """Backfill requests; the range defaults to the days the scheduled runs span."""
    run = _run(spark, folder)
    if start_date is None or end_date is None:
        span = run.inputs.fetch_runs.agg(F.min(F.to_date("started_at")), F.max(F.to_date("started_at"))).first()
        start_date = start_date or span[0]
        end_date = end_date or span[1]
    return requests.backfill_requests(run.inputs.locations, run.variables, start_date, end_date)


# The hourly table and its reports ------------------------------------------------

def hourly_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the table and log its NULL audit; no row is dropped.

    The daily deviation is NULL exactly where the temperature is, and the run stamp is never
    NULL, so the audit only counts stored columns.
    """
    run = _run(spark, folder)
    counts = dict(map(tuple, quality.null_audit(run.readings.select(
        *[c for c in schemas.HOURLY_TABLE_NAMES if c in run.readings.columns])).collect()))
    counts["temp_deviation_from_daily_mean"] = counts.get("temperature_2m", 0)
    for name in schemas.HOURLY_TABLE_NAMES:
        if counts.get(name):
            log.warning("hourly table column %s holds %d NULLs", name, counts[name])
    return run.hourly_table


def daily_summary(spark: SparkSession, folder: str, start_date: date | None = None, end_date: date | None = None) -> DataFrame:
    """Report 1 from the stored readings, for all dates or a range of them."""
    return reports.daily_summary(in_dates(_run(spark, folder).readings, start_date, end_date))


def daily_summary_by_run(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """Report 1 over one run's payloads only; by default the newest run that gave rows."""
    if run_id is None:
        run = _run(spark, folder)
        run_id = run.readings.join(run.inputs.fetch_runs.select("run_id"), "run_id", "left_semi").agg(F.max("run_id")).first()[0]
    # Without any such run no payload matches and the report is empty.
    return reports.daily_summary(WeatherRun(spark, folder, run_id=-1 if run_id is None else run_id).readings)


def extreme_moments(spark: SparkSession, folder: str, start_date: date | None = None, end_date: date | None = None) -> DataFrame:
    """Report 2 from the stored readings, for all dates or a range of them."""
    return reports.extreme_moments(in_dates(_run(spark, folder).readings, start_date, end_date))


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_audit(_run(spark, folder).hourly_table)


def required_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.required_check(_run(spark, folder).hourly_table)


def transform_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.transform_profile(_run(spark, folder).readings)


def approx_transform_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_transform_profile(_run(spark, folder).readings)


def range_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.range_rule_counts(_run(spark, folder).readings)


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    path = session.new_work_dir(spark, "range_violations")
    quality.range_violations(run.readings).write.parquet(path)
    return _read_back(spark, path)


def date_partitioned_table(spark: SparkSession, folder: str) -> DataFrame:
    area = LandingArea(spark, folder)
    path = session.new_work_dir(spark, "hourly_by_date")
    table = hourly_ops.hourly_table_by_date(area.unsorted_readings, hourly_ops.run_instant(), area.hour_tasks, area.first_dates)
    table.write.partitionBy("date").parquet(path)
    stored = _read_back(spark, path)
    return stored.groupBy("date").agg(F.count(F.lit(1)).alias("row_count"))


def coercion_failures(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return quality.coercion_failures(run.flat, run.variables)


def repeated_hours(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_hours(_run(spark, folder).flat)


def _members(run: WeatherRun) -> DataFrame:
    ok = decode_ops.accepted(run.decoded)
    return ok.select("payload_id", "run_id", "requested_at",
                     payload_json.member_names(F.col("body")).alias("members"))


def missing_variables(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return quality.missing_variables(_members(run), run.variables)


def unknown_variables(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return quality.unknown_variables(_members(run), run.variables)


# Merged current readings ---------------------------------------------------------

def _current(spark: SparkSession, folder: str, store_path: str | None = None, until: date | None = None) -> CurrentReadingsStore:
    """The current readings with what has landed since the last load: the area's own, or those at ``store_path``."""
    area = LandingArea(spark, folder)
    store = CurrentReadingsStore(spark, store_path or f"{area.home}/current")
    store.load(area.payloads, area.unsorted_readings, until)
    return store


def latest_readings(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Merge new payloads into the lasting current readings, or those at ``store_path``, and return them."""
    return _current(spark, folder, store_path).table()


def incremental_load(spark: SparkSession, folder: str, until: date | None = None, store_path: str | None = None) -> DataFrame:
    """Load what landed since the last load, up to the date ``until``, and return the log of all loads."""
    return _current(spark, folder, store_path, until).log()


def reading_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store every version of each location-hour's readings and return them."""
    area = LandingArea(spark, folder)
    return session.materialize(merge.reading_history(area.unsorted_readings, area.hour_tasks), "reading_history")


def _stored_period(spark: SparkSession, folder: str, start_date: date | None, end_date: date | None,
                   store_path: str | None) -> tuple[CurrentReadingsStore, date, date]:
    """Current readings and a range of dates, by default the last seven days. A table that
    already stands at ``store_path`` is used as it is."""
    store = CurrentReadingsStore(spark, store_path) if store_path else _current(spark, folder)
    if not store.dates():
        store = _current(spark, folder, store_path)
    end_date = end_date or max(store.dates(), default=date.today())
    return store, start_date or end_date - timedelta(days=6), end_date


def period_comparison(spark: SparkSession, folder: str, start_date: date | None = None,
                      end_date: date | None = None, store_path: str | None = None) -> DataFrame:
    """Compare a date range, by default the last seven days, with the period before it."""
    store, start_date, end_date = _stored_period(spark, folder, start_date, end_date, store_path)
    return reports.period_comparison(store.table(), start_date, end_date)


def reports_for_dates(spark: SparkSession, folder: str, start_date: date | None = None,
                      end_date: date | None = None, store_path: str | None = None) -> DataFrame:
    """Both reports for a date range, by default the last seven days, from stored readings and summaries."""
    store, start_date, end_date = _stored_period(spark, folder, start_date, end_date, store_path)
    return reports.days_with_peaks(in_dates(store.summary(), start_date, end_date), in_dates(store.table(), start_date, end_date))


def repaired_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Store the repaired table, and beside it the implausible values left out, with their payloads."""
    run = _run(spark, folder)
    quality.range_violations(run.readings, keep=("payload_id", "position", "city_name", "timestamp")).write.parquet(
        session.new_work_dir(spark, "implausible_values"))
    return session.materialize(repair.repaired_readings(run.readings), "repaired_readings")


def weather_records(spark: SparkSession, folder: str) -> DataFrame:
    """Days that beat all earlier days of their location, by repaired readings."""
    return repair.weather_records(repair.repaired_readings(_run(spark, folder).readings))


def severe_weather_by_utc_hour(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return reports.severe_weather_by_utc_hour(run.current, decode_ops.accepted(run.decoded).select("payload_id", "utc_offset_seconds"))


def daily_summary_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summary, brought up to date for the days that new payloads changed."""
    return _current(spark, folder).summary().orderBy("city_name", "date")


def extreme_moments_latest(spark: SparkSession, folder: str) -> DataFrame:
    return reports.extreme_moments(_run(spark, folder).current)


def extreme_moments_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.extreme_moments_by_city(_run(spark, folder).current)


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_profile(_run(spark, folder).current)


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_summary(_run(spark, folder).current)


def approx_daily_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_daily_temperature_quantiles(_run(spark, folder).current)


def severe_weather_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return series.severe_weather_episodes(_run(spark, folder).current)


def variable_outages(spark: SparkSession, folder: str) -> DataFrame:
    return series.variable_outages(_run(spark, folder).current, schemas.READING_COLUMNS)


def hour_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return series.hour_gaps(_run(spark, folder).current)


def variable_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.variable_completeness(_run(spark, folder).current, schemas.READING_COLUMNS)


def backfill_gaps(spark: SparkSession, folder: str, start_date: date | None = None,
                  end_date: date | None = None) -> DataFrame:
    """Location-days lacking 24 current hours; the range defaults to the
    smallest and largest date of the current readings."""
    run = _run(spark, folder)
    current = run.current
    if start_date is None or end_date is None:
        span = current.agg(F.min("date"), F.max("date")).first()
        start_date = start_date or span[0]
        end_date = end_date or span[1]
    if start_date is None or end_date is None:
        return spark.createDataFrame([], "city_name string, date date, hours_present bigint")
    return series.backfill_gaps(current, run.inputs.locations, start_date, end_date)


def historical_backfill(spark: SparkSession, folder: str, start_date: date | None = None, end_date: date | None = None,
                        store_path: str | None = None) -> DataFrame:
    """Request the days that the current readings lack and add what the backfill runs delivered for them.

    By default the readings are those without any backfill run's payloads, built anew; with
    ``store_path`` they go on from that table. Stored readings are never replaced. The requests
    are stored beside the readings. Returns one row per request: hours missing before and filled.
    """
    run = _run(spark, folder)
    backfills = F.broadcast(run.inputs.fetch_runs.where("run_kind = 'backfill'").select("run_id"))  # runs are few: a handful a day
    store = CurrentReadingsStore(spark, store_path or session.new_work_dir(spark, "backfill"))
    if not store.dates():
        store.upsert(run.readings.join(backfills, "run_id", "left_anti"))
    span = run.readings.agg(F.min("date"), F.max("date")).first()
    start_date, end_date = start_date or span[0], end_date or span[1]
    if start_date is None or end_date is None:
        return spark.createDataFrame([], "city_name string, first_date date, last_date date, missing_hours long, filled_hours long")

    held = in_dates(store.stored(), start_date, end_date)
    gaps = session.materialize(series.backfill_gaps(held, run.inputs.locations, start_date, end_date), "gaps")
    wanted = session.materialize(series.gap_requests(gaps), "gap_requests")
    requests.gap_request_table(wanted, run.inputs.locations, run.variables).write.mode("append").parquet(f"{store.root}/requests")
    answers = in_dates(run.readings, start_date, end_date).join(backfills, "run_id", "left_semi").join(gaps, ["city_name", "date"], "left_semi")
    new = session.materialize(answers.join(held.select("city_name", "date", "hour"), ["city_name", "date", "hour"], "left_anti"), "filled")
    store.upsert(new)
    hours = new.groupBy("city_name", "date").agg(F.count_distinct("hour").alias("hours")).withColumnRenamed("city_name", "city")
    inside = (F.col("city") == F.col("city_name")) & F.col("date").between(F.col("first_date"), F.col("last_date"))
    return wanted.join(hours, inside, "left").groupBy("city_name", "first_date", "last_date", "missing_hours").agg(
        F.coalesce(F.sum("hours"), F.lit(0)).alias("filled_hours"))


def reading_revisions(spark: SparkSession, folder: str) -> DataFrame:
    area = LandingArea(spark, folder)
    return monitoring.reading_revisions(area.unsorted_readings, schemas.READING_COLUMNS, area.hour_tasks)


def location_coverage(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return monitoring.location_coverage(run.decoded, run.current, run.inputs.locations)


def watermark_append(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Append to the area's lasting table, or the one at ``store_path``, and go on from its marks."""
    run = _run(spark, folder)
    store = HighWaterMarkStore(spark, store_path or f"{run.area.home}/appended")
    store.append(run.readings)
    return store.table()


# Monitoring ----------------------------------------------------------------------

def fetch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.fetch_summary(_run(spark, folder).decoded)


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append each run's report to the area's lasting history, if new or changed, and return the newest of each run."""
    run = _run(spark, folder)
    path = f"{run.area.home}/run_history"
    report = monitoring.run_history(run.decoded, run.readings, run.inputs.fetch_runs)
    stored = session.table_or_none(spark, path)
    new = report if stored is None else report.subtract(monitoring.newest_reports(stored))
    new.withColumn("reported_at", F.lit(datetime.now(timezone.utc))).write.mode("append").parquet(path)
    return monitoring.newest_reports(_read_back(spark, path))


def failure_rates_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.failure_rates_by_location(_run(spark, folder).decoded)


def freshness_check(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    """Stale locations at ``as_of``, by default the newest landing time."""
    run = _run(spark, folder)
    as_of = as_of or monitoring.newest_landing(run.landed)
    return monitoring.freshness_check(run.decoded, run.inputs.locations, as_of)


def fetch_latency(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.fetch_latency(_run(spark, folder).landed)


def late_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.late_payloads(_run(spark, folder).landed)


def consecutive_failures(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.consecutive_failures(_run(spark, folder).decoded)


def rerun_recovery(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return monitoring.rerun_recovery(run.decoded, run.inputs.fetch_runs)


def orphan_payloads(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return monitoring.orphan_payloads(run.decoded, run.inputs.locations, run.landed)


def expected_vs_loaded(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return monitoring.expected_vs_loaded(run.landed, run.readings, run.inputs.fetch_runs,
                                         run.inputs.locations)


# The refresh run -----------------------------------------------------------------

def published_table(spark: SparkSession, folder: str) -> VersionedTable:
    """The published hourly table for a landing area, at a stable location."""
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return VersionedTable(spark, f"{session.checkpoint_root(spark)}/published/hourly-{key}")


def refresh_run(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    if run_id is None:
        run_id = _run(spark, folder).inputs.fetch_runs.agg(F.max("run_id")).first()[0]
    run = WeatherRun(spark, folder, run_id=run_id)
    report = refresh_ops.refresh(
        run.decoded, run.inputs.locations, run.variables, int(run_id), published_table(spark, folder),
        session.new_work_dir(spark, "quarantine"), hourly_ops.run_instant(run.fetched_at))
    return refresh_ops.report_frame(spark, report)
