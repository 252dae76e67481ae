"""Fetch monitoring: run counts, failures, freshness, latency and coverage.

All inputs are the decoded payloads (one row per payload_id) and small
dimension tables. Each report is a single aggregation or a join of
aggregates; per-location and per-run groups combine map-side before the
shuffle.
"""

from __future__ import annotations

import unicodedata
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlake import config
from hourlake.operators import merge


def _seconds_between(later: Column, earlier: Column) -> Column:
    """Exact seconds between two timestamps, from whole microseconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


def fetch_summary(decoded: DataFrame) -> DataFrame:
    """Per run (NULL for on-demand refreshes): attempted, fetched, failed, empty series."""
    return (decoded.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if("fetched").cast("long").alias("fetched"),
        F.count_if(F.col("status") == "empty_series").cast("long").alias("empty_series"))
        .select("run_id", "attempted", "fetched",
                (F.col("attempted") - F.col("fetched")).alias("failed"), "empty_series"))


def run_history(decoded: DataFrame, rows: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """One row per scheduled run: attempts, failures, rows produced and duration."""
    per_run = decoded.filter(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(~F.col("fetched")).cast("long").alias("failed"),
        F.max("received_at").alias("_last_received"))
    produced = rows.filter(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("row_count"))
    runs = fetch_runs.select("run_id", "run_kind", "started_at")
    out = runs.join(per_run, "run_id", "left").join(produced, "run_id", "left")
    attempted = F.coalesce(F.col("attempted"), F.lit(0)).cast("long")
    return out.select(
        "run_id", "run_kind", "started_at",
        attempted.alias("attempted"),
        F.coalesce(F.col("failed"), F.lit(0)).cast("long").alias("failed"),
        F.when(attempted > 0, F.coalesce(F.col("failed"), F.lit(0)) / attempted).alias("failure_rate"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        _seconds_between(F.col("_last_received"), F.col("started_at")).alias("duration_seconds"))


def newest_reports(history: DataFrame) -> DataFrame:
    """The last report of each run in the history."""
    report = F.struct(*[c for c in history.columns if c != "reported_at"])
    return history.groupBy("run_id").agg(F.max_by(report, "reported_at").alias("_report")).select("_report.*")


def failure_rates_by_location(decoded: DataFrame) -> DataFrame:
    """Per city_name as written: attempts, ok, transport failures, rejected bodies."""
    transport = F.col("status").isin(*config.TRANSPORT_FAILURES)
    agg = decoded.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "ok").cast("long").alias("ok"),
        F.count_if(transport).cast("long").alias("transport_failed"))
    return agg.select(
        "city_name", "attempts", "ok", "transport_failed",
        (F.col("attempts") - F.col("ok") - F.col("transport_failed")).alias("body_rejected"),
        ((F.col("attempts") - F.col("ok")) / F.col("attempts")).alias("failure_rate"))


def newest_landing(landed: DataFrame) -> datetime | None:
    """The largest landed_at: one scalar, read from a single pruned column."""
    return landed.agg(F.max("landed_at")).first()[0]


def freshness_check(decoded: DataFrame, locations: DataFrame, as_of: datetime,
                    max_age_hours: int = config.FRESHNESS_HOURS) -> DataFrame:
    """Per configured location: newest successful fetch and whether it is
    older than ``max_age_hours`` at ``as_of`` (or was never made)."""
    last = (decoded.filter(F.col("fetched")).groupBy("city_name")
            .agg(F.max("received_at").alias("last_fetched_at")))
    out = locations.select("city_name").join(last, "city_name", "left")
    limit = F.lit(as_of).cast("timestamp")
    threshold = limit - F.expr(f"INTERVAL {int(max_age_hours)} HOURS")
    stale = F.col("last_fetched_at").isNull() | (F.col("last_fetched_at") < threshold)
    return out.select("city_name", "last_fetched_at", F.coalesce(stale, F.lit(True)).alias("stale"))


def fetch_latency(landed: DataFrame) -> DataFrame:
    """Per run: responses, lower-median and maximum seconds from request to response.

    The lower median is the ceil(n/2)-th smallest latency. Latencies are counted by
    microsecond, combined map-side. A histogram of whole seconds tells which second holds the
    median, and only that second's counts are added up, so no run is ordered in one task.
    """
    us = (F.unix_micros("received_at") - F.unix_micros("requested_at")).alias("us")
    counts = landed.where("received_at is not null").select("run_id", us).groupBy("run_id", "us").count()
    second = F.floor(F.col("us") / 1_000_000)
    seconds = counts.groupBy("run_id", second.alias("second")).agg(F.sum("count").alias("n"), F.max("us").alias("top"))
    run, ordered = Window.partitionBy("run_id"), Window.partitionBy("run_id").orderBy("second")
    placed = seconds.select(F.col("run_id").alias("run"), F.col("second").alias("median_second"), F.sum("n").over(run).alias("responses"),
                            F.max("top").over(run).alias("most"), F.sum("n").over(ordered).alias("upto"), "n")
    middle = F.ceil(F.col("responses") / 2)
    placed = placed.where((F.col("upto") >= middle) & (F.col("upto") - F.col("n") < middle)).withColumn("rest", middle - F.col("upto") + F.col("n"))
    # On-demand refreshes have no run: join on run_id NULL-safely.
    inside = counts.join(placed, F.col("run_id").eqNullSafe(F.col("run")) & (second == F.col("median_second")))
    upto = F.sum("count").over(Window.partitionBy("run_id").orderBy("us"))
    return inside.withColumn("upto", upto).where("upto >= rest").groupBy("run_id", "responses", "most").agg(F.min("us").alias("us")).select(
        "run_id", "responses", (F.col("us") / 1e6).alias("median_seconds"), (F.col("most") / 1e6).alias("max_seconds"))


def late_payloads(landed: DataFrame, hours: int = 24) -> DataFrame:
    """Fetch results that landed more than `hours` after their request."""
    delay = _seconds_between(F.col("landed_at"), F.col("requested_at")) / F.lit(3600.0)
    return (landed.withColumn("delay_hours", delay)
            .filter(F.unix_micros("landed_at") - F.unix_micros("requested_at") > F.lit(hours * 3_600_000_000))
            .select("payload_id", "run_id", "city_name", "status", "requested_at", "landed_at", "delay_hours"))


def consecutive_failures(decoded: DataFrame) -> DataFrame:
    """Per city_name: scheduled fetches since the last success, and when that was.

    Streak lengths come from two aggregates joined on the location: the time of
    the last success, then a count of later payloads, so no location's history
    is ordered in a single task.
    """
    sched = decoded.filter(F.col("run_id").isNotNull()).select(
        "city_name", "payload_id", "requested_at", "fetched")
    order = F.struct("requested_at", "payload_id")
    last_ok = sched.filter("fetched").groupBy("city_name").agg(F.max(order).alias("_last"))
    joined = sched.join(last_ok, "city_name", "left")
    after = F.col("_last").isNull() | (order > F.col("_last"))
    streak = joined.groupBy("city_name").agg(
        F.count_if(after).cast("long").alias("failing_streak"),
        F.max(F.col("_last")["requested_at"]).alias("last_success_at"))
    return streak.filter(F.col("failing_streak") > 0)


def rerun_recovery(decoded: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """For each rerun: locations that failed in the same day's daily run, and
    whether the rerun fetched them."""
    runs = fetch_runs.select("run_id", "run_kind", F.to_date("started_at").alias("_day"))
    reruns = runs.filter(F.col("run_kind") == "rerun").select(
        F.col("run_id").alias("rerun_run_id"), "_day")
    dailies = runs.filter(F.col("run_kind") == "daily").select(
        F.col("run_id").alias("daily_run_id"), "_day")
    pairs = reruns.join(dailies, "_day")
    per_daily = (decoded.groupBy("run_id", "city_name")
                 .agg(F.bool_or("fetched").alias("_any_ok"), F.bool_or(~F.col("fetched")).alias("_any_fail")))
    failed = per_daily.filter(F.col("_any_fail") & ~F.col("_any_ok")).select(
        F.col("run_id").alias("daily_run_id"), "city_name")
    recovered = per_daily.filter("_any_ok").select(
        F.col("run_id").alias("rerun_run_id"), "city_name", F.lit(True).alias("_recovered"))
    out = pairs.join(failed, "daily_run_id").join(recovered, ["rerun_run_id", "city_name"], "left")
    return out.select("rerun_run_id", "daily_run_id", "city_name",
                      F.coalesce(F.col("_recovered"), F.lit(False)).alias("recovered"))


def _loose(name: str | None) -> str | None:
    return None if name is None else unicodedata.normalize("NFC", name.strip()).lower()


@F.pandas_udf(T.StringType())
def _loose_names(names: pd.Series) -> pd.Series:
    return names.map(_loose)


def _name_key(name: Column) -> Column:
    """Loose form of a location name: trimmed of surrounding white space,
    NFC-normalised, lower-cased. Spark has no Unicode normalisation, so this
    runs in a vectorised Python helper; callers apply it to distinct names."""
    return _loose_names(name)


def orphan_payloads(decoded: DataFrame, locations: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Payloads whose city_name matches no configured name exactly, with the
    configured name it most likely meant.

    ``landed`` (the payloads before decoding) supplies the distinct unmatched
    names, so bodies are not parsed a second time for them.
    """
    names = locations.select("city_name")
    orphans = decoded.join(names, "city_name", "left_anti").select("payload_id", "city_name", "status")
    loose = (names.withColumn("_key", _name_key(F.col("city_name")))
             .groupBy("_key").agg(F.min("city_name").alias("nearest_name")))
    source = orphans if landed is None else landed.join(names, "city_name", "left_anti")
    orphan_keys = (source.select("city_name").distinct()
                   .withColumn("_key", _name_key(F.col("city_name")))
                   .join(loose, "_key", "left").drop("_key"))
    return (orphans.join(orphan_keys, "city_name", "left")
            .select("payload_id", "city_name", "status", "nearest_name"))


def expected_vs_loaded(landed: DataFrame, rows: DataFrame, fetch_runs: DataFrame,
                       locations: DataFrame) -> DataFrame:
    """Per (run, configured location) fetched: expected hours against rows produced."""
    pairs = (landed.filter(F.col("run_id").isNotNull()).select("run_id", "city_name").distinct()
             .join(locations.select("city_name"), "city_name", "left_semi"))
    loaded = rows.filter(F.col("run_id").isNotNull()).groupBy("run_id", "city_name").agg(
        F.count(F.lit(1)).alias("loaded_hours"))
    expected = fetch_runs.select("run_id", (F.col("past_days") * 24).cast("long").alias("expected_hours"))
    out = pairs.join(expected, "run_id", "left").join(loaded, ["run_id", "city_name"], "left")
    loaded_hours = F.coalesce(F.col("loaded_hours"), F.lit(0)).cast("long")
    return out.select("run_id", "city_name", "expected_hours", loaded_hours.alias("loaded_hours"),
                      (F.col("expected_hours") - loaded_hours).alias("shortfall"))


def location_coverage(decoded: DataFrame, current: DataFrame, locations: DataFrame) -> DataFrame:
    """Per configured location: accepted fetches, and the span and count of current hours."""
    ok = decoded.filter(F.col("status") == "ok").groupBy("city_name").agg(
        F.count(F.lit(1)).alias("_payloads"))
    held = current.groupBy("city_name").agg(
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
        F.count(F.lit(1)).alias("_hours"))
    out = locations.select("city_name").join(ok, "city_name", "left").join(held, "city_name", "left")
    return out.select("city_name", F.coalesce(F.col("_payloads"), F.lit(0)).cast("long").alias("payloads"),
                      "first_timestamp", "last_timestamp",
                      F.coalesce(F.col("_hours"), F.lit(0)).cast("long").alias("hours"))


def reading_revisions(rows: DataFrame, measures, tasks: int | None = None) -> DataFrame:
    """Location-hours delivered by two or more payloads, and whether they disagree.

    Two deliveries differ when any measure differs, NULL counting as a value of
    its own; a location-hour is revised when the smallest and largest tuple of
    measures delivered for it differ. Rows move to other tasks once.
    """
    tuple_ = F.struct(*[F.col(m) for m in measures])
    dealt = merge.by_day(rows.select("city_name", "timestamp", "date", "payload_id", *measures), tasks)
    per_payload = dealt.groupBy("city_name", "timestamp", "date", "payload_id").agg(
        F.min("temperature_2m").alias("_tmin"), F.max("temperature_2m").alias("_tmax"),
        F.min(tuple_).alias("_lo"), F.max(tuple_).alias("_hi"))
    agg = per_payload.groupBy("city_name", "timestamp", "date").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.min("_tmin").alias("min_temp"), F.max("_tmax").alias("max_temp"),
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    return agg.filter(F.col("payloads") >= 2).select(
        "city_name", "timestamp", "payloads", "min_temp", "max_temp",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("revised"))
