"""The reports over hourly rows: daily summary, extreme moments and rollups.

Totals are computed on exact integer millionths where readings allow (see
functions.numbers) and rounded once at the end, half away from zero: the means, extremes and the range
to one place, total precipitation to two. All aggregates here combine
map-side, so a location holding a large share of the rows is pre-aggregated in
every task before the shuffle.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from hourlake import config, schemas
from hourlake.functions import numbers


def _rounded(df: DataFrame, totals: dict[str, tuple[str, bool, int]]) -> DataFrame:
    """Add rounded totals or means: output -> (alias of the aggregates, mean or not, digits)."""
    exact = numbers.with_rounded_many(df, [
        (out, F.col(f"_{alias}_sum"), F.col(f"_{alias}_n") if mean else F.lit(1), digits)
        for out, (alias, mean, digits) in totals.items()])
    # Groups with readings beyond millionths carry a total as a decimal or in doubles.
    return exact.withColumns({
        out: F.when(F.col(f"_{alias}_double").isNotNull(), F.round(F.col(f"_{alias}_double") / n, digits))
        .when(F.col(f"_{alias}_wide").isNotNull(), F.coalesce(
            numbers.rounded_wide(numbers.wide_total(alias), n, digits), F.round(F.col(f"_{alias}_wide").cast("double") / n, digits)))
        .otherwise(F.col(out))
        for out, (alias, mean, digits) in totals.items() for n in [F.col(f"_{alias}_n") if mean else F.lit(1)]})


def _range(low: Column, high: Column) -> Column:
    """high - low to one place, exact where both fit in a decimal."""
    exact = F.round(numbers.as_decimal(high) - numbers.as_decimal(low), 1).cast("double")
    return F.coalesce(exact, F.round(high - low, 1))


def summary_aggregates() -> list[Column]:
    """Partial aggregates of the daily summary, all mergeable."""
    return [
        *numbers.total_aggregates("temperature_2m", "t"),
        F.min("temperature_2m").alias("_t_min"),
        F.max("temperature_2m").alias("_t_max"),
        *numbers.total_aggregates("relative_humidity_2m", "rh"),
        *numbers.total_aggregates("precipitation", "p"),
        *numbers.total_aggregates("wind_speed_10m", "w"),
        F.max("wind_gusts_10m").alias("_g_max"),
        F.count_if(F.col("is_severe_weather")).alias("_severe"),
        *numbers.total_aggregates("heat_index", "hi"),
    ]


def summary_columns(agg: DataFrame, keys: list[str]) -> DataFrame:
    """Rounded report columns from the partial aggregates."""
    rounded = _rounded(agg, {
        "avg_temp_c": ("t", True, 1), "avg_humidity_pct": ("rh", True, 1), "total_precipitation_mm": ("p", False, 2),
        "avg_wind_speed_kmh": ("w", True, 1), "avg_heat_index": ("hi", True, 1),
    }).withColumns({
        "min_temp_c": F.round("_t_min", 1), "max_temp_c": F.round("_t_max", 1),
        "temp_range_c": _range(F.col("_t_min"), F.col("_t_max")), "max_wind_gust_kmh": F.round("_g_max", 1),
    })
    return rounded.select(*keys, *[
        F.col(c) if c != "severe_weather_hours" else F.col("_severe").cast("long").alias(c)
        for c in schemas.DAILY_SUMMARY_NAMES[2:]])


def summarise_days(rows: DataFrame) -> DataFrame:
    """Report 1 without its order: one row per location and local date."""
    return summary_columns(rows.groupBy("city_name", "date").agg(*summary_aggregates()), ["city_name", "date"])


def daily_summary(rows: DataFrame) -> DataFrame:
    """Report 1: per location and local date, ordered by city_name then date."""
    return summarise_days(rows).orderBy("city_name", "date")


def extreme_filter(rows: DataFrame) -> DataFrame:
    """Severe, gusty or wet hours; a NULL comparison qualifies nothing."""
    cond = (F.col("is_severe_weather")
            | (F.col("wind_gusts_10m") > F.lit(config.EXTREME_GUST_KMH))
            | (F.col("precipitation") > F.lit(config.EXTREME_PRECIPITATION_MM)))
    return rows.filter(cond)


def extreme_order() -> list[Column]:
    listed = list(schemas.EXTREME_NAMES)
    lead = ["precipitation", "wind_gusts_10m", "city_name", "timestamp"]
    rest = [c for c in listed if c not in lead]
    return [F.col("precipitation").desc_nulls_last(), F.col("wind_gusts_10m").desc_nulls_last(),
            F.col("city_name").asc(), F.col("timestamp").asc(),
            *[F.col(c).asc_nulls_first() for c in rest]]


def extreme_moments(rows: DataFrame, k: int = config.EXTREME_TOP_K) -> DataFrame:
    """Report 2: the k most extreme hours, by precipitation then gusts.

    Ordering then limiting plans as a per-partition top-k merged once, so no
    full sort of the filtered rows happens.
    """
    return (extreme_filter(rows).select(*schemas.EXTREME_NAMES)
            .orderBy(*extreme_order()).limit(k))


def days_with_peaks(summary: DataFrame, rows: DataFrame) -> DataFrame:
    """Each location-day's summary beside its number of extreme hours and the most extreme one.

    The peak is a maximum, so a day's hours are never ordered.
    """
    order = F.struct("precipitation", "wind_gusts_10m", -F.unix_micros("timestamp"))
    peaks = extreme_filter(rows).groupBy("city_name", "date").agg(
        F.count("*").alias("extreme_hours"),
        F.max_by(F.struct("timestamp", "precipitation", "wind_gusts_10m", "weather_code"), order).alias("_peak"))
    return summary.join(peaks, ["city_name", "date"], "left").select(
        *schemas.DAILY_SUMMARY_NAMES, F.coalesce("extreme_hours", F.lit(0).cast("long")).alias("extreme_hours"),
        F.col("_peak.timestamp").alias("peak_timestamp"), F.col("_peak.precipitation").alias("peak_precipitation_mm"),
        F.col("_peak.wind_gusts_10m").alias("peak_wind_gust_kmh"), F.col("_peak.weather_code").alias("peak_weather_code")
    ).orderBy("city_name", "date")


def extreme_moments_by_city(rows: DataFrame, k: int = config.EXTREME_TOP_K,
                            salts: int = 32) -> DataFrame:
    """Report 2 per location: each location's k most extreme hours with a rank.

    Ranking runs in two rounds so that no location lands whole in one task:
    rows are first spread over `salts` buckets per location by a hash of the
    timestamp and cut to each bucket's top k, then at most k * salts rows per
    location are ranked.
    """
    order = [F.col("precipitation").desc_nulls_last(), F.col("wind_gusts_10m").desc_nulls_last(),
             F.col("timestamp").asc()]
    filtered = extreme_filter(rows).select(*schemas.EXTREME_NAMES)
    local = (filtered.withColumn("_salt", F.pmod(F.xxhash64("timestamp"), F.lit(salts)))
             .withColumn("_r", F.row_number().over(
                 Window.partitionBy("city_name", "_salt").orderBy(*order)))
             .filter(F.col("_r") <= k).drop("_salt", "_r"))
    ranked = local.withColumn("extreme_rank", F.row_number().over(
        Window.partitionBy("city_name").orderBy(*order)))
    return ranked.filter(F.col("extreme_rank") <= k).select(
        "city_name", "extreme_rank", *[c for c in schemas.EXTREME_NAMES if c != "city_name"])


def hourly_profile(current: DataFrame) -> DataFrame:
    """Per location and local hour of day: readings and rounded means."""
    agg = current.groupBy("city_name", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        *numbers.total_aggregates("temperature_2m", "t"), *numbers.total_aggregates("relative_humidity_2m", "rh"),
        *numbers.total_aggregates("heat_index", "hi"))
    out = _rounded(agg, {"avg_temp_c": ("t", True, 1), "avg_humidity_pct": ("rh", True, 1), "avg_heat_index": ("hi", True, 1)})
    return out.select("city_name", "hour", "readings", "avg_temp_c", "avg_humidity_pct", "avg_heat_index")


def monthly_summary(current: DataFrame) -> DataFrame:
    """Per location and calendar month of the local date."""
    agg = current.groupBy("city_name", F.trunc("date", "month").alias("month")).agg(
        F.count_distinct("date").alias("days"),
        *numbers.total_aggregates("temperature_2m", "t"), F.min("temperature_2m").alias("_t_min"), F.max("temperature_2m").alias("_t_max"),
        *numbers.total_aggregates("precipitation", "p"),
        F.count_if(F.col("is_severe_weather")).alias("_severe"))
    out = _rounded(agg, {"avg_temp_c": ("t", True, 1), "total_precipitation_mm": ("p", False, 2)}).withColumns(
        {"min_temp_c": F.round("_t_min", 1), "max_temp_c": F.round("_t_max", 1)})
    return out.select("city_name", "month", "days", "avg_temp_c", "min_temp_c", "max_temp_c",
                      "total_precipitation_mm", F.col("_severe").cast("long").alias("severe_weather_hours"))


def approx_daily_temperature_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per local date: exact reading count, approximate median and 95th percentile.

    percentile_approx keeps a mergeable sketch per date, so a date's values
    are never gathered in one place; with the default accuracy the rank error
    is at most 1/accuracy of the count.
    """
    t = current.filter(F.col("temperature_2m").isNotNull())
    return t.groupBy("date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("temperature_2m", 0.5, accuracy).alias("median_temp"),
        F.percentile_approx("temperature_2m", 0.95, accuracy).alias("p95_temp"))


def period_comparison(current: DataFrame, start: date, end: date) -> DataFrame:
    """Per location, the weather from ``start`` to ``end`` beside that of the equally long period before."""
    first = start - (end - start + timedelta(days=1))
    recent = F.col("date") >= F.lit(start)
    rows = current.where(F.col("date").between(F.lit(first), F.lit(end))).select(
        "city_name", recent.alias("_recent"), "is_severe_weather",
        *[F.when(which, F.col(c)).alias(f"{prefix}{c}") for which, prefix in ((recent, ""), (~recent, "previous_"))
          for c in ("temperature_2m", "precipitation")])
    agg = rows.groupBy("city_name").agg(
        F.count_if("_recent").alias("hours"), F.count_if(~F.col("_recent")).alias("previous_hours"),
        *numbers.total_aggregates("temperature_2m", "t"), *numbers.total_aggregates("previous_temperature_2m", "pt"),
        *numbers.total_aggregates("precipitation", "p"), *numbers.total_aggregates("previous_precipitation", "pp"),
        F.count_if(F.col("_recent") & F.col("is_severe_weather")).alias("severe_weather_hours"),
        F.count_if(~F.col("_recent") & F.col("is_severe_weather")).alias("previous_severe_weather_hours"))
    rounded = _rounded(agg, {
        "avg_temp_c": ("t", True, 1), "previous_avg_temp_c": ("pt", True, 1),
        "total_precipitation_mm": ("p", False, 2), "previous_total_precipitation_mm": ("pp", False, 2)})
    # The difference of the two means over their common denominator.
    def over_common(total: Column, n: str) -> Column:
        return total * F.col(n).cast("decimal(10,0)")

    plain = F.col("_t_wide").isNull() & F.col("_pt_wide").isNull()
    fits = F.col("_t_double").isNull() & F.col("_pt_double").isNull()
    exact = F.when(plain & fits, F.try_subtract(
        F.try_multiply(F.col("_t_sum"), F.col("_pt_n")), F.try_multiply(F.col("_pt_sum"), F.col("_t_n"))))
    t, pt = (F.coalesce(numbers.wide_total(a), numbers.plain_total(a)) for a in ("t", "pt"))
    both = F.col("_t_n") * F.col("_pt_n")
    wide = F.when(fits, numbers.rounded_wide(over_common(t, "_pt_n") - over_common(pt, "_t_n"), both, 1))
    mean, previous = (F.try_divide(F.coalesce(f"_{a}_double", F.col(f"_{a}_sum") / numbers.MICROS_PER_UNIT), F.col(f"_{a}_n"))
                      for a in ("t", "pt"))
    changed = numbers.with_rounded(rounded, "temp_change_c", exact, both, 1)
    return changed.withColumn("temp_change_c", F.coalesce(F.col("temp_change_c"), wide, F.round(mean - previous, 1))).select(
        "city_name", "hours", "previous_hours", "avg_temp_c", "previous_avg_temp_c", "temp_change_c",
        "total_precipitation_mm", "previous_total_precipitation_mm", "severe_weather_hours", "previous_severe_weather_hours")


def severe_weather_by_utc_hour(current: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per UTC hour, the locations with readings and those with severe weather.

    ``offsets`` holds each payload's utc_offset_seconds. Readings without one count
    under a NULL hour. Locations are combined first, so no distinct set is gathered.
    """
    moment = F.col("timestamp") - F.make_dt_interval(secs=F.col("utc_offset_seconds"))
    placed = current.join(offsets, "payload_id", "left").withColumn("utc_hour", F.date_trunc("hour", moment))
    by_location = placed.groupBy("utc_hour", "city_name").agg(
        F.max("is_severe_weather").alias("_severe"), F.max("precipitation").alias("_p"), F.max("wind_gusts_10m").alias("_g"))
    return by_location.groupBy("utc_hour").agg(
        F.count("*").alias("locations"), F.count_if("_severe").alias("severe_locations"),
        F.max("_p").alias("max_precipitation_mm"), F.max("_g").alias("max_wind_gust_kmh"))
