"""Declared schemas of the input tables and of the published hourly table.

Both ends are declared and nothing is inferred: raw tables are read with these
schemas, and the hourly table is bound to its fixed 19-column schema before it
is written.
"""

from pyspark.sql import types as T

from hourlake import config

LOCATIONS = T.StructType([
    T.StructField("city_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

FETCH_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("run_kind", T.StringType()),
    T.StructField("past_days", T.IntegerType()),
    T.StructField("forecast_days", T.IntegerType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("hourly", T.StringType()),
])

HOURLY_VARIABLES = T.StructType([
    T.StructField("variable", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("unit", T.StringType()),
    T.StructField("value_kind", T.StringType()),
    T.StructField("requested", T.BooleanType()),
])

PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Measures stored as doubles, in the stored column order.
MEASURE_COLUMNS = (
    "temperature_2m",
    "apparent_temperature",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
    "wind_gusts_10m",
    "pressure_msl",
    "cloud_cover",
)
CODE_COLUMNS = config.CODE_VARIABLES
READING_COLUMNS = MEASURE_COLUMNS + CODE_COLUMNS

# The published hourly table, in stored order. The flag "required" marks the
# columns a load rejects when they hold a NULL.
HOURLY_TABLE_COLUMNS = (
    ("city_name", T.StringType(), True),
    ("latitude", T.DoubleType(), True),
    ("longitude", T.DoubleType(), True),
    ("timestamp", T.TimestampType(), True),
    ("date", T.DateType(), True),
    ("hour", T.LongType(), True),
    ("temperature_2m", T.DoubleType(), False),
    ("apparent_temperature", T.DoubleType(), False),
    ("relative_humidity_2m", T.DoubleType(), False),
    ("precipitation", T.DoubleType(), False),
    ("wind_speed_10m", T.DoubleType(), False),
    ("wind_gusts_10m", T.DoubleType(), False),
    ("pressure_msl", T.DoubleType(), False),
    ("cloud_cover", T.DoubleType(), False),
    ("weather_code", T.LongType(), False),
    ("heat_index", T.DoubleType(), False),
    ("temp_deviation_from_daily_mean", T.DoubleType(), False),
    ("is_severe_weather", T.BooleanType(), False),
    ("fetched_at", T.TimestampType(), True),
)

HOURLY_TABLE = T.StructType([T.StructField(n, t, True) for n, t, _ in HOURLY_TABLE_COLUMNS])
HOURLY_TABLE_NAMES = tuple(n for n, _, _ in HOURLY_TABLE_COLUMNS)
REQUIRED_COLUMNS = tuple(n for n, _, req in HOURLY_TABLE_COLUMNS if req)

# Columns of the streaming hourly table: no daily deviation, since a day's mean
# is not final while late payloads can still reach it.
STREAM_HOURLY_NAMES = tuple(n for n in HOURLY_TABLE_NAMES if n != "temp_deviation_from_daily_mean")

# Stored readings: typed hours of every accepted payload, and where each came from.
READINGS = T.StructType([
    *[f for f in HOURLY_TABLE.fields if f.name not in ("temp_deviation_from_daily_mean", "fetched_at")],
    T.StructField("payload_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

DAILY_SUMMARY_NAMES = (
    "city_name", "date", "avg_temp_c", "min_temp_c", "max_temp_c", "temp_range_c",
    "avg_humidity_pct", "total_precipitation_mm", "avg_wind_speed_kmh",
    "max_wind_gust_kmh", "severe_weather_hours", "avg_heat_index",
)
_SUMMARY_TYPES = {"city_name": T.StringType(), "date": T.DateType(), "severe_weather_hours": T.LongType()}
DAILY_SUMMARY = T.StructType([T.StructField(n, _SUMMARY_TYPES.get(n, T.DoubleType())) for n in DAILY_SUMMARY_NAMES])

EXTREME_NAMES = (
    "city_name", "timestamp", "temperature_2m", "apparent_temperature", "wind_gusts_10m",
    "precipitation", "weather_code", "heat_index", "is_severe_weather",
)
