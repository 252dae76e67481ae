"""Defaults of the ingestion job: what it requests, what it stores, how it judges readings.

Every value here is a parameter default; the jobs take overrides as arguments.
"""

# Variables typed as an integer weather code instead of a decimal measure.
CODE_VARIABLES = ("weather_code",)

# Request defaults: days of history, days of forecast, and the time zone the
# service uses to render times (local wall-clock time, no offset).
PAST_DAYS = 7
FORECAST_DAYS = 0
TIMEZONE = "auto"

# Fetch policy: seconds before a request times out, retries, backoff factor and
# the HTTP statuses that are retried.
REQUEST_TIMEOUT_SECONDS = 30
MAX_RETRIES = 3
RETRY_BACKOFF_FACTOR = 0.5
RETRY_STATUSES = (429, 500, 502, 503, 504)

# Weather codes from 65 to 99 inclusive mark an hour as severe.
SEVERE_CODE_MIN = 65
SEVERE_CODE_MAX = 99

# Heat index: the Celsius form of the NOAA regression, applied when the
# temperature is at least 27 °C and the humidity at least 40 %.
HEAT_INDEX_MIN_TEMP = 27.0
HEAT_INDEX_MIN_HUMIDITY = 40.0
# Coefficients of 1, T, R, T*R, T^2, R^2, T^2*R, T*R^2, T^2*R^2, summed in this order.
HEAT_INDEX_COEFFICIENTS = (
    -8.784695,
    1.61139411,
    2.338549,
    -0.14611605,
    -0.012308094,
    -0.016424828,
    0.002211732,
    0.00072546,
    -0.000003582,
)

# Report 2: thresholds of the extreme filter and the number of rows kept.
EXTREME_GUST_KMH = 50.0
EXTREME_PRECIPITATION_MM = 5.0
EXTREME_TOP_K = 10

# Plausibility rules: (rule name, column, lowest allowed, highest allowed).
RANGE_RULES = (
    ("temperature_range", "temperature_2m", -60.0, 60.0),
    ("humidity_range", "relative_humidity_2m", 0.0, 100.0),
)

# Freshness: a location is stale when its newest successful fetch is older than this.
FRESHNESS_HOURS = 25

# Transport outcomes other than ok.
TRANSPORT_FAILURES = ("timeout", "connection_error", "http_error", "request_error")
