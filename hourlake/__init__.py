"""hourlake: a Spark-native engine for hourly, per-location observation payloads.

It lands raw JSON fetch results, isolates bad payloads, flattens and types the
hourly arrays, derives a heat index, a deviation from the daily mean and a
severe-weather flag, checks and publishes the hourly table, and answers the
daily-summary, extreme-moments and monitoring reports as DataFrame jobs.
"""

__version__ = "0.1.0"
