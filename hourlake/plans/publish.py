"""Atomic replacement of a published table on plain Parquet.

A failed ``overwrite`` of a Parquet folder can leave it empty, so a table is
never overwritten in place. Each load writes a fresh version folder; only after
the write succeeded and the checks passed is the version recorded in the
table's version log, a small append-only Parquet dataset next to the versions.
Readers resolve the newest recorded version, so they see either the old table
or the new one, and a failed load leaves the previous version readable and
unchanged. The log lives in the same shared folder as the data, so any session
finds the current version.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlake.session import table_or_none

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("row_count", T.LongType()),
])


class VersionedTable:
    """A table under ``root``: versions in ``root/v=<id>``, the log in ``root/_log``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"

    def _log(self) -> DataFrame | None:
        return table_or_none(self.spark, self.log_path, _LOG_SCHEMA)

    def current_version(self) -> str | None:
        log = self._log()
        if log is None:
            return None
        row = log.orderBy(F.col("published_at").desc(), F.col("version").desc()).select("version").first()
        return None if row is None else row["version"]

    def versions(self) -> list[str]:
        """All recorded versions, oldest first."""
        log = self._log()
        return [] if log is None else [r["version"] for r in log.orderBy("published_at", "version").collect()]

    def new_version(self) -> str:
        """A name for a version, unused so far."""
        return f"v={datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        version = self.current_version()
        if version is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.root}/{version}")

    def stage(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write a new, unpublished version and return its name."""
        version = self.new_version()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{version}")
        return version

    def commit(self, version: str, row_count: int) -> None:
        """Record a staged version as current: one appended log file."""
        entry = self.spark.createDataFrame(
            [(version, datetime.now(timezone.utc), int(row_count))], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
