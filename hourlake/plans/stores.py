"""Stored tables that later runs update: merged current readings with their daily summary,
and the per-location high-water marks of an append-only table.

No stored file is ever replaced in place. New contents go to folders of their own and
become visible with one commit, so a job that stops at any point leaves the tables as
they were.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlake import schemas, session
from hourlake.operators import hourly as hourly_ops
from hourlake.operators import merge, reports
from hourlake.plans.publish import VersionedTable

_VERSION = T.StructField("version", T.StringType())
CURRENT = T.StructType([*schemas.HOURLY_TABLE.fields, *[f for f in schemas.READINGS.fields if f.name in (*merge.SOURCE_ORDER, "received_at")]])
_LOAD = "landed_date date, payloads long, hours_added long, hours_changed long, days_updated long, rows_stored long"
_COMMIT = f"version string, dates array<date>, batch_id long, rows_stored long, loads array<struct<{_LOAD.replace(' ', ':').replace(',:', ', ')}>>"
_EPOCH = date(1970, 1, 1)


def write_by_date(df: DataFrame, path: str, rows: int) -> None:
    """Write partitioned by date, each task holding a contiguous range of (date, city_name,
    timestamp): a task writes files for few dates, and a busy date or location-day is still
    split across tasks by the sampled range bounds. ``rows`` tells about how many there are."""
    order = [c for c in ("date", "city_name", "timestamp") if c in df.columns]
    df.repartitionByRange(session.tasks_for(df.sparkSession, rows), *order).write.mode("overwrite").partitionBy("date").parquet(path)


class CurrentReadingsStore:
    """Current readings, one per location-hour, and their daily summary.

    Both are Parquet tables partitioned by version and date. A load reads and rewrites only
    the dates it changes, under a new version, and a row in ``commits`` then names these
    dates. Of every date, the newest committed version counts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = path.rstrip("/")

    def _commits(self) -> DataFrame | None:
        return session.table_or_none(self.spark, f"{self.root}/commits", T.StructType.fromDDL(_COMMIT))

    def dates(self) -> dict[date, str]:
        """Each stored date and the version that holds it."""
        commits = self._commits()
        if commits is None:
            return {}
        held = commits.select("version", F.explode("dates").alias("date")).groupBy("date").agg(F.max("version"))
        return dict(map(tuple, held.collect()))

    def _read(self, table: str, schema: T.StructType, only: set[date] | None = None) -> DataFrame:
        """Rows of the stored dates. The choice of versions is a filter on partition columns,
        like any on ``date``, so no other file is read."""
        chosen = [f"{day}/{version}" for day, version in self.dates().items() if only is None or day in only]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(T.StructType([*schema.fields, _VERSION])).parquet(f"{self.root}/{table}")
        return rows.where(F.concat_ws("/", F.col("date").cast("string"), "version").isin(chosen)).select(*schema.names)

    def stored(self, only: set[date] | None = None) -> DataFrame:
        """Current rows with derived columns and the source order of each."""
        return self._read("readings", CURRENT, only)

    def table(self) -> DataFrame:
        """The 19-column current table."""
        return hourly_ops.conform(self.stored())

    def summary(self) -> DataFrame:
        """The daily summary of the current readings."""
        return self._read("summary", schemas.DAILY_SUMMARY)

    def log(self) -> DataFrame:
        """One row per date on which payloads landed: what loading them did."""
        commits = self._commits()
        loads = self.spark.createDataFrame([], _LOAD) if commits is None else commits.select(F.inline("loads"))
        # Payloads that land for a date already loaded add to its row.
        return loads.groupBy("landed_date").agg(*[
            F.sum(c).alias(c) for c in ("payloads", "hours_added", "hours_changed", "days_updated")], F.max("rows_stored").alias("rows_stored"))

    def upsert(self, rows: DataFrame) -> None:
        """Merge typed rows with their source order; each location-hour keeps its newest source."""
        self._merge(rows.withColumn("step", F.lit(0)), {}, -1)

    def load(self, payloads: DataFrame, readings: DataFrame, until: date | None = None) -> None:
        """Merge what has landed since the last load, and log it by the UTC date of landing.

        ``until`` leaves payloads that landed later to a later load. Everything up to the last
        landing date and batch on record has been loaded, so these two tell what is new.
        """
        commits = self._commits()
        landed = F.to_date("landed_at")
        new = F.lit(True)
        if commits is not None:
            seen = commits.agg(F.max("batch_id").alias("batch"), F.max(F.array_max("loads.landed_date")).alias("day")).first()
            if seen["day"] is not None:
                new = (F.col("batch_id") > seen["batch"]) | (landed > F.lit(seen["day"]))
                until = until and max(until, seen["day"])
        if until is not None:
            new = new & (landed <= F.lit(until))
        counts = {r["day"]: r for r in payloads.where(new).groupBy(landed.alias("day")).agg(
            F.count("*").alias("n"), F.max("batch_id").alias("batch")).collect()}
        if counts:
            self._merge(readings.where(new).withColumn("step", F.unix_date(landed)), {day: r["n"] for day, r in counts.items()},
                        max(r["batch"] for r in counts.values()))

    def _merge(self, rows: DataFrame, payloads: dict[date, int], batch_id: int) -> None:
        held = self.dates()
        known = held.keys() & {r[0] for r in rows.select("date").distinct().collect()} if held else set()
        stored = self.stored(known) if known else None
        count = rows.count() + (0 if stored is None else stored.count())
        steps = session.materialize(merge.merge_steps(rows, stored, session.tasks_for(self.spark, count)), "merge-steps")
        news = F.col("step").isNotNull() & (F.col("added") | F.col("changed"))
        done = {_EPOCH + timedelta(days=r["step"]): r for r in steps.where(news).groupBy("step").agg(
            F.count_if("added").alias("added"), F.count_if("changed").alias("changed"),
            F.count_distinct("city_name", "date").alias("days")).collect()}
        dates = sorted(r[0] for r in steps.select("date").distinct().collect())
        version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        if dates:
            current = steps.where(F.col("current").isNotNull()).select(
                *merge.KEY, "date", F.hour("timestamp").cast("long").alias("hour"), "current.*")
            count = current.count()
            table = merge.current_table(current, session.tasks_for(self.spark, count), len(dates)).select(*CURRENT.names)
            table.write.mode("overwrite").partitionBy("date").parquet(f"{self.root}/readings/version={version}")
            written = self.spark.read.schema(CURRENT).parquet(f"{self.root}/readings/version={version}")
            write_by_date(reports.summarise_days(written), f"{self.root}/summary/version={version}", count)
        commits = self._commits()
        total = 0 if commits is None else commits.orderBy(F.desc("version")).select("rows_stored").first()[0]
        loads = []
        for day in sorted(payloads):
            added, changed, days = (done[day][c] for c in ("added", "changed", "days")) if day in done else (0, 0, 0)
            total += added
            loads.append((day, payloads[day], added, changed, days, total))
        if not payloads:
            total += sum(r["added"] for r in done.values())
        self._commit((version, dates, batch_id, total, loads))

    def _commit(self, row: tuple) -> None:
        """Make a version count: one small file."""
        self.spark.createDataFrame([row], _COMMIT).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")


class HighWaterMarkStore:
    """Append-only hourly rows plus each location's high-water mark.

    Every append writes its rows and the new marks into a folder of its own and
    records both in one commit. An append that stops before the commit leaves only
    a folder nobody reads, so running it again neither loses nor repeats rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.appends = VersionedTable(spark, root)

    def current_marks(self) -> DataFrame | None:
        version = self.appends.current_version()
        return None if version is None else self.spark.read.parquet(f"{self.appends.root}/{version}/marks")

    def append(self, rows: DataFrame) -> None:
        """Append the rows above each location's mark and advance the marks."""
        start = self.current_marks()
        version = self.appends.new_version()
        folder = f"{self.appends.root}/{version}"
        merge.watermark_append(rows, start).write.parquet(f"{folder}/rows")
        appended = self.spark.read.parquet(f"{folder}/rows")
        merge.updated_marks(appended, start).write.parquet(f"{folder}/marks")
        self.appends.commit(version, appended.count())

    def table(self) -> DataFrame:
        """The rows of all recorded appends; at least one must have been made."""
        return self.spark.read.parquet(*[f"{self.appends.root}/{v}/rows" for v in self.appends.versions()])
