"""Streaming versions of the ingestion jobs.

Each job reads the landing area as a stream (see payload_stream), reuses the
batch operators on every micro-batch, and keeps its progress in a checkpoint so
that stopping and starting again neither loses nor repeats a payload. The
``(spark, folder)`` entry points run a job until it has caught up with the
landing area and return the sink's contents. Tables and checkpoints lie with the
area's other lasting tables, so a second call goes on where the first one stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake import schemas, session
from hourlake.operators import decode as decode_ops
from hourlake.operators import hourly as hourly_ops
from hourlake.operators import monitoring, reports
from hourlake.plans.area import LandingArea
from hourlake.plans.publish import VersionedTable
from hourlake.plans.stores import CurrentReadingsStore
from hourlake.streaming.payload_stream import (batch_folder_writer, landing_glob, payload_stream, read_batch_folders,
                                               run_until_caught_up)


def stream_rows(batch: DataFrame, locations: DataFrame, variables: Sequence[str]) -> DataFrame:
    """A batch's hourly rows with heat index, severe flag and fetched_at."""
    decoded = decode_ops.decode(batch, variables)
    rows = hourly_ops.with_heat_and_severity(hourly_ops.hourly_readings(decoded, locations, variables))
    return rows.withColumn("fetched_at", F.col("received_at"))


# Hourly rows -------------------------------------------------------------------

def start_hourly_table(stream: DataFrame, locations: DataFrame, variables: Sequence[str],
                       table: str, checkpoint: str) -> None:
    """Append each batch's hourly rows (no daily deviation) to ``table``."""
    sink = batch_folder_writer(table)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = stream_rows(batch, locations, variables)
        sink(hourly_ops.conform(rows, schemas.STREAM_HOURLY_NAMES), batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(process), checkpoint)


def start_payload_rejects(stream: DataFrame, variables: Sequence[str], table: str, checkpoint: str) -> None:
    """Append each batch's rejected payloads, with the reason, to the quarantine."""
    sink = batch_folder_writer(table)

    def process(batch: DataFrame, batch_id: int) -> None:
        sink(decode_ops.rejects(decode_ops.decode(batch, variables)), batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(process), checkpoint)


def start_fetch_summary(stream: DataFrame, variables: Sequence[str], table: VersionedTable,
                        checkpoint: str) -> None:
    """Keep per-run fetch counts; every batch publishes the full, updated table."""
    counts = monitoring.fetch_summary(decode_ops.decode(stream, variables).select(
        "run_id", "fetched", "status"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        staged = batch.select("run_id", "attempted", "fetched", "failed", "empty_series")
        version = table.stage(staged)
        table.commit(version, -1)

    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def start_latest_readings(stream: DataFrame, locations: DataFrame, variables: Sequence[str],
                          store: CurrentReadingsStore, checkpoint: str) -> None:
    """Upsert every batch into the current readings and summarise the days it touches."""
    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_ops.decode(batch, variables)
        # Stored first: the merge goes over the rows several times, and bodies are to be parsed once.
        store.upsert(session.materialize(hourly_ops.hourly_readings(decoded, locations, variables), "batch-rows"))

    run_until_caught_up(stream.writeStream.foreachBatch(process), checkpoint)


def start_daily_summary_watermarked(stream: DataFrame, locations: DataFrame, variables: Sequence[str],
                                    table: str, checkpoint: str, lateness: str = "8 days") -> None:
    """Emit each location-day's summary once the event-time watermark passes it.

    Hourly rows carry their local hour as event time. A day's group is final
    when the watermark (the newest hour seen minus ``lateness``) passes its
    end; rows for days already emitted are late and ignored. No hour can have been
    read a day before it came, so rows dated later than that are left out: one of them
    would move the watermark past all others.
    """
    decoded = decode_ops.decode(stream, variables)
    rows = hourly_ops.with_heat_and_severity(hourly_ops.hourly_readings(decoded, locations, variables))
    rows = rows.where(F.col("timestamp") < F.col("landed_at") + F.expr("INTERVAL 1 DAY")).withWatermark("timestamp", lateness)
    agg = rows.groupBy("city_name", F.window("timestamp", "1 day").alias("day")).agg(
        *reports.summary_aggregates())
    sink = batch_folder_writer(table)

    def process(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("date", F.to_date(F.col("day.start"))).drop("day")
        sink(reports.summary_columns(dated, ["city_name", "date"]), batch_id)

    run_until_caught_up(agg.writeStream.outputMode("append").foreachBatch(process), checkpoint)


# Entry points over a landing folder ----------------------------------------------

def _setup(spark: SparkSession, folder: str, purpose: str) -> tuple[LandingArea, DataFrame, str, str]:
    """The landing area, its payloads as a stream, and where the job's table and checkpoint lie."""
    area = LandingArea(spark, folder)
    return area, payload_stream(spark, landing_glob(folder)), f"{area.home}/{purpose}/table", f"{area.home}/{purpose}/checkpoint"


def stream_hourly_table(spark: SparkSession, folder: str) -> DataFrame:
    area, stream, table, checkpoint = _setup(spark, folder, "stream_hourly")
    start_hourly_table(stream, area.inputs.locations, area.variables, table, checkpoint)
    empty = hourly_ops.conform(spark.createDataFrame([], schemas.HOURLY_TABLE), schemas.STREAM_HOURLY_NAMES)
    return read_batch_folders(spark, table, empty.schema)


def stream_payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    area, stream, table, checkpoint = _setup(spark, folder, "stream_rejects")
    start_payload_rejects(stream, area.variables, table, checkpoint)
    return read_batch_folders(spark, table, "payload_id long, run_id long, city_name string, "
                                            "reason string, http_status int, body string")


def stream_fetch_summary(spark: SparkSession, folder: str) -> DataFrame:
    area, stream, table, checkpoint = _setup(spark, folder, "stream_fetch_summary")
    target = VersionedTable(spark, table)
    start_fetch_summary(stream, area.variables, target, checkpoint)
    return target.read()


def _latest(spark: SparkSession, folder: str, purpose: str) -> CurrentReadingsStore:
    area, stream, table, checkpoint = _setup(spark, folder, purpose)
    store = CurrentReadingsStore(spark, table)
    start_latest_readings(stream, area.inputs.locations, area.variables, store, checkpoint)
    return store


def stream_latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    return _latest(spark, folder, "stream_latest").table()


def stream_daily_summary_latest(spark: SparkSession, folder: str) -> DataFrame:
    return _latest(spark, folder, "stream_latest").summary().orderBy("city_name", "date")


def stream_daily_summary_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    area, stream, table, checkpoint = _setup(spark, folder, "stream_daily_watermarked")
    start_daily_summary_watermarked(stream, area.inputs.locations, area.variables, table, checkpoint)
    return read_batch_folders(spark, table, schemas.DAILY_SUMMARY)
