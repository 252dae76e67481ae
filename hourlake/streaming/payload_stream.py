"""Payloads as a stream, in landing order, each fetch once.

The landing area is read with the file stream source, oldest files first.
Delivery copies share a payload_id and may arrive in any later batch, and rows
need not arrive in landed_at order, so copies are dropped with exact streaming
deduplication on payload_id: its state keeps one key per payload seen, and no
watermark can discard a genuine late arrival. For very large landing areas,
run the session with the RocksDB state store provider so this state lives on
local disk. Sinks are written per micro-batch into a folder named after the
batch id, with overwrite, so a batch replayed after a failure replaces its own
output and is never counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hourlake import schemas, session


def landing_glob(folder: str) -> str:
    """A pattern that matches the folder's payloads, be they one file or a folder of files."""
    return f"{folder.rstrip('/')}/payloads.parque[t]"


def payload_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of landed payloads with delivery copies dropped.

    ``source`` is a folder of Parquet files, or a glob naming them.
    """
    reader = spark.readStream.schema(schemas.PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source)
    return stream.dropDuplicates(["payload_id"])


def batch_folder_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink that appends each batch as its own folder, idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_batch_folders(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batches written by batch_folder_writer, without the batch column."""
    stored = session.table_or_none(spark, path)
    return spark.createDataFrame([], schema) if stored is None else stored.drop("batch_id")


def run_until_caught_up(writer, checkpoint: str, name: str | None = None) -> None:
    """Start a stream that processes everything available, then stops.

    Progress is kept in ``checkpoint``; starting again with the same checkpoint
    resumes after the last committed batch.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
