"""The lasting tables of a landing area, which all jobs over it share.

New payload files are found by a file stream with a checkpoint. Each payload is decoded
once, when it lands, and stored in two tables that only grow:

- ``payloads``: every payload once, with its body, its status and its typed series;
- ``readings``: one row per hour of every accepted payload, partitioned by local date. A
  batch's rows are added when a job first asks for readings; monitoring never waits for them.

Both are columnar, so monitoring reads a few small columns and reports read the dates and
measures they need; neither parses JSON or moves a body. A batch is written into folders
named after it, with overwrite, so one that is repeated after a failure replaces itself.

The tables belong to the area's oldest payload file and to its configuration. When either
is replaced, new tables are started, so results always are what the folder holds. Landed
files must not be changed in place otherwise.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlake import schemas, session
from hourlake.operators import decode as decode_ops
from hourlake.operators import hourly as hourly_ops
from hourlake.sources import landing
from hourlake.sources.tables import Inputs, requested_variables
from hourlake.streaming.payload_stream import landing_glob, run_until_caught_up

# To be raised when the stored columns or their meaning change.
_FORMAT = 1
# Batches whose hourly rows are stored.
_ADDED = "batch_id long"


class LandingArea:
    """A folder with payloads, locations, hourly_variables and fetch_runs, and its lasting tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = session.configure(spark)
        self.folder = folder.rstrip("/")
        self.inputs = Inputs.from_folder(spark, folder)

    @cached_property
    def variables(self) -> tuple[str, ...]:
        return requested_variables(self.inputs.hourly_variables)

    @cached_property
    def home(self) -> str:
        """The folder of this area's lasting tables."""
        def files(name: str) -> DataFrame:
            listed = self.spark.read.format("binaryFile").load(f"{self.folder}/{name}.parquet")
            return listed.select(F.col("modificationTime").cast("string").alias("changed"), "path", "length").orderBy("changed", "path")

        known = [_FORMAT, self.folder, files("payloads").head(1), files("locations").collect(), files("hourly_variables").collect()]
        return f"{session.checkpoint_root(self.spark)}/areas/{hashlib.sha256(repr(known).encode()).hexdigest()[:20]}"

    def _typed(self) -> T.StructType:
        """Columns of stored payloads."""
        series = T.StructType([T.StructField("time", T.ArrayType(T.StringType())),
                               *[T.StructField(v, T.ArrayType(T.DoubleType())) for v in self.variables]])
        raw = [f for f in schemas.PAYLOADS.fields if f.name != "status"]
        return T.StructType([*raw, *T.StructType.fromDDL(
            "transport_status string, status string, hours long, fetched boolean, utc_offset_seconds long").fields,
            T.StructField("series", series), T.StructField("batch_id", T.LongType())])

    def _land(self, batch: DataFrame, batch_id: int) -> None:
        stored = session.table_or_none(self.spark, f"{self.home}/payloads", self._typed())
        fresh = landing.drop_copies(batch, None if stored is None else stored.where(F.col("batch_id") < batch_id))
        cores = self.spark.sparkContext.defaultParallelism
        if batch.rdd.getNumPartitions() < cores:  # a landing of a few small files
            fresh = fresh.repartition(cores)
        decode_ops.decode(fresh, self.variables).write.mode("overwrite").option("compression", "zstd").parquet(
            f"{self.home}/payloads/batch_id={batch_id}")

    def _add_readings(self, batch_id: int) -> None:
        """Write the hourly rows of a landed batch.

        Payloads are dealt to tasks by the first hour they hold, while their series are still
        compact arrays, and become rows only there. A task so writes files for few dates.
        """
        accepted = decode_ops.accepted(self.payloads.where(F.col("batch_id") == batch_id))
        hours = accepted.agg(F.sum("hours")).first()[0] or 0
        dealt = accepted.select("status", "city_name", *hourly_ops.LINEAGE_COLUMNS, "series").repartitionByRange(
            session.tasks_for(self.spark, hours), F.col("series.time")[0], "payload_id")
        rows = hourly_ops.with_heat_and_severity(hourly_ops.hourly_readings(dealt, self.inputs.locations, self.variables))
        rows.sortWithinPartitions("date", "city_name", "timestamp").write.mode("overwrite").option("compression", "zstd").partitionBy(
            "date").parquet(f"{self.home}/readings/batch_id={batch_id}")
        self.spark.createDataFrame([(batch_id,)], _ADDED).coalesce(1).write.mode("append").parquet(f"{self.home}/readings_added")

    @cached_property
    def _caught_up(self) -> bool:
        stream = self.spark.readStream.schema(schemas.PAYLOADS).parquet(landing_glob(self.folder))
        run_until_caught_up(landing.with_place(stream).writeStream.foreachBatch(self._land), f"{self.home}/landing")
        return True

    @cached_property
    def payloads(self) -> DataFrame:
        """Every payload once, decoded."""
        found = session.table_or_none(self.spark, f"{self.home}/payloads", self._typed()) if self._caught_up else None
        return self.spark.createDataFrame([], self._typed()) if found is None else found

    @cached_property
    def hour_tasks(self) -> int:
        """How many tasks to deal the hourly rows of all accepted payloads to."""
        return session.tasks_for(self.spark, decode_ops.accepted(self.payloads).agg(F.sum("hours")).first()[0] or 0)

    @cached_property
    def first_dates(self) -> int:
        """On how many dates accepted payloads begin: about as many as the hourly rows have."""
        begins = F.substring(F.col("series.time")[0], 1, 10)
        return decode_ops.accepted(self.payloads).agg(F.count_distinct(begins)).first()[0]

    @cached_property
    def unsorted_readings(self) -> DataFrame:
        """The same rows straight from the stored series, without heat index and severe flag: for merges
        and the like, which take each payload once and deal its rows anew, so that a table by date wouldn't help them."""
        return hourly_ops.hourly_readings(self.payloads, self.inputs.locations, self.variables, ["batch_id"])

    @cached_property
    def readings(self) -> DataFrame:
        """Typed, located rows of all accepted payloads, with heat index and severe flag; filters on date prune the scan."""
        added = session.table_or_none(self.spark, f"{self.home}/readings_added", T.StructType.fromDDL(_ADDED))
        known = set() if added is None else {r[0] for r in added.collect()}
        for batch_id in sorted({r[0] for r in self.payloads.select("batch_id").distinct().collect()} - known):
            self._add_readings(batch_id)
        found = session.table_or_none(self.spark, f"{self.home}/readings", schemas.READINGS)
        return self.spark.createDataFrame([], schemas.READINGS) if found is None else found
