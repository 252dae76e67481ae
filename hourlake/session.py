"""Session settings and the shared work folder the jobs write into.

Every job pins the session time zone to UTC (times in payloads are local
wall-clock times that the table labels as UTC, so no shift may happen) and
turns on adaptive execution, which re-plans joins at runtime: a side that turns
out small is broadcast, and a skewed partition is split across tasks.

Jobs that materialise intermediate tables or publish results write below the
checkpoint folder the cluster names in ``spark.checkpoint.dir``, a shared
location every executor can reach. A local session may leave it unset; then its
warehouse folder is used instead and registered as the checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}
# Hourly rows that one task sorts at once, about 300 MB of memory.
ROWS_PER_TASK = 1_000_000


def ship_code() -> None:
    """Send this package's Python helpers to executors by value.

    Vectorised helpers (Unicode normalisation, the fetch) run in Python
    workers; pickling them by value means executors need no installed copy.
    """
    import hourlake

    cloudpickle.register_pickle_by_value(hourlake)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings every job relies on."""
    ship_code()
    for key, value in _SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_hourlake"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def table_or_none(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is stored there yet.

    Only a missing path means that. Any other storage error is raised, since
    treating it as an empty table would lose or repeat stored rows.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks to deal ``rows`` to: their number grows with the rows, so that what one
    task sorts stays small enough for its memory at any size."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job; never shared between runs."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work area and read it back.

    This cuts the lineage: later stages, and recovery from a lost executor,
    read the columnar table instead of recomputing the plan that produced it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
