"""Read the raw input tables with their declared schemas.

Nothing is inferred: each reader binds the declared schema, so a file that
drifts fails loudly instead of silently changing a type. Parquet scans keep
column pruning and filter pushdown, since every later projection and filter is
expressed on these DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake import schemas


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Inputs:
    """The four raw tables of one ingestion landing area."""

    payloads: DataFrame
    locations: DataFrame
    hourly_variables: DataFrame
    fetch_runs: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Inputs":
        folder = folder.rstrip("/")
        return cls(
            payloads=read_table(spark, f"{folder}/payloads.parquet", schemas.PAYLOADS),
            locations=read_table(spark, f"{folder}/locations.parquet", schemas.LOCATIONS),
            hourly_variables=read_table(
                spark, f"{folder}/hourly_variables.parquet", schemas.HOURLY_VARIABLES),
            fetch_runs=read_table(spark, f"{folder}/fetch_runs.parquet", schemas.FETCH_RUNS),
        )


def requested_variables(hourly_variables: DataFrame) -> tuple[str, ...]:
    """Names of the requested variables in configured order.

    The list shapes the payload schema, so it is needed when the plan is built.
    It comes from the configuration table, one row per variable.
    """
    rows = (hourly_variables.filter(F.col("requested"))
            .select("variable", "position")
            .orderBy("position", "variable")
            .collect())
    names = tuple(r["variable"] for r in rows)
    if not names:
        raise ValueError("no hourly variable is marked as requested")
    return names
