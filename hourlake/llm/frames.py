"""Running numpy functions over Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourlake.llm.words import slices
from hourlake.session import configure


def struct(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def add_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]], columns: str,
                text: str = "text") -> DataFrame:
    """All rows and columns of ``df`` plus those that ``compute`` returns for each slice.

    Input columns that share a name with a new column are replaced.
    """
    configure(df.sparkSession)
    new = struct(columns)
    base = df.drop(*new.names)
    names = [*base.columns, *new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield pa.RecordBatch.from_arrays([*batch.columns, *compute(batch)], names=names)

    return base.mapInArrow(run, StructType([*base.schema.fields, *new.fields]))


def emit_rows(df: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]], columns: str,
              text: str = "text") -> DataFrame:
    """The rows that ``compute`` returns for each slice, any number of them."""
    configure(df.sparkSession)
    schema = struct(columns)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield pa.RecordBatch.from_arrays(compute(batch), names=names)

    return df.mapInArrow(run, schema)


def hide_columns(df: DataFrame, used: list[str]) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Rename the columns an operator doesn't use, so that none clashes with its own.

    Returns the renamed frame and a function that selects the original columns back.
    """
    names = [c if c in used else f"_column_{i}" for i, c in enumerate(df.columns)]

    def restore(result: DataFrame) -> DataFrame:
        return result.select(*names).toDF(*df.columns)

    return df.toDF(*names), restore


def with_key(df: DataFrame, column: str = "doc_id", key: str = "_key") -> DataFrame:
    """Add a never-null copy of an id: null ids share the smallest long."""
    return df.withColumn(key, F.coalesce(F.col(column), F.lit(-(1 << 63)).cast("long")))
