"""Landing: each fetch result exactly once.

The collector may deliver a fetch result twice; the copies are identical in every
column and share a payload_id. Which rows are copies is decided on ids and file
positions alone, so bodies are never shuffled: the few rows to leave out are sent to
the tasks that read the bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.session import materialize

# Where a row was read from; unique and the same whenever the file is read.
PLACE = {"_file": "_metadata.file_path", "_row": "_metadata.row_index"}
# Copies are broadcast up to this many; beyond, they are joined by place.
BROADCAST_COPIES = 1_000_000


def with_place(payloads: DataFrame) -> DataFrame:
    """Payloads read from Parquet files, with the file and row of each."""
    return payloads.select("*", *[F.col(source).alias(name) for name, source in PLACE.items()])


def drop_copies(placed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The first row of each payload_id that isn't among the ``stored`` ones, without its place."""
    ids = placed.select("payload_id", *PLACE)
    place = F.struct(*PLACE)
    several = ids.groupBy("payload_id").agg(F.min(place).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    again = ids.join(several, "payload_id").where(place != F.col("_first")).select(*PLACE)
    if stored is not None:
        again = again.union(ids.join(stored.select("payload_id"), "payload_id", "left_semi").select(*PLACE)).distinct()
    again = materialize(again, "copies")
    again = F.broadcast(again) if again.count() <= BROADCAST_COPIES else again.hint("merge")
    return placed.join(again, list(PLACE), "left_anti").drop(*PLACE)
