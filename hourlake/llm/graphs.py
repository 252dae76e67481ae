"""Linking rows that share a key, and connected components, without gathering a group.

Both work on pairs of long ids (a, b), for groups and components of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.llm.frames import struct
from hourlake.session import materialize


def star_links(keyed: DataFrame) -> DataFrame:
    """Link every id to one other id of each key it has; rows (key long, id long) in.

    Rows are sorted over all partitions by key and id, so a key with very many
    rows spreads over several tasks. Each task links the rows of a key to the first
    it sees. Where a key runs on into the next partition, the first rows of its
    parts are linked in a second, tiny step.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b", "seam"]
        key, pivot, opened = None, None, False
        for batch in batches:
            keys, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            if not len(keys):
                continue
            new = np.ones(len(keys), dtype=bool)
            new[1:] = keys[1:] != keys[:-1]
            if opened and keys[0] == key:
                new[0] = False
            if not opened:
                yield pa.RecordBatch.from_arrays([pa.array(keys[:1]), pa.array(ids[:1]), pa.array([True])], names)
                opened = True
            starts = np.flatnonzero(new)
            run = np.cumsum(new)
            pivots = np.concatenate([[ids[0] if pivot is None else pivot], ids[starts]])[run]
            apart = ids != pivots
            if apart.any():
                linked = np.unique(np.stack([ids[apart], pivots[apart]]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(linked[0]), pa.array(linked[1]), pa.array(np.zeros(linked.shape[1], bool))], names)
            key, pivot = keys[-1], pivots[-1]
        if opened:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([pivot]), pa.array([True])], names)

    keyed = keyed.toDF("key", "id")
    found = materialize(keyed.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
                        .mapInArrow(link, struct("a long, b long, seam boolean")), "star-links")
    seams = found.where("seam").select(F.col("a").alias("key"), F.col("b").alias("id"))
    firsts = seams.groupBy("key").agg(F.min("id").alias("first"))
    joined = seams.join(firsts, "key").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    return found.where("not seam").select("a", "b").union(joined)


def components(links: DataFrame) -> DataFrame:
    """(id, component): for every linked id the smallest id that its links reach.

    Alternates two steps until nothing changes: each id hands the smallest of its
    neighbours to its larger neighbours, then to its smaller ones. Every step keeps
    at most one link per row it was given, and the number of steps grows with the
    logarithm of the longest chain.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .where("a <> b").distinct())
        larger = materialize(larger, "components")
        # Now every id has only links to smaller ids: keep the smallest and pass it on.
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        passed = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        edges = materialize(passed.union(least.select("a", F.col("least").alias("b"))).distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.union(edges.select("b", "b").distinct()).toDF("id", "component").distinct()
        before = state
