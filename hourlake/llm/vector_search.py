"""Exact top-k search by inner product over a bit-sliced index of integer vectors.

The index holds blocks of vectors, cut into bit slices: slice b has bit b of every
component, packed into 64-bit words, one bit per component. The inner product is the
weighted sum of the set bits that query and candidate slices share. Slices are added
from the most significant down. After each, the slices still to come bound every
candidate's score, and candidates that can't reach the best k any more drop out. The
rest is scored exactly. Queries come in blocks too, and every block of queries meets
every block of the index in a task of its own.

Edge cases: vectors that are null, or hold null, NaN or infinite components, and rows
without an id take no part. Shorter vectors count as padded with zeros. Of rows that
repeat an id the smallest vector counts. Ties go to the smaller id. Scores are 64-bit
integers and wrap beyond that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlake.llm.frames import struct
from hourlake.session import configure, materialize

INDEX_ROWS = 8192
QUERY_ROWS = 256


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, v): one vector of floor(scale * component) per usable id."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(usable)
            .select("vec_id", whole.alias("v")).groupBy("vec_id").agg(F.min("v").alias("v")))


def _blocks(rows: int, width: int):
    """Pack rows into blocks: ids and a matrix of integers, as bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids = [], []

        def out() -> pa.RecordBatch:
            matrix = np.concatenate(held)
            return pa.RecordBatch.from_arrays([pa.array([np.concatenate(ids).tobytes()]), pa.array([matrix.tobytes()])], ["ids", "matrix"])

        for batch in batches:
            for low in range(0, batch.num_rows, rows):
                part = batch.slice(low, rows)
                lengths = part.column(1).value_lengths().to_numpy()
                values = part.column(1).flatten().to_numpy()
                matrix = np.zeros((part.num_rows, width), dtype=np.int64)
                matrix[np.repeat(np.arange(part.num_rows), lengths),
                       np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
                held.append(matrix)
                ids.append(part.column(0).to_numpy())
                if sum(map(len, ids)) >= rows:
                    yield out()
                    held, ids = [], []
        if ids:
            yield out()

    return pack


def bit_slices(matrix: np.ndarray, bits: int) -> np.ndarray:
    """Two's complement slices of integer rows: (bits, words, rows) of packed components."""
    words = max(1, -(-matrix.shape[1] // 64))
    padded = np.zeros((len(matrix), words * 64), dtype=np.int64)
    padded[:, :matrix.shape[1]] = matrix
    planes = [np.packbits(((padded >> b) & 1).astype(np.uint8), axis=1).view(np.uint64) for b in range(bits)]
    return np.ascontiguousarray(np.stack(planes).transpose(0, 2, 1))


def best_of_block(query: np.ndarray, slices: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best rows of a block for one query, without its own row."""
    bits = len(slices)
    query_bits = max(1, int(np.abs(query).max(initial=0)).bit_length() + 1)
    masks = bit_slices(query[None], query_bits)[:, :, 0]
    weights = [1 << b for b in range(query_bits - 1)] + [-(1 << (query_bits - 1))]
    above, below = int(query[query > 0].sum()), int(query[query < 0].sum())
    alive = np.flatnonzero(ids != own)
    score = np.zeros(len(alive), dtype=np.int64)
    for b in range(bits - 1, -1, -1):
        plane = slices[b][:, alive]
        part = np.zeros(len(alive), dtype=np.int64)
        for mask, weight in zip(masks, weights):
            part += weight * np.bitwise_count(plane & mask[:, None]).sum(axis=0, dtype=np.int64)
        score += part * (-(1 << b) if b == bits - 1 else 1 << b)
        if len(alive) > k:
            # What the slices still to come can add or take away at most.
            rest = (1 << b) - 1
            least_kept = np.partition(score, len(score) - k)[len(score) - k] + rest * below
            stays = score + rest * above >= least_kept
            alive, score = alive[stays], score[stays]
    order = np.lexsort((ids[alive], -score))[:k]
    return ids[alive][order], score[order]


def nearest(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best of all other rows for each id divisible by ``every``."""
    configure(vectors.sparkSession)
    rows = materialize(quantised(vectors, scale), "vectors")
    most, width = rows.agg(F.max(F.greatest(F.abs(F.array_max("v")), F.abs(F.array_min("v")))), F.max(F.size("v"))).first()
    bits, width = int(most or 0).bit_length() + 1, max(1, width or 0)

    def packed(frame: DataFrame, size: int) -> DataFrame:
        return frame.mapInArrow(_blocks(size, width), struct("ids binary, matrix binary"))

    def slice_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [bit_slices(np.frombuffer(m, np.int64).reshape(-1, width), bits).tobytes() for m in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cut, pa.binary())], ["ids", "slices"])

    numbered = F.monotonically_increasing_id()
    index = materialize(packed(rows, INDEX_ROWS).mapInArrow(slice_up, struct("ids binary, slices binary")).withColumn("block", numbered), "bit-slices")
    asked = materialize(packed(rows.where(F.col("vec_id") % every == 0), QUERY_ROWS).toDF("query_ids", "queries").withColumn("part", numbered), "query-blocks")

    def search(pair: pa.Table) -> pa.Table:
        found = []
        for row in pair.to_pylist():
            ids, asked_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
            planes = np.frombuffer(row["slices"], np.uint64).reshape(bits, -1, len(ids))
            for own, query in zip(asked_ids, np.frombuffer(row["queries"], np.int64).reshape(-1, width)):
                best, scores = best_of_block(query, planes, ids, own, k)
                found.append((np.full(len(best), own), best, scores))
        columns = [np.concatenate(x) for x in zip(*found)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    met = index.crossJoin(asked).groupBy("block", "part").applyInArrow(search, struct("query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
