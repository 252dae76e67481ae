"""Removing passages of two or more lines that occur earlier in the corpus.

Documents are cut into chunks at lines that their content chooses: a hash of the line's hash
deals it to one of four classes, and in each of six ways to cut, the lines of two classes
are boundaries. A chunk runs from one boundary line to the next and holds both. Whether a
chunk arises depends on its own lines alone, so a shared passage gives the same chunks
wherever it stands. Any two neighbouring lines are boundaries in one of the ways, so every
shared passage of two lines or more has chunks that cover it whole; on average a boundary
is every second line.

Chunks that occur again are matched with their first place, by ``doc_id`` and line, and
overlapping matches of two documents are joined into runs. The lines of the first place are
then sent along and compared byte by byte before any line goes. Each removed line thus
stands in an equal earlier passage, and the first place of every line stays.

Edge cases: blank lines belong to the line before them (at the start, to the first line),
never count as lines and make no difference between passages. Null and empty texts stay as
they are; a single line shared without a neighbour always stays, and a passage never counts
as repeated by itself where it overlaps its first place. Rows with equal id and text
are one document and treated alike; texts that differ under one id, or without an id, are
documents of their own. Very long lines and texts count in full. Input columns named like a
result are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlake.llm.frames import add_columns, hide_columns, emit_rows, struct, with_key
from hourlake.llm.words import Words, mix, separators, signed, slices, text_buffer
from hourlake.session import configure, materialize

_LINE = separators((0x0A, 0x0A))
_CLASSES, _CLASS_SEED, _STEP = 4, np.uint64(0x8F3A5C1B7D2E9461), 0xF1357AEA2E62A9C5


def chunk_spans(line_hashes: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last lines of all chunks, for every way to cut."""
    kind = mix(line_hashes ^ _CLASS_SEED) % np.uint64(_CLASSES)
    found = []
    for one, other in combinations(range(_CLASSES), 2):
        marks = np.flatnonzero((kind == one) | (kind == other))
        inside = document[marks[1:]] == document[marks[:-1]]
        found.append(marks[:-1][inside] << 32 | marks[1:][inside])
    spans = np.unique(np.concatenate(found))
    return spans >> 32, spans & 0xFFFFFFFF


def _span_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of each span of lines, wherever it stands."""
    powers, inverse = (np.full(len(hashes) + 1, step, dtype=np.uint64) for step in (_STEP, pow(_STEP, -1, 1 << 64)))
    powers[0] = inverse[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.multiply.accumulate(powers)[:-1], dtype=np.uint64)])
    return mix((sums[last + 1] - sums[first]) * np.multiply.accumulate(inverse)[first] + (last - first).astype(np.uint64))


def _chunks(batch: pa.RecordBatch) -> list[pa.Array]:
    """Hash, document, first line and number of lines of every chunk."""
    lines = Words(*text_buffer(batch.column("text")), _LINE)
    document = np.repeat(np.arange(batch.num_rows), np.diff(lines.first))
    first, last = chunk_spans(lines.hash, document)
    owner = document[first]
    return [pa.array(signed(_span_hashes(lines.hash, first, last))), *(batch.column(c).take(pa.array(owner)) for c in ("key", "digest")),
            pa.array((first - lines.first[owner]).astype(np.int32)), pa.array((last - first + 1).astype(np.int32))]


def _with_document(docs: DataFrame, key: str, digest: str) -> DataFrame:
    return with_key(docs, key=key).withColumn(digest, F.xxhash64("text"))


def repeated_runs(keyed: DataFrame) -> DataFrame:
    """(key, digest, at, size, from_key, from_digest, from_at): runs of lines and the earlier place whose chunks match."""
    placed = materialize(emit_rows(keyed, _chunks, "chunk long, key long, digest long, at int, size int"), "line-chunks")
    place = F.struct("key", "digest", "at")
    first = placed.groupBy("chunk").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("chunk", "first.*")
    first = first.toDF("chunk", "from_key", "from_digest", "from_at")
    later = (F.col("key") != F.col("from_key")) | (F.col("digest") != F.col("from_digest")) | (F.col("at") >= F.col("from_at") + F.col("size"))
    matched = placed.join(first, "chunk").where(later).withColumn("shift", F.col("at") - F.col("from_at"))
    pair = ["key", "digest", "from_key", "from_digest", "shift"]
    along = Window.partitionBy(*pair).orderBy("at", "size")
    reach = F.max(F.col("at") + F.col("size")).over(along.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reach.isNull() | (F.col("at") >= reach), 1).otherwise(0)
    runs = matched.withColumn("begins", begins).withColumn("run", F.sum("begins").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*pair, "run").agg(F.min("at").alias("at"), F.max(F.col("at") + F.col("size")).alias("end")).select(
        "key", "digest", "at", (F.col("end") - F.col("at")).alias("size"), "from_key", "from_digest", (F.col("at") - F.col("shift")).alias("from_at"))


def _joined(lines: Words, first: int, size: int) -> bytes:
    """Lines without the blank ones between them."""
    raw = lines.data[lines.start[first]:lines.end[first + size - 1]].tobytes()
    return re.sub(rb"\n+", b"\n", raw)


def _first_places(keyed: DataFrame, runs: DataFrame) -> DataFrame:
    """(from_key, from_digest, from_at, size, lines): the bytes of the earlier places."""
    wanted = runs.select("from_key", "from_digest", "from_at", "size").distinct().groupBy("from_key", "from_digest").agg(
        F.collect_list(F.struct("from_at", "size")).alias("places"))
    joined = keyed.dropDuplicates(["key", "digest"]).join(
        wanted.hint("merge"), (F.col("key") == F.col("from_key")) & (F.col("digest") == F.col("from_digest"))).select("from_key", "from_digest", "places", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = Words(*text_buffer(batch.column("text")), _LINE, hashed=False)
            for i, places in enumerate(batch.column("places").to_pylist()):
                found = [_joined(lines, int(lines.first[i]) + p["from_at"], p["size"]) for p in places]
                yield pa.RecordBatch.from_arrays([
                    *(pa.array([batch.column(c)[i].as_py()] * len(places), pa.int64()) for c in (0, 1)),
                    *(pa.array([p[c] for p in places], pa.int32()) for c in ("from_at", "size")), pa.array(found, pa.binary())],
                    ["from_key", "from_digest", "from_at", "size", "lines"])

    return joined.mapInArrow(cut, struct("from_key long, from_digest long, from_at int, size int, lines binary"))


def dedupe_lines(docs: DataFrame) -> DataFrame:
    """Documents with n_lines, n_removed (lines) and kept_text, the text without repeated passages."""
    configure(docs.sparkSession)
    keyed = _with_document(docs.select("doc_id", "text"), "key", "digest").select("key", "digest", "text").where("text is not null")
    runs = materialize(repeated_runs(keyed), "line-runs")
    known = runs.join(_first_places(keyed, runs), ["from_key", "from_digest", "from_at", "size"])
    matches = known.groupBy("key", "digest").agg(F.collect_list(F.struct("at", "size", "lines")).alias("_runs")).toDF("_runs_key", "_runs_digest", "_runs")
    joined = _with_document(docs, "_key", "_digest").join(
        matches.hint("merge"), (F.col("_key") == F.col("_runs_key")) & (F.col("_digest") == F.col("_runs_digest")), "left")

    def keep(batch: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = text_buffer(batch.column("text"))
        lines = Words(data, offsets, _LINE, hashed=False)
        gone = np.zeros(len(lines.start), dtype=bool)
        for i, matched in enumerate(batch.column("_runs").to_pylist()):
            for run in matched or ():
                at = int(lines.first[i]) + run["at"]
                if not gone[at:at + run["size"]].all() and _joined(lines, at, run["size"]) == run["lines"]:
                    gone[at:at + run["size"]] = True
        # A line runs to the next one, with the line breaks after it.
        begins, stops = lines.start.copy(), np.append(lines.start[1:], len(data))[:len(lines.start)]
        some = np.diff(lines.first) > 0
        begins[lines.first[:-1][some]] = offsets[:-1][some]
        stops[lines.first[1:][some] - 1] = offsets[1:][some]
        edges = np.zeros(len(data) + 1, dtype=np.int8)
        edges[begins[gone]] += 1
        edges[stops[gone]] -= 1
        stays = np.cumsum(edges[:-1], dtype=np.int8) == 0
        kept_offsets = np.concatenate([[0], np.cumsum(stays)])[offsets].astype(np.int32)
        kept = pa.StringArray.from_buffers(batch.num_rows, pa.py_buffer(kept_offsets), pa.py_buffer(data[stays]))
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[lines.first])
        return [pa.array(np.diff(lines.first), pa.int64()), pa.array(removed, pa.int64()),
                pc.if_else(batch.column("text").is_valid(), kept, pa.scalar(None, pa.string()))]

    return add_columns(joined, keep, "n_lines long, n_removed long, kept_text string").drop(
        "_key", "_digest", "_runs_key", "_runs_digest", "_runs")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without repeated passages, columns unchanged; those that lose every line go."""
    hidden, restore = hide_columns(docs, ["doc_id", "text"])
    kept = dedupe_lines(hidden).where("n_removed = 0 or n_removed < n_lines")
    return restore(kept.drop("text").withColumnRenamed("kept_text", "text"))
