"""Scoring texts with prediction by partial matching over bytes.

The model counts the bytes after every context of up to five bytes, over the whole
training corpus. A byte is predicted from the longest context seen; if it never
followed there, the model escapes to the next shorter one. The escape chance is the
share of distinct successors (method C), and successors already ruled out are excluded
below. Each text ends with an end symbol, so the chances of all texts add up to one.

A byte's chance depends on itself and the context before it alone. So each distinct run
of a context and a byte is rated once, beside all runs that end alike, in a Spark table
that grows with the corpus. The runs most common in the texts go to every task; the
others are joined.

A plain word model is scored beside it: every token's add-one smoothed share of the
training tokens. Its vocabulary grows with the corpus, so only words above a fixed
share go to the tasks; the others are joined.

Edge cases: a null or empty text has just the end token. Rows that repeat are scored
alike and each count in training. Without training rows every byte is equally likely.
Very long texts count in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.llm.frames import add_columns, struct
from hourlake.llm.words import WHITESPACE, Words, lower_ascii, mix, signed, slices, text_buffer
from hourlake.session import configure, materialize

START, END = 0xFE, 0xFF  # bytes that UTF-8 never uses
ORDER = 5
SHARED_RUNS = 1 << 20
SHARED_WORDS = 1 << 20
_FLUSH = 1 << 20
_NEAR = 3  # context bytes that runs rated together share


def _run_lengths(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    total = np.diff(np.append(starts, len(keys))) if counts is None else (np.add.reduceat(counts, starts) if len(starts) else counts)
    return keys[starts], total


def count_keys(docs: DataFrame, keys: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """(key, n): how often each 64-bit key occurs over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            return _run_lengths(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))

        def out(found: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(signed(found[0])), pa.array(found[1].astype(np.int64))], ["key", "n"])

        for batch in slices(batches):
            parts.append(_run_lengths(keys(batch)))
            held += len(parts[-1][0])
            if held > 2 * _FLUSH:
                parts = [merged()]
                held = len(parts[0][0])
                if held > _FLUSH:
                    yield out(parts.pop())
                    held = 0
        if parts:
            yield out(merged())

    return docs.select("text").mapInArrow(count, struct("key long, n long")).groupBy("key").agg(F.sum("n").alias("n"))


def _padded(batch: pa.RecordBatch, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with ``order`` start symbols before and an end symbol after each text; where each text's own part begins and ends."""
    data, offsets = text_buffer(batch.column("text"))
    lengths = np.diff(offsets)
    begins = offsets[:-1] + np.arange(len(lengths)) * (order + 1) + order
    padded = np.full(len(data) + len(lengths) * (order + 1), START, dtype=np.uint8)
    ends = begins + lengths + 1
    padded[ends - 1] = END
    own = np.zeros(len(padded) + 1, dtype=np.int8)
    own[begins] += 1
    own[ends - 1] -= 1
    padded[np.cumsum(own[:-1], dtype=np.int8).astype(bool)] = data
    return padded, begins, ends


def _runs(batch: pa.RecordBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and end symbol with the ``order`` bytes before it, as one number; where each text's begin."""
    padded, begins, ends = _padded(batch, order)
    wide = padded.astype(np.uint64)
    out = np.zeros(len(padded) - order, dtype=np.uint64)
    for back in range(order + 1):
        out = (out << np.uint64(8)) | wide[back:back + len(out)]
    return out[padded[order:] != START], np.concatenate([[0], np.cumsum(ends - begins)])


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of the sorted ``keys``; 0 for others."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _shorter(runs: tuple[np.ndarray, np.ndarray], order: int) -> tuple[np.ndarray, np.ndarray]:
    return _run_lengths(runs[0] & ((1 << (8 * (order + 1))) - 1), runs[1])


def log_chances(wanted: np.ndarray, runs: tuple[np.ndarray, np.ndarray], below: tuple[np.ndarray, np.ndarray], order: int) -> np.ndarray:
    """log10 chance of each wanted run's last byte after the bytes before it.

    ``runs`` are the training runs, sorted, with their counts: at least all that share their last
    ``_NEAR`` context bytes with a wanted one. ``below`` has all runs of one context byte less.
    """
    near, levels = min(_NEAR, order), {order: runs}
    for j in range(order - 1, -1, -1):
        levels[j] = below if j == near - 1 else _shorter(levels[j + 1], j)
    chance, left = np.zeros(len(wanted)), np.ones(len(wanted), dtype=bool)
    excluded = distinct_above = np.zeros(len(wanted), np.int64)
    for j in range(order, -1, -1):
        keys, counts = levels[j]
        own = wanted & ((1 << (8 * (j + 1))) - 1)
        contexts, totals = _run_lengths(keys >> 8, counts)
        distinct = _look_up(*_run_lengths(keys >> 8, np.ones(len(keys), np.int64)), own >> 8)
        count, new = _look_up(keys, counts, own), distinct - distinct_above
        among = np.maximum(_look_up(contexts, totals, own >> 8) - excluded + new, 1)
        chance += np.where(left & ((count > 0) | (new > 0)), np.log10(np.where(count > 0, count, np.maximum(new, 1)) / among), 0.0)
        left &= count == 0
        if j:
            # What followed here is ruled out in the shorter context.
            also = _look_up(*levels[j - 1], keys & ((1 << (8 * j)) - 1))
            excluded, distinct_above = _look_up(*_run_lengths(keys >> 8, also), own >> 8), distinct
    # Below everything: bytes that never occurred share what is left evenly.
    return chance - np.where(left, np.log10(np.maximum(256 - distinct, 1)), 0.0)


def rate_runs(docs: DataFrame, training: DataFrame, order: int = ORDER) -> DataFrame:
    """(key, seen, log): how often each run occurs in ``docs``, and its log10 chance by all of ``training``."""
    spark, near = docs.sparkSession, min(_NEAR, order)

    def keys(batch: pa.RecordBatch) -> np.ndarray:
        return _runs(batch, order)[0]

    both = count_keys(training, keys).select("key", "n", F.lit(0).cast("long").alias("seen")).union(
        count_keys(docs, keys).select("key", F.lit(0).cast("long"), "n"))
    counted = materialize(both.groupBy("key").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")), "byte-runs")
    # Few bytes have a bounded number of runs, whatever the size of the corpus.
    few = counted.where("n > 0").groupBy(F.expr(f"key & {(1 << (8 * near)) - 1}L").alias("key")).agg(F.sum("n").alias("n")).toArrow()
    below = spark.sparkContext.broadcast(_run_lengths(few["key"].to_numpy(), few["n"].to_numpy()))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(group: np.ndarray, key: np.ndarray, n: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
            known, wanted = n > 0, seen > 0
            found = log_chances(key[wanted], _run_lengths(key[known], n[known]), below.value, order)
            return pa.RecordBatch.from_arrays([pa.array(key[wanted]), pa.array(seen[wanted]), pa.array(found.astype(np.float32))], ["key", "seen", "log"])

        held, size, most = [], 0, _FLUSH
        for batch in batches:
            held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            size += batch.num_rows
            if size > most:
                # The last group may go on in the next batch.
                rows = [np.concatenate(c) for c in zip(*held)]
                whole = int(np.searchsorted(rows[0], rows[0][-1]))
                if whole:
                    yield out(*(c[:whole] for c in rows))
                held, size = [[c[whole:] for c in rows]], len(rows[0]) - whole
                most = max(_FLUSH, 2 * size)
        if size:
            yield out(*(np.concatenate(c) for c in zip(*held)))

    grouped = counted.select(F.expr(f"(key >> 8) & {(1 << (8 * near)) - 1}L").alias("near"), "key", "n", "seen")
    return materialize(grouped.repartition("near").sortWithinPartitions("near").mapInArrow(rate, struct("key long, seen long, log float")), "byte-chances")


def most_seen(rated: DataFrame, most: int) -> DataFrame:
    """The runs that occur most often, at most ``most`` of them."""
    size = F.floor(F.log2("seen") * 8)
    total, least = 0, None
    for row in sorted(rated.groupBy(size.alias("size")).count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            break
        least = row["size"]
    return rated.where(size >= least) if least is not None else rated.limit(0)


def _slots(keys: np.ndarray, size: int) -> np.ndarray:
    return (mix(keys.view(np.uint64)) & np.uint64(size - 1)).astype(np.int64)


def hash_table(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of keys (-1 if free) and of their values; a key whose slot is taken goes to the next free one."""
    size = 1 << (2 * len(keys) - 1).bit_length()
    table, found = np.full(size, -1, np.int64), np.zeros(size, values.dtype)
    at = _slots(keys, size)
    while len(keys):
        free = table[at] == -1
        table[at[free]] = keys[free]
        placed = table[at] == keys
        found[at[placed]] = values[placed]
        keys, values, at = keys[~placed], values[~placed], (at[~placed] + 1) & (size - 1)
    return table, found


def find_slots(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's slot, and whether the table has the key."""
    at = _slots(keys, len(table))
    there = table[at]
    left = np.flatnonzero((there != keys) & (there != -1))
    while len(left):
        at[left] = (at[left] + 1) & (len(table) - 1)
        there[left] = table[at[left]]
        left = left[(there[left] != keys[left]) & (there[left] != -1)]
    return at, there == keys


def _word_hashes(batch: pa.RecordBatch) -> Words:
    data, offsets = text_buffer(batch.column("text"))
    return Words(data, offsets, WHITESPACE, lower_ascii())


def score_texts(docs: DataFrame, training: DataFrame, order: int = ORDER, shared_runs: int = SHARED_RUNS) -> DataFrame:
    """``docs`` without their text, with n_tokens, n_known, train_tokens, base_score and score (log10 chances)."""
    spark = configure(docs.sparkSession)
    rated = rate_runs(docs, training, order)
    often = most_seen(rated, shared_runs).select("key", "log").toArrow()
    runs = spark.sparkContext.broadcast(hash_table(often["key"].to_numpy(), often["log"].to_numpy()))
    vocabulary = materialize(count_keys(training, lambda batch: _word_hashes(batch).hash), "vocabulary")
    n_texts = training.count()
    words, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_train, size = words + n_texts, distinct + (n_texts > 0)
    common = vocabulary.where(F.col("n") * SHARED_WORDS >= words).toArrow().sort_by("key")
    shared = spark.sparkContext.broadcast((common["key"].to_numpy(), common["n"].to_numpy().astype(np.float64)))
    floor = float(np.log10(n_train + size + 1))

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        words = _word_hashes(batch)
        keys, counts = shared.value
        hashes = signed(words.hash)
        n = np.diff(words.first)
        if len(keys):
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            known = keys[at] == hashes
            logs = np.where(known, np.log10(counts + 1)[at], 0.0)
        else:
            known, logs = np.zeros(len(hashes), bool), np.zeros(len(hashes))
        total, seen = (np.concatenate([[0], np.cumsum(x)]) for x in (logs, known))
        per_text = total[words.first[1:]] - total[words.first[:-1]] + np.log10(n_texts + 1) - (n + 1) * floor
        n_known = seen[words.first[1:]] - seen[words.first[:-1]] + int(n_texts > 0)
        left = np.concatenate([[0], np.cumsum(~known)])[words.first]
        rare = pa.ListArray.from_arrays(pa.array(left, pa.int32()), pa.array(hashes[~known]))
        return [pa.array(n + 1, pa.int64()), pa.array(n_known, pa.int64()), pa.array(per_text), rare, *score_bytes(batch)]

    def score_bytes(batch: pa.RecordBatch) -> list[pa.Array]:
        table, logs = runs.value
        keys, first = _runs(batch, order)
        keys = signed(keys)
        at, known = find_slots(table, keys)
        per_text = np.add.reduceat(np.where(known, logs[at], np.float32(0)), first[:-1], dtype=np.float64)
        left = np.concatenate([[0], np.cumsum(~known)])[first]
        return [pa.array(per_text), pa.ListArray.from_arrays(pa.array(left, pa.int32()), pa.array(keys[~known]))]

    columns = "n_tokens long, n_known long, base_score double, _rare array<long>, score double, _rare_runs array<long>"
    scored = materialize(add_columns(docs, score, columns).drop("text").withColumn("_row", F.monotonically_increasing_id()), "text-scores")
    rare = (scored.select("_row", F.explode("_rare").alias("key")).join(vocabulary, "key")
            .groupBy("_row").agg(F.sum(F.log10(F.col("n") + 1)).alias("_logs"), F.count("*").alias("_found")))
    rare_runs = (scored.select("_row", F.explode("_rare_runs").alias("key")).join(rated, "key")
                 .groupBy("_row").agg(F.sum("log").alias("_run_logs")))
    return scored.join(rare, "_row", "left").join(rare_runs, "_row", "left").select(
        *[c for c in scored.columns if c not in ("n_known", "base_score", "score", "_rare", "_rare_runs", "_row")],
        (F.col("n_known") + F.coalesce("_found", F.lit(0))).alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("_logs", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("_run_logs", F.lit(0.0))).alias("score"))


def held_out_scores(docs: DataFrame, folds: int = 7, held: int = 2) -> DataFrame:
    """Scores of all documents by a model of those outside the held-out fold."""
    marked = docs.select("doc_id", "text", (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == held).alias("held_out"))
    marked = marked.withColumn("held_out", F.coalesce("held_out", F.lit(False)))
    return score_texts(marked, marked.where("not held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
