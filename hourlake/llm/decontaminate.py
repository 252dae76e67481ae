"""Finding benchmark passages in documents and taking them out.

Every run of ``length`` words of a benchmark item is a window; an item of fewer
words is one window. The windows' hashes go to every task. Tasks hash the same
runs of each document, and every hit is verified word by word. Documents are
never shuffled.

The hash set is built from at most ``block_bytes`` of benchmark text at a time.
A larger benchmark is worked through in several passes over the documents, each
with its own bounded set, and the hits add up.

Edge cases: a null or empty text has no words and no hits. Null and empty items
match nothing. Items with equal text all count; rows that repeat an ``item_id``
count once, and a null ``item_id`` marks words but isn't listed. Repeated
documents are each judged alike. Input columns named like a result are replaced.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.llm.frames import add_columns, hide_columns
from hourlake.llm.words import Words, lower_ascii, separators, text_buffer
from hourlake.session import configure, materialize

# Words are runs of ASCII letters and digits and of all non-ASCII characters.
_BREAKS = ((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
_FILTER_BITS = 22
RESULTS = "n_words long, n_hit long, items array<string>, hit_ranges array<long>, clean_text string"


def _split(column: pa.Array) -> Words:
    data, offsets = text_buffer(column)
    return Words(data, offsets, separators(*_BREAKS), lower_ascii())


def _words_at(words: Words, first: int, last: int) -> bytes:
    return b" ".join(words.data[words.start[i]:words.end[i]].tobytes() for i in range(first, last))


class WindowSet:
    """Sorted hashes of the windows of some benchmark items, with the place of each.

    Takes about ten times the items' text. An item's windows are looked up by hash; the
    words are compared with the first window of that hash.
    """

    def __init__(self, texts: list[str], item_ids: list[str | None], length: int):
        self.items = item_ids
        self.words = words = _split(pa.array(texts, pa.large_string()))
        held = np.diff(words.first)
        sizes = np.minimum(length, held)
        self.by_length = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            own = np.flatnonzero(sizes == size)
            counts = held[own] - size + 1
            at = np.repeat(words.first[own] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            keys = words.windows(size)[at]
            order = np.argsort(keys, kind="stable")
            sieve = np.zeros(1 << _FILTER_BITS, dtype=bool)
            sieve[keys & np.uint64((1 << _FILTER_BITS) - 1)] = True
            self.by_length[size] = (np.packbits(sieve), keys[order], at[order].astype(np.int32))
        words.hash = None

    def hits(self, words: Words) -> Iterator[tuple[int, int, set]]:
        """(first word, length, items) of every verified occurrence."""
        for size, (packed, keys, places) in self.by_length.items():
            sieve = np.unpackbits(packed).view(bool)
            hashes = words.windows(size)
            maybe = np.flatnonzero(sieve[hashes & np.uint64((1 << _FILTER_BITS) - 1)])
            maybe = maybe[maybe + size <= words.first[words.document_of(maybe) + 1]]
            low = np.searchsorted(keys, hashes[maybe])
            high = np.searchsorted(keys, hashes[maybe], side="right")
            for p, i, j in zip(*(x[high > low].tolist() for x in (maybe, low, high))):
                if _words_at(words, p, p + size) == _words_at(self.words, places[i], places[i] + size):
                    yield p, size, {self.items[k] for k in np.unique(self.words.document_of(places[i:j])).tolist()}


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple[list[str], list[str | None]]]:
    texts, ids, size = [], [], 0
    rows = benchmark.where("text is not null").select("text", F.col("item_id").cast("string")).distinct()
    for text, item in rows.toLocalIterator():
        if texts and size + len(text) > block_bytes:
            yield texts, ids
            texts, ids, size = [], [], 0
        texts.append(text)
        ids.append(item)
        size += len(text)
    yield texts, ids


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10, cut: bool = False,
                            block_bytes: int = 8 << 20) -> DataFrame:
    """Documents with the benchmark words they hold.

    Adds n_words, n_hit (words inside any occurrence), items (sorted ids of the
    items found), hit_ranges (first word and word after the last, in turn) and
    clean_text: the text without the hit words when ``cut`` is set, else null.
    """
    configure(docs.sparkSession)

    for number, (texts, ids) in enumerate(_blocks(benchmark, block_bytes)):
        windows = docs.sparkSession.sparkContext.broadcast(WindowSet(texts, ids, length))

        def mark(batch: pa.RecordBatch, windows=windows, again=number > 0) -> list[pa.Array]:
            words = _split(batch.column("text"))
            edges = np.zeros(len(words.start) + 1, dtype=np.int64)
            items: dict[int, set] = defaultdict(set)
            for p, size, found in windows.value.hits(words):
                edges[p] += 1
                edges[p + size] -= 1
                items[int(words.document_of(np.array([p]))[0])] |= found
            if again:
                for i, (ranges, before) in enumerate(zip(batch.column("_ranges").to_pylist(), batch.column("_items").to_pylist())):
                    np.add.at(edges, np.array(ranges[0::2], dtype=np.int64) + words.first[i], 1)
                    np.add.at(edges, np.array(ranges[1::2], dtype=np.int64) + words.first[i], -1)
                    items[i] |= set(before)
            hit = np.cumsum(edges[:-1]) > 0
            total = np.concatenate([[0], np.cumsum(hit)])
            n_hit = total[words.first[1:]] - total[words.first[:-1]]
            ranges, texts = [[]] * batch.num_rows, [None] * batch.num_rows
            for i in np.flatnonzero(n_hit).tolist():
                low, high = words.first[i], words.first[i + 1]
                flags = np.concatenate([[False], hit[low:high], [False]])
                ranges[i] = np.flatnonzero(flags[1:] != flags[:-1]).tolist()
            if cut:
                raw, offsets = text_buffer(batch.column("text"))
                for i in range(batch.num_rows):
                    at, parts = int(offsets[i]), []
                    for a, b in zip(ranges[i][0::2], ranges[i][1::2]):
                        parts.append(raw[at:words.start[words.first[i] + a]].tobytes())
                        at = int(words.end[words.first[i] + b - 1])
                    parts.append(raw[at:offsets[i + 1]].tobytes())
                    texts[i] = b"".join(parts).decode("utf-8", "replace") if batch.column("text")[i].is_valid else None
            listed = [sorted(x for x in items.get(i, ()) if x is not None) for i in range(batch.num_rows)]
            return [pa.array(np.diff(words.first), pa.int64()), pa.array(n_hit, pa.int64()),
                    pa.array(listed, pa.list_(pa.string())), pa.array(ranges, pa.list_(pa.int64())),
                    pa.array(texts, pa.string())]

        if number:  # keep what earlier passes found, read back from a table
            docs = materialize(docs.withColumnsRenamed({"hit_ranges": "_ranges", "items": "_items"}), "decontaminate")
        docs = add_columns(docs, mark, RESULTS).drop("_ranges", "_items")
    return docs


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Documents without any benchmark passage, columns unchanged."""
    hidden, restore = hide_columns(docs, ["text"])
    return restore(find_benchmark_passages(hidden, benchmark, length).where("n_hit = 0"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items found."""
    found = find_benchmark_passages(docs.select("doc_id", "text"), benchmark, length)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
