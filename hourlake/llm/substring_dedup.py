"""Removing passages that occur earlier in the corpus: seed and extend over word windows.

A window is ``window`` consecutive words of a document. A word goes if any window
that covers it also starts earlier: in a document with a smaller id, or earlier in
the same one.

Seeds are winnowed anchors: of the word n-grams in a window, the one with the
smallest hash. Consecutive windows with one anchor form a block, extended to both
sides as far as these windows reach. Sorting the blocks of all documents by anchor
and content shows every block that repeats as a whole. Where blocks share only the
anchor, their windows are compared one by one. Keys with very many rows spread over
several tasks, since the sort splits them too.

Edge cases: null, empty and short texts have no windows and lose nothing. Rows with
equal id and text are one document. If texts differ under one ``doc_id``, or the id
is null, a word goes where it goes in any of them. Results keep every row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.llm.frames import add_columns, emit_rows, struct, with_key
from hourlake.llm.repeats import anchor_blocks
from hourlake.llm.words import WHITESPACE, Words, signed, text_buffer
from hourlake.session import materialize

GRAM = 6


def _repeated_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of blocks sorted by anchor, content and place: those that came before, and those to look into.

    A block whose anchor has other contents too is looked into window by window. At
    the edges of a batch what follows or came before isn't known, so these blocks are
    looked into as well; that decides them exactly.
    """
    last, first = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, content, key, at, count = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        new_anchor, new = np.ones(len(at), dtype=bool), np.ones(len(at), dtype=bool)
        new_anchor[1:] = anchor[1:] != anchor[:-1]
        new[1:] = new_anchor[1:] | (content[1:] != content[:-1])
        if last == (anchor[0], content[0]):
            new[0] = False
        starts, run = np.flatnonzero(new), np.cumsum(new)
        before = first if first is not None else (key[0], at[0])
        first_key = np.concatenate([[before[0]], key[starts]])[run]
        first_at = np.concatenate([[before[1]], at[starts]])[run]
        repeated = ~new & ((key != first_key) | (at != first_at))
        group = np.cumsum(new_anchor) - 1
        shared = np.bincount(group, weights=new)[group] > 1
        check = new & (shared | (group == 0) | (group == group[-1]))
        last, first = (anchor[-1], content[-1]), (first_key[-1], first_at[-1])
        told = repeated | check
        yield pa.RecordBatch.from_arrays([pa.array(key[told]), pa.array(at[told]), pa.array(count[told]), pa.array(check[told])],
                                         ["key", "at", "count", "check"])


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(key, spans): runs of windows (first word, number of windows) that start earlier elsewhere."""
    keyed = with_key(docs.select("doc_id", "text"), key="key").select("key", "text").where("text is not null")
    gram = min(GRAM, window)

    def blocks(batch: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = text_buffer(batch.column("text"))
        document, at, count, anchor, content = anchor_blocks(Words(data, offsets, WHITESPACE), window, gram)
        return [pa.array(signed(anchor)), pa.array(signed(content)), batch.column("key").take(pa.array(document)),
                pa.array(at.astype(np.int32)), pa.array(count.astype(np.int32))]

    anchored = emit_rows(keyed, blocks, "anchor long, content long, key long, at int, count int")
    order = ["anchor", "content", "key", "at"]
    found = materialize(anchored.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _repeated_blocks, struct("key long, at int, count int, check boolean")), "repeated-blocks")

    def listed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key").agg(F.collect_list(F.struct("at", "count")).alias("spans"))

    def windows(batch: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = text_buffer(batch.column("text"))
        words = Words(data, offsets, WHITESPACE)
        spans = batch.column("spans")
        at, count = (spans.flatten().field(i).to_numpy() for i in (0, 1))
        document = np.repeat(np.arange(batch.num_rows), spans.value_lengths().to_numpy())
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        place, document = np.repeat(at, count) + step, np.repeat(document, count)
        inside = place + window <= np.diff(words.first)[document]
        place, document = place[inside], document[inside]
        one, two = (words.windows(window, kind)[words.first[document] + place] for kind in (0, 1))
        return [pa.array(signed(one)), pa.array(signed(two)), batch.column("key").take(pa.array(document)), pa.array(place.astype(np.int32))]

    single = materialize(emit_rows(keyed.join(listed(found.where("check")), "key"), windows,
                                   "one long, two long, key long, at int"), "window-hashes")
    earliest = single.groupBy("one", "two").agg(F.min(F.struct("key", "at")).alias("first"), F.max(F.struct("key", "at")).alias("last"))
    earliest = earliest.where("first <> last").select("one", "two", "first")
    later = single.join(earliest, ["one", "two"]).where(F.struct("key", "at") != F.col("first"))
    return listed(found.where("not check").select("key", "at", "count").union(later.select("key", "at", F.lit(1))))


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Documents with n_words, n_removed and kept_text, the words that stay, one space between them."""
    spans = materialize(repeated_windows(docs, window), "repeated-windows")
    joined = with_key(docs, key="_key").join(spans.toDF("_span_key", "_spans").hint("merge"), F.col("_key") == F.col("_span_key"), "left")

    def keep(batch: pa.RecordBatch) -> list[pa.Array]:
        n_words, n_removed, kept = [], [], []
        data, offsets = text_buffer(batch.column("text"))
        for i, spans in enumerate(batch.column("_spans")):
            # bytes.split() splits at exactly the space and the control characters 9 to 13
            words, removed = data[offsets[i]:offsets[i + 1]].tobytes().split(), 0
            n_words.append(len(words))
            if spans.is_valid:
                at, count = (spans.values.field(k).to_numpy() for k in (0, 1))
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edges, np.minimum(at, len(words)), 1)
                np.add.at(edges, np.minimum(at + count + window - 1, len(words)), -1)
                stays = np.cumsum(edges[:-1]) == 0
                removed = len(words) - int(stays.sum())
                words = [words[k] for k in np.flatnonzero(stays).tolist()]
            n_removed.append(removed)
            kept.append(b" ".join(words))
        return [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).view(pa.string())]

    return add_columns(joined, keep, "n_words long, n_removed long, kept_text string").drop("_key", "_span_key", "_spans")


def repeats_report(docs: DataFrame, window: int = 20) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and the SHA-256 of the kept text."""
    return remove_repeats(docs.select("doc_id", "text"), window).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
