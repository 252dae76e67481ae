"""Ranked lexical search: the best documents for each item by weighted, length-scaled term counts.

Terms are dealt to owners, rarest first. Items travel in bundles from one owner to the next
and carry the scores that documents have so far. At each owner a bundle meets the owner's
postings, adds their contributions and drops documents that can't reach the best any more;
after the last owner the best are left. Documents come in shards of bounded size and
a bundle visits each shard on its own, so neither a common term nor an item that matches
everything gathers in one task.

A term of an item weighs w = floor(1000 ln((2N+2)/(2df+1))) and adds
w * (1e9 tf div (1000 tf + 12 m)) for a document that holds it tf times, where
m = 75 + (25 n N div L): N documents hold terms, df of them this one, n is the document's
number of terms and L that of all. Scores are integers, so no order of adding changes them.

A fixed-size sieve of the items' terms goes to every task; only terms that pass it leave
the documents. 64-bit hashes stand for terms.

Edge cases: null and empty texts have no terms; items without terms have no results. Every
row counts as a document, also repeated ones and those without an id, which come first among
equal scores. Rows equal in item_id and text are one item; texts that differ under one id are
ranked apart. Very long texts count in full. Other input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlake.llm.frames import emit_rows, struct, with_key
from hourlake.llm.words import Words, lower_ascii, separators, signed, slices, text_buffer
from hourlake.session import configure, materialize

# Terms are runs of ASCII letters and digits and of all non-ASCII characters.
_BREAKS = ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
OWNERS = 3
BUNDLE_ITEMS = 256
SHARD_DOCS = 1 << 14
_SHARD_POSTINGS = 4 << 20
_SIEVE_BITS = 23
_NULL = -(1 << 63)
# No single term adds more than this times its weight.
_MOST = 1_000_000

_CARRIED = "bundle long, shard long, item long, docs binary, scores binary"


def _terms(column: pa.Array) -> Words:
    data, offsets = text_buffer(column)
    return Words(data, offsets, separators(*_BREAKS), lower_ascii())


def _item_terms(batch: pa.RecordBatch) -> list[pa.Array]:
    """Each item's distinct terms and how often it has them."""
    words, rows = _terms(batch.column("text")), []
    for i, (low, high) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        rows.append((i, *np.unique(words.hash[low:high], return_counts=True)))
    owner = np.repeat([i for i, _, _ in rows], [len(t) for _, t, _ in rows]).astype(np.int64)
    return [batch.column("item").take(pa.array(owner)), pa.array(signed(np.concatenate([t for _, t, _ in rows]))),
            pa.array(np.concatenate([n for _, _, n in rows]).astype(np.int64))]


def _sieve(terms: DataFrame) -> np.ndarray:
    """A bit for each of the terms, by the lowest bits of its hash; its size doesn't depend on their number."""
    place = F.col("term").bitwiseAND(F.lit((1 << _SIEVE_BITS) - 1))
    words = terms.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(term & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(1 << (_SIEVE_BITS - 6), dtype=np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out.view(np.uint64)


def _postings(sieve: Callable[[], np.ndarray]):
    """Turn documents into shards: a row for each term with the documents that hold it, and one without term with all documents."""
    names = ["shard", "term", "n", "total", "docs", "numbers"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, number = sieve(), TaskContext.get().partitionId() << 32
        ids, lengths, held = [], [], []

        def out() -> pa.RecordBatch:
            all_ids, n = np.concatenate(ids), np.concatenate(lengths)
            term, doc, times = (np.concatenate([h[i] for h in held]) for i in range(3))
            order = np.argsort(term, kind="stable")
            term, doc, times = term[order], doc[order].astype(np.int32), times[order].astype(np.int32)
            starts = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]])) if len(term) else np.zeros(0, np.int64)
            spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(term)]))
            rows = len(spans) + 1
            return pa.RecordBatch.from_arrays([
                pa.array(np.full(rows, number)), pa.array([None, *signed(term[starts]).tolist()], pa.int64()),
                pa.array([int((n > 0).sum()), *(high - low for low, high in spans)], pa.int64()), pa.array([int(n.sum())] + [0] * len(spans), pa.int64()),
                pa.array([all_ids.tobytes(), *(doc[low:high].tobytes() for low, high in spans)], pa.binary()),
                pa.array([n.tobytes(), *(times[low:high].tobytes() for low, high in spans)], pa.binary())], names)

        for batch in slices(batches):
            words = _terms(batch.column("text"))
            place = words.hash & np.uint64((1 << _SIEVE_BITS) - 1)
            at = np.flatnonzero((bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1))
            term, doc = words.hash[at], words.document_of(at)
            order = np.lexsort((term, doc))
            term, doc = term[order], doc[order]
            new = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])])) if len(at) else at
            held.append((term[new], doc[new] + sum(map(len, ids)), np.diff(np.append(new, len(term)))))
            ids.append(batch.column("_key").to_numpy())
            lengths.append(np.diff(words.first).astype(np.int64))
            if sum(map(len, ids)) >= SHARD_DOCS or sum(len(h[0]) for h in held) >= _SHARD_POSTINGS:
                yield out()
                ids, lengths, held, number = [], [], [], number + 1
        if ids:
            yield out()

    return run


def _visit(documents: int, total: int, k: int, last: bool):
    """One owner's work on a bundle in a shard: add contributions, then keep what can still be among the k best."""
    def run(carried: pa.Table, postings: pa.Table) -> pa.Table:
        rows = postings.to_pylist()
        shard = next(r for r in rows if r["weight"] is None)
        ids, n = np.frombuffer(shard["docs"], np.int64), np.frombuffer(shard["numbers"], np.int64)
        scale = 12 * (75 + 25 * n * documents // total)
        scores: dict[int, np.ndarray] = {}
        rest: dict[int, int] = {}
        for r in carried.to_pylist():
            scores[r["item"]] = np.zeros(len(ids), dtype=np.int64)
            scores[r["item"]][np.frombuffer(r["docs"], np.int32)] = np.frombuffer(r["scores"], np.int64)
        for r in rows:
            if r["weight"] is None:
                continue
            docs, times = np.frombuffer(r["docs"], np.int32), np.frombuffer(r["numbers"], np.int32).astype(np.int64)
            added = r["weight"] * (1_000_000_000 * times // (1000 * times + scale[docs]))
            for one in r["items"]:
                if one["item"] not in scores:
                    scores[one["item"]] = np.zeros(len(ids), dtype=np.int64)
                scores[one["item"]][docs] += one["times"] * added
                rest[one["item"]] = one["rest"]
        out = []
        for item, score in scores.items():
            found = np.flatnonzero(score)
            if len(found) > k:
                least = np.partition(score[found], len(found) - k)[len(found) - k]
                found = found[score[found] + (0 if last else rest.get(item, _MOST * _MOST)) >= least]
            if last:
                found = found[np.lexsort((ids[found], -score[found]))[:k]]
                out.append((np.full(len(found), item), ids[found], score[found]))
            elif len(found):
                out.append((item, found.astype(np.int32).tobytes(), score[found].tobytes()))
        if last:
            columns = [np.concatenate([o[i] for o in out]) if out else np.zeros(0, np.int64) for i in range(3)]
            return pa.table(dict(zip(("item", "doc_id", "score"), columns)))
        at = {c: pa.array([shard[c]] * len(out), pa.int64()) for c in ("bundle", "shard")}
        return pa.table(at | {"item": pa.array([o[0] for o in out], pa.int64()), "docs": pa.array([o[1] for o in out], pa.binary()),
                              "scores": pa.array([o[2] for o in out], pa.binary())})

    return run


def search(docs: DataFrame, items: DataFrame, k: int = 20, owners: int = OWNERS) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best documents with a score above 0 for each item."""
    spark = configure(docs.sparkSession)
    asked = items.select("item_id", "text").where("text is not null").distinct()
    asked = materialize(asked.withColumn("item", F.xxhash64("item_id", "text")), "search-items")
    terms = materialize(emit_rows(asked, _item_terms, "item long, term long, times long"), "search-terms")
    bundles = -(-asked.count() // BUNDLE_ITEMS)
    sieve = spark.sparkContext.broadcast(_sieve(terms))

    keyed = with_key(docs.select(F.col("doc_id").cast("long"), "text")).select("_key", "text")
    postings = materialize(keyed.mapInArrow(_postings(lambda: sieve.value), struct(
        "shard long, term long, n long, total long, docs binary, numbers binary")), "search-postings")
    documents, total = postings.where("term is null").agg(F.sum("n"), F.sum("total")).first()
    if not total or not bundles:
        return asked.limit(0).select("item_id", *(F.lit(0).cast(t).alias(c) for c, t in (("rank", "int"), ("doc_id", "long"), ("score", "long"))))

    # What each term weighs, who owns it, and what the later owners can still add to an item.
    held = postings.where("term is not null").groupBy("term").agg(F.sum("n").alias("df")).join(terms.select("term").distinct(), "term")
    weight = F.floor(1000 * F.log(F.lit(float(2 * documents + 2)) / (2 * F.col("df") + 1))).cast("long")
    held = materialize(held.withColumn("weight", weight), "search-weights")
    bounds = held.agg(F.percentile_approx("df", [i / owners for i in range(1, owners)] or [1.0])).first()[0] or []
    owner = sum((F.when(F.col("df") > b, 1).otherwise(0) for b in bounds[:owners - 1]), F.lit(0))
    weighed = terms.join(held.withColumn("owner", owner), "term")
    later = weighed.groupBy("item").agg(*[
        F.coalesce(F.sum(F.when(F.col("owner") > o, F.col("times") * F.col("weight") * _MOST)), F.lit(0)).alias(f"rest_{o}") for o in range(owners)])
    rest = F.element_at(F.array(*[f"rest_{o}" for o in range(owners)]), F.col("owner") + 1)
    by_term = weighed.join(later, "item").groupBy(F.pmod("item", F.lit(bundles)).alias("bundle"), "term", "owner", "weight").agg(
        F.collect_list(F.struct("item", "times", rest.alias("rest"))).alias("items"))
    met = materialize(postings.join(by_term, "term").select("bundle", "shard", "owner", "weight", "items", "docs", "numbers"), "search-visits")
    everywhere = postings.where("term is null").select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bundles - 1).cast("long"))).alias("bundle"), "shard",
        F.lit(None).cast("long").alias("weight"), F.lit(None).cast(met.schema["items"].dataType).alias("items"), "docs", "numbers")

    carried = spark.createDataFrame([], _CARRIED)
    for o in range(owners):
        last = o == owners - 1
        own = met.where(F.col("owner") == o).drop("owner").unionByName(everywhere)
        carried = carried.groupBy("bundle", "shard").cogroup(own.groupBy("bundle", "shard")).applyInArrow(
            _visit(documents, total, k, last), struct("item long, doc_id long, score long" if last else _CARRIED))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    best = carried.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.join(asked.select("item", "item_id"), "item").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(_NULL).cast("long")).alias("doc_id"), "score")
