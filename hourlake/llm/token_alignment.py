"""Aligning the tokens of two tokenizers, and counting which tokens stand for each other.

Wherever both tokenizers end a token at the same byte, the text is cut; the tokens between
two such cuts are a group and are linked. A document is worked on in byte ranges. Each gives
a fragment: an open prefix before its first common cut, closed groups, and an open suffix
after its last. Joining neighbours closes the group between them, in any order of joining,
so the ranges of a very long document are tokenized by different tasks and joined in a tree.
Ranges begin at a space between ASCII letters or digits. Neither tokenizer merges across such
a place, so ranges give the tokens of the whole text.

A pair's count is the number of documents that link it. Counts of the most frequent pairs go
to every task (``FREQUENT_PAIRS`` at most); the other pairs are joined with theirs.

Edge cases: null and empty texts, and texts that either tokenizer doesn't reproduce byte by
byte, have no tokens: all numbers are 0 and the digest is ''. Every row counts as a document,
also repeated ones and those without an id. Other input columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.llm.frames import struct
from hourlake.llm.words import slices
from hourlake.session import configure, materialize

# How the byte-level tokenizer cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANGE_BYTES = 64 << 10
FREQUENT_PAIRS = 1 << 20
_SLICE_BYTES = 1 << 20
_FAN_IN = 16

_FRAGMENT = "a binary, b binary, cut_a binary, cut_b binary"
_SUMMARY = ("doc_id long, row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "pairs binary, times binary")


class Fragment(NamedTuple):
    """Token ids of a byte range, and how many of each lie before every common cut.

    Tokens before the first cut are the open prefix, those after the last the open suffix.
    """
    a: np.ndarray
    b: np.ndarray
    cut_a: np.ndarray
    cut_b: np.ndarray

    def __add__(self, after: Fragment) -> Fragment:
        return Fragment(np.concatenate([self.a, after.a]), np.concatenate([self.b, after.b]),
                        np.concatenate([self.cut_a, after.cut_a + np.int32(len(self.a))]),
                        np.concatenate([self.cut_b, after.cut_b + np.int32(len(self.b))]))


def fragment(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> Fragment:
    """The fragment of tokens ``a`` and ``b``, which end at the given bytes."""
    _, cut_a, cut_b = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
    return Fragment(a, b, (cut_a + 1).astype(np.int32), (cut_b + 1).astype(np.int32))


class Tokenizers:
    """Both tokenizers, loaded from the contents of their files."""

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.a_bytes[rank] = token
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
                        for i in range(self.second.get_piece_size()) for piece in [self.second.id_to_piece(i)]]
        self.a_size, self.b_size = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))

    def fragments(self, texts: list[str]) -> list[Fragment | None]:
        """A fragment for each text with a space before it; None where tokens don't give the text."""
        out: list[Fragment | None] = []
        for text, b in zip(texts, self.second.encode(texts, num_threads=1)):
            spaced = " " + text
            a, raw = self.first.encode_ordinary(spaced), spaced.encode()
            if b"".join([self.b_bytes[i] for i in b]) != raw or b"".join([self.a_bytes[i] for i in a]) != raw:
                out.append(None)
                continue
            a, b = np.array(a, dtype=np.int32), np.array(b, dtype=np.int32)
            out.append(fragment(a, np.cumsum(self.a_size[a]), b, np.cumsum(self.b_size[b])))
        return out


def _digits(n: int) -> np.ndarray:
    """Each number below ``n`` in decimal, and room for one more byte, padded with zero bytes."""
    width = len(str(n - 1)) + 1
    return np.array([str(i).encode() for i in range(n)], dtype=f"S{width}").view(np.uint8).reshape(n, width)


class Summaries:
    """Numbers, digest and linked pairs of whole documents, many at a time."""

    def __init__(self, n_a: int, n_b: int):
        self.n_b = n_b
        self.digits = _digits(max(n_a, n_b))

    def group_texts(self, a, b, of_a, of_b, first: np.ndarray) -> list[bytes]:
        """``a1,a2|b1;a3|b2`` for each document; ``first`` has the documents' first groups."""
        place = np.concatenate([of_a * 2, of_b * 2 + 1])
        order = np.argsort(place, kind="stable")
        place = place[order]
        cells = self.digits[np.concatenate([a, b])[order]]
        sizes = (cells != 0).sum(axis=1)
        following = np.full(len(place), ord(","), dtype=np.uint8)
        changed = np.flatnonzero(place[1:] != place[:-1])
        following[changed] = np.where(place[changed] % 2, ord(";"), ord("|"))
        cells[np.arange(len(cells)), sizes] = following
        ends = np.concatenate([[0], np.cumsum(sizes + 1)])[np.searchsorted(place, first * 2)]
        flat = cells.ravel()
        text = flat[flat != 0].tobytes()
        return [text[low:max(low, high - 1)] for low, high in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def rows(self, ids: pa.Array, numbers: pa.Array, found: list[Fragment | None]) -> pa.RecordBatch:
        empty = np.zeros(0, np.int32)
        whole = [f or Fragment(empty, empty, empty, empty) for f in found]
        a, b = np.concatenate([f.a for f in whole]), np.concatenate([f.b for f in whole])
        p, q = (np.concatenate([np.diff(f[i], prepend=np.int32(0)) for f in whole]).astype(np.int64) for i in (2, 3))
        n_groups = np.array([len(f.cut_a) for f in whole])
        first = np.concatenate([[0], np.cumsum(n_groups)])
        groups = np.arange(len(p))
        of_a, of_b = np.repeat(groups, p), np.repeat(groups, q)
        links = np.concatenate([[0], np.cumsum(p * q)])[first]
        # Each A token meets all B tokens of its group.
        partners, starts = q[of_a], (np.cumsum(q) - q)[of_a]
        at = np.repeat(starts - (np.cumsum(partners) - partners), partners) + np.arange(partners.sum())
        document = np.repeat(np.repeat(np.arange(len(whole)), n_groups)[of_a], partners)
        pair = np.repeat(a.astype(np.uint64), partners) * np.uint64(self.n_b) + b[at].astype(np.uint64)
        linked = np.sort(document.astype(np.uint64) << np.uint64(40) | pair)
        new = np.flatnonzero(np.concatenate([[True], linked[1:] != linked[:-1]])) if len(linked) else np.zeros(0, np.int64)
        times = np.diff(np.append(new, len(linked))).astype(np.uint32)
        distinct = linked[new]
        bounds = np.searchsorted(distinct, np.arange(len(whole) + 1, dtype=np.uint64) << np.uint64(40)).tolist()
        distinct = distinct & np.uint64((1 << 40) - 1)
        spans = list(zip(bounds[:-1], bounds[1:]))
        digests = [hashlib.sha256(text).hexdigest() if n else "" for text, n in zip(self.group_texts(a, b, of_a, of_b, first), n_groups)]
        return pa.RecordBatch.from_arrays([
            ids, numbers, *(pa.array([len(f[i]) for f in whole], pa.int64()) for i in (0, 1)), pa.array(n_groups, pa.int64()),
            pa.array(np.diff(links), pa.int64()), pa.array(digests, pa.string()),
            pa.array([_packed_pairs(distinct[low:high]) for low, high in spans], pa.binary()),
            pa.array([_packed(times[low:high]) for low, high in spans], pa.binary())], [c.split()[0] for c in _SUMMARY.split(", ")])


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.astype(np.uint64).tobytes(), 1)


def _packed_pairs(pairs: np.ndarray) -> bytes:
    """Ascending pairs; the steps between them compress better."""
    return _packed(np.diff(pairs, prepend=np.uint64(0)))


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.int64)


def _unpacked_pairs(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(packed))


def cut_ranges(text: bytes, size: int) -> list[bytes]:
    """Byte ranges of about ``size`` bytes whose tokens together are those of the text.

    The space that begins a later range is left out, as both tokenizers get one anyway.
    """
    data = np.frombuffer(text, np.uint8)
    plain = np.zeros(256, dtype=bool)
    plain[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
    safe = np.flatnonzero((data[1:-1] == 32) & plain[data[:-2]] & plain[data[2:]]) + 1
    cuts = np.unique(safe[np.minimum(np.searchsorted(safe, np.arange(size, len(data), size)), len(safe) - 1)]) if len(safe) else safe
    return [text[low + 1:high] for low, high in zip([-1, *cuts.tolist()], [*cuts.tolist(), len(text)])]


def _pack_fragments(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """(doc_id, row, part, fragment or None) rows as a batch."""
    ids, numbers, parts, found = zip(*rows)
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array(numbers, pa.int64()), pa.array(parts, pa.int64()),
        *(pa.array([None if f is None else f[i].tobytes() for f in found], pa.binary()) for i in range(4))], names)


def _read_fragment(row: dict) -> Fragment | None:
    return None if row["a"] is None else Fragment(*(np.frombuffer(row[c], np.int32) for c in ("a", "b", "cut_a", "cut_b")))


def _long_documents(docs: DataFrame, load, size: int) -> DataFrame:
    """(doc_id, row, part 0, fragment) of documents that are tokenized in ranges."""
    names = struct(f"doc_id long, row long, part long, {_FRAGMENT}").names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for doc, number, text in zip(*(c.to_pylist() for c in batch.columns)):
                ranges = cut_ranges(text.encode(), size)
                yield pa.RecordBatch.from_arrays([pa.array([doc] * len(ranges), pa.int64()), pa.array([number] * len(ranges)),
                                                  pa.array(range(len(ranges)), pa.int64()), pa.array([r.decode() for r in ranges])],
                                                 ["doc_id", "row", "part", "text"])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load()
        for batch in slices(batches, size=_SLICE_BYTES):
            ids, numbers, parts, texts = (c.to_pylist() for c in batch.columns)
            yield _pack_fragments(list(zip(ids, numbers, parts, tokenizers.fragments(texts))), names)

    def join(node: pa.Table) -> pa.Table:
        rows = node.sort_by("part").to_pylist()
        found = [_read_fragment(r) for r in rows]
        whole = None if any(f is None for f in found) else reduce(Fragment.__add__, found)
        return pa.Table.from_batches([_pack_fragments([(rows[0]["doc_id"], rows[0]["row"], rows[0]["part"] // _FAN_IN, whole)], names)])

    schema = struct(f"doc_id long, row long, part long, {_FRAGMENT}")
    ranges = docs.mapInArrow(cut, struct("doc_id long, row long, part long, text string")).repartition("row", "part")
    found = materialize(ranges.mapInArrow(tokenize, schema), "token-ranges")
    most = found.agg(F.max("part")).first()[0] or 0
    while most:
        found = found.groupBy("row", F.floor(F.col("part") / _FAN_IN).alias("node")).applyInArrow(join, schema)
        most //= _FAN_IN
    return found


def token_summaries(docs: DataFrame, ranks_path: str, pieces_path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Per row of ``docs``: its tokens, groups and links, a digest of the groups, and its distinct linked pairs."""
    configure(docs.sparkSession)
    contents = []
    for path in (ranks_path, pieces_path):
        with open(path, "rb") as file:
            contents.append(file.read())
    shipped = docs.sparkSession.sparkContext.broadcast(contents)

    def load() -> Tokenizers:
        return Tokenizers(*shipped.value)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load()
        summaries = Summaries(len(tokenizers.a_bytes), len(tokenizers.b_bytes))
        for batch in slices(batches, size=_SLICE_BYTES):
            texts = batch.column("text").to_pylist()
            has_text = [i for i, text in enumerate(texts) if text]
            found: list[Fragment | None] = [None] * len(texts)
            for i, one in zip(has_text, tokenizers.fragments([texts[i] for i in has_text])):
                found[i] = one
            yield summaries.rows(batch.column("doc_id"), batch.column("row"), found)

    def summarise_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load()
        summaries = Summaries(len(tokenizers.a_bytes), len(tokenizers.b_bytes))
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                yield summaries.rows(row.column("doc_id"), row.column("row"), [_read_fragment(row.to_pylist()[0])])

    numbered = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), "text")
    is_long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    short = numbered.where(~is_long).mapInArrow(summarise, struct(_SUMMARY))
    joined = _long_documents(numbered.where(is_long), load, range_bytes).mapInArrow(summarise_joined, struct(_SUMMARY))
    return short.unionByName(joined)


def pair_counts(summaries: DataFrame) -> DataFrame:
    """(pair, documents, best): how many documents link a pair, and the most that link any pair of its first token.

    A pair is the first token's id times the size of the second vocabulary, plus the second id.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def out() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n, pa.int64())], ["pair", "documents"])

        for batch in batches:
            for packed in batch.column(0).to_pylist():
                held.append(_unpacked_pairs(packed))
                size += len(held[-1])
                if size > 4_000_000:
                    yield out()
                    held, size = [], 0
        if held:
            yield out()

    return (summaries.select("pairs").mapInArrow(count, struct("pair long, documents long"))
            .groupBy("pair").agg(F.sum("documents").alias("documents")))


def align_tokens(docs: DataFrame, ranks_path: str, pieces_path: str, range_bytes: int = RANGE_BYTES,
                 frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Per row of ``docs``: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    ``ranks_path`` names a byte-level tokenizer's ranks, ``pieces_path`` a piece model.
    ``n_best`` counts the links whose pair is the most frequent of its first token, and
    ``count_sum`` adds up the pairs' counts over all links.
    """
    import sentencepiece

    found = materialize(token_summaries(docs, ranks_path, pieces_path, range_bytes), "token-summaries")
    n_b = sentencepiece.SentencePieceProcessor(model_file=pieces_path).get_piece_size()
    counts = materialize(pair_counts(found), "pair-counts")
    first = F.floor(F.col("pair") / n_b)
    best = counts.groupBy(first.alias("first")).agg(F.max("documents").alias("best"))
    counts = materialize(counts.withColumn("first", first).join(best, "first").drop("first"), "pair-counts")
    top = counts.orderBy(F.desc("documents"), "pair").limit(frequent_pairs).toArrow().sort_by("pair")
    frequent = docs.sparkSession.sparkContext.broadcast([top.column(c).to_numpy() for c in ("pair", "documents", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best_of = frequent.value
        for batch in batches:
            sums, bests, rare, rare_times = [], [], [], []
            for packed, packed_times in zip(batch.column("pairs").to_pylist(), batch.column("times").to_pylist()):
                pairs, times = _unpacked_pairs(packed), _unpacked(packed_times)
                at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
                hit = known[at] == pairs if len(known) else np.zeros(len(pairs), dtype=bool)
                sums.append(int((documents[at[hit]] * times[hit]).sum()))
                bests.append(int(times[hit][documents[at[hit]] == best_of[at[hit]]].sum()))
                rare.append(pairs[~hit])
                rare_times.append(times[~hit])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sums, pa.int64()), pa.array(bests, pa.int64()),
                                              pa.array(rare, pa.list_(pa.int64())), pa.array(rare_times, pa.list_(pa.int64()))],
                                             ["row", "sum", "n", "rare", "rare_times"])

    partial = materialize(found.select("row", "pairs", "times").mapInArrow(
        look_up, struct("row long, sum long, n long, rare array<long>, rare_times array<long>")), "pair-sums")
    others = partial.where(F.size("rare") > 0).select("row", F.inline(F.arrays_zip(F.col("rare").alias("pair"), F.col("rare_times").alias("times"))))
    added = others.join(counts, "pair").groupBy("row").agg(
        F.sum(F.col("documents") * F.col("times")).alias("sum"),
        F.sum(F.when(F.col("documents") == F.col("best"), F.col("times")).otherwise(0)).alias("n"))
    totals = partial.select("row", "sum", "n").union(added).groupBy("row").agg(F.sum("n").alias("n_best"), F.sum("sum").alias("count_sum"))
    return found.drop("pairs", "times").join(totals, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
