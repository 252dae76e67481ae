"""Token alignment against a plain walk over both token lists of each whole text."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourlake.llm.token_alignment import align_tokens, fragment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS, PIECES = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model"


def decoded_bytes():
    """Bytes of each token of the byte-level vocabulary, whose letters stand for single bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
    vocabulary = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json").get_vocab(with_added_tokens=False)
    return {i: bytes(letters[c] for c in token) for token, i in vocabulary.items() if token != "<|endoftext|>"}


def walk(texts):
    """Expected rows (without ids), one for each text."""
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second, a_bytes = sentencepiece.SentencePieceProcessor(model_file=PIECES), decoded_bytes()

    def b_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    documents = []
    for text in texts:
        groups, raw = [], (" " + (text or "")).encode()
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if text and b"".join(map(b_bytes, b)) == raw and b"".join(a_bytes[i] for i in a) == raw:
            i = j = at_a = at_b = 0
            group = ([], [])
            while i < len(a) or j < len(b):
                if at_a <= at_b:
                    group[0].append(a[i])
                    at_a += len(a_bytes[a[i]])
                    i += 1
                else:
                    group[1].append(b[j])
                    at_b += len(b_bytes(b[j]))
                    j += 1
                if at_a == at_b:
                    groups.append(group)
                    group = ([], [])
        documents.append(groups)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in documents]
    counts = Counter(pair for one in links for pair in one)
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for groups, one in zip(documents, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), one.total(),
               sum(n for p, n in one.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in one.items()),
               hashlib.sha256(text.encode()).hexdigest() if groups else "")


def odd_texts():
    """Texts made up for the test."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(1, 12)))
    texts = [None, "", " ", "a", "  two  spaces ", "<|endoftext|> and <s> are text", "Été à la plage… 日本語 🙂", "tab\tand\nline \n\n breaks",
             "no break", "x" * 700, "'s 'll don't", "12 345 6,789.0"]
    texts += [" ".join(word() for _ in range(rng.randrange(1, 200))) for _ in range(30)]
    texts += [texts[12], " ".join(word() + rng.choice(["", ".", "\n", " é"]) for _ in range(9000)), "é" * 3000 + " " + word()]
    return texts


def test_matches_a_plain_walk(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i if i != 20 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(5)
    expected = Counter((i if i != 20 else None, *row) for i, row in enumerate(walk(texts)))
    for options in ({}, {"range_bytes": 1000, "frequent_pairs": 50}):
        found = align_tokens(docs, RANKS, PIECES, **options)
        assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
        assert Counter(map(tuple, found.collect())) == expected


def test_no_documents(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), RANKS, PIECES).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=25), st.lists(st.integers(1, 4), max_size=25), st.lists(st.integers(0, 60), max_size=5))
def test_fragments_join_in_any_order(a_sizes, b_sizes, cuts):
    a_ends, b_ends = np.cumsum(a_sizes, dtype=np.int64), np.cumsum(b_sizes, dtype=np.int64)
    a, b = np.arange(len(a_ends), dtype=np.int32), np.arange(len(b_ends), dtype=np.int32)
    edges = [0, *sorted(cuts), 1000]
    parts = []
    for low, high in zip(edges, edges[1:]):
        in_a, in_b = (a_ends > low) & (a_ends <= high), (b_ends > low) & (b_ends <= high)
        parts.append(fragment(a[in_a], a_ends[in_a], b[in_b], b_ends[in_b]))
    whole = fragment(a, a_ends, b, b_ends)
    while len(parts) > 1:
        at = len(parts) // 2 - 1
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    assert all(np.array_equal(x, y) for x, y in zip(parts[0], whole))
