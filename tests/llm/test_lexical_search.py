"""Lexical search against a plain scoring of every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from hourlake.llm import lexical_search
from hourlake.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def ranked(docs, items, k):
    """Expected (item_id, rank, doc_id, score) rows."""
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    with_terms = [c for _, c in counts if c]
    n_docs, total = len(with_terms), sum(c.total() for c in with_terms)
    df = Counter(t for c in with_terms for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in TERM.findall((text or "").translate(LOWER)) if t in c)
            if score:
                scores.append((-score, -math.inf if doc is None else doc, doc))
        out += [(item, r + 1, doc, -s) for r, (s, _, doc) in enumerate(sorted(scores, key=lambda x: x[:2])[:k])]
    return out


def corpus(seed):
    """Texts made up for the test: common and rare words, ties, repeats and odd rows."""
    rng = random.Random(seed)
    word = lambda: f"W{int(rng.paretovariate(0.6)) % 500}"
    docs = [(i, " ".join(word() for _ in range(rng.randrange(0, 60)))) for i in range(300)]
    docs += [(i + 1000, docs[i % 5][1]) for i in range(40)] + [(3, docs[3][1]), (None, docs[4][1]), (2000, None), (2001, ""), (2002, " .,- "),
                                                               (2003, "Été_w1 w1-W2 " * 3000), (2004, "w1")]
    items = [(i, " ".join(word() for _ in range(rng.randrange(1, 25)))) for i in range(30)]
    items += [(30, None), (31, ""), (32, "unknownword"), (33, "w1 w1 W1 été"), (None, "w2 w3"), (34, docs[7][1])]
    return docs, items


@pytest.mark.parametrize("owners, shard", [(3, 1 << 14), (1, 50), (4, 7)])
def test_matches_plain_scoring(spark, monkeypatch, owners, shard):
    monkeypatch.setattr(lexical_search, "SHARD_DOCS", shard)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", 10)
    docs, items = corpus(owners)
    found = search(spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
                   spark.createDataFrame(items + items[:3], "item_id long, text string"), k=20, owners=owners)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == Counter(ranked(docs, items, 20))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs, items).count() == 0
    assert search(spark.createDataFrame([(1, "a")], docs.schema), items.limit(0)).count() == 0
