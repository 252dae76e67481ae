import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from hourlake.llm.text_model import END, START, held_out_scores, log_chances, score_texts

from corpus import SCHEMA, documents


def chance(counts, context, symbol, order):
    """Slow prediction by partial matching: walk down the contexts, excluding what was seen."""
    excluded, p = set(), 1.0
    for j in range(order, -1, -1):
        seen = counts.get((j, context[len(context) - j:]))
        if seen is None:
            continue
        seen = {s: n for s, n in seen.items() if s not in excluded}
        if not seen:
            continue
        total = sum(seen.values()) + len(seen)
        if symbol in seen:
            return p * seen[symbol] / total
        p *= len(seen) / total
        excluded |= set(seen)
    return p / (256 - len(excluded))


def count_contexts(texts, order):
    counts = {}
    for text in texts:
        data = bytes([START] * order) + (text or "").encode() + bytes([END])
        for i in range(order, len(data)):
            for j in range(order + 1):
                counts.setdefault((j, data[i - j:i]), Counter())[data[i]] += 1
    return counts


def expected_scores(texts, probes, order):
    counts, out = count_contexts(texts, order), []
    for text in probes:
        data = bytes([START] * order) + text.encode() + bytes([END])
        out.append(sum(math.log10(chance(counts, data[:i], data[i], order)) for i in range(order, len(data))))
    return out


def scores(spark, texts, probes, order, **options):
    training = spark.createDataFrame([(t,) for t in texts], "text string")
    docs = spark.createDataFrame(list(enumerate(probes)), "doc_id long, text string")
    return [r.score for r in sorted(score_texts(docs, training, order, **options).collect())]


@pytest.mark.parametrize("order, shared_runs", [(3, 1 << 20), (5, 9), (2, 0)])
def test_model_matches_a_walk_down_the_contexts(spark, order, shared_runs):
    texts = ["abracadabra", "abracad", "été", "", None, "bra bra"]
    probes = ["abra", "zebra", "", "éa", "cab" * 50]
    found = scores(spark, texts, probes, order, shared_runs=shared_runs)
    assert np.allclose(found, expected_scores(texts, probes, order), rtol=1e-5)


def test_rare_contexts_count_in_a_large_corpus(spark):
    # Made-up text: one rare word among 270,000 bytes of a common one.
    texts, probes = ["common " * 1300] * 30 + ["quixotic"], ["quixotic", "common quixotic"]
    assert np.allclose(scores(spark, texts, probes, 5), expected_scores(texts, probes, 5), rtol=1e-5)


def test_chances_add_up_to_one():
    order, counts = 2, count_contexts(["abc abd", "bcd"], 2)
    runs = sorted((int.from_bytes(context + bytes([b])), n) for (j, context), after in counts.items() if j == order for b, n in after.items())
    below = sorted((int.from_bytes(context + bytes([b])), n) for (j, context), after in counts.items() if j == 1 for b, n in after.items())
    for context in [c for j, c in counts if j == order] + [b"zz", b"zb"]:
        wanted = np.array([int.from_bytes(context + bytes([b])) for b in range(256)])
        found = log_chances(wanted, tuple(np.array(runs).T), tuple(np.array(below).T), order)
        assert np.isclose((10.0 ** found).sum(), 1, atol=1e-4)


def test_word_scores_match_their_formula(spark):
    rows = documents(9)
    rows += [(1000, "zzz unseen zzz", None, None, 1), (1000, "zzz unseen zzz", None, None, 1)]
    found = held_out_scores(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    tokens = {}
    for r in rows:
        text = "".join(c.lower() if c.isascii() else c for c in r[1] or "")
        tokens[r[0]] = re.findall(r"[^\x20\x09-\x0D]+", text) + [None]
    held = {r[0]: zlib.crc32(str(r[0]).encode()) % 7 == 2 for r in rows}
    counts = Counter(t for r in rows if not held[r[0]] for t in tokens[r[0]])
    n, v = counts.total(), len(counts)
    assert len(found) == len(rows) and any(held.values())
    for r in found:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(own), n)
        assert r.n_known == sum(counts[t] > 0 for t in own)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own), rel_tol=1e-9)
        assert r.score < 0


def test_no_training_rows(spark):
    assert np.allclose(scores(spark, [], ["ab", None], 2), [-3 * math.log10(256), -math.log10(256)], rtol=1e-5)
