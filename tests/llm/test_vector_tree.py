"""The tree search against exact search over all vectors."""

import math

import numpy as np
import pytest

from hourlake.llm import vector_tree
from hourlake.llm.vector_tree import Tree, nearest


def exact(vectors, every, k):
    """{query: [(vec_id, score), ...]} with ties to the smaller id."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids])
    out = {}
    for q in ids[ids % every == 0]:
        scores = np.einsum("qd,rd->qr", np.array(vectors[q])[None], matrix)[0]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out[int(q)] = [(int(ids[i]), float(scores[i])) for i in order]
    return out


@pytest.mark.parametrize("seed, shard", [(1, 8192), (2, 100)])
def test_finds_most_true_neighbours(spark, monkeypatch, seed, shard):
    monkeypatch.setattr(vector_tree, "SHARD_ROWS", shard)
    monkeypatch.setattr(vector_tree, "LEAF_ROWS", 32)
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1, (20, 16))
    vectors = {i: (centres[i % 20] + rng.normal(0, 0.6, 16)).tolist() for i in range(2500)}
    vectors |= {i: vectors[7] for i in range(3000, 3700)}  # one very common vector
    rows = [*vectors.items(), (5, vectors[5]), (None, vectors[1]), (9000, None), (9020, [0.0] * 16), (9040, [1.0, None]), (9060, [math.nan] * 16), (9080, [])]
    found = {}
    for query, rank, vec_id, score in nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(6)).collect():
        found.setdefault(query, {})[rank] = (vec_id, score)
    expected = exact(vectors, 20, 20)
    assert found.keys() == expected.keys()
    hits = 0
    for query, ranks in found.items():
        assert sorted(ranks) == list(range(1, 21))
        listed = [ranks[r] for r in range(1, 21)]
        assert listed == sorted(listed, key=lambda x: (-x[1], x[0])) and query not in dict(listed)
        assert all(math.isclose(s, np.dot(vectors[query], vectors[v]), abs_tol=1e-12) for v, s in listed)
        hits += len({v for v, _ in listed} & {v for v, _ in expected[query]})
    assert hits >= 0.9 * 20 * len(expected)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, rank string"
    assert nearest(spark.createDataFrame([], schema)).count() == 0
    found = nearest(spark.createDataFrame([(40, [1.0], "x"), (3, [-2.0], None)], schema)).collect()
    assert [tuple(r) for r in found] == [(40, 1, 3, -2.0)]
    assert nearest(spark.createDataFrame([(40, [1.0], "x")], schema)).count() == 0


def test_every_leaf_is_reached_once():
    rows = np.random.default_rng(3).normal(0, 1, (2000, 8))
    tree = Tree(rows, 40)
    assert sorted(tree.best_first(rows[0])) == list(range(tree.leaves)) and tree.leaves >= 20
    assert set(tree.leaf_of(rows)) == set(range(tree.leaves))
