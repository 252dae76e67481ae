import math

import numpy as np

from hourlake.llm.vector_search import best_of_block, bit_slices, nearest


def test_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(0, 0.3, 70)]) for i in range(700)]
    rows += [(1000 + i, rows[i % 7][1]) for i in range(60)]  # ties
    rows += [(2000, None), (2050, [1.0, None]), (2100, [float("nan")] * 70), (2150, [math.inf]), (None, [1.0] * 70), (2200, []), (0, rows[0][1])]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5))
    ok = {i: np.pad(np.floor(256 * np.float32(v).astype(float)), (0, 70 - len(v))).astype(int) for i, v in rows
          if i is not None and v is not None and None not in v and np.isfinite(v).all()}
    expected = set()
    for q in ok:
        if q % 50 == 0:
            scores = sorted(((-int(ok[q] @ ok[c]), c) for c in ok if c != q))[:5]
            expected |= {(q, n + 1, c, -s) for n, (s, c) in enumerate(scores)}
    assert {tuple(r) for r in found.collect()} == expected


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, rank string"
    assert nearest(spark.createDataFrame([], schema)).count() == 0
    found = nearest(spark.createDataFrame([(50, [1.0], "x"), (3, [-2.0], None)], schema)).collect()
    assert [tuple(r) for r in found] == [(50, 1, 3, -131072)]


def test_wide_range_of_values():
    rng = np.random.default_rng(8)
    matrix = rng.integers(-5000, 5000, (300, 130)) * rng.integers(0, 2, (300, 1))
    ids, query = np.arange(300), rng.integers(-70, 90, 130)
    best, scores = best_of_block(query, bit_slices(matrix, 14), ids, 17, 9)
    exact = matrix @ query
    order = [i for i in np.lexsort((ids, -exact)) if i != 17][:9]
    assert best.tolist() == order and scores.tolist() == exact[order].tolist()
