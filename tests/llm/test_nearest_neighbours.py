"""Neighbours equal a search of every pair, on vectors made up for the tests."""

import numpy as np
import pytest

from ridgeline.llm.nearest_neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int"


def _rows(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0)
                                  for i, v in vectors], SCHEMA)


def _direct(vectors, query_ids, k):
    """The k nearest of each query: every distance, ties to the smaller id."""
    vectors = {i: np.asarray(v, np.float32).astype(float) for i, v in vectors}
    found = {}
    for q in query_ids:
        near = sorted((float(np.sqrt(((vectors[q] - v) ** 2).sum())), i) for i, v in vectors.items() if i != q)
        found[q] = [i for _, i in near[:k]]
    return found


def _found(result):
    out = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(out[r.query_id])
    return out


@pytest.fixture(scope="module")
def vectors():
    """Points around a few centres, a third of all rows being one vector."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8)) * 5
    points = centres[rng.integers(0, 12, 1800)] + rng.normal(size=(1800, 8))
    points[::3] = points[0]
    return list(enumerate(points))


def test_exact_search_over_several_shards_and_blocks(spark, vectors):
    rows = _rows(spark, vectors)
    queries = rows.where("vec_id % 20 = 0")
    found = _found(nearest_neighbours(rows, queries, k=10, shard_rows=400, block_rows=30))
    assert found == _direct(vectors, range(0, 1800, 20), 10)


def test_relaxed_search_finds_most_neighbours(spark, vectors):
    rows = _rows(spark, vectors)
    found = _found(nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), k=10, relax=2.0))
    wanted = _direct(vectors, range(0, 1800, 20), 10)
    assert sum(len(set(found[q]) & set(wanted[q])) for q in wanted) >= 0.9 * sum(map(len, wanted.values()))


def test_unusable_vectors_and_repeated_ids(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [(0, [1, 0]), (1, [1, 1]), (2, [0, 0]), (3, None), (4, [nan, 1]), (5, [inf, 1]), (6, [None, 1]),
               (7, [1, 0]), (8, [3, 0]), (8, [1, 0.5]), (9, [1, 2, 3]), (7, [1, 0]), (10, [])]
    rows = _rows(spark, vectors)
    assert _found(nearest_neighbours(rows, rows, k=3)) == {
        0: [7, 8, 1], 1: [8, 0, 7], 7: [0, 8, 1], 8: [0, 1, 7]}
    assert nearest_neighbours(rows.limit(0), rows).collect() == []
    assert nearest_neighbours(rows, rows.limit(0)).collect() == []
