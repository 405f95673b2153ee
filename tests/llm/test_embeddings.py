"""Whitening and exact search over embeddings against plain numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from martforge.llm import top_k_search, whitening

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, x string, score long"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 7) for i, v in vectors], SCHEMA).repartition(5)


def vectors(count, size, seed, spread=1.0):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(count, size)) * np.linspace(0.1, spread, size) @ rng.normal(size=(size, size))).astype(np.float32).tolist()


def test_rank_one_updates_give_the_eigenpairs():
    rng = np.random.default_rng(1)
    for size, rows in ((1, 5), (4, 3), (12, 200), (9, 60)):
        data = rng.integers(-50, 50, (rows, size))
        if size == 9:  # repeated and dependent columns: equal and zero eigenvalues
            data[:, 3:6], data[:, 6:] = data[:, :3], 0
        halves = [whitening.Spectrum(size), whitening.Spectrum(size)]
        for i, row in enumerate(data):
            halves[i % 3 == 0].add(row + 10**6)
        whole = whitening.Spectrum(size).merge(halves[0].merge(halves[1]))
        apart = data - data.mean(0)
        assert whole.count == rows and whole.sums.tolist() == (data.sum(0) + rows * 10**6).tolist()
        assert np.allclose(whole.basis * whole.values @ whole.basis.T, apart.T @ apart, atol=1e-8 * rows * 2500)
        assert np.allclose(whole.basis.T @ whole.basis, np.eye(size), atol=1e-12)


def test_whitening_equals_numpy(spark):
    rows = vectors(300, 20, 2)
    rows += rows[:40]
    odd = [None, [], [NAN] * 20, [INF] + [0.0] * 19, [None] + [0.0] * 19, [1.0] * 19, [1e30] * 20]
    got = whitening.whiten(whitening.grid_vectors(table(spark, list(enumerate(rows + odd))))).toPandas()
    x = np.floor(64 * np.array(rows)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, apart = len(fit), fit - fit.mean(0)
    values, basis = np.linalg.eigh(apart.T @ apart / n)
    assert len(got) == 16 * len(rows) and set(got.n) == {n} and got.identity_error.max() < 1e-9
    for component, part in got.groupby("component"):
        part = part.sort_values("vec_id")
        want = (x - fit.mean(0)) @ basis[:, -component] / np.sqrt(values[-component])
        assert part.vec_id.tolist() == list(range(len(rows)))
        assert np.allclose(part.whitened, want, atol=1e-7) or np.allclose(part.whitened, -want, atol=1e-7)
        assert part.deviation.tolist() == ((n * x - fit.sum(0)) ** 2).sum(1).tolist()
        assert math.isclose(part.explained.iloc[0], values[-component] / values.sum(), rel_tol=1e-9)


def test_whitening_without_variance(spark):
    def components(rows):
        return [r.component for r in whitening.whiten(whitening.grid_vectors(table(spark, list(enumerate(rows))))).collect()]

    assert components([]) == components([None]) == components([[1.0, 2.0]] * 3) == []
    assert components([[1.0, 2.0], [1.0, 3.0]]) == [1, 1]


def brute_force(rows, k):
    grid = {i: [math.floor(256 * c) for c in v] for i, v in rows}
    best = {}
    for query in (i for i in grid if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(grid[query], v)), i) for i, v in grid.items() if i != query)
        best.update({(query, rank): (i, -score) for rank, (score, i) in enumerate(scores[:k], 1)})
    return best


@pytest.mark.parametrize("shard_rows", [3, 40, 1000])
def test_search_equals_brute_force(spark, shard_rows):
    rows = list(enumerate(vectors(150, 12, 3, 4.0) + vectors(100, 3, 4) + [[0.0] * 12] * 5 + [[2.0, -1.0]] * 70 + [[]]))
    rows += [(-50, [-v for v in rows[0][1]])]
    odd = [(400, None), (450, [NAN, 1.0]), (500, [INF]), (550, [1.0, None]), (None, [1.0])]
    data = top_k_search.grid_components(table(spark, rows + odd + rows[:60]))
    found = top_k_search.top_k(data, data.where("vec_id % 50 = 0"), 5, shard_rows, 2).collect()
    assert len(found) == len({(r.query_id, r["rank"]) for r in found})
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found} == brute_force(rows, 5)


def test_search_of_small_tables(spark):
    def found(rows):
        data = top_k_search.grid_components(table(spark, rows))
        return sorted(tuple(r) for r in top_k_search.top_k(data, data.where("vec_id % 50 = 0")).collect())

    assert found([]) == found([(0, [1.0])]) == []
    assert found([(0, [1.0]), (1, [-1.0]), (2, [1.0])]) == [(0, 1, 2, 65536), (0, 2, 1, -65536)]
    with pytest.raises(Exception, match="exceed a long"):
        found([(0, [4e15]), (1, [4e15])])


def test_most_vectors_are_never_scored_in_full():
    """Two far groups: the threshold leaves the other group out."""
    rng = np.random.default_rng(5)
    data = np.rint(rng.normal(size=(2000, 8)) * 3).astype(np.int64)
    data[:1000, 0] += 900
    data[1000:, 1] += 900
    shard = top_k_search.Shard(np.arange(2000), data)
    at, scores = shard.best(3, data[3], 5)
    exact = data @ data[3]
    exact[3] = -(10**9)
    assert scores.tolist() == sorted(exact.tolist(), reverse=True)[:5] and exact[at].tolist() == scores.tolist()


def test_copies_of_query_blocks_are_never_broadcast(spark):
    """They grow with queries times tasks, which no single machine may have to hold."""
    data = top_k_search.grid_components(table(spark, list(enumerate(vectors(300, 8, 6)))))
    found = top_k_search.top_k(data, data.where("vec_id % 50 = 0"))
    assert len(found.collect()) == 30
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
