"""Nearest vectors and whitening against plain NumPy versions."""

import numpy as np
import pytest

from pyrocast.llm import nearest_vectors, whitening

SCHEMA = "vec_id bigint, embedding array<float>, score double"


@pytest.fixture(scope="module")
def odd_rows():
    """Vectors with copies, near copies, and rows that take no part (made up for the test)."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 12)).astype(np.float32)
    base[40:80] = base[3]
    base[80:120] = base[4] + rng.normal(size=(40, 12)).astype(np.float32) * 1e-3
    rows = [(i, [float(x) for x in v], 0.0) for i, v in enumerate(base)]
    return rows + [(900, None, 0.0), (1000, [0.0] * 12, 0.0), (1100, [float("nan")] * 12, None), (1200, [1.0, None] * 6, 1.0), (1300, [], 1.0)]


def brute_force(rows, k):
    good = [(i, np.array(v, float)) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]
    out = {}
    for i, v in good:
        if i % 20 == 0:
            near = sorted((float(np.sqrt(((w - v) ** 2).sum())), j) for j, w in good if j != i and len(w) == len(v))
            out[i] = near[:k]
    return out


def by_query(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


@pytest.mark.parametrize("block_rows", [7, 50_000])
def test_all_buckets_give_the_exact_neighbours(spark, odd_rows, block_rows):
    df = spark.createDataFrame(odd_rows, SCHEMA)
    got = nearest_vectors.nearest_vectors(df, df.filter("vec_id % 20 = 0"), k=5, probe_share=1.0, block_rows=block_rows)
    want = brute_force(odd_rows, 5)
    got = by_query(got.collect())
    assert {q: [i for _, i in near] for q, near in got.items()} == {q: [i for _, i in near] for q, near in want.items()}
    assert all(abs(a - b) < 1e-12 for q in want for (a, _), (b, _) in zip(got[q], want[q]))


def test_recall_of_probed_buckets(spark, sf_mid):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_mid}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    df = spark.createDataFrame([(i, v, 0.0) for i, v, _ in rows], SCHEMA)
    got = by_query(nearest_vectors.nearest_vectors(df, df.filter("vec_id % 20 = 0")).collect())
    want = brute_force(rows, 10)
    found = sum(len({i for _, i in want[q]} & {i for _, i in got[q]}) for q in want)
    assert found >= 0.9 * sum(map(len, want.values()))


def test_few_vectors_are_all_found(spark):
    rows = [(i, [float(i % 3 - 1), float(i), 1.0], None) for i in range(6)] + [(20, [1.0, 2.0], None), (40, [2.0, 1.0], None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = by_query(nearest_vectors.nearest_vectors(df, df.filter("vec_id % 20 = 0"), probe_share=0.01).collect())
    assert {q: len(near) for q, near in got.items()} == {0: 5, 20: 1, 40: 1}
    assert nearest_vectors.nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def test_hadamard_keeps_lengths():
    x = np.random.default_rng(0).normal(size=(4, 16))
    y = nearest_vectors.hadamard(x)
    assert np.allclose((x ** 2).sum(1), (y ** 2).sum(1)) and np.allclose(nearest_vectors.hadamard(y), x)


@pytest.mark.parametrize("values", [[5, 5 - 1e-9, 5 - 1e-12, 3, 3, 1], [1] * 8, [0, 0, 0, 2], np.linspace(1, 2, 40)])
def test_refined_eigenvectors(values):
    n = len(values)
    q = np.linalg.qr(np.random.default_rng(2).normal(size=(n, n)))[0].astype(np.longdouble)
    for _ in range(3):
        q = q @ (3 * np.eye(n) - q.T @ q) / 2
    a = q @ np.diag(np.array(values, np.longdouble)) @ q.T
    found, x = whitening.refined_eigenvectors(a)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-15
    assert np.abs(x.T @ x - np.eye(n)).max() < 1e-15 and np.abs(a @ x - x * found).max() < 1e-15


def test_whitening_counts_copies_once(spark, odd_rows):
    df = spark.createDataFrame(odd_rows, SCHEMA)
    got = whitening.whiten(df, components=4).orderBy("vec_id", "component").toPandas()
    kept = [(i, v) for i, v, _ in odd_rows if v and None not in v and np.isfinite(v).all()]
    x = np.floor(64 * np.array([v for _, v in kept], float)).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = ((x - total / n) @ vectors[:, ::-1][:, :4]) / np.sqrt(values[::-1][:4])
    whitened = got["whitened"].to_numpy().reshape(-1, 4)
    assert np.abs(whitened - want * np.sign((whitened * want).sum(axis=0))).max() < 1e-8
    assert got["deviation"].tolist() == np.repeat(((n * x - total) ** 2).sum(axis=1), 4).tolist()
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    assert np.allclose(got["explained"][:4], values[::-1][:4] / values.sum())


def test_whitening_without_variance(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0], 0.0), (2, [1.0, 2.0], 0.0), (3, None, 0.0)], SCHEMA)
    assert whitening.whiten(one).count() == 0
    assert whitening.whiten(one.limit(0)).count() == 0
    flat = spark.createDataFrame([(1, [1.0, 2.0], 0.0), (2, [3.0, 2.0], 0.0), (2, [3.0, 2.0], 0.0), (4, [3.0], 0.0)], SCHEMA)
    assert [(r["vec_id"], r["component"], abs(r["whitened"])) for r in whitening.whiten(flat).orderBy("vec_id").collect()] == [(1, 1, 1.0), (2, 1, 1.0), (2, 1, 1.0)]


def test_large_entries_stay_exact():
    y = np.array([[2 ** 30, 3], [-2 ** 30, 5]])
    assert whitening.exact_products(y).tolist() == [[2 ** 61, -2 ** 31], [-2 ** 31, 34]]
    assert whitening.squared_deviation(y, 2 ** 10, [0, 0]).tolist() == [None, None]
