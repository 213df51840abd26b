"""Clusters and whitened components against plain computations on small invented vectors."""

import hashlib

import numpy as np
import pytest

from gmvkit.llm import clusters, whitening

SCHEMA = "vec_id long, embedding array<float>, x string, cluster int"


def vector_table(spark, tmp_path, dims: int = 64):
    """Clustered vectors with repeats, ties, nulls, wrong lengths and clashing columns."""
    random = np.random.default_rng(4)
    points = (random.integers(-3, 4, (12, dims))[random.integers(0, 12, 300)] / 8 + random.normal(0, 0.05, (300, dims))).round(3)
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(7, points[7].tolist()), (None, points[9].tolist())]
    rows += [(900, None), (901, [None] * dims), (902, [float("nan")] * dims), (903, [float("inf")] + [0.0] * (dims - 1)),
             (904, [0.5]), (905, []), (906, points[3].tolist()), (907, points[3].tolist())]
    spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    return [(k, np.array(p, np.float32).astype(float)) for k, p in rows
            if p is not None and len(p) == dims and None not in p and np.isfinite(p).all()]


def test_clusters_equal_a_full_search(spark, tmp_path):
    rows = vector_table(spark, tmp_path)
    points = [(k, np.floor(p * 64).astype(int)) for k, p in rows]
    digest = {k: hashlib.sha256(f"1:{'' if k is None else k}".encode()).hexdigest() for k, _ in points}
    centroids = [p for _, p in sorted(points, key=lambda r: (digest[r[0]], r[1].tolist()))[:16]]

    def assign():
        return [min((int(((p - c) ** 2).sum()), n) for n, c in enumerate(centroids)) for _, p in points]

    for _ in range(3):
        found = assign()
        for n in {n for _, n in found}:
            own = [p for (_, p), (_, m) in zip(points, found) if m == n]
            centroids[n] = np.array([int(s) // len(own) for s in np.sum(own, 0)])
    found = assign()
    total = {n: sum(d for d, m in found if m == n) for _, n in found}
    want = [(k, n, d, total[n], sum(total.values()), hashlib.sha256(",".join(map(str, centroids[n].tolist())).encode()).hexdigest())
            for (k, _), (d, n) in zip(points, found)]
    got = [tuple(r) for r in clusters.clustered_embeddings_job(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_search_with_ties_and_equal_centroids():
    random = np.random.default_rng(1)
    for dims in (1, 2, 5):
        points, centroids = random.integers(-4, 5, (500, dims)), random.integers(-4, 5, (40, dims))
        cluster, distance = clusters.nearest(points, centroids)
        every = ((points[:, None] - centroids) ** 2).sum(2)
        assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_whitening_equals_the_eigenvectors(spark, tmp_path):
    rows = vector_table(spark, tmp_path)
    points = {k: np.floor(p * 256).astype(int) for k, p in rows}
    fit = np.array(sorted({tuple(p) for p in points.values()}))
    n, sums = len(fit), fit.sum(0)
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = whitening.whitened_embeddings_job(spark, str(tmp_path)).collect()
    assert len(got) == 4 * len(rows)
    signs = {}
    for r in got:
        k, variance = r["component"], variances[-r["component"]]
        value = (points[r["vec_id"]] - sums / n) @ directions[:, -k] / variance ** 0.5
        sign = signs.setdefault(k, 1 if value * r["whitened"] > 0 else -1)
        assert r["whitened"] == pytest.approx(sign * value, abs=1e-9) and r["n"] == n
        assert r["deviation"] == sum((n * int(x) - int(s)) ** 2 for x, s in zip(points[r["vec_id"]], sums))
        assert r["explained"] == pytest.approx(variance / variances.sum(), rel=1e-10) and r["identity_error"] < 1e-10


@pytest.mark.parametrize("kind", ["full", "few rows", "equal values", "graded", "zero column", "one", "diagonal"])
def test_bidiagonal_solver(kind):
    random = np.random.default_rng(2)
    rows = random.normal(size=(80, 20))
    if kind == "few rows":
        rows = rows[:6]
    elif kind == "equal values":
        rows = np.linalg.qr(rows)[0] * np.repeat([3.0, 3.0, 1.0, 0.5], 5)
    elif kind == "graded":
        rows = rows * 10.0 ** -np.arange(20)
    elif kind == "zero column":
        rows[:, 3] = 0
    elif kind == "one":
        rows = rows[:, :1]
    elif kind == "diagonal":
        rows = np.diag(np.arange(20.0))
    diagonal, upper, v = whitening.bidiagonal(whitening._triangle(rows))
    values = whitening.squared_singular_values(diagonal, upper)
    exact = np.r_[np.linalg.svd(rows, compute_uv=False) ** 2, np.zeros(20)][:rows.shape[1]]
    assert values == pytest.approx(exact, rel=1e-12, abs=1e-13 * exact[0])
    top = v @ whitening.twisted_vectors(diagonal, upper, values[:4])
    assert np.abs(top.T @ top - np.eye(top.shape[1])).max() < 1e-12
    assert np.abs(rows.T @ (rows @ top) - top * values[:4]).max() < 1e-10 * exact[0]


@pytest.mark.parametrize("rows", [[], [(1, [1.0] * 64, "", 0)] * 3, [(1, None, "", 0)]])
def test_tables_without_variance(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_embeddings_job(spark, str(tmp_path)).count() == 0
    assert clusters.clustered_embeddings_job(spark, str(tmp_path)).count() == len([r for r in rows if r[1]])
