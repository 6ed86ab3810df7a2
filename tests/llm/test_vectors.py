"""Whitening and hard negatives against plain versions, on vectors drawn for the tests."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from klaxon.llm import whitening
from klaxon.llm.common import fixed_point
from klaxon.llm.hard_negatives import bit_planes, hard_negatives, padded, scores, subset_sums

ROWS = "vec_id long, label int, embedding array<float>, row string, score int"


def drawn(spark, n, size, seed=3, spread=None):
    draw = np.random.default_rng(seed)
    x = (draw.standard_normal((n, size)) * (spread if spread is not None else 1) / 5).astype(np.float32)
    x[7] = x[8]
    labels = draw.choice([0, 0, 0, 1, 2, 5], n)
    rows = [(i, int(k), v.tolist(), "x", 1) for i, (k, v) in enumerate(zip(labels, x, strict=True))]
    odd = [(n, 1, None), (n + 1, 1, []), (n + 2, 1, [None] * size), (n + 3, 1, [float("nan")] * size), (n + 4, 1, [float("inf")] + [0.0] * (size - 1)), (n + 5, None, x[0].tolist())]
    return x, labels, spark.createDataFrame(rows + [(*r, "x", 1) for r in odd], ROWS)


@pytest.mark.parametrize("values", [np.arange(12.0) ** 2, [5.0] * 6 + [1.0] * 6, [1e9] + [1e-3] * 11, [3.0] * 12, [1.0, 1.0, 0.0, -1.0, -1.0, 2.0]])
def test_eigenpairs(values):
    q = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    a = q @ np.diag(values) @ q.T
    found, vectors = whitening.eigenpairs(a)
    norm = np.linalg.norm(a)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * norm
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(a @ vectors - vectors * found).max() < 1e-12 * norm


def test_whitening(spark):
    _, _, df = drawn(spark, 300, 12, spread=np.linspace(1, 4, 12))
    df = df.withColumn("x", fixed_point("embedding", 64, 1_000_000)).where("x is not null").withColumn("whitened", F.lit(0))
    model = whitening.fit(df, "x", 5)
    rows = whitening.whiten(df, "x", model).select("x", "whitened", "deviation", "vec_id").collect()
    x = np.array([r.x for r in rows])
    assert len(rows) == 301 and model.count == 301 and model.total == x.sum(axis=0).tolist()
    assert [int(r.deviation) for r in rows] == ((301 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    white = np.array([r.whitened for r in rows])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(5)).max() < 1e-12
    variance, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ directions[:, :-6:-1] / np.sqrt(variance[:-6:-1])
    assert np.abs(np.abs(white) - np.abs(want)).max() < 1e-9
    assert np.allclose(model.explained, variance[:-6:-1] / variance.sum(), rtol=1e-12)
    assert whitening.identity_error(df, "x", model) < 1e-12


def test_whitening_without_variance(spark):
    one = spark.createDataFrame([(1, [5, 7, 9])] * 3, "vec_id long, x array<long>")
    model = whitening.fit(one, "x", 2)
    assert [(r.whitened, int(r.deviation)) for r in whitening.whiten(one, "x", model).collect()] == [([None, None], 0)] * 3
    assert whitening.identity_error(one, "x", model) == 0
    flat = spark.createDataFrame([(i, [i, 2 * i, 3]) for i in range(9)], "vec_id long, x array<long>")
    model = whitening.fit(flat, "x", 3)
    assert (model.variance > 0).tolist() == [True, False, False]
    assert whitening.fit(flat.where("false"), "x", 2) is None
    assert whitening.common_length(flat.where("false"), "x") == 0
    mixed = spark.createDataFrame([([1, 2],), ([1],), ([3, 4],), (None,)], "x array<long>")
    assert whitening.common_length(mixed, "x") == 2


def test_large_values_stay_exact(spark):
    rows = [[10**12 + i * 10**8, -(10**12) + i] for i in range(50)]
    df = spark.createDataFrame([(r,) for r in rows], "x array<long>")
    got = sorted(int(r.deviation) for r in whitening.whiten(df, "x", whitening.fit(df, "x", 2)).collect())
    total = [sum(r[k] for r in rows) for k in (0, 1)]
    assert got == sorted(sum((50 * r[k] - total[k]) ** 2 for k in (0, 1)) for r in rows)


@pytest.mark.parametrize("low, high", [(-128, 128), (-1, 1), (0, 2), (-(2**27), 2**27)])
def test_scores_are_inner_products(low, high):
    draw = np.random.default_rng(5)
    rows, anchors = draw.integers(low, high, (40, 24)), draw.integers(low, high, (9, 24))
    assert (scores(subset_sums(anchors), bit_planes(rows)) == rows @ anchors.T).all()


def test_scores_beyond_64_bits_fail():
    wide = np.full((1, 8), 1 << 40)
    with pytest.raises(OverflowError):
        scores(subset_sums(wide), bit_planes(wide))


def test_padded():
    import pyarrow as pa

    assert padded(pa.chunked_array([[[1, 2], [3]]]), 2).tolist() == [[1, 2, 0, 0, 0, 0, 0, 0], [3, 0, 0, 0, 0, 0, 0, 0]]


def plain_negatives(ids, x, labels, asked, positives, negatives):
    out = []
    for a in np.flatnonzero(asked):
        s = x @ x[a]
        ranked = np.lexsort((ids, -s))
        for p in [i for i in ranked if labels[i] == labels[a] and i != a][:positives]:
            fit = [i for i in ranked if labels[i] != labels[a] and 50 * s[p] <= 100 * s[i] <= 95 * s[p]]
            out += [(ids[a], ids[p], k + 1, ids[i], s[p], s[i]) for k, i in enumerate(fit[:negatives])]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("size, scale", [(11, 256), (3, 4)])
def test_hard_negatives(spark, monkeypatch, size, scale):
    """With a coarse scale most scores are tied."""
    for name, rows in (("GROUP_ROWS", 100), ("TILE_ROWS", 64), ("TILE_ANCHORS", 8)):
        monkeypatch.setattr(f"klaxon.llm.hard_negatives.{name}", rows)
    x, labels, df = drawn(spark, 420, size)
    got = sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 3 == 0, scale=scale).collect()))
    fixed = np.floor(x.astype(np.float64) * scale).astype(np.int64)
    ids = np.arange(len(x))
    assert got == plain_negatives(ids, fixed, labels, ids % 3 == 0, 5, 3)


def test_hard_negatives_of_odd_rows(spark):
    rows = [(1, 0, [1.0, 0.0]), (1, 0, [1.0, 0.0]), (2, 0, [1.0]), (None, 1, [0.75, 9.0]), (4, 1, [0.5]), (5, 1, [0.25, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = hard_negatives(df, F.col("vec_id") == 1, positives=1, scale=4).collect()
    assert Counter(map(tuple, got)) == {(1, 1, 1, None, 16, 12): 2, (1, 1, 2, 4, 16, 8): 2}
    assert hard_negatives(df.where("false"), F.col("vec_id") == 1).count() == 0
    assert hard_negatives(df, F.lit(None).cast("boolean")).count() == 0
