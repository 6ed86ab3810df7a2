"""Whitening of embeddings: after it, the leading components of the vectors are uncorrelated and have
variance one, so that distances do not follow a few dominant directions.

Vectors are whole numbers (see `common.fixed_point`), which makes sums and covariances exact and equal
on every run. Tasks reduce their rows to one covariance each; only such sums, whose size depends on
the dimension alone, reach the driver. There the covariance is split by spectral divide and conquer:
the polar factor of the covariance less a shift tells the components above the shift from those below,
and each side is split again until single components are left. The polar factor comes from the
dynamically weighted Halley iteration (Nakatsukasa and Higham, 2013)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klaxon.llm.common import matrix


@dataclass(frozen=True)
class Whitening:
    """What `fit` found: `count` vectors with the component-wise `total`; unit `directions` (one a
    column) by falling `variance`; the share of all variance that each explains."""

    count: int
    total: list[int]
    directions: np.ndarray
    variance: np.ndarray
    explained: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        """The mean, rounded to whole numbers."""
        return np.array([(2 * t + self.count) // (2 * self.count) for t in self.total], np.int64)

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened rows; a component without variance is NaN."""
        centre = self.centre
        rest = np.array([float(t - self.count * int(c)) for t, c in zip(self.total, centre, strict=True)]) / self.count
        with np.errstate(divide="ignore", invalid="ignore"):
            out = ((x - centre) - rest) @ self.directions / np.sqrt(self.variance)
        return np.where(self.variance > 0, out, np.nan)


def polar(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvalues replaced by their signs."""
    x, low, unit = a / np.linalg.norm(a), 2.0**-52, np.eye(len(a))
    while 1 - low > 2.0**-50:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        weight = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, unit]))[0]
        x = b / c * x + (weight - b / c) / np.sqrt(c) * q[: len(a)] @ q[len(a) :].T
        low = min(1.0, low * (weight + b * low**2) / (1 + c * low**2))
    return (x + x.T) / 2


def eigenpairs(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns."""
    values, vectors = _split((a + a.T) / 2, np.linalg.norm(a), np.random.default_rng(0))
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _split(a: np.ndarray, norm: float, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    size, diagonal = len(a), np.diag(a)
    if size == 1 or np.linalg.norm(a - np.diag(diagonal)) <= 2.0**-52 * norm:
        return diagonal.copy(), np.eye(size)
    best = None
    # An eigenvalue at the shift itself belongs to neither side; then another shift serves.
    for shift in (np.median(diagonal), diagonal.mean(), *draw.uniform(diagonal.min(), diagonal.max(), 6)):
        above = (np.eye(size) + polar(a - shift * np.eye(size))) / 2
        rank = min(size - 1, max(1, round(np.trace(above))))
        basis = np.linalg.qr(above @ draw.standard_normal((size, rank)))[0]
        basis = np.linalg.qr(above @ basis, mode="complete")[0]
        turned = basis.T @ a @ basis
        left = np.linalg.norm(turned[:rank, rank:])
        if best is None or left < best[0]:
            best = left, rank, basis, turned
        if left <= 2.0**-48 * norm:
            break
    _, rank, basis, turned = best
    high, low = (_split((part + part.T) / 2, norm, draw) for part in (turned[:rank, :rank], turned[rank:, rank:]))
    return np.concatenate([high[0], low[0]]), np.hstack([basis[:, :rank] @ high[1], basis[:, rank:] @ low[1]])


def summed(df: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], kind: pa.DataType) -> np.ndarray:
    """`part` of the rows' matrix, summed over all rows: by task, then by Spark."""

    def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                here = part(matrix(batch[column])).ravel()
                here = here if kind == pa.float64() else np.array([int(v) for v in here], object)
                total = here if total is None else total + here
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total), kind)], ["place", "total"])

    sql = "double" if kind == pa.float64() else "decimal(38,0)"
    sums = df.select(column).mapInArrow(by_task, f"place int, total {sql}").groupBy("place").agg(F.sum("total").alias("total"))
    return np.array([x.total for x in sorted(sums.collect())])


EXACT = pa.decimal128(38, 0)


def common_length(df: DataFrame, column: str) -> int:
    """The length that most vectors have (of equally frequent ones the greatest); 0 without vectors."""
    found = df.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return found.n if found else 0


def fit(df: DataFrame, column: str, components: int) -> Whitening | None:
    """The whitening of all vectors in `column`, which are not null and of one length; None if there
    are none. Variances below the rounding of the covariance count as none."""
    sums = [int(v) for v in summed(df, column, lambda x: np.append(x.sum(axis=0), len(x)), EXACT)]
    if not sums:
        return None
    *total, count = sums
    d = len(total)
    centre = Whitening(count, total, np.eye(d), np.ones(d), np.ones(d)).centre

    def products(x: np.ndarray) -> np.ndarray:
        near = (x - centre).astype(np.float64)
        return near.T @ near

    rest = [t - count * int(c) for t, c in zip(total, centre, strict=True)]
    pairs = summed(df, column, products, EXACT).reshape(d, d)
    covariance = np.array([[(int(pairs[i, j]) * count - rest[i] * rest[j]) / count**2 for j in range(d)] for i in range(d)])
    if not covariance.any():
        return Whitening(count, total, np.eye(d)[:, :components], np.zeros(min(d, components)), np.zeros(min(d, components)))
    variance, directions = eigenpairs(covariance)
    variance = np.where(variance > d * 2.0**-50 * variance[0], variance, 0)
    return Whitening(count, total, directions[:, :components], variance[:components], variance[:components] / np.trace(covariance))


def identity_error(df: DataFrame, column: str, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest absolute
    difference of an entry, over the components with variance. Measured over all rows."""
    used = model.variance > 0
    if not used.any():
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        white = np.hstack([np.ones((len(x), 1)), model.apply(x)[:, used]])
        return white.T @ white

    sums = summed(df, column, products, pa.float64()).reshape(used.sum() + 1, -1) / model.count
    return float(np.abs(sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) - np.eye(used.sum())).max())


def whiten(df: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Every row with `whitened`, its vector along the components (null where one has no variance),
    and `deviation`, the exact sum over dimensions of (count * x - total) ** 2. Columns of these names
    are replaced."""
    df = df.drop("whitened", "deviation")
    schema = df.select("*", F.lit(None).cast("array<double>").alias("whitened"), F.lit(None).cast("decimal(38,0)").alias("deviation")).schema
    centre, n = model.centre, model.count
    rest = np.array([t - n * int(c) for t, c in zip(model.total, centre, strict=True)], object)
    fixed, widest = int((rest**2).sum()), max(abs(v) for v in rest)

    def by_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch[column])
            near = x - centre
            far = int(np.abs(near).max())
            whole = np.int64 if far * max(far, widest) * x.shape[1] < 1 << 62 else object
            near = near.astype(whole)
            squares, along = (near**2).sum(axis=1).tolist(), (near @ rest.astype(whole)).tolist()
            deviation = pa.array([n * (n * q - 2 * r) + fixed for q, r in zip(squares, along, strict=True)], EXACT)
            white = model.apply(x)
            flat = pa.array(white.ravel(), from_pandas=True)
            offsets = pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32())
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(offsets, flat), deviation], schema.names)

    return df.mapInArrow(by_batch, schema)
