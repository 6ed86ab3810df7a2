"""Fingerprints of texts that share passages, from their improbable features.

Every window of WINDOW bytes has an entropy. How often each entropy occurs in a collection gives its
rarity, and the rarest window of a neighbourhood is a feature of the text. Features are put into
chained Bloom filters, a new one after FILTER_FEATURES. Two fingerprints are compared filter by
filter: the bits in common, less those expected by chance, as a share of what is possible.

Equal texts have equal fingerprints under the same rarities. A text shorter than a window is one
feature. Null and empty texts have an empty fingerprint, which is like another empty one only."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from klaxon.llm.common import SpanHasher, pieces, text_bytes

#: Bytes in a window, and windows on either side that a feature must be rarer than.
WINDOW, REACH = 32, 15
#: Bits and features of a Bloom filter, and bits set for each feature.
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 160, 5
#: Steps that c * log2(c), summed over a window's byte counts c, is measured in.
STEPS = 4
LEVELS = int(WINDOW * np.log2(WINDOW) * STEPS) + WINDOW


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """For each window the sum of c * log2(c) over its byte counts c, in steps: the lower, the higher
    the entropy. Each byte that enters or leaves the window changes the sum by what its count says."""
    after, before = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, min(WINDOW, len(data))):
        equal = (data[lag:] == data[:-lag]).view(np.uint8)
        after[:-lag] += equal
        before[lag:] += equal
    count = np.arange(WINDOW + 1)
    change = np.diff(np.round(count * np.log2(np.maximum(count, 1)) * STEPS).astype(np.int64))
    gain, loss = np.cumsum(change[before]), np.cumsum(change[after])
    levels = gain[WINDOW - 1 :]
    levels[1:] -= loss[: len(levels) - 1]
    return levels


def _whole(offsets: np.ndarray, n: int) -> np.ndarray:
    """Whether each of n windows lies in one text."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, np.minimum(offsets[:-1], n), 1)
    np.add.at(edge, np.minimum(np.maximum(offsets[1:] - WINDOW + 1, offsets[:-1]), n), -1)
    return np.cumsum(edge[:-1]) > 0


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(LEVELS, np.int64)
    for _, data, offsets in pieces(batches, limit=1 << 18):
        if len(data) >= WINDOW:
            levels = entropy_levels(data)
            counts += np.bincount(levels[_whole(offsets, len(levels))], minlength=LEVELS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(counts)], names=["level", "windows"])


def rarity(docs: DataFrame) -> np.ndarray:
    """The rank of every entropy level by how many windows of all texts have it, the rarest first."""
    counts = docs.select("text").mapInArrow(_counted, "level long, windows long").groupBy("level").agg(F.sum("windows").alias("windows"))
    known = {x["level"]: x["windows"] for x in counts.collect()}
    order = sorted(range(LEVELS), key=lambda x: (known.get(x, 0), x))
    return np.argsort(order)


def digests(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> list[bytes]:
    """The chained filters of every text."""
    at, value = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hasher = SpanHasher(data)
    if len(data) >= WINDOW:
        levels = entropy_levels(data)
        value = hasher.windows(WINDOW)
        key = (ranks[levels].astype(np.uint64) << np.uint64(48)) | (value >> np.uint64(16))
        key[~_whole(offsets, len(key))] = np.uint64(0xFFFFFFFFFFFFFFFF)
        least, have = np.pad(key, REACH, constant_values=np.uint64(0xFFFFFFFFFFFFFFFF)), 1
        while have < 2 * REACH + 1:
            step = min(have, 2 * REACH + 1 - have)
            least, have = np.minimum(least[:-step], least[step:]), have + step
        at = np.flatnonzero((key == least) & (key != np.uint64(0xFFFFFFFFFFFFFFFF)))
        value = value[at]
    out = []
    for start, end, i, j in zip(offsets[:-1], offsets[1:], np.searchsorted(at, offsets[:-1]), np.searchsorted(at, offsets[1:]), strict=True):
        own = value[i:j] if end - start >= WINDOW else hasher(np.array([start]), np.array([end]))[: end - start]
        bits = np.zeros((-(-len(own) // FILTER_FEATURES), FILTER_BITS), bool)
        for k in range(HASHES):
            bits[np.arange(len(own)) // FILTER_FEATURES, (own >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
        out.append(np.packbits(bits).tobytes())
    return out


def fingerprint(docs: DataFrame, ranks: np.ndarray, text: str = "text") -> Column:
    """The fingerprint of a text column of `docs`, as Base64, under the given rarities."""

    def run(column: pa.Array) -> pa.Array:
        out = []
        for i in range(0, len(column), 64):
            out += digests(*text_bytes(column[i : i + 64]), ranks)
        return pa.array([base64.b64encode(x).decode() for x in out], pa.string())

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")(text)


def overlap(one: str, two: str) -> float:
    """The likeness of two fingerprints, 0 to 1: of the shorter one, the mean over its filters of the
    best agreement with any filter of the other, weighted by their bits."""
    short, long = sorted((np.frombuffer(base64.b64decode(x), np.uint64).reshape(-1, FILTER_BITS // 64) for x in (one, two)), key=len)
    if not len(short):
        return float(not len(long))
    own, other = np.bitwise_count(short).sum(axis=1), np.bitwise_count(long).sum(axis=1)
    total = 0.0
    for bits, n in zip(short, own, strict=True):
        chance = n * other / FILTER_BITS
        common = np.bitwise_count(long & bits).sum(axis=1)
        total += n * np.clip((common - chance) / np.maximum(np.minimum(n, other) - chance, 1), 0, 1).max()
    return float(total / own.sum())


def likeness(one: str, two: str) -> Column:
    """The likeness of two fingerprint columns."""

    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([overlap(x or "", y or "") for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.float64())

    run.__annotations__ = {"a": pa.Array, "b": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "double")(one, two)
