"""Steps shared by the text operators: written intermediate tables, text batches as bytes, and
hashes of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from klaxon.session import job_folder

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
#: Text bytes that one step works on at a time; a longer text is taken alone.
PIECE_BYTES = 1 << 21
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows of `df`, written once to the shared checkpoint folder and read back. This cuts
    lineage and survives lost executors."""
    path = job_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column | str) -> Column:
    """A 16-byte content address of a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))))


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches of about `limit` text bytes, each with its text as one byte array
    and the offsets of its rows. Null texts are empty."""
    for batch in batches:
        lengths = np.diff(text_bytes(batch[column])[1])
        group = (np.cumsum(lengths) - lengths) // limit
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if end > start:
                part = batch.slice(start, end - start)
                yield part, *text_bytes(part[column])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column as one array, and the offsets of its rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 ... base ** n modulo 2 ** 64."""
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class SpanHasher:
    """Polynomial hashes of any spans of a byte array, in constant time each."""

    def __init__(self, data: np.ndarray):
        codes = mix(np.arange(1, 257, dtype=np.uint64))
        self.inverse = powers(BASE_INVERSE, len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers(BASE, len(data))[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all spans of `width` bytes, by start."""
        return mix((self.sums[width:] - self.sums[:-width]) * self.inverse[: len(self.sums) - width])


def words(data: np.ndarray, offsets: np.ndarray, separators: bytes = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, a longest run without separators inside one row, and the
    number of words before each row's start (one more entry than rows)."""
    inside = np.ones(256, bool)
    inside[np.frombuffer(separators, np.uint8)] = False
    word = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[1:-1] |= word[1:] != word[:-1]
    starts = np.flatnonzero(edge[:-1] & word)
    ends = np.flatnonzero(edge[1:] & word) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A copy with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of `size` words of every row, sorted within the row, and
    the number of hashes before each row's start. A row of fewer words has its whole word
    sequence as its one shingle; a row without words has none. Case of A-Z is ignored."""
    starts, ends, before = words(data, offsets)
    hashes = SpanHasher(lower_ascii(data))(starts, ends)
    out = []
    for i, j in zip(before[:-1], before[1:], strict=True):
        width = min(size, j - i)
        shingles = np.zeros(max(0, j - i - width + 1) if width else 0, np.uint64)
        for k in range(width):
            shingles = mix(shingles * BASE + hashes[i + k : i + k + len(shingles)] + np.uint64(k + 1))
        out.append(np.unique(shingles))
    return np.concatenate(out) if out else np.zeros(0, np.uint64), np.cumsum([0, *map(len, out)])


def arrays(flat: np.ndarray, before: np.ndarray) -> pa.Array:
    """A list column from its concatenated values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(flat))


def fixed_point(vector: Column | str, scale: int, offset: int = 0) -> Column:
    """`floor(scale * c) + offset` of every component c of a vector, as whole numbers; null for a
    vector that is null or empty or holds a null or non-finite component."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    values = F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset)
    return F.when(F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0), values)


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of whole-number vectors of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
