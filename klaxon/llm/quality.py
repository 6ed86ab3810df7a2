"""A quality score for texts: a factorisation machine over hashed words and structure.

Every word occurrence is a feature of weight 1 / sqrt(words); every structure statistic (shares of
capitals, digits, symbols, blanks and line breaks, word length, text length, words said twice running) is one
feature for the range that it falls in. Features have a weight and a short vector; each pair of
features adds the product of their vectors. By the identity of the squared sum, all pairs together
cost no more than one pass over the features.

Null and empty texts have structure features only and so get a score like any other. Labels that are
null are not learnt from; of several labels for an id the highest counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from klaxon.llm.common import SpanHasher, text_bytes, words

#: Rows of the feature table, and the length of a feature's vector. They bound the broadcast model.
FEATURES, FACTORS = 1 << 16, 8
#: Labelled rows that the model is fitted to at most.
SAMPLE = 20_000
#: Cuts between the ranges of a share.
CUTS = np.array([0.002, 0.005, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.45, 0.6, 0.8, 0.95])


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers and weights of the features of all rows, and the number before each row's start."""
    starts, ends, before = words(data, offsets)
    hashes = SpanHasher(data)(starts, ends)
    n, size = np.diff(before), np.maximum(np.diff(offsets), 1)

    def count(mark: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mark)])[offsets])

    capital, small = count((data >= 65) & (data <= 90)), count((data >= 97) & (data <= 122))
    digit, foreign, control = count((data >= 48) & (data <= 57)), count(data >= 128), count(data < 33)
    again = np.zeros(len(hashes) + 1, np.int64)
    again[2:] = np.cumsum(hashes[1:] == hashes[:-1])
    shares = [
        capital / np.maximum(capital + small, 1),
        digit / size,
        (size - capital - small - digit - foreign - control) / size,
        foreign / size,
        control / size,
        count(data == 10) / np.maximum(n, 1),
        np.diff(again[before]) / np.maximum(n, 1),
        (capital + small + digit + foreign) / np.maximum(n, 1) / 20,
    ]
    ranges = [np.searchsorted(CUTS, x) for x in shares] + [np.log2(n + 1).astype(int), np.log2(size).astype(int)]
    structure = np.stack([64 * i + np.minimum(x, 63) for i, x in enumerate(ranges)], axis=1)
    own = 64 * len(ranges)
    at = before[:-1]
    number = np.insert((hashes % np.uint64(FEATURES - own)).astype(np.int64) + own, np.repeat(at, len(ranges)), structure.reshape(-1))
    weight = np.insert(np.repeat(1 / np.sqrt(np.maximum(n, 1)), n), np.repeat(at, len(ranges)), 1.0)
    return number.astype(np.int32), weight.astype(np.float32), before + len(ranges) * np.arange(len(before))


def raw_scores(model: np.ndarray, number: np.ndarray, weight: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-odds of every row and the weighted sum of its features' vectors. Of the model's
    columns the first holds the weights. Rows have at least one feature."""
    x = model[number] * weight[:, None]
    sums = np.add.reduceat(x, before[:-1], axis=0)
    squares = np.add.reduceat((x[:, 1:] ** 2).sum(axis=1), before[:-1])
    return sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2, sums[:, 1:]


def fit(texts: pa.Array, label: np.ndarray, epochs: int = 6, rate: float = 0.05, batch: int = 64) -> np.ndarray:
    """The table of feature weights and vectors, by stochastic gradient steps on the log loss."""
    random = np.random.default_rng(7)
    model = np.concatenate([np.zeros((FEATURES, 1)), random.normal(0, 0.02, (FEATURES, FACTORS))], axis=1).astype(np.float32)
    seen = np.full(model.shape, 1e-2, np.float32)
    parts = [features(*text_bytes(texts[i : i + 512])) for i in range(0, len(texts), 512)]
    number, weight = (np.concatenate([np.zeros(0, kind), *(x[k] for x in parts)]) for k, kind in enumerate((np.int32, np.float32)))
    before = np.concatenate([[0], np.cumsum(np.concatenate([[0], *(np.diff(x[2]) for x in parts)]))])[1:].astype(np.int64)
    for _ in range(epochs):
        order = random.permutation(len(label))
        for i in range(0, len(order), batch):
            rows = order[i : i + batch]
            size = before[rows + 1] - before[rows]
            at = np.repeat(before[rows] - np.cumsum(size) + size, size) + np.arange(size.sum())
            own, x = number[at], weight[at][:, None]
            odds, sums = raw_scores(model, own, weight[at], np.concatenate([[0], np.cumsum(size)]))
            error = np.repeat(1 / (1 + np.exp(-odds)) - label[rows], size)[:, None] / len(rows)
            slope = np.concatenate([x, x * np.repeat(sums, size, axis=0) - x**2 * model[own, 1:]], axis=1) * error
            touched, place = np.unique(own, return_inverse=True)
            step = np.zeros((len(touched), model.shape[1]), np.float32)
            np.add.at(step, place, slope.astype(np.float32))
            step += 1e-5 * model[touched]
            seen[touched] += step**2
            model[touched] -= rate * step / np.sqrt(seen[touched])
    return model


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(list(batches), pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("label", pa.float64())]))
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    model = fit(rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string()), rows["label"].to_numpy())
    yield pa.RecordBatch.from_arrays([pa.array([model.tobytes()])], names=["model"])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """A model of `labels(doc_id, label)`, label 0 or 1, fitted to the texts of `docs(doc_id, text)`
    in one task. At most `sample` labelled ids are used, chosen by a hash of the id. Without labels
    the model knows nothing and scores about one half."""
    labels = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
    model = rows.repartition(1).mapInArrow(_fitted, "model binary").first()
    if model is None:
        return fit(pa.array([], pa.string()), np.zeros(0))
    return np.frombuffer(model[0], np.float32).reshape(FEATURES, 1 + FACTORS)


def score(docs: DataFrame, model: np.ndarray, text: str = "text") -> Column:
    """The probability of label 1 for a text column of `docs`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(column: pa.Array) -> pa.Array:
        out = []
        for i in range(0, len(column), 512):
            odds, _ = raw_scores(shared.value, *features(*text_bytes(column[i : i + 512])))
            out.append(1 / (1 + np.exp(-odds.astype(np.float64))))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "double")(text)
