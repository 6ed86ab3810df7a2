"""Long passages that occur more than once in a collection, found with suffix arrays.

Suffixes of the whole collection would not fit one machine, so passages that can be equal are first
brought together. The anchor of a window of `width` bytes is the byte sequence of ANCHOR bytes in it
with the least hash. Windows that hold their anchor at about the same place, to within STEP bytes,
also have most other bytes around it in common if they are equal: their core. Every window is filed
under its core, so only stretches of text under cores that occur twice are compared, each in one block
with all others of its core. A short passage that very many texts have is no core, and does not bring
them all together.

A block is sorted in two stages. Only suffixes smaller than their successor are compared directly;
all others follow by scanning the buckets of first bytes in order, as a suffix precedes another of
its bucket if its successor does. Common prefixes of neighbours then show the repeated windows.

Texts are UTF-8 bytes; null counts as empty; windows never cross texts. Equal texts are handled
once, with the number of their copies. Texts shorter than `width` bytes have no windows. Ids are not
used, and extra columns are ignored."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klaxon.llm.common import SpanHasher, arrays, pieces, text_bytes, text_key, written

ANCHOR, STEP = 64, 169
#: Bytes sorted together, unless one core has more.
BLOCK_BYTES = 1 << 18


#: Bits that hold a place in a batch of texts; the others, of a hash, are compared alike in every batch.
PLACE = np.uint64(40)


def filed(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the core, first and last start of each stretch of consecutive windows of one text that
    share a core."""
    span = min(ANCHOR, width)
    if len(data) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hasher = SpanHasher(data)
    hashes = hasher.windows(span)
    least = (hashes >> PLACE << PLACE) | np.arange(len(hashes), dtype=np.uint64)
    reach, have = width - span + 1, 1
    while have < reach:
        step = min(have, reach - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    place = (least & ((np.uint64(1) << PLACE) - np.uint64(1))).astype(np.int64)
    part = (place - np.arange(len(place))) // STEP
    inside = np.zeros(len(place) + 1, np.int64)
    begin, end = offsets[:-1], np.maximum(offsets[1:] - width + 1, offsets[:-1])
    np.add.at(inside, np.minimum(begin, len(place)), 1)
    np.add.at(inside, np.minimum(end, len(place)), -1)
    inside = np.cumsum(inside[:-1]) > 0
    new = np.ones(len(place) + 1, bool)
    new[1:-1] = (place[1:] != place[:-1]) | (part[1:] != part[:-1]) | (inside[1:] != inside[:-1])
    new[offsets[offsets < len(place)]] = True
    first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    first, last = first[inside[first]], last[inside[first]]
    # What all windows share that hold the anchor `part` steps, and up to one more, after their start.
    near = part[first] * STEP
    return hasher(place[first] - near, place[first] - np.minimum(near + STEP - 1, reach - 1) + width), first, last


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """The starts of all suffixes, ordered by at least their first `depth` bytes."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    change = np.flatnonzero(data[1:] != data[:-1])
    rises = np.append(data[change] < data[change + 1], False)
    smaller = rises[np.searchsorted(change, np.arange(n))]
    raw = data.tobytes()
    direct = np.flatnonzero(smaller)
    pair = data[direct].astype(np.int32) << 8 | data[direct + 1]
    direct, pair = direct[np.argsort(pair, kind="stable")], np.sort(pair)
    for part in np.split(direct, np.flatnonzero(np.diff(pair)) + 1):
        part[:] = sorted(part.tolist(), key=lambda i: raw[i : i + depth])
    direct = np.split(direct, np.searchsorted(data[direct], np.arange(1, 256)))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([n - 1]))
    order = []
    for byte in np.unique(data).tolist():
        bucket = [np.concatenate([np.zeros(0, np.int64), *induced[byte]])]
        while len(bucket[-1]):
            before = bucket[-1][bucket[-1] > 0] - 1
            bucket.append(before[data[before] == byte])
        order.append(np.concatenate([*bucket, direct[byte]]))
        before = order[-1][order[-1] > 0] - 1
        before = before[~smaller[before] & (data[before] > byte)]
        before = before[np.argsort(data[before], kind="stable")]
        cuts = np.flatnonzero(np.diff(data[before])) + 1
        for part in np.split(before, cuts) if len(before) else []:
            induced[data[part[0]]].append(part)
    return np.concatenate(order)


def repeated_windows(data: np.ndarray, valid: np.ndarray, several: np.ndarray, width: int) -> np.ndarray:
    """Whether the window of `width` bytes at each start occurs at another valid start as well, or
    is marked as part of `several` equal texts."""
    order = suffix_order(data, width)
    order = order[valid[order]]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))
    same = np.arange(1, len(order))
    for i in [*range(0, width - 7, 8), width - 8]:
        same = same[eight[order[same] + i] == eight[order[same - 1] + i]]
    out = valid & several
    out[order[same]] = out[order[same - 1]] = True
    return out


def _cores(width: int):
    """The cores of each text, those that it has several times twice. A text that repeats one line
    would else send a row for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in pieces(batches):
            core, first, _ = filed(data, offsets, width)
            own = [np.unique(x, return_counts=True) for x in np.split(core.view(np.int64), np.searchsorted(first, offsets[1:-1]))]
            own = [np.repeat(x, np.minimum(times, 2)) for x, times in own]
            yield pa.RecordBatch.from_arrays([part["text_key"], arrays(np.concatenate(own), np.cumsum([0, *map(len, own)]))], names=["text_key", "cores"])

    return run


def _stretches(width: int, bytes_too: bool):
    """The stretches of each text under cores that occur twice; `stretch_key` is a digest of the
    bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in pieces(batches):
            core, first, last = filed(data, offsets, width)
            row = np.searchsorted(offsets, first, side="right") - 1
            known = [set(x) for x in part["repeated"].to_pylist()]
            keep = np.array([x in known[i] for i, x in zip(row.tolist(), core.view(np.int64).tolist(), strict=True)], bool)
            row, core, first, end = row[keep], core[keep], first[keep], last[keep] + width
            stretch = [data[i:j].tobytes() for i, j in zip(first, end, strict=True)]
            columns = {"core": pa.array(core.view(np.int64)), "stretch_key": pa.array([md5(x).digest() for x in stretch], pa.binary())}
            if bytes_too:
                columns["copies"] = part["copies"].take(pa.array(row))
                columns["stretch"] = pa.array(stretch, pa.binary())
            else:
                columns["text_key"] = part["text_key"].take(pa.array(row))
                columns["at"] = pa.array(first - offsets[row])
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in the order of their cores, cut only between cores into blocks to sort."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        core = batch["core"].to_numpy()
        size = np.cumsum(np.diff(text_bytes(batch["stretch"])[1]))
        start, done = 0, 0
        if held and held[-1]["core"][-1].as_py() != core[0] and sum(x.nbytes for x in held) >= BLOCK_BYTES:
            yield pa.Table.from_batches(held)
            held = []
        for cut in np.flatnonzero(np.diff(core)) + 1:
            if size[cut - 1] - done + sum(x.nbytes for x in held) >= BLOCK_BYTES:
                yield pa.Table.from_batches([*held, batch.slice(start, cut - start)])
                held, start, done = [], cut, size[cut - 1]
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _compared(width: int):
    """The repeated parts of every stretch. One that is alone under its core has nothing to be
    compared with; it is repeated as a whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            new = np.concatenate([[True], np.diff(block["core"].to_numpy()) != 0, [True]])
            alone = new[:-1] & new[1:]
            one = block.filter(pa.array(alone & (block["copies"].to_numpy() > 1)))
            size = np.diff(text_bytes(one["stretch"].combine_chunks())[1])
            yield _parts(one, np.arange(len(size)), np.zeros(len(size), np.int64), size)
            block = block.filter(pa.array(~alone | (block["copies"].to_numpy() < 2)))
            data, offsets = text_bytes(block["stretch"].combine_chunks())
            if len(data):
                valid = np.zeros(len(data) + 1, np.int64)
                np.add.at(valid, offsets[:-1], 1)
                np.add.at(valid, offsets[1:] - width + 1, -1)
                several = np.repeat(block["copies"].to_numpy() > 1, np.diff(offsets))
                found = repeated_windows(data, np.cumsum(valid[:-1]) > 0, several, width)
                edge = np.diff(np.concatenate([[0], found.view(np.int8), [0]]))
                first, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1 + width
                row = np.searchsorted(offsets, first, side="right") - 1
                yield _parts(block, row, first - offsets[row], end - offsets[row])

    return run


def _parts(block: pa.Table, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    keys = [block[x].combine_chunks().take(pa.array(row, pa.int64())) for x in ("core", "stretch_key")]
    return pa.RecordBatch.from_arrays([*keys, pa.array(start, pa.int64()), pa.array(end, pa.int64())], names=["core", "stretch_key", "start", "end"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for part, data, offsets in pieces(batches):
        spans, kept = [], []
        for i, j, found in zip(offsets[:-1], offsets[1:], part["found"].to_pylist(), strict=True):
            depth = np.zeros(j - i + 1, np.int64)
            np.add.at(depth, [x["start"] for x in found], 1)
            np.add.at(depth, [x["end"] for x in found], -1)
            gone = np.cumsum(depth[:-1]) > 0
            edge = np.diff(np.concatenate([[0], gone.view(np.int8), [0]]))
            spans.append([{"start": a, "end": b} for a, b in zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist(), strict=True)])
            kept.append(data[i:j][~gone].tobytes())
        yield pa.RecordBatch.from_arrays([part["text_key"], pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())], names=["text_key", "spans", "kept"])


def remove_repeated_passages(docs: DataFrame, width: int = 400) -> DataFrame:
    """`(text_key, spans, kept)` for every distinct text of `docs(text)` that has a byte sequence of
    `width` bytes (8 or more) which starts anywhere else in the collection, the same text included:
    the maximal runs of bytes so covered, and the bytes that remain. Every occurrence goes."""
    rows = docs.select(text_key("text").alias("text_key"), "text")
    cores = rows.where(F.octet_length("text") >= width).mapInArrow(_cores(width), "text_key binary, cores array<long>")
    per_text = written(cores.groupBy("text_key").agg(F.first("cores").alias("cores"), F.count("*").alias("copies")), "cores")
    places = per_text.select("text_key", "copies", F.explode("cores").alias("core"))
    # Written, so that Spark can split the rows of a very common core in the join.
    twice = written(places.groupBy("core").agg(F.sum("copies").alias("times")).where("times > 1").select("core"), "repeated-cores")
    wanted = places.join(twice, "core").groupBy("text_key").agg(F.first("copies").alias("copies"), F.collect_set("core").alias("repeated"))
    texts = rows.groupBy("text_key").agg(F.first("text").alias("text")).join(wanted, "text_key")
    texts = written(texts, "texts")
    stretches = texts.mapInArrow(_stretches(width, True), "core long, stretch_key binary, copies long, stretch binary")
    distinct = stretches.groupBy("core", "stretch_key").agg(F.sum("copies").alias("copies"), F.first("stretch").alias("stretch"))
    sorted_ = distinct.repartition("core").sortWithinPartitions("core")
    parts = written(sorted_.mapInArrow(_compared(width), "core long, stretch_key binary, start long, end long"), "parts")
    places = texts.mapInArrow(_stretches(width, False), "core long, stretch_key binary, text_key binary, at long")
    found = places.join(parts, ["core", "stretch_key"]).select("text_key", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"))
    spans = found.groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    return texts.select("text_key", "text").join(spans, "text_key").mapInArrow(_cut, "text_key binary, spans array<struct<start:long,end:long>>, kept binary")
