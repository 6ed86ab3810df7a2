"""Benchmark passages in documents, found with one Aho-Corasick automaton.

Texts and items are normalised to lower-case words joined by single spaces; the automaton holds every
window of consecutive item words and reads each text once. Matches are mapped back to the words and
to the code points of the original text.

An item of fewer words than a window is one window; an item without words has none. Null and empty
texts have no words. Items with a null id mark words, but are not listed. Repeated rows, and items
that share an id or a text, are allowed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from klaxon.llm.common import BASE, SpanHasher, lower_ascii, mix, pieces, text_bytes, words, written

#: Bytes that separate words: all ASCII but digits and letters.
SEPARATORS = bytes(x for x in range(128) if not chr(x).isalnum())
#: Item bytes in one automaton, which takes some 400 bytes of memory for each. More items are dealt
#: over several automata; then a search by hashes, 8 bytes for each item word, first sets apart the
#: documents that can have any of them, and only these are read once for each.
AUTOMATON_BYTES = 1 << 20
FOUND = "struct<n_words:long,n_hit:long,spans:array<struct<start:long,end:long,first:long,last:long>>,items:array<string>>"


def normalised(text: bytes) -> list[bytes]:
    """The lower-case words of a text."""
    return text.translate(bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))).lower().split()


def item_windows(items: list[tuple[str | None, str | None]], width: int) -> dict[str, tuple[int, list[str]]]:
    """Each window, with a space around every word, to its number of words and its items' ids."""
    found: dict[str, set[str]] = defaultdict(set)
    for item, text in items:
        own = normalised((text or "").encode())
        for i in range(max(1, len(own) - width + 1) if own else 0):
            found[(b" " + b" ".join(own[i : i + width]) + b" ").decode("latin-1")] |= {item} - {None}
    return {k: (k.count(" ") - 1, sorted(v)) for k, v in found.items()}


def _automaton(shared: Broadcast):
    """Built once in each worker process."""
    model = shared.value
    if "automaton" not in model:
        import ahocorasick

        model["automaton"] = ahocorasick.Automaton()
        for window, found in model["windows"].items():
            model["automaton"].add_word(window, found)
        model["automaton"].make_automaton()
    return model["automaton"] if model["windows"] else None


def _spans(raw: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words: code points of the original text, end exclusive, and word numbers."""
    data = np.frombuffer(raw, np.uint8)
    starts, ends, _ = words(data, np.array([0, len(data)]), SEPARATORS)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    edge = np.diff(np.concatenate([[0], hit.view(np.int8), [0]]))
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
    return [dict(zip(("start", "end", "first", "last"), map(int, x), strict=True)) for x in zip(points[starts[first]], points[ends[last]], first, last, strict=True)]


def _scan(shared: Broadcast) -> Column:
    def run(text: pa.Array, earlier: pa.Array) -> pa.Array:
        automaton, out = _automaton(shared), []
        data, offsets = text_bytes(text)
        for start, end, before in zip(offsets[:-1], offsets[1:], earlier.to_pylist(), strict=True):
            raw = data[start:end].tobytes()
            own = normalised(raw)
            line = b" " + b" ".join(own) + b" "
            matches = list(automaton.iter(line.decode("latin-1"))) if automaton else []
            if matches or not before:
                hit, items = np.zeros(len(own), bool), set((before or {}).get("items", ()))
                for span in (before or {}).get("spans", ()):
                    hit[span["first"] : span["last"] + 1] = True
                last = np.searchsorted(np.flatnonzero(np.frombuffer(line, np.uint8) == 32), [x for x, _ in matches]) if matches else []
                for at, (_, (length, ids)) in zip(last, matches, strict=True):
                    hit[at - length : at] = True
                    items.update(ids)
                before = {"n_words": len(own), "n_hit": int(hit.sum()), "spans": _spans(raw, hit) if matches or hit.any() else [], "items": sorted(items)}
            out.append(before)
        return pa.array(out, kind)

    span = pa.struct([(x, pa.int64()) for x in ("start", "end", "first", "last")])
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])
    run.__annotations__ = {"text": pa.Array, "earlier": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, FOUND)


def window_hashes(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of `width` words that lie in one row, and their rows."""
    starts, ends, before = words(data, offsets, SEPARATORS)
    own = SpanHasher(lower_ascii(data))(starts, ends)
    row = np.searchsorted(before, np.arange(len(own)), side="right") - 1
    count = max(0, len(own) - width + 1)
    hashes = np.zeros(count, np.uint64)
    for k in range(width):
        hashes = mix(hashes * BASE + own[k : k + count] + np.uint64(k + 1))
    inside = row[:count] == row[width - 1 :][:count]
    return hashes[inside], row[:count][inside]


def _item_hashes(items: DataFrame, width: int) -> dict[int, np.ndarray]:
    """The sorted hashes of all windows of the items, by their number of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in pieces(batches):
            size = np.minimum(np.diff(words(data, offsets, SEPARATORS)[2]), width)
            for n in np.unique(size[size > 0]).tolist():
                found, row = window_hashes(data, offsets, n)
                found = np.unique(found[size[row] == n])
                yield pa.RecordBatch.from_pydict({"n": pa.array(np.full(len(found), n)), "window": pa.array(found.view(np.int64))})

    found = items.select("text").mapInArrow(run, "n long, window long").distinct().toArrow()
    size, window = found["n"].to_numpy(), found["window"].to_numpy().view(np.uint64)
    return {n: np.sort(window[size == n]) for n in np.unique(size).tolist()}


def _may_have(shared: Broadcast) -> Column:
    """Whether a text has a window with the hash of one of the items."""

    def run(text: pa.Array) -> pa.Array:
        out = [np.zeros(0, bool)]
        for _, data, offsets in pieces(iter([pa.record_batch([text], ["text"])])):
            found = np.zeros(len(offsets) - 1, bool)
            for n, known in shared.value.items():
                window, row = window_hashes(data, offsets, n)
                at = np.minimum(np.searchsorted(known, window), len(known) - 1)
                found[row[known[at] == window]] = True
            out.append(found)
        return pa.array(np.concatenate(out))

    run.__annotations__ = {"text": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "boolean")("text")


def find_passages(docs: DataFrame, items: DataFrame, width: int = 10, into: str = "found") -> DataFrame:
    """`docs` with one more column `into` (replaced if it exists) on what its column `text` has of
    the windows of `width` words of `items(item_id, text)`: the number of words, of words inside any
    occurrence of a window, the runs of such words, and the ids of the items found."""
    context = docs.sparkSession.sparkContext
    items = items.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // AUTOMATON_BYTES + 1
    docs = docs.withColumn(into, F.lit(None).cast(FOUND))
    others = None
    if parts > 1:
        docs = written(docs.withColumn("_may_have", _may_have(context.broadcast(_item_hashes(items, width)))), "searched")
        others = docs.where("not _may_have").withColumn(into, _scan(context.broadcast({"windows": {}}))("text", into))
        docs = docs.where("_may_have")
    for i in range(parts):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == i).toArrow().to_pydict()
        shared = context.broadcast({"windows": item_windows(list(zip(part["item_id"], part["text"], strict=True)), width)})
        docs = docs.withColumn(into, _scan(shared)("text", into))
        docs = written(docs, "scanned") if i + 1 < parts else docs
    return docs if others is None else docs.unionByName(others).drop("_may_have")
