"""Near-duplicate documents by word shingles: fast similarity sketches, banding, and exact
verification on full shingle sets.

A sketch has a fixed number of coordinates (bins). In every round, each shingle is hashed into one
bin and leaves its hash there if no smaller one arrived in this round or an earlier one; after as
many rounds as there are bins, each further round fills one bin from the whole set, so that every
coordinate is filled. Two sets agree on a coordinate with a probability close to their Jaccard
similarity, with tighter concentration than independent minima, for about one hash per shingle.

Rows without words have an empty set and are linked with nothing. Rows with the same set form one
class before anything is compared, so copies cost nothing further. Null and empty texts, repeated
rows and repeated or null ids are allowed; extra columns are ignored."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klaxon.llm.common import BASE, arrays, mix, pieces, shingle_sets, text_key, written
from klaxon.llm.components import components

#: 25 bands of 5 coordinates miss a pair of similarity 0.85 once in two million, 0.8 once in 20,000.
BANDS, BAND_ROWS = 25, 5
#: Bits that say of how many shingles with this hash a set has an odd number.
PARITY_BITS = 1024
#: Members of a bucket that one task compares with one another, or with as many others.
BLOCK = 4096
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch(flat: np.ndarray, before: np.ndarray, bins: int) -> np.ndarray:
    """The sketches of several sets, one row each, given their hashed elements end to end and the
    number of elements before each set. Coordinates of empty sets stay EMPTY."""
    out = np.full((len(before) - 1, bins), EMPTY)
    owner = np.repeat(np.arange(len(before) - 1), np.diff(before))
    flat, cells = flat.copy(), out.reshape(-1)
    for turn in range(2 * bins):
        hashes = mix(flat + np.uint64((turn + 1) * 0xD1342543DE82EF95 & 0xFFFFFFFFFFFFFFFF))
        bin_of = (hashes >> np.uint64(40)) % np.uint64(bins) if turn < bins else np.uint64(turn - bins)
        np.minimum.at(cells, owner * bins + bin_of.astype(np.int64), (hashes & np.uint64(0xFFFFFFFFFF)) | np.uint64(turn << 40))
        live = (out == EMPTY).any(axis=1)[owner]
        if not live.any():
            break
        flat, owner = flat[live], owner[live]
    return out


def parities(flat: np.ndarray, before: np.ndarray) -> np.ndarray:
    """A bitmap of each set, packed. Two sets differ in at least as many elements as their bitmaps in
    bits, since one element turns one bit."""
    owner = np.repeat(np.arange(len(before) - 1), np.diff(before))
    counts = np.zeros((len(before) - 1) * PARITY_BITS, np.uint8)
    np.add.at(counts, owner * PARITY_BITS + (mix(flat ^ BASE) % np.uint64(PARITY_BITS)).astype(np.int64), 1)
    return np.packbits(counts.reshape(-1, PARITY_BITS) & 1, axis=1)


def _sketched(shingle: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in pieces(batches):
            flat, before = shingle_sets(data, offsets, shingle)
            full = np.diff(before) > 0
            bins = sketch(flat, before, bands * rows)
            band = np.zeros((len(full), bands), np.uint64)
            for i in range(rows):
                band = mix(band * np.uint64(31) + bins[:, i::rows] + np.uint64(i))
            keep = np.where(full, bands, 0)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(flat + np.uint64(k)))]) for k in (1, 2)]
            address = np.stack([s[before[1:]] - s[before[:-1]] for s in sums], axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    part["text_key"],
                    pa.array(np.diff(before)),
                    pa.array([x.tobytes() for x in address], pa.binary()),
                    arrays(band[full].reshape(-1).view(np.int64), np.cumsum([0, *keep])),
                    pa.array([x.tobytes() if y else None for x, y in zip(bins.astype(np.uint8), full, strict=True)], pa.binary()),
                    pa.array([x.tobytes() for x in parities(flat, before)], pa.binary()),
                ],
                names=["doc_id", "text_key", "n_shingles", "set_key", "bands", "coordinates", "parity"],
            )

    return run


def _sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in pieces(batches):
            flat, before = shingle_sets(data, offsets, shingle)
            yield pa.RecordBatch.from_arrays([part["node"], arrays(flat.view(np.int64), before)], names=["node", "shingles"])

    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes whose full shingle sets have a similarity of `percent` or more."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    joined = pairs.join(two, "b").join(one, "a").withColumn("common", common)
    return joined.where(100 * F.col("common") >= percent * (F.size("of_a") + F.size("of_b") - F.col("common"))).select("a", "b")


def _unlinked(percent: int):
    """Of one block of a bucket, the pairs of nodes of different components that may be similar.
    A pair is looked at only in the first band that it shares. Two sets have no more in common
    than each has shingles that some other row shares; that rules out most pairs. So does the
    number of bits that differ, which is never above the number of different shingles; it tells apart the many
    edited copies of one text. The margin on equal coordinates is six standard deviations."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        band, left, right = key[0].as_py(), key[2].as_py(), key[3].as_py()
        rows = table.sort_by("node")
        node, group, size, side, shared = (rows[c].to_numpy() for c in ("node", "component", "n_shingles", "block", "shared"))
        bands = np.array(rows["bands"].to_pylist(), np.int64).reshape(len(node), -1)
        bins = np.frombuffer(b"".join(rows["coordinates"].to_pylist()), np.uint8).reshape(len(node), -1)
        bits = np.frombuffer(b"".join(rows["parity"].to_pylist()), np.uint64).reshape(len(node), -1)
        share = percent / 100
        least = (share - 6 * (share * (1 - share) / bins.shape[1]) ** 0.5) * bins.shape[1]
        found = []
        others = np.flatnonzero(side == right)
        for i in np.flatnonzero(side == left):
            j = others[(group[others] != group[i]) & ((side[others] != side[i]) | (node[others] > node[i]))]
            common = np.minimum(shared[i], shared[j])
            j = j[100 * common >= percent * (size[i] + size[j] - common)]
            both = size[i] + size[j]
            twice_common = both - np.bitwise_count(bits[j] ^ bits[i]).sum(axis=1, dtype=np.int64)
            j = j[100 * twice_common >= percent * (2 * both - twice_common)]
            j = j[~(bands[j, :band] == bands[i, :band]).any(axis=1)]
            j = j[(bins[j] == bins[i]).sum(axis=1) >= least]
            found.append(np.stack([np.full(len(j), node[i]), node[j]]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    return run


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """`(doc_id, text_key, n_shingles, component_id, component)` for every row of
    `docs(doc_id, text)`: the number of its distinct shingles of `shingle` words and the smallest
    id of the rows it is linked to, directly or through others, itself included. Rows are linked
    if the similarity of their sets is `percent` or more. `component` numbers the groups, null
    for a row without words.

    First every member of a bucket is compared with the member that has the least share of shingles
    of its own, which is the likeliest original. That links most of a large group, for one pair per
    member. What is still in different components but shares a
    bucket is then compared in blocks by sketch, and what may be similar is verified on full sets."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key("text").alias("text_key"), "text")
    schema = "doc_id long, text_key binary, n_shingles long, set_key binary, bands array<long>, coordinates binary, parity binary"
    rows_sketched = written(rows.mapInArrow(_sketched(shingle, BANDS, BAND_ROWS), schema), "sketches")
    classes = rows_sketched.where("n_shingles > 0").groupBy("set_key").agg(
        F.max(F.struct("text_key", "n_shingles", "bands", "coordinates", "parity")).alias("one")
    )
    nodes = written(classes.select(F.monotonically_increasing_id().alias("node"), "set_key", "one.*"), "classes")

    member = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    several = member.groupBy("band", "bucket").agg(F.count("*").alias("members")).where("members > 1").select("band", "bucket")
    member = written(member.join(several, ["band", "bucket"]), "members")
    wanted = member.select("node").distinct().join(nodes, "node").select("node", "text_key")
    texts = rows.groupBy("text_key").agg(F.first("text").alias("text"))
    sets = written(texts.join(wanted, "text_key").select("node", "text").mapInArrow(_sets(shingle), "node long, shingles array<long>"), "sets")
    own = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("node").alias("node"), F.count("*").alias("times"))
    alone = written(own.where("times = 1").groupBy("node").agg(F.count("*").alias("alone")), "alone")
    shared = F.col("n_shingles") - F.coalesce("alone", F.lit(0))
    traits = nodes.join(member.select("node").distinct(), "node").join(alone, "node", "left").select("node", "n_shingles", "bands", "coordinates", "parity", shared.alias("shared"))
    centre = F.min(F.struct(1 - F.col("shared") / F.col("n_shingles"), "node")).getField("node")
    centres = member.join(traits.select("node", "n_shingles", "shared"), "node").groupBy("band", "bucket").agg(centre.alias("b"))
    pairs = member.join(centres, ["band", "bucket"]).where("node <> b").select(F.greatest("node", "b").alias("a"), F.least("node", "b").alias("b"))
    pairs = written(pairs.distinct(), "pairs")

    links = written(_verified(pairs, sets, percent), "links")
    found = components(links)
    state = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    spread = member.join(state.select("node", "component"), "node")
    open_buckets = (
        spread.groupBy("band", "bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
        .where("low < high")
        .select("band", "bucket", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    )
    blocks = (
        spread.join(open_buckets, ["band", "bucket"])
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
        .select("band", "bucket", "left", "right", "block", "node", "component")
        .join(traits, "node")
    )
    rest = blocks.groupBy("band", "bucket", "left", "right").applyInArrow(_unlinked(percent), "a long, b long")
    late = _verified(written(rest.distinct(), "pairs"), sets, percent)
    final = components(links.union(late))

    groups = nodes.join(final, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    placed = rows_sketched.select("doc_id", "text_key", "n_shingles", "set_key").join(groups, "set_key", "left")
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "component"
    )
