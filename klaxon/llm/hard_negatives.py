"""Hard negatives for contrastive training: for an anchor and each of its nearest rows of the same
label, the nearest rows of other labels whose score stays clearly below the positive's.

Every anchor is scored exactly against every row. Rows are dealt into groups and anchors into blocks,
and each task takes one group with one block, so no task or broadcast grows with the data. Scores
follow the method of the Four Russians: for every eight dimensions a table holds an anchor's sums over
all 256 subsets of them; a row's bits of one weight in these dimensions are one byte, which picks its
part of the score from the table; parts of falling weight are doubled and added."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from klaxon.llm.common import fixed_point, written

#: Rows of a group, and anchors of a block, that one task takes together at most.
GROUP_ROWS = 1 << 16
#: Rows and anchors that are scored at a time within a task.
TILE_ROWS, TILE_ANCHORS = 4096, 256
#: A bound beyond all scores.
WIDE = 1 << 62


def padded(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix of at least `width` columns, shorter ones filled with zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), -(-max(width, lengths.max(initial=0)) // 8) * 8), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """`[g, s, a]`: the sum of anchor a's components in the g-th eight dimensions over subset s."""
    subsets = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
    sums = np.stack([subsets @ part.T for part in np.split(anchors, anchors.shape[1] // 8, axis=1)])
    return sums.astype(np.int16 if np.abs(anchors).sum(axis=1).max() < 1 << 15 else np.int64)


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """`[b, r, g]`: row r's bits of weight 2 ** b in the g-th eight dimensions, as one byte. The last
    plane holds the signs, in two's complement."""
    width = int(max(rows.max(initial=0), -rows.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((rows >> b & 1).astype(np.uint8), axis=1) for b in range(width)])


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """`[r, a]`: exact inner products of rows and anchors."""
    bound = int(np.abs(sums).max(axis=1).sum(axis=0).max()) << len(planes)
    if bound >= 1 << 63:
        raise OverflowError("inner products of these vectors exceed 64 bits")
    total = np.zeros((planes.shape[1], sums.shape[2]), np.int32 if bound < 1 << 31 else np.int64)
    for b in reversed(range(len(planes))):
        part = sums[0][planes[b, :, 0]]
        for g in range(1, len(sums)):
            part += sums[g][planes[b, :, g]]
        total *= 2
        if b == len(planes) - 1:
            total -= part
        else:
            total += part
    return total


def leading(score: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every anchor a and its bands `low[a, k] ... high[a, k]`, the `most` highest scoring allowed
    rows within the band, the earlier row first among equals: rows, anchors, bands."""
    anchors, rows = np.nonzero((allowed & (score >= low.min(axis=1)) & (score <= high.max(axis=1))).T)
    found = score[rows, anchors]
    order = np.lexsort((-rows, found, anchors))
    rows, found = rows[order], found[order]
    edges = np.searchsorted(anchors, np.arange(len(low) + 1))
    out = []
    for a in np.flatnonzero(np.diff(edges)):
        mine = found[edges[a] : edges[a + 1]]
        first = np.maximum(np.searchsorted(mine, low[a]), (last := np.searchsorted(mine, high[a], "right")) - most)
        out += [(edges[a] + i, a, k) for k in range(len(first)) for i in range(first[k], last[k])]
    picked, anchor, band = np.array(out, np.int64).reshape(-1, 3).T
    return rows[picked], anchor, band


def search(anchors: DataFrame, rows: DataFrame, most: int, same_label: bool) -> DataFrame:
    """`(anchor, band, row, vec_id, score)`: for every anchor and band of scores its `most` best rows of
    each group of rows, of the same label or of other ones. An anchor is no partner of its own."""

    def task(queries: pa.Table, group: pa.Table) -> pa.Table:
        parts = []
        if queries.num_rows and group.num_rows:
            group = group.sort_by([("vec_id", "ascending"), ("row", "ascending")])
            width = max(max(x["x"].combine_chunks().value_lengths().to_numpy()) for x in (queries, group))
            x, a = padded(group["x"], width), padded(queries["x"], width)
            labels = np.unique(np.array(group["label"].to_pylist() + queries["label"].to_pylist(), object), return_inverse=True)[1]
            row, anchor = group["row"].to_numpy(), queries["row"].to_numpy()
            row_label, anchor_label = labels[: len(x)], labels[len(x) :]
            # Bands that an anchor has not are empty ones.
            bands = max(map(len, queries["low"].to_pylist()))
            low, high = (np.array([v + [none] * (bands - len(v)) for v in queries[c].to_pylist()], np.int64) for c, none in (("low", WIDE), ("high", -WIDE)))
            # Positives have their anchor's label, so such anchors and rows are scored alone.
            sides = [(np.flatnonzero(row_label == k), np.flatnonzero(anchor_label == k)) for k in np.unique(anchor_label)] if same_label else [(np.arange(len(x)), np.arange(len(a)))]
            for mine, asked in sides:
                tables = [(q, subset_sums(a[q])) for q in np.split(asked, range(TILE_ANCHORS, len(asked), TILE_ANCHORS))]
                for r in np.split(mine, range(TILE_ROWS, len(mine), TILE_ROWS)):
                    planes = bit_planes(x[r]) if len(r) else None
                    for q, sums in tables if len(r) else []:
                        score = scores(sums, planes)
                        allowed = (row_label[r][:, None] == anchor_label[q]) == same_label
                        allowed &= row[r][:, None] != anchor[q]
                        if same_label and len(r) > most:
                            worst = np.iinfo(score.dtype).min
                            allowed &= score >= np.partition(np.where(allowed, score, worst), len(r) - most, axis=0)[len(r) - most]
                        i, j, band = leading(score, allowed, low[q], high[q], most)
                        parts.append((anchor[q][j], band, r[i], score[i, j]))
        out = [np.concatenate([p[k] for p in parts]).astype(np.int64) if parts else np.zeros(0, np.int64) for k in range(4)]
        ids = group["vec_id"].take(pa.array(out[2])) if parts else pa.array([], pa.int64())
        found = row[out[2]] if parts else out[2]
        return pa.table([pa.array(out[0]), pa.array(out[1]), pa.array(found), ids, pa.array(out[3])], ["anchor", "band", "row", "vec_id", "score"])

    # Smaller groups where there are few rows, so that all cores have work.
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    groups = max(-(-n // GROUP_ROWS), min(4 * cores, -(-n // TILE_ROWS)), 1)
    blocks = max(-(-anchors.count() // GROUP_ROWS), 1)
    dealt_rows = rows.withColumns({"group": F.pmod(F.xxhash64("row"), F.lit(groups)), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    dealt_anchors = anchors.withColumns({"block": F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"), "group": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))})
    met = dealt_anchors.groupBy("group", "block").cogroup(dealt_rows.groupBy("group", "block"))
    found = met.applyInArrow(task, "anchor long, band long, row long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "band").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "row"))
    return found.withColumn("place", place).where(F.col("place") <= most)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """`(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)` from rows
    `(vec_id, label, embedding)`, of which those with true `anchors` are searched for.

    Scores are inner products of components rounded down to 1 / `scale`. A negative scores between the
    two percentages of its positive; a positive with a negative score has none. Higher scores come
    first, ties by smaller vec_id, null last. Rows with a null label, or a vector that is null or empty
    or has a null or non-finite component, take no part. A shorter vector counts as filled up with
    zeros. Repeated rows count each on their own. Other columns are ignored."""
    x = fixed_point("embedding", scale)
    rows = vectors.select("vec_id", "label", x.alias("x"), F.coalesce(anchors, F.lit(False)).alias("asked"))
    rows = written(rows.where("label is not null and x is not null").withColumn("row", F.monotonically_increasing_id()), "vectors")
    asked = rows.where("asked").select(*[F.col(c).alias(c) for c in ("row", "vec_id", "label", "x")])
    rows = rows.drop("asked")
    near = search(asked.withColumns({"low": F.array(F.lit(-WIDE)), "high": F.array(F.lit(WIDE))}), rows, positives, True)
    near = written(near.select("anchor", "place", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    edge = F.struct("place", F.expr(f"({percent[0]} * positive_score + 99) div 100").alias("low"), F.expr(f"{percent[1]} * positive_score div 100").alias("high"))
    bands = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.when(F.col("positive_score") >= 0, edge))).alias("bands"))
    bands = bands.select(F.col("anchor").alias("row"), "bands.low", "bands.high").where(F.size("low") > 0)
    far = search(asked.join(bands, "row"), rows, negatives, False)
    far = far.select("anchor", (F.col("band") + 1).alias("place"), F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    ids = asked.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return far.join(near, ["anchor", "place"]).join(ids, "anchor").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
