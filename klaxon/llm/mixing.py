"""Mixing text sources to target weights, in blocks of a fixed number of words.

The documents of a source are laid end to end and cut into blocks. How many blocks the mix takes of
each source follows from its weight; they are dealt over the output shards by a multinomial draw per
source. Slot after slot, a source's blocks come in a pseudorandom order, a new one for each pass, so
that no block comes again before all others have come. The last slot of a source is cut to meet the
target to the word.

Texts without words, null ones included, are never taken. Sources may be null, which is a source of
its own. Repeated rows are separate documents. The same rows and seed give the same mix."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from klaxon.llm.common import mix, text_bytes, words, written

BLOCK_WORDS = 128
#: Documents that are laid end to end by one task, and slots that one row stands for at first.
RUN_ROWS, RUN_SLOTS = 100_000, 65_536


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0 ... size - 1 for each key: four mixing rounds on the halves of
    the index, repeated while the outcome lies outside."""
    half = ((np.frexp(size.astype(np.float64))[1] + 1) // 2).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, open_ = index.astype(np.uint64), np.arange(len(index))
    while len(open_):
        bits, mask = half[open_], low[open_]
        left, right = out[open_] >> bits, out[open_] & mask
        for turn in range(4):
            left, right = right, left ^ (mix(right + mix(key[open_] + np.uint64(turn))) & mask)
        out[open_] = left << bits | right
        open_ = open_[out[open_] >= size[open_].astype(np.uint64)]
    return out.astype(np.int64)


def source_targets(sources: DataFrame, most: float = 3) -> DataFrame:
    """`sources(source, weight, total)` with the words that the mix takes of each, `target`: shares of
    all words by weight, but at most `most` times a source's total; what is over goes to the others
    by weight. Sources are sorted by the share at which they reach their limit; one row for each."""
    order = Window.orderBy(F.col("total") * most / F.col("weight"), "source")
    every = Window.partitionBy()
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum(F.col("total") * most).over(earlier), F.lit(0))
    rest = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    level = sources.withColumn("level", (F.sum("total").over(every) - full) / rest)
    holds = F.max(F.when(F.col("level") * F.col("weight") <= F.col("total") * most, F.col("level"))).over(every)
    return level.withColumn("target", F.least(F.col("total") * most, holds * F.col("weight")).cast("double")).drop("level")


def _drawn(shards: int, seed: int):
    """Slots of each source, dealt over the output shards."""

    def run(batches):
        for batch in batches:
            rows = []
            for source, total, target in zip(*(batch[c].to_pylist() for c in ("source", "total", "target")), strict=True):
                if not total:
                    continue
                blocks = -(-total // BLOCK_WORDS)
                passes, rest = divmod(round(target), total)
                slots = passes * blocks + -(-rest // BLOCK_WORDS)
                key = int.from_bytes((source or "").encode()[-7:], "little") + seed + (source is None)
                drawn = np.random.default_rng([key, total]).multinomial(slots, np.full(shards, 1 / shards))
                last = (rest - 1) % BLOCK_WORDS + 1 if rest else BLOCK_WORDS
                first = np.cumsum(drawn) - drawn
                rows += [(source, key, total, blocks, slots, last, i, int(a), int(n)) for i, (a, n) in enumerate(zip(first, drawn, strict=True)) if n]
            yield pa.RecordBatch.from_pylist([dict(zip(SLOTS.names, x, strict=True)) for x in rows], SLOTS)

    return run


SLOTS = pa.schema([("source", pa.string()), *((x, pa.int64()) for x in ("key", "total", "blocks", "slots", "last", "shard", "first", "number"))])


@F.pandas_udf(LongType())
def _block(slot: pd.Series, blocks: pd.Series, key: pd.Series) -> pd.Series:
    """The block in a slot: in each pass all full blocks in pseudorandom order, then the last one."""
    turn, index = np.divmod(slot.to_numpy(), blocks.to_numpy())
    out, full = index.copy(), index < blocks.to_numpy() - 1
    keys = mix(key.to_numpy().astype(np.uint64)) + turn.astype(np.uint64)
    out[full] = permuted(index[full], blocks.to_numpy()[full] - 1, keys[full])
    return pd.Series(out)


def mix_sources(docs: DataFrame, targets: DataFrame, ties: list[str], shards: int = 16, seed: int = 1) -> DataFrame:
    """The parts of `docs(row, source, size, ...)` that a mix takes: `(row, shard, slot, pass, start,
    end)`, word numbers with an exclusive end. `row` identifies a document, `size` is its number of
    words, `ties` are columns that order the documents of a source, and `targets(source, total,
    target)` gives each source's words now and in the mix."""
    runs = docs.count() // RUN_ROWS + 1
    rows = docs.where("size > 0").withColumn("run", F.pmod(F.xxhash64(*ties), F.lit(runs)))
    sums = rows.groupBy("source", "run").agg(F.sum("size").alias("words"))
    starts = sums.select(F.col("source").alias("of"), F.col("run").alias("at"), (F.sum("words").over(Window.partitionBy("source").orderBy("run")) - F.col("words")).alias("begin"))
    before = F.sum("size").over(Window.partitionBy("source", "run").orderBy(*ties, "row").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    laid = rows.withColumn("before", before).join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("run") == F.col("at")))
    laid = laid.select("row", "source", "size", (F.col("begin") + F.col("before")).alias("begin"))
    parts = laid.withColumn("block", F.explode(F.expr(f"sequence(begin div {BLOCK_WORDS}, (begin + size - 1) div {BLOCK_WORDS})")))

    names = ", ".join(f"{x.name} {'string' if x.name == 'source' else 'long'}" for x in SLOTS)
    drawn = targets.select("source", "total", "target").mapInArrow(_drawn(shards, seed), names)
    chunks = drawn.withColumn("chunk", F.explode(F.expr(f"sequence(first, first + number - 1, {RUN_SLOTS})"))).repartition("source", "chunk")
    slots = chunks.withColumn("slot", F.explode(F.expr(f"sequence(chunk, least(chunk + {RUN_SLOTS}, first + number) - 1)")))
    full = F.when(F.col("slot") == F.col("slots") - 1, F.col("last")).otherwise(BLOCK_WORDS)
    slots = slots.select(F.col("source").alias("of"), _block("slot", "blocks", "key").alias("taken"), "shard", "slot", F.expr("slot div blocks").alias("pass"), full.alias("words"))

    # Few rows become many slots here, which Spark's estimate for a broadcast does not see.
    met = parts.join(slots.hint("merge"), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("taken")))
    edge = F.col("block") * BLOCK_WORDS
    start, end = F.greatest(edge - F.col("begin"), F.lit(0)), F.least(edge + F.col("words") - F.col("begin"), F.col("size"))
    return met.select("row", "shard", "slot", "pass", start.alias("start"), end.alias("end")).where("end > start")


@F.pandas_udf(StringType())
def excerpt(text: pd.Series, ranges: pd.Series) -> pd.Series:
    """The given ranges of words of a text, in order, as they stand in it; a gap becomes a line
    break. A text taken whole stays as it is."""
    out = []
    for whole, taken in zip(text, ranges, strict=True):
        data, offsets = text_bytes(pa.array([whole], pa.string()))
        starts, ends, _ = words(data, offsets)
        runs: list[list[int]] = []
        for start, end in sorted((x["start"], x["end"]) for x in taken):
            if runs and runs[-1][1] == start:
                runs[-1][1] = end
            else:
                runs.append([start, end])
        parts = [data[starts[a] : ends[b - 1]].tobytes().decode() for a, b in runs]
        out.append(whole if runs == [[0, len(starts)]] else "\n".join(parts))
    return pd.Series(out)
