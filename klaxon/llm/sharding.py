"""Shards of rows that lie close together in several metadata columns, along a Hilbert curve.

Each column is cut into ranges of about equally many rows, so that a row falls into one cell of a
grid. The curve visits all cells and always steps to a neighbour; rows are ordered by their cell's
place on it and cut into equal runs. Files written this way have narrow ranges in every column, and a
filter on any of them skips most files.

Null values come first in their column. Repeated rows and ties are ordered by the given tie-breakers,
and rows equal in these too may swap places, which no column shows. An empty table gives an empty
result. The columns added replace any of the same name."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from klaxon.llm.common import written

#: Each column is cut into 2 ** BITS ranges.
BITS = 4
#: Rows that are numbered together.
RUN_ROWS = 100_000


def curve_place(cell: tuple[int, ...], bits: int) -> int:
    """The place of a grid cell on the Hilbert curve through 2 ** bits cells in each dimension: undo
    the turns of the curve from the coarsest level down, then read the bits level by level."""
    x = list(cell)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            if x[i] >> level & 1:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = 0
    for level in range(bits - 1, 0, -1):
        if x[-1] >> level & 1:
            turn ^= (1 << level) - 1
    place = 0
    for level in range(bits - 1, -1, -1):
        for value in x:
            place = place << 1 | (value ^ turn) >> level & 1
    return place


def _cuts(rows: DataFrame, column: str, parts: int) -> list:
    """Values that cut a column into at most `parts` ranges of about equally many rows."""
    if dict(rows.dtypes)[column] == "string":
        counts = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("rows"))
        upto = counts.select(F.col(column).alias("cut"), (F.sum("rows").over(Window.orderBy(column)) - F.col("rows")).alias("upto"))
        total = rows.agg(F.count(column)).first()[0] or 1
        cuts = upto.withColumn("part", F.expr(f"upto * {parts} div {total}")).groupBy("part").agg(F.min("cut").alias("cut"))
        return sorted(x["cut"] for x in cuts.collect())[1:]
    ranks = [i / parts for i in range(1, parts)]
    return sorted(set(rows.agg(F.percentile_approx(column, ranks, 1000)).first()[0] or []))


def hilbert_shards(docs: DataFrame, columns: list[str], shards: int, ties: list[str]) -> DataFrame:
    """`docs` with its `shard` (0 to shards - 1) and `slot`, the row's place in the shard, counted
    from 0. Shards differ by one row at most. `columns` are numbers or strings; a string column may
    have as many different values as one task can sort. `ties` order the rows of a cell."""
    parts = 1 << BITS
    cell: Column = F.lit(0)
    for column in columns:
        cuts = _cuts(docs, column, parts)
        above = sum((F.when(F.col(column) >= F.lit(x), 1).otherwise(0) for x in cuts), F.lit(0))
        cell = cell * parts + above
    curve = F.lit([curve_place(x, BITS) for x in product(range(parts), repeat=len(columns))])
    runs = docs.count() // RUN_ROWS + 1
    placed = docs.withColumns({"_place": F.element_at(curve, (cell + 1).cast("int")), "_run": F.pmod(F.xxhash64(*ties), F.lit(runs))})
    sizes = placed.groupBy("_place", "_run").agg(F.count("*").alias("_rows"))
    sizes = written(sizes, "runs")
    cells = sizes.groupBy("_place").agg(F.sum("_rows").alias("_all"))
    before = cells.select("_place", (F.sum("_all").over(Window.orderBy("_place")) - F.col("_all")).alias("_before"))
    inside = F.sum("_rows").over(Window.partitionBy("_place").orderBy("_run")) - F.col("_rows")
    starts = sizes.withColumn("_inside", inside).join(before, "_place").select("_place", "_run", (F.col("_before") + F.col("_inside")).alias("_start"))
    number = F.row_number().over(Window.partitionBy("_place", "_run").orderBy(*ties)) - 1
    total = sizes.agg(F.sum("_rows")).first()[0] or 1
    at = placed.withColumn("_number", number).join(starts, ["_place", "_run"]).withColumn("_at", F.col("_start") + F.col("_number"))
    shard = F.expr(f"_at * {shards} div {total}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return at.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_at") - first).drop("_place", "_run", "_start", "_number", "_at")
